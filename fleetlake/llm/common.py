"""Helpers the text operations share: intermediate tables, skew-safe lookups and global ranks."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A group counts as heavy above this share of all rows, so there are never more heavy groups than this.
HEAVY_GROUPS = 4096


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the cluster's shared checkpoint folder, and read from there.

    Cuts the lineage, so that a lost executor costs no recomputation, and
    computes ``df`` once however often it is read.  Without a checkpoint
    folder the session's warehouse folder, which is shared too, takes the table.
    """
    spark = df.sparkSession
    folder = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
              or spark.conf.get("spark.sql.warehouse.dir"))
    path = f"{folder.rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, on: str, size: str, spread: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` on ``on``, safe when one group holds most rows.

    ``groups`` has one row per non-null key, with the number of rows of that
    key in ``size``.  Groups above 1/4096 of all rows, at most 4,096 by
    construction, are broadcast; the rows they match are dealt out by
    ``spread`` in the shuffle join that serves all other groups.
    """
    values = [c for c in groups.columns if c != on]
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = groups.where(F.col(size) * HEAVY_GROUPS > total)
    light = groups.where(F.col(size) * HEAVY_GROUPS <= total)
    heavy = heavy.select(on, F.struct(*values).alias("_heavy"))
    light = light.select(on, F.struct(*values).alias("_light"), F.lit(0).cast("long").alias("_deal"))
    dealt = rows.join(F.broadcast(heavy), on, "left").withColumn(
        "_deal", F.when(F.col("_heavy").isNull(), F.lit(0)).otherwise(F.xxhash64(spread)))
    found = dealt.join(light, [on, "_deal"], "left").withColumn("_found", F.coalesce("_heavy", "_light"))
    return found.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in values])


def ranked(df: DataFrame, order: list[str], rank: str = "rank") -> DataFrame:
    """``df`` with the gapless position, from 0, of each row in the order of ``order``.

    Rows are range-partitioned by the order and numbered within their range;
    only one count per range is gathered.  Ties of ``order`` get different
    ranks; end it with a unique column for a fixed result.
    """
    ranges = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_place", within).join(F.broadcast(starts), "_range")
            .withColumn(rank, (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_range", "_place", "_start"))

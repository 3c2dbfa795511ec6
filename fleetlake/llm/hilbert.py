"""Sharding along a Hilbert curve over document metadata.

Each dimension is cut into bins of about equally many rows.  A row's bins
are a cell of a grid, and the cell's place on a Hilbert curve orders the
rows, so that neighbours on the curve are alike in all dimensions at once.
Shards are equal runs of that order: every file covers a small range of each
dimension, and a filter on any of them can skip most files.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ranked, saved

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose columns hold ``bits``-bit coordinates.

    Walks the curve's cube from the coarsest half to the finest.  Where a
    half is set the lower bits are mirrored, else exchanged with those of the
    first dimension, so that each sub-cube is entered in the right position.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for a, b in zip(axes[1:], axes):
        a ^= b
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def _text_edges(docs: DataFrame, name: str, bins: int) -> list[str]:
    """Texts, in order, that part the rows into about equal bins; each is the last of its bin."""
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = saved(counts.repartitionByRange("value").withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.sum("n").alias("_rows"))
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 1
    upto = F.col("_start") + F.sum("n").over(Window.partitionBy("_range").orderBy("value"))
    placed = ranges.join(F.broadcast(starts), "_range").withColumn("upto", upto)
    edges = placed.where(F.expr(f"upto * {bins} div {total} > (upto - n) * {bins} div {total}"))
    return [row["value"] for row in edges.select("value").orderBy("value").collect()]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with ``curve`` (place of its cell), ``shard`` (0 up) and ``slot`` (place in the shard, from 0).

    Shards differ by at most one row.  Null and NaN metadata fall in the
    lowest bin.  Rows of one cell are ordered by ``ties``, which should
    identify a row, for a repeatable result; repeated rows get places of
    their own.  An empty table gives an empty result.
    """
    cuts = [k / 2 ** bits for k in range(1, 2 ** bits)]
    texts = [name for name in dimensions if isinstance(docs.schema[name].dataType, T.StringType)]
    values = {name: F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")) for name in dimensions if name not in texts}
    bounds = docs.agg(F.lit(0), *[F.percentile_approx(v, cuts, 10_000).alias(name) for name, v in values.items()]).first()
    cells = []
    for name in dimensions:
        # The last text of all has none above it.
        edges = _text_edges(docs, name, 2 ** bits)[:-1] if name in texts else sorted(set(bounds[name] or []))
        value = F.col(name) if name in texts else values[name]
        above = sum((F.when(value > F.lit(edge), 1).otherwise(0) for edge in edges), F.lit(0))
        cells.append(above.cast("int"))

    @F.pandas_udf("long")
    def curve(cell):
        import pandas as pd
        return pd.Series(hilbert_index(cell.to_numpy(), bits))

    placed = ranked(docs.withColumn("curve", curve(F.struct(*[c.alias(f"d{i}") for i, c in enumerate(cells)]))),
                    ["curve", *ties], "_rank")
    total = placed.agg(F.count(F.lit(1))).first()[0]
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard).withColumn("slot", F.col("_rank") - first)
            .withColumn("shard", F.col("_shard").cast("int")).drop("_rank", "_shard")
            .select(*docs.columns, "curve", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order, so that readers skip shards by column ranges."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot").drop("curve")
     .write.partitionBy("shard").parquet(path))

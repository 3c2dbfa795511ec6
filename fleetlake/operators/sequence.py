"""Per-entity ordered operations that stay balanced when one entity is huge.

A plain ``lag`` over ``Window.partitionBy('vehicle_id')`` sends every event
of a vehicle to one task; a vehicle holding a third of the fleet's messages
would then sort a third of the data in a single task.  Here the window is
partitioned by (entity, time bucket) instead.  A small per-bucket summary
(one row per entity and non-empty bucket) carries the last row of the
previous non-empty bucket forward, and it is unioned into the next bucket as
a leading row, so the result equals the unbucketed window exactly with one
shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Number of the bucket of time that ``ts`` lies in."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, carry: list[str],
                  prefix: str = "prev_", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prefix + ts`` and ``prefix + c`` for ``c`` in ``carry``: the previous row's values.

    Rows are ordered per ``key`` by (``ts``, ``tiebreak``); ``ts`` must be
    non-null.  The first row of each key gets nulls.
    """
    snap = F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_k"),
                    *[F.col(c).alias(c) for c in carry])
    rows = df.withColumns({"_b": time_bucket(ts, bucket_seconds), "_snap": snap, "_real": F.lit(True)})
    lasts = rows.groupBy(key, "_b").agg(F.max("_snap").alias("_last"))
    carried = (lasts
               .withColumn("_snap", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
               .filter(F.col("_snap").isNotNull())
               .select(key, "_b", "_snap", F.lit(False).alias("_real")))
    both = rows.unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy(key, "_b").orderBy(F.col("_real"), F.col(ts), F.col(tiebreak))
    out = both.withColumn("_prev", F.lag("_snap").over(w)).filter(F.col("_real"))
    return (out
            .withColumns({prefix + ts: F.col("_prev._t"),
                          **{prefix + c: F.col(f"_prev.{c}") for c in carry}})
            .drop("_b", "_snap", "_real", "_prev"))


def carry_forward(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, per ``key``.

    Same ordering and balancing as :func:`with_previous`.
    """
    rows = df.withColumns({"_b": time_bucket(ts, bucket_seconds), "_real": F.lit(True)})
    # Last non-null value of every non-empty bucket (null when the bucket has none).
    lasts = rows.groupBy(key, "_b").agg(F.max(F.when(
        F.col(value).isNotNull(), F.struct(F.col(ts), F.col(tiebreak), F.col(value).alias("_v")))).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (lasts
               .withColumn("_in", F.last(F.col("_last._v"), ignorenulls=True).over(wb))
               .filter(F.col("_in").isNotNull())
               .select(key, "_b", F.col("_in").alias(value), F.lit(False).alias("_real")))
    both = rows.unionByName(carried, allowMissingColumns=True)
    w = (Window.partitionBy(key, "_b").orderBy(F.col("_real"), F.col(ts), F.col(tiebreak))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn(out, F.last(F.col(value), ignorenulls=True).over(w))
            .filter(F.col("_real"))
            .drop("_b", "_real"))


def with_recent_previous(df: DataFrame, key: str, ts: str, tiebreak: str, carry: list[str],
                         horizon_seconds: int, prefix: str = "prev_") -> DataFrame:
    """Like :func:`with_previous`, for callers that ignore predecessors ``horizon_seconds`` or more back.

    Rows are bucketed by whole-second epoch time into buckets of the horizon,
    and every row is also emitted once as a ghost into the next bucket, in a
    single pass (``explode``) with no second scan of the input.  A row's
    predecessor is found when it lies in the same or the previous bucket;
    one further back is at least ``horizon_seconds`` (truncated to whole
    seconds) away and is reported as null.
    """
    snap = F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_k"),
                    *[F.col(c).alias(c) for c in carry])
    base = F.floor(F.unix_seconds(F.col(ts)) / F.lit(horizon_seconds)).cast("long")
    rows = (df.withColumn("_snap", snap)
            .withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_b", base + F.col("_copy")))
    w = Window.partitionBy(key, "_b").orderBy(F.col(ts), F.col(tiebreak), F.col("_copy").desc())
    out = rows.withColumn("_prev", F.lag("_snap").over(w)).filter(F.col("_copy") == 0)
    return (out
            .withColumns({prefix + ts: F.col("_prev._t"),
                          **{prefix + c: F.col(f"_prev.{c}") for c in carry}})
            .drop("_b", "_snap", "_copy", "_prev"))


def running_total(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over each key's rows up to and including this one.

    Balanced like :func:`with_previous`: each (key, bucket) sums locally, and
    a per-key prefix sum over the small bucket summary enters each bucket as
    a leading offset row.
    """
    rows = df.withColumns({"_b": time_bucket(ts, bucket_seconds), "_real": F.lit(True)})
    sums = rows.groupBy(key, "_b").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("_off", F.sum("_sum").over(before))
               .filter(F.col("_off").isNotNull())
               .select(key, "_b", F.col("_off").alias(value), F.lit(False).alias("_real")))
    both = rows.unionByName(offsets, allowMissingColumns=True)
    w = (Window.partitionBy(key, "_b").orderBy(F.col("_real"), F.col(ts), F.col(tiebreak))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn(out, F.sum(value).over(w))
            .filter(F.col("_real"))
            .drop("_b", "_real"))

"""Idle episodes: continuous stretches standing still with the ignition on.

Gaps and islands: numbering each event by how many non-idle events precede
it (inclusive) gives every maximal run of idle ticks one number.  The
count runs within buckets of time, so that a busy vehicle is spread over many
tasks; only one row per bucket and run of ticks is left to be joined up across
buckets.  The events are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date
from .alerts import is_idle_tick
from .sequence import time_bucket

EPISODE_COLUMNS = ["vehicle_id", "episode_start", "episode_end", "ticks", "duration_seconds"]
DEFAULT_MIN_MINUTES = 5


def idle_runs(events: DataFrame) -> DataFrame:
    """All maximal runs of idle ticks per vehicle, with no duration filter."""
    tick = F.coalesce(is_idle_tick(), F.lit(False))
    rows = events.select("vehicle_id", "timestamp", "event_id", tick.alias("_tick"), time_bucket("timestamp").alias("_b"))
    bucket = Window.partitionBy("vehicle_id", "_b").orderBy("timestamp", "event_id")
    breaks = F.sum(F.when(F.col("_tick"), 0).otherwise(1)).over(bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Of each bucket only idle ticks matter, and the last row, which has counted all its breaks.
    parts = (rows.withColumns({"_breaks": breaks, "_last": F.lead(F.lit(False), 1, True).over(bucket)}).filter("_tick or _last")
             .groupBy("vehicle_id", "_b", "_breaks")
             .agg(F.min(F.when(F.col("_tick"), F.col("timestamp"))).alias("_start"), F.max(F.when(F.col("_tick"), F.col("timestamp"))).alias("_end"),
                  F.count_if("_tick").alias("_ticks"), F.max(F.when(F.col("_last"), F.col("_breaks"))).alias("_all")))
    before = Window.partitionBy("vehicle_id").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    numbered = parts.withColumn("_run", F.coalesce(F.sum("_all").over(before), F.lit(0)) + F.col("_breaks"))
    diff_us = F.unix_micros("episode_end") - F.unix_micros("episode_start")
    return (numbered.filter("_ticks > 0")
            .groupBy("vehicle_id", "_run")
            .agg(F.min("_start").alias("episode_start"), F.max("_end").alias("episode_end"), F.sum("_ticks").alias("ticks"))
            .drop("_run")
            .withColumn("_duration_us", diff_us)
            .withColumn("duration_seconds", F.floor(F.col("_duration_us") / 1_000_000).cast("bigint")))


def idle_episodes(events: DataFrame, min_minutes: float = DEFAULT_MIN_MINUTES) -> DataFrame:
    """Runs lasting strictly more than ``min_minutes`` (last minus first tick time)."""
    return (idle_runs(events)
            .filter(F.col("_duration_us") > F.lit(min_minutes * 60_000_000))
            .select(*EPISODE_COLUMNS))


def min_minutes_of(params_json) -> F.Column:
    """``min_duration_minutes`` of a parameters JSON object when it is a number, else 5."""
    parsed = F.from_json(params_json, "struct<min_duration_minutes: double>")
    return F.coalesce(parsed["min_duration_minutes"], F.lit(float(DEFAULT_MIN_MINUTES)))


def versioned_idle_episodes(runs_with_version: DataFrame) -> DataFrame:
    """Episodes judged against the minimum duration of the version assigned to their first tick."""
    with_min = runs_with_version.withColumn("min_minutes", min_minutes_of(F.col("parameters_json")))
    return (with_min.filter(F.col("_duration_us") > F.col("min_minutes") * 60_000_000)
            .select(*EPISODE_COLUMNS, "version", "min_minutes"))


def threshold_backtest(runs: DataFrame, versions: list[tuple[str, float]], baseline_minutes: float) -> DataFrame:
    """Episodes per version and day of their start, and how they differ from those of the baseline.

    ``versions`` has each version's minimum duration in minutes.  Every run is
    placed once on the ladder of all thresholds, in ascending order: a version
    reports the runs above its rung.  Runs are counted per rung, and only those
    few counts are read for every version.
    """
    ladder = sorted({minutes for _, minutes in versions} | {baseline_minutes})
    passed = [F.when(F.col("_duration_us") > F.lit(minutes * 60_000_000), 1).otherwise(0) for minutes in ladder]
    vehicle_days = (runs.select("vehicle_id", utc_date(F.col("episode_start")).alias("date_day"), sum(passed).alias("rung"))
                    .filter("rung > 0").groupBy("date_day", "vehicle_id", "rung").agg(F.count(F.lit(1)).alias("runs")))
    # A vehicle counts for a version if its longest run of the day does.
    longest = F.max("rung").over(Window.partitionBy("date_day", "vehicle_id")) == F.col("rung")
    rungs = (vehicle_days.withColumn("longest", longest.cast("int")).groupBy("date_day", "rung")
             .agg(F.sum("runs").alias("runs"), F.sum("longest").alias("tops")))
    listed = F.array(*[F.struct(F.lit(version).alias("version"), F.lit(float(minutes)).alias("min_minutes"),
                                F.lit(ladder.index(minutes) + 1).alias("needs")) for version, minutes in versions])
    own, base = F.col("rung") >= F.col("v.needs"), F.col("rung") >= ladder.index(baseline_minutes) + 1
    count = lambda condition, column="runs": F.sum(F.when(condition, F.col(column)).otherwise(0))
    return (rungs.withColumn("v", F.explode(listed)).groupBy("v.version", "date_day", "v.min_minutes")
            .agg(count(own).alias("episodes"), count(own, "tops").alias("vehicles"), count(own & ~base).alias("added"),
                 count(base & ~own).alias("missed"))
            .filter("episodes > 0 or missed > 0")
            .select("version", "date_day", "min_minutes", "episodes", "vehicles", "added", "missed"))

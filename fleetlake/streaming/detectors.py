"""Streaming route-deviation, geofence, braking and idle-episode jobs.

* Route deviation is stateless: every micro-batch of silver events meets the
  static route table (stream-static join) behind the flag gate.
* Geofence breaches and harsh braking compare an event with the vehicle's
  previous one, idle episodes follow it over many.  These jobs keep each
  vehicle's latest events, as far back as events may be late, and correct
  what a late event changes, so their tables converge to the batch result.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.broadcast import small
from ..operators import control, driving, geofence
from ..operators.alerts import ALERT_COLUMNS, is_idle_tick
from ..operators.sequence import running_total, with_previous
from ..sources.messages import stream_table
from .jobs import BATCH_COLUMN, LATENESS, SILVER_SCHEMA, _exists, _trigger, publish_alerts
from .sinks import append_batch


def start_route_alerts(spark: SparkSession, silver_path: str, flags_path: str, routes: DataFrame,
                       out_root: str, checkpoint: str, trigger: dict | None = None,
                       max_m: float = 500.0, clock=None) -> StreamingQuery:
    """Route-deviation alerts for streamed silver events, every 30 seconds by default.

    ``route_alerts`` under ``out_root`` holds every deviation; the tables of
    :func:`publish_alerts` hold what was delivered within the limits.
    """
    events = stream_table(spark, silver_path, SILVER_SCHEMA).filter(F.col("is_valid"))
    legs = small(geofence.route_legs(routes).persist())
    now = clock or (lambda: datetime.now(timezone.utc))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flag = control.read_flag(spark.read.parquet(flags_path), geofence.ROUTE_ALERT)
        found = geofence.deviations_from_legs(control.admitted(batch, flag), legs, max_m)
        _record(found, flag, out_root, "route_alerts", batch_id, now())

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, trigger or {"processingTime": "30 seconds"}).start()


def _record(found: DataFrame, flag, out_root: str, table: str, batch_id: int, as_of) -> None:
    """Write a micro-batch's detections in full, then deliver them within the limits of their flag."""
    found = found.persist()
    try:
        append_batch(found, f"{out_root}/{table}", batch_id)
        limit = flag["max_alerts_per_minute"] if flag is not None else None
        held = found.filter("holds") if "holds" in found.columns else found
        publish_alerts(held.select(*ALERT_COLUMNS), limit, out_root, batch_id, as_of)
    finally:
        found.unpersist()


# ------------------------------------------- events and the ones before them ---

def _judge_pairs(spark: SparkSession, marked: DataFrame, carry: str, detect: Callable[[DataFrame], DataFrame], flag, out_root: str,
                 name: str, batch_id: int, as_of, lateness: str) -> None:
    """Detect on one micro-batch what happened between each event and the vehicle's event before it.

    A late event is also the new predecessor of the event after it, which is
    judged again: detections that this adds are written and delivered, those
    that no longer hold are written with ``holds`` false.  Each vehicle's
    latest events are kept in a table with two partitions that take turns: a
    batch reads what the one before it wrote and replaces the other, also when
    it is retried.
    """
    columns = ["vehicle_id", "timestamp", "event_id", carry]
    marked, state_path, rest, known = marked.select(*columns, F.lit(True).alias("_new")), f"{out_root}/{name}_state", None, None
    if _exists(spark, state_path):
        state = spark.read.parquet(state_path).filter(F.col(BATCH_COLUMN) == (batch_id - 1) % 2).select(*columns)
        seen = marked.select("vehicle_id").distinct()
        rest = state.join(seen, "vehicle_id", "left_anti")
        known = state.join(seen, "vehicle_id", "left_semi").withColumn("_new", F.lit(False))
        marked = marked.unionByName(known)
    marked = marked.persist()
    try:
        paired = with_previous(marked, "vehicle_id", "timestamp", "event_id", [carry, "_new"])
        found = detect(paired.filter("_new or prev__new")).withColumn("holds", F.lit(True))
        if known is not None:
            # What the events after late ones were found to be when their old predecessor still counted.
            again = paired.filter("not _new and prev__new").select("vehicle_id", "timestamp")
            before = with_previous(marked.filter("not _new"), "vehicle_id", "timestamp", "event_id", [carry])
            before = detect(before.join(again, ["vehicle_id", "timestamp"], "left_semi")).withColumn("holds", F.lit(True))
            found = found.exceptAll(before).unionByName(before.exceptAll(found).withColumn("holds", F.lit(False)))
        _record(found, flag, out_root, f"{name}_alerts", batch_id, as_of)
        state = _latest_events(marked.select(*columns), lateness)
        append_batch(state if rest is None else state.unionByName(rest), state_path, batch_id % 2)
    finally:
        marked.unpersist()


def detections(spark: SparkSession, path: str) -> DataFrame:
    """The detections of a job's table that still hold after all micro-batches."""
    rows = spark.read.parquet(path)
    found = [c for c in rows.columns if c not in ("holds", BATCH_COLUMN)]
    return rows.groupBy(*found).agg(F.max_by("holds", BATCH_COLUMN).alias("holds")).filter("holds").drop("holds")


def _latest_events(events: DataFrame, lateness: str) -> DataFrame:
    """Each vehicle's events within ``lateness`` of its newest one, and the last one before those."""
    rest = [c for c in events.columns if c != "vehicle_id"]
    newest = events.groupBy("vehicle_id").agg((F.max("timestamp") - F.expr(f"INTERVAL {lateness}")).alias("_since"))
    dated = events.join(newest, "vehicle_id")
    before = (dated.filter("timestamp < _since").groupBy("vehicle_id")
              .agg(F.max_by(F.struct(*rest), F.struct("timestamp", "event_id")).alias("_s")).select("vehicle_id", "_s.*"))
    return dated.filter("timestamp >= _since").select(*events.columns).unionByName(before.select(*events.columns))


def braking_batch(spark: SparkSession, batch: DataFrame, batch_id: int, flags: DataFrame, out_root: str, as_of,
                  lateness: str = LATENESS, max_drop: float = driving.MAX_DROP) -> None:
    """One micro-batch of harsh-braking detection behind the stored kill switch and canary list."""
    flag = control.read_flag(flags, driving.BRAKING_ALERT)
    readings = driving.speed_readings(control.admitted(batch, flag))
    _judge_pairs(spark, readings, "speed_kmh", lambda pairs: driving.brakings_from_pairs(pairs, max_drop), flag, out_root, "braking",
                 batch_id, as_of, lateness)


def start_braking_alerts(spark: SparkSession, silver_path: str, flags_path: str, out_root: str, checkpoint: str,
                         trigger: dict | None = None, clock=None) -> StreamingQuery:
    """Harsh braking for streamed silver events: all in ``braking_alerts``, and those delivered within the limits."""
    events = stream_table(spark, silver_path, SILVER_SCHEMA).filter(F.col("is_valid"))
    now = clock or (lambda: datetime.now(timezone.utc))
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: braking_batch(spark, df, bid, spark.read.parquet(flags_path), out_root, now())))
    return _trigger(writer, trigger).start()


def geofence_batch(spark: SparkSession, batch: DataFrame, batch_id: int, flags: DataFrame, zones: DataFrame,
                   out_root: str, as_of, lateness: str = LATENESS) -> None:
    """One micro-batch of geofence detection against each vehicle's latest events."""
    flag = control.read_flag(flags, geofence.GEOFENCE_ALERT)
    located = (control.admitted(batch, flag).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("vehicle_id", "timestamp", "event_id", "latitude", "longitude"))
    _judge_pairs(spark, geofence.zones_containing(located, zones), "inside", geofence.breaches_from_pairs, flag, out_root, "geofence",
                 batch_id, as_of, lateness)


def start_geofence_alerts(spark: SparkSession, silver_path: str, flags_path: str, zones: DataFrame,
                          out_root: str, checkpoint: str, trigger: dict | None = None, clock=None) -> StreamingQuery:
    """Geofence breaches for streamed silver events: all in ``geofence_alerts``, and those delivered within the limits."""
    events = stream_table(spark, silver_path, SILVER_SCHEMA).filter(F.col("is_valid"))
    now = clock or (lambda: datetime.now(timezone.utc))
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: geofence_batch(spark, df, bid, spark.read.parquet(flags_path), zones,
                                                           out_root, now())))
    return _trigger(writer, trigger).start()


# ----------------------------------------------------------- idle episodes ---

def episode_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, min_minutes: float = 5, lateness: str = LATENESS) -> None:
    """One micro-batch of idle episodes: only runs that new events can touch are computed again.

    Each vehicle keeps its events within ``lateness`` of its newest one.  What
    lies before them is folded into one row: the run, or the interruption, that
    they follow.  Runs over these rows and the new ones replace the vehicle's
    stored runs from the oldest of the rows on, so late events extend, join
    and split runs.
    """
    columns = ["vehicle_id", "timestamp", "event_id", "tick", "start", "ticks"]
    rows = batch.select("vehicle_id", "timestamp", "event_id", F.coalesce(is_idle_tick(), F.lit(False)).alias("tick"),
                        F.col("timestamp").alias("start"), F.lit(1).cast("long").alias("ticks"))
    state_path, rest = f"{path}/_state", None
    if _exists(spark, state_path):
        known = spark.read.parquet(state_path).filter(F.col(BATCH_COLUMN) == (batch_id - 1) % 2).select(*columns)
        seen = rows.select("vehicle_id").distinct()
        rest = known.join(seen, "vehicle_id", "left_anti")
        known = known.join(seen, "vehicle_id", "left_semi")
        # Rows before all that a vehicle keeps are later than the lateness bound allows.
        oldest = known.groupBy("vehicle_id").agg(F.min("timestamp").alias("_oldest"))
        rows = (rows.join(oldest, "vehicle_id", "left").filter(F.col("_oldest").isNull() | (F.col("timestamp") > F.col("_oldest")))
                .select(*columns).unionByName(known))
    numbered = running_total(rows.withColumn("_breaks", F.when(F.col("tick"), 0).otherwise(1)), "vehicle_id", "timestamp", "event_id",
                             "_breaks", "_run").persist()
    try:
        runs = (numbered.filter("tick").groupBy("vehicle_id", "_run")
                .agg(F.min("start").alias("episode_start"), F.max("timestamp").alias("episode_end"), F.sum("ticks").alias("ticks")))
        length = F.unix_micros("episode_end") - F.unix_micros("episode_start")
        long = runs.filter(length > min_minutes * 60_000_000).withColumn("duration_seconds", F.floor(length / 1_000_000).cast("long"))
        # Every vehicle of the batch has a row, also without an episode, as older rows may no longer hold.
        since = numbered.groupBy("vehicle_id").agg(F.min("timestamp").alias("since"))
        append_batch(since.join(long.drop("_run"), "vehicle_id", "left"), path, batch_id)
        newest = numbered.groupBy("vehicle_id").agg((F.max("timestamp") - F.expr(f"INTERVAL {lateness}")).alias("_since"))
        dated = numbered.join(newest, "vehicle_id")
        last = F.max_by(F.struct("timestamp", "event_id", "tick"), F.struct("timestamp", "event_id"))
        folded = (dated.filter("timestamp < _since").groupBy("vehicle_id", "_run")
                  .agg(last.alias("l"), F.min(F.when(F.col("tick"), F.col("start"))).alias("start"),
                       F.sum(F.when(F.col("tick"), F.col("ticks")).otherwise(0)).alias("ticks"))
                  .groupBy("vehicle_id").agg(F.max_by(F.struct("l", "start", "ticks"), "_run").alias("f"))
                  .select("vehicle_id", "f.l.*", "f.start", "f.ticks"))
        state = dated.filter("timestamp >= _since").select(*columns).unionByName(folded)
        append_batch(state if rest is None else state.unionByName(rest), state_path, batch_id % 2)
    finally:
        numbered.unpersist()


def episodes_table(spark: SparkSession, path: str) -> DataFrame:
    """The idle episodes after all micro-batches: a vehicle's later batches replace its episodes from their first row on."""
    rows = spark.read.parquet(path)
    later = Window.partitionBy("vehicle_id").orderBy(F.col(BATCH_COLUMN).desc()).rangeBetween(Window.unboundedPreceding, -1)
    batches = rows.select("vehicle_id", BATCH_COLUMN, "since").distinct().withColumn("_until", F.min("since").over(later)).drop("since")
    return (rows.join(batches, ["vehicle_id", BATCH_COLUMN])
            .filter(F.col("episode_start").isNotNull() & (F.col("_until").isNull() | (F.col("episode_end") < F.col("_until"))))
            .select("vehicle_id", "episode_start", "episode_end", "ticks", "duration_seconds"))


def start_idle_episodes(spark: SparkSession, silver_path: str, episodes_path: str, checkpoint: str,
                        trigger: dict | None = None, min_minutes: float = 5) -> StreamingQuery:
    """Idle episodes from streamed silver events, in any order within the lateness bound."""
    events = stream_table(spark, silver_path, SILVER_SCHEMA).filter(F.col("is_valid"))
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: episode_batch(spark, df, bid, episodes_path, min_minutes)))
    return _trigger(writer, trigger).start()

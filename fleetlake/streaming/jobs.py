"""The streaming jobs of the lake.

Plain appends (enriched events, quarantine) use Spark's Parquet file sink,
whose commit log makes each micro-batch visible exactly once even after a
restart from the checkpoint.  Jobs that look up what is stored or write
several tables per micro-batch (silver, alerts, vehicle state) use ``foreachBatch`` with batch-id
partitions, so a retried batch replaces its own earlier attempt.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import alerts as alert_ops
from ..operators import bronze as bronze_ops
from ..operators import control, enrich, silver, vehicles
from ..operators.tables import table_exists
from ..sources.messages import stream_messages, stream_table
from ..functions.timeutil import utc_date
from . import increments
from .sinks import BATCH_COLUMN, append_batch, read_batches

BRONZE_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.LongType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    # Whether the body was valid UTF-8 before its text was repaired; null in rows stored before this was kept.
    T.StructField("valid_utf8", T.BooleanType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    *[T.StructField(r, T.DoubleType()) for r in silver.READINGS],
    T.StructField("ignition", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("validation_error", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])

ENRICHED_SCHEMA = T.StructType(SILVER_SCHEMA.fields[:-4] + [
    T.StructField("weather_condition", T.StringType()),
    T.StructField("region", T.StringType()),
] + SILVER_SCHEMA.fields[-4:-1])

DATE_PARTITIONS = ("year", "month", "day")
LATENESS = "10 minutes"
#: Folder of the silver job's ledger within the silver table; readers of the table pass over it.
LEDGER = "_ledger"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_bronze(spark: SparkSession, messages_path: str, bronze_path: str, checkpoint: str,
                 trigger: dict | None = None, fmt: str = "parquet", options: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Capture broker messages into bronze, one row per distinct sequence number.

    No message is too late to be captured.  Redelivered copies repeat the
    whole message and so fall in the same date partition: each micro-batch
    drops its own repeats and those already stored in the partitions it
    touches, which also makes a retried batch write nothing twice.
    """
    src = stream_messages(spark, messages_path, fmt, options, max_files_per_trigger)

    def capture(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        fresh = batch.dropDuplicates(["sequence_number"])
        if table_exists(batch.sparkSession, bronze_path):
            touched = F.lit(False)
            for day in batch.select(*DATE_PARTITIONS).distinct().collect():
                same = F.lit(True)
                for part in DATE_PARTITIONS:
                    same = same & F.col(part).eqNullSafe(F.lit(day[part]))
                touched = touched | same
            stored = batch.sparkSession.read.schema(BRONZE_SCHEMA).parquet(bronze_path).where(touched)
            fresh = fresh.join(stored.select("sequence_number"), "sequence_number", "left_anti")
        fresh.select(*[f.name for f in BRONZE_SCHEMA]).write.mode("append").partitionBy(*DATE_PARTITIONS).parquet(bronze_path)
        batch.unpersist()

    writer = bronze_ops.bronze_rows(src, "valid_utf8").writeStream.option("checkpointLocation", checkpoint).foreachBatch(capture)
    return _trigger(writer, trigger).start()


def start_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                 as_of=None, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Deduplicate, type and flag bronze events into silver, partitioned by event date and batch.

    ``as_of`` pins ``processed_at``; by default it is the micro-batch's time.
    Late rows are dropped here (they stay in bronze and are recovered by a
    replay); :func:`late_rows` reports how many each micro-batch had.
    """
    src = stream_table(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger).drop(*DATE_PARTITIONS)
    ledger = f"{silver_path}/{LEDGER}"

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if any(r[BATCH_COLUMN] == batch_id for r in increments.finished_runs(session, ledger)):
            return
        batch = batch.persist()
        entry = increments.append_silver(session, batch, silver_path, ledger, batch_id, as_of or datetime.now(timezone.utc), DATE_PARTITIONS)
        append_batch(entry, ledger, batch_id)
        batch.unpersist()

    return _trigger(src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), trigger).start()


def late_rows(spark: SparkSession, silver_path: str) -> dict[int, int]:
    """How many rows of each micro-batch of the silver job came late."""
    return {r[BATCH_COLUMN]: r["late_rows"] for r in increments.finished_runs(spark, f"{silver_path}/{LEDGER}")}


def start_enrich(spark: SparkSession, silver_path: str, grid: DataFrame, enriched_path: str, checkpoint: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream silver events through the (static, broadcast) weather join into the enriched table."""
    src = stream_table(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger)
    out = enrich.silver_enrich(src, grid).select(*[f.name for f in ENRICHED_SCHEMA.fields])
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy(*DATE_PARTITIONS))
    return _trigger(writer, trigger).start(enriched_path)


def as_of_instant(value):
    from ..functions.timeutil import as_utc
    return as_utc(value)


# ------------------------------------------------------------------ alerts ---

HISTORY_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("detection_time", T.TimestampType()),
    T.StructField("alert_timestamp", T.TimestampType()), T.StructField("latency_seconds", T.LongType()),
])
DLQ_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("detection_time", T.TimestampType()),
    T.StructField("alert_timestamp", T.TimestampType()), T.StructField("failure_reason", T.StringType()),
    T.StructField("dlq_ingest_time", T.TimestampType()),
])


def publish_alerts(candidates: DataFrame, max_per_minute: int | None, out_root: str, batch_id: int, as_of) -> None:
    """Apply the limits to one micro-batch's alerts and write history, dead letters and latency metrics.

    Serves every detector.  Each needs an ``out_root`` of its own, as a
    retried batch replaces the partitions of its id.
    """
    limited = alert_ops.limit_per_minute(alert_ops.limit_per_vehicle(candidates), max_per_minute)
    outcomes = alert_ops.finalize_alerts(limited, as_of).persist()
    try:
        delivered, dead = alert_ops.delivered(outcomes), alert_ops.dead_letters(outcomes, as_of)
        for rows, table in ((delivered, "alert_history"), (dead, "dead_letters")):
            dated = rows.withColumn("detection_date", utc_date(F.col("detection_time")))
            append_batch(dated, f"{out_root}/{table}", batch_id, ("detection_date",))
        append_batch(alert_ops.alert_latency_metrics(delivered, as_of), f"{out_root}/latency_metrics", batch_id)
    finally:
        outcomes.unpersist()


def idle_alert_batch(spark: SparkSession, window_counts: DataFrame, batch_id: int, flags: DataFrame,
                     out_root: str, as_of) -> None:
    """One micro-batch of the idle alert job.

    Gate and canary from a fresh read of the flags; windows reaching five
    ticks become candidates once (windows already delivered or dead-lettered
    are skipped); per-vehicle and per-minute limits split delivered alerts
    from dead letters; history, dead letters and latency metrics are written
    into this batch's partition of each table.
    """
    flag = control.read_flag(flags, alert_ops.IDLE_ALERT)
    if flag is None or not flag["enabled"]:
        return
    ids = control.canary_ids(flag)
    windows = (window_counts.filter(F.col("count") >= 5)
               .select("vehicle_id", F.col("window.end").alias("window_end")))
    if ids is not None:
        windows = windows.filter(F.col("vehicle_id").isin(ids))
    candidates = alert_ops.idle_candidates(windows).persist()
    try:
        earliest = candidates.agg(F.min("detection_time")).first()[0]
        if earliest is None:
            return
        history_path, dlq_path = f"{out_root}/alert_history", f"{out_root}/dead_letters"
        key = ["alert_type", "vehicle_id", "detection_time"]
        # A window can only be emitted again while it is within the lateness
        # bound, so earlier alerts need to be looked up from its date onward.
        since = F.col("detection_date") >= F.lit(earliest.date() - timedelta(days=1))
        seen = None
        for path, schema in ((history_path, HISTORY_SCHEMA), (dlq_path, DLQ_SCHEMA)):
            if not _exists(spark, path):
                continue
            rows = spark.read.parquet(path).filter(since & (F.col(BATCH_COLUMN) != batch_id)).select(*key)
            seen = rows if seen is None else seen.unionByName(rows)
        fresh = candidates if seen is None else candidates.join(seen, key, "left_anti")
        publish_alerts(fresh, flag["max_alerts_per_minute"], out_root, batch_id, as_of)
    finally:
        candidates.unpersist()


def _exists(spark, path):
    from ..operators.tables import table_exists
    return table_exists(spark, path)


def start_idle_alerts(spark: SparkSession, silver_path: str, flags_path: str, out_root: str, checkpoint: str,
                      trigger: dict | None = None, lateness: str = LATENESS, clock=None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Idle detection on streamed silver events, every 10 seconds by default.

    Window counts run in update mode behind the lateness watermark, so a
    window alerts in the micro-batch that brings its fifth tick rather than
    after the watermark closes it.  ``clock`` returns the alert time of a
    batch (wall clock by default).
    """
    events = stream_table(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger).filter(F.col("is_valid"))
    counts = (events.filter(alert_ops.is_idle_tick())
              .withWatermark("timestamp", lateness)
              .groupBy(F.window("timestamp", "5 minutes"), "vehicle_id")
              .count())
    now = clock or (lambda: datetime.now(timezone.utc))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flags = spark.read.parquet(flags_path)
        idle_alert_batch(spark, batch, batch_id, flags, out_root, now())

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    return _trigger(writer, trigger or {"processingTime": "10 seconds"}).start()


# ---------------------------------------------------------- vehicle state ---

def current_vehicle_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Latest row per vehicle across the state table's batch partitions."""
    rows = spark.read.parquet(state_path)
    latest = rows.groupBy("vehicle_id").agg(F.max_by(F.struct(*[c for c in rows.columns
                                                               if c not in ("vehicle_id", BATCH_COLUMN)]),
                                                     F.col(BATCH_COLUMN)).alias("_s"))
    return latest.select("vehicle_id", "_s.*")


def start_vehicle_state(spark: SparkSession, silver_path: str, state_path: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each vehicle's latest state current; a late event never overwrites newer fields.

    A streaming aggregation per vehicle whose buffers (``max_by`` over
    (timestamp, event id) for each field) live in Spark's state store, so a
    late event simply loses the comparison.  Update mode emits only the
    vehicles a micro-batch changed; each batch is written once into its own
    partition and readers take each vehicle's newest row.  State grows with
    the fleet, not with time.
    """
    events = stream_table(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger).filter(F.col("is_valid"))
    state = vehicles.latest_vehicle_state(events)
    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: append_batch(df, state_path, bid)))
    return _trigger(writer, trigger).start()


def vehicle_state_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The state table in the published shape."""
    return current_vehicle_state(spark, state_path).select(*vehicles.STATE_COLUMNS)


def start_device_alerts(spark: SparkSession, bronze_path: str, history_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every alert that a device raised itself to the alert history, once and however late it arrives.

    Known alerts are found in the history, not in streaming state, so no
    watermark ends the search.  A retried micro-batch replaces its own rows.
    """
    def relay(df: DataFrame, batch_id: int) -> None:
        found = alert_ops.device_alerts(df)
        if table_exists(spark, history_path):
            known = read_batches(spark, history_path).where(F.col(BATCH_COLUMN) < batch_id)
            found = found.join(known.select("alert_key"), "alert_key", "left_anti")
        append_batch(found, history_path, batch_id)

    writer = (stream_table(spark, bronze_path, BRONZE_SCHEMA).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(relay))
    return _trigger(writer, trigger).start()


# -------------------------------------------------------------- contracts ---

def start_quarantine(spark: SparkSession, bronze_path: str, rejected_path: str, accepted_path: str,
                     checkpoint_root: str, as_of=None, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Judge streamed bronze messages by the event contract and route them.

    Two file-sink queries over the same bronze stream: rejects (with raw
    text, broken rules and quarantine time) go to the dead-letter table and
    accepted messages to the table the silver job reads.  Each has its own
    checkpoint, so a restart neither loses nor duplicates a message.
    """
    from ..operators import contracts
    src = stream_table(spark, bronze_path, BRONZE_SCHEMA)
    verdicts = contracts.validate_contract(src)
    stamp = F.lit(as_of_instant(as_of)) if as_of is not None else F.current_timestamp()
    rejected = (contracts.with_verdict(verdicts, False)
                .select("sequence_number", "enqueued_time", "schema_version", "rules", "raw_payload",
                        stamp.alias("quarantined_at")))
    accepted = contracts.with_verdict(verdicts, True).drop("schema_version", "is_valid", "rules")
    q1 = _trigger(rejected.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root}/rejected"),
                  trigger).start(rejected_path)
    q2 = _trigger(accepted.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root}/accepted")
                  .partitionBy(*DATE_PARTITIONS), trigger).start(accepted_path)
    return q1, q2

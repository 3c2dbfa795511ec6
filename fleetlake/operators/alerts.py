"""Alert detection, rate limiting, delivery shaping and suppression.

Detectors emit one shared alert shape (vehicle, type, message, detection
time); limits split candidates into delivered alerts and dead letters; the
delivery side shapes push messages and a 24-hour serving set.  Everything is
a DataFrame function, used per micro-batch by the streaming job and over
whole tables in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import small
from ..functions.jsontext import json_object, variant_text
from ..functions.quantiles import long_quantile, long_sketch
from ..functions.timeutil import seconds_between, ts_lit, tumbling

IDLE_ALERT = "idle_detection"
IDLE_MESSAGE = "Vehicle idle > 5 min"
DEVICE_ALERT_COLUMNS = ["sequence_number", "event_id", "vehicle_id", "alert_code", "detection_time", "received_at", "delay_seconds"]
ALERT_COLUMNS = ["vehicle_id", "alert_type", "message", "detection_time"]


def is_idle_tick():
    """Stationary with the ignition on: speed below 1 km/h and ignition exactly 'on'."""
    return (F.col("speed_kmh") < 1) & (F.col("ignition") == F.lit("on"))


def idle_windows(events: DataFrame, minutes: int = 5, min_ticks: int = 5) -> DataFrame:
    """Vehicles and epoch-aligned tumbling windows holding at least ``min_ticks`` idle ticks."""
    start, end = tumbling(F.col("timestamp"), minutes)
    return (events.filter(is_idle_tick())
            .groupBy("vehicle_id", start.alias("window_start"), end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("idle_ticks"))
            .filter(F.col("idle_ticks") >= min_ticks))


def device_alerts(bronze: DataFrame) -> DataFrame:
    """Alerts that devices raise themselves, such as a panic button: one row each, as it first arrived.

    Devices resend messages, so alerts with the same event id are one, as are
    those without an id whose whole text is the same; ``alert_key`` tells them
    apart.  No alert is dropped for being late or incomplete.
    """
    body = json_object(F.col("raw_payload"), "struct<event_id: variant, event_type: variant, payload: struct<alert_code: variant>>")
    event_id = variant_text(F.col("_e.event_id"))
    raised = bronze.withColumn("_e", body).where(variant_text(F.col("_e.event_type")) == "alert")
    first = raised.select(
        F.coalesce(F.concat(F.lit("id:"), event_id), F.concat(F.lit("text:"), F.sha2("raw_payload", 256))).alias("alert_key"),
        F.struct(F.col("enqueued_time").alias("received_at"), "sequence_number", event_id.alias("event_id"), "vehicle_id",
                 variant_text(F.col("_e.payload.alert_code")).alias("alert_code"), F.col("timestamp").alias("detection_time")).alias("_a"))
    return (first.groupBy("alert_key").agg(F.min("_a").alias("_a")).select("alert_key", "_a.*")
            .withColumn("delay_seconds", seconds_between(F.col("received_at"), F.col("detection_time")))
            .select("alert_key", *DEVICE_ALERT_COLUMNS))


def idle_candidates(windows: DataFrame) -> DataFrame:
    """Idle windows as alert candidates detected at the window end."""
    return windows.select("vehicle_id", F.lit(IDLE_ALERT).alias("alert_type"),
                          F.lit(IDLE_MESSAGE).alias("message"),
                          F.col("window_end").alias("detection_time"))


def limit_per_vehicle(alerts: DataFrame, ties: tuple[str, ...] = ("alert_type", "message")) -> DataFrame:
    """Mark each vehicle's earliest alert as kept; the rest exceed the per-vehicle limit.

    Adds ``failure_reason`` (null when kept).  ``ties`` orders alerts of the same time.
    """
    w = Window.partitionBy("vehicle_id").orderBy("detection_time", *ties)
    return alerts.withColumn("failure_reason", F.when(F.row_number().over(w) > 1, F.lit("rate_limit_exceeded")))


def limit_per_minute(alerts: DataFrame, max_per_minute: int | None, delivered_before=None) -> DataFrame:
    """Among kept alerts, rank per minute of detection time; ranks over the cap become dead letters.

    ``delivered_before`` optionally gives (minute_start, delivered) counts
    already used by earlier batches, which offset the ranks.
    """
    if max_per_minute is None:
        return alerts
    minute, _ = tumbling(F.col("detection_time"), 1)
    kept = F.col("failure_reason").isNull()
    rows = alerts.withColumn("_minute", minute)
    if delivered_before is not None:
        rows = rows.join(delivered_before.withColumnRenamed("minute_start", "_minute"), "_minute", "left")
        offset = F.coalesce(F.col("delivered"), F.lit(0))
    else:
        offset = F.lit(0)
    w = Window.partitionBy("_minute", F.col("failure_reason").isNull()).orderBy("detection_time", "vehicle_id")
    rank = F.row_number().over(w) + offset
    reason = F.when(kept & (rank > max_per_minute), F.lit("minute_limit_exceeded")).otherwise(F.col("failure_reason"))
    out = rows.withColumn("failure_reason", reason).drop("_minute")
    return out.drop("delivered") if delivered_before is not None else out


def finalize_alerts(limited: DataFrame, as_of, *extra: str) -> DataFrame:
    """Stamp alert time and latency and name the outcome of every candidate; ``extra`` names further columns to keep."""
    return limited.select(
        "vehicle_id", "alert_type", "message", "detection_time",
        ts_lit(as_of).alias("alert_timestamp"),
        seconds_between(ts_lit(as_of), F.col("detection_time")).alias("latency_seconds"),
        F.when(F.col("failure_reason").isNull(), F.lit("delivered")).otherwise(F.lit("dead_letter")).alias("outcome"),
        "failure_reason", *extra)


def dead_letters(outcomes: DataFrame, as_of) -> DataFrame:
    """Dead-lettered alerts with their reason and ``dlq_ingest_time``."""
    return (outcomes.filter(F.col("outcome") == "dead_letter")
            .select(*ALERT_COLUMNS, "alert_timestamp", "failure_reason", ts_lit(as_of).alias("dlq_ingest_time")))


def delivered(outcomes: DataFrame) -> DataFrame:
    """Delivered alerts in the alert-history shape."""
    return (outcomes.filter(F.col("outcome") == "delivered")
            .select(*ALERT_COLUMNS, "alert_timestamp", "latency_seconds"))


def alert_latency_metrics(delivered_alerts: DataFrame, as_of) -> DataFrame:
    """Per alert type: mean, approximate p95, max and count of latency; no row without alerts."""
    return (delivered_alerts.groupBy("alert_type")
            .agg(F.avg("latency_seconds").alias("avg_latency"),
                 long_quantile(long_sketch(F.col("latency_seconds")), 0.95).alias("p95_latency"),
                 F.max("latency_seconds").alias("max_latency"),
                 F.count(F.lit(1)).alias("alert_count"))
            .withColumn("log_time", ts_lit(as_of)))


def stage_alerts(history: DataFrame) -> DataFrame:
    """Staging view of alert history: ``alert_timestamp`` renamed ``triggered_at``."""
    return history.select("vehicle_id", "alert_type", "message",
                          F.col("alert_timestamp").alias("triggered_at"), "detection_time", "latency_seconds")


def mute_vehicles(alerts: DataFrame, muted: DataFrame) -> DataFrame:
    """Drop alerts of vehicles muted at detection time (muted_at <= t < muted_until, open end)."""
    mutes = small(muted.select("vehicle_id", "muted_at", "muted_until").distinct()
                  .withColumnRenamed("vehicle_id", "_mv"))
    cond = ((F.col("vehicle_id") == F.col("_mv")) & (F.col("muted_at") <= F.col("detection_time"))
            & (F.col("muted_until").isNull() | (F.col("muted_until") > F.col("detection_time"))))
    return alerts.join(mutes, cond, "left_anti")


def combined_feed(idle: DataFrame, route: DataFrame, geofence: DataFrame, as_of) -> DataFrame:
    """Bag union of the three detectors in one shape; ``source_key`` names route or zone."""
    def shape(df, key):
        ts = F.col("alert_timestamp") if "alert_timestamp" in df.columns else ts_lit(as_of)
        return df.select("alert_type", "vehicle_id", "message", "detection_time",
                         ts.alias("alert_timestamp"),
                         (F.col(key) if key else F.lit(None)).cast("string").alias("source_key"))
    return shape(idle, None).unionByName(shape(route, "route_id")).unionByName(shape(geofence, "zone_id"))


def alert_outbox(alerts: DataFrame, target: str = "newAlert") -> DataFrame:
    """One push message per alert: ``{"target": ..., "arguments": [alert]}`` as JSON text."""
    body = F.struct(
        F.lit(target).alias("target"),
        F.array(F.struct(
            F.col("vehicle_id"), F.col("alert_type"), F.col("message"),
            _iso_utc(F.col("detection_time")).alias("detection_time"),
            _iso_utc(F.col("alert_timestamp")).alias("alert_timestamp"))).alias("arguments"))
    return alerts.select("alert_type", "vehicle_id", "detection_time", "source_key",
                         F.lit(target).alias("target"), F.to_json(body).alias("payload_json"))


def _iso_utc(ts):
    """ISO 8601 UTC text with microseconds, independent of the session time zone."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / 1_000_000)
    frac = F.lpad((micros - secs * 1_000_000).cast("string"), 6, "0")
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).cast("string")
    tod = F.pmod(secs, F.lit(86400))
    hms = F.format_string("%02d:%02d:%02d", (tod / 3600).cast("int"), ((tod % 3600) / 60).cast("int"),
                          (tod % 60).cast("int"))
    return F.concat(day, F.lit("T"), hms, F.lit("."), frac, F.lit("Z"))


def active_alerts(alerts: DataFrame, serve_at, ttl_s: int = 86400) -> DataFrame:
    """Alerts younger than ``ttl_s`` at ``serve_at``: alert_timestamp in (serve_at - ttl, serve_at]."""
    from datetime import timedelta
    from ..functions.timeutil import as_utc
    end = as_utc(serve_at)
    return alerts.filter((F.col("alert_timestamp") > F.lit(end - timedelta(seconds=ttl_s)))
                         & (F.col("alert_timestamp") <= F.lit(end)))

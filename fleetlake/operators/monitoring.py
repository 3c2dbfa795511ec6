"""Operational reports: alert latency, processing delay, dead letters and lateness.

Reports bucket rows into epoch-aligned tumbling windows and end with a
newest-first sort.  Percentiles come from one mergeable KLL sketch per group
(``functions.quantiles``), partial-aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import long_quantile, long_sketch
from ..functions.timeutil import as_utc, midnight_before, seconds_between, tumbling, utc_date

def _since(report_at, **delta):
    end = as_utc(report_at)
    return end - timedelta(**delta), end


def latency_rollup(metrics: DataFrame, report_at) -> DataFrame:
    """Last hour of latency metrics per 5-minute window and alert type, newest first."""
    start, _ = _since(report_at, hours=1)
    ws, we = tumbling(F.col("log_time"), 5)
    return (metrics.filter(F.col("log_time") > F.lit(start))
            .groupBy(ws.alias("window_start"), we.alias("window_end"), "alert_type")
            .agg(F.avg("avg_latency").alias("avg_latency_s"),
                 F.max("p95_latency").alias("p95_latency_s"),
                 F.max("max_latency").alias("max_latency_s"))
            .orderBy(F.col("window_start").desc(), F.col("alert_type")))


def processing_delay(events: DataFrame, report_at) -> DataFrame:
    """p50/p95/p99/max of processed-minus-event seconds per 5-minute window of processing time.

    Events since midnight UTC of the day before ``report_at`` (24 to 48 hours).
    """
    since = midnight_before(report_at, 1)
    delay = seconds_between(F.col("processed_at"), F.col("timestamp"))
    ws, we = tumbling(F.col("processed_at"), 5)
    return (events.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") >= F.lit(since)))
            .groupBy(ws.alias("window_start"), we.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("events"), long_sketch(delay).alias("_sk"), F.max(delay).alias("max_delay_s"))
            .select("window_start", "window_end", "events",
                    long_quantile(F.col("_sk"), 0.5).alias("p50_delay_s"),
                    long_quantile(F.col("_sk"), 0.95).alias("p95_delay_s"),
                    long_quantile(F.col("_sk"), 0.99).alias("p99_delay_s"),
                    F.col("max_delay_s").cast("bigint").alias("max_delay_s"))
            .orderBy(F.col("window_start").desc()))


def dead_letter_volume(dlq: DataFrame, report_at) -> DataFrame:
    """Dead letters of the last hour per 5-minute window, alert type and reason."""
    start, _ = _since(report_at, hours=1)
    ws, we = tumbling(F.col("dlq_ingest_time"), 5)
    return (dlq.filter(F.col("dlq_ingest_time") > F.lit(start))
            .groupBy(ws.alias("window_start"), we.alias("window_end"), "alert_type", "failure_reason")
            .agg(F.count(F.lit(1)).alias("blocked_alert_count"))
            .orderBy(F.col("window_start").desc(), "alert_type", "failure_reason"))


def alert_storm(dlq: DataFrame, report_at, limit: int = 1000) -> DataFrame:
    """One row with the last minute's dead-letter count when it exceeds ``limit``."""
    start, end = _since(report_at, minutes=1)
    counted = (dlq.filter((F.col("dlq_ingest_time") > F.lit(start)) & (F.col("dlq_ingest_time") <= F.lit(end)))
               .agg(F.count(F.lit(1)).alias("blocked_last_minute")))
    return counted.filter(F.col("blocked_last_minute") > limit)


def kill_switch_volume(metrics: DataFrame, alert_type: str, report_at, zero_fill: bool = False) -> DataFrame:
    """Delivered alerts per minute of one type over the last hour.

    Minutes without logged metrics are absent by default; ``zero_fill`` lists
    every minute of the hour, with 0 where nothing was logged.
    """
    start, end = _since(report_at, hours=1)
    ms, me = tumbling(F.col("log_time"), 1)
    counts = (metrics.filter((F.col("alert_type") == alert_type) & (F.col("log_time") > F.lit(start)))
              .groupBy(ms.alias("minute_start"), me.alias("minute_end"))
              .agg(F.sum("alert_count").cast("bigint").alias("alerts_sent")))
    if zero_fill:
        spark = metrics.sparkSession
        first = start.replace(second=0, microsecond=0)
        minutes = spark.range(0, 61).select(
            (F.lit(first) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("minute_start"))
        minutes = minutes.filter((F.col("minute_start") + F.expr("INTERVAL 1 MINUTE") > F.lit(start))
                                 & (F.col("minute_start") <= F.lit(end)))
        counts = (minutes.join(counts.drop("minute_end"), "minute_start", "left")
                  .select("minute_start", (F.col("minute_start") + F.expr("INTERVAL 1 MINUTE")).alias("minute_end"),
                          F.coalesce("alerts_sent", F.lit(0)).cast("bigint").alias("alerts_sent")))
    return counts.orderBy(F.col("minute_start").desc())


def latency_breach(rollup: DataFrame, limit_s: int = 10) -> DataFrame:
    """Windows whose p95 exceeds ``limit_s`` right after a window that also did.

    The rollup has one row per window and type, so this is a self equi-join
    on (type, start - 5 minutes) rather than a window over all rows of a type.
    """
    hot = rollup.filter(F.col("p95_latency_s") > limit_s).select("alert_type", "window_start", "p95_latency_s")
    prev = hot.select("alert_type",
                      (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_start"),
                      F.col("p95_latency_s").alias("previous_p95_latency_s"))
    return hot.join(prev, ["alert_type", "window_start"], "inner").select(
        "alert_type", "window_start", "p95_latency_s", "previous_p95_latency_s")


def noisiest_vehicles(dlq: DataFrame, report_at, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with most dead letters since midnight UTC of the day before."""
    since = midnight_before(report_at, 1)
    counts = (dlq.filter(F.col("dlq_ingest_time") >= F.lit(since))
              .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("blocked_count")))
    top = counts.orderBy(F.col("blocked_count").desc(), F.col("vehicle_id")).limit(k)
    w = Window.orderBy(F.col("blocked_count").desc(), F.col("vehicle_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vehicle_id", "blocked_count")


def late_arrival_report(bronze: DataFrame, bound_s: int = 600) -> DataFrame:
    """Per event date: messages, those later than the lateness bound, early ones and the worst lag."""
    lag = seconds_between(F.col("enqueued_time"), F.col("timestamp"))
    return (bronze.filter(F.col("timestamp").isNotNull())
            .withColumn("_lag", lag)
            .groupBy(utc_date(F.col("timestamp")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_lag") > bound_s).alias("late_messages"),
                 F.count_if(F.col("_lag") < 0).alias("early_messages"),
                 F.max("_lag").alias("max_lag_seconds"))
            .orderBy("event_date"))

"""Data-quality checks, a scorecard against the quality targets, and layer reconciliation.

Checks return the offending rows (or counts), so "no rows" means pass and a
failing check says what failed.  Counts are single aggregates over one scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from ..functions.quantiles import double_quantile, double_sketch
from ..functions.timeutil import as_utc, ts_lit, utc_date


def check_unique(df: DataFrame, key: str, model: str) -> DataFrame:
    """Non-null key values occurring more than once."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(key).alias("key_column"), "key_value", "occurrences"))


def null_counts(df: DataFrame, columns: list[str], model: str) -> DataFrame:
    """Null count of each column (one scan), as (model, column_name, null_rows, passed) rows."""
    spark = df.sparkSession
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])).alias("_c"))
    return stacked.select(F.lit(model).alias("model"), "_c.column_name", "_c.null_rows",
                          (F.col("_c.null_rows") == 0).alias("passed"))


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false (null passes)."""
    return df.filter(~F.coalesce(condition, F.lit(True)))


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose ``column`` lies outside [low, high] (null passes)."""
    return check_expression(df, F.col(column).between(low, high))


def check_references(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Facts whose key is missing from the dimension (exact match)."""
    return facts.join(small(dim.select(key).distinct()), key, "left_anti")


def freshness(events: DataFrame, check_at, days: int = 2, time_col: str = "timestamp") -> DataFrame:
    """Newest event time, its age in whole seconds, and whether it is within ``days`` of ``check_at``."""
    at = as_utc(check_at)
    newest = events.agg(F.max(time_col).alias("newest_event_at"))
    return newest.select(
        "newest_event_at",
        ((F.unix_micros(ts_lit(at)) - F.unix_micros("newest_event_at")) / 1_000_000).cast("long").alias("age_seconds"),
        F.coalesce(F.col("newest_event_at") >= F.lit(at - timedelta(days=days)), F.lit(False)).alias("passed"))


def scorecard_inputs(verdicts: DataFrame) -> DataFrame:
    """The narrow per-message columns the scorecard needs, from bronze rows with contract verdicts."""
    ok = F.from_json("raw_payload", "struct<event_id: variant, vehicle_id: variant, timestamp: variant>")

    def filled(field):
        return ok[field].isNotNull() & ~F.coalesce(F.schema_of_variant(ok[field]) == "VOID", F.lit(False))

    present = filled("event_id") & filled("vehicle_id") & filled("timestamp")
    return verdicts.select("sequence_number", F.coalesce(present, F.lit(False)).alias("complete"), "is_valid",
                           "enqueued_time", "vehicle_id", "timestamp")


def quality_scorecard(inputs: DataFrame) -> DataFrame:
    """Completeness, schema validity, p95 ingest age and duplicate share against their targets.

    ``inputs`` has one row per distinct message (:func:`scorecard_inputs`);
    everything is one aggregate over one scan.
    """
    age = (F.unix_micros("enqueued_time") - F.unix_micros("timestamp")) / 1e6
    both_keys = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    stats = inputs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("complete")).alias("complete"),
        F.count_if(F.coalesce(F.col("is_valid"), F.lit(False))).alias("valid"),
        F.when(F.count("timestamp") > 0, double_quantile(double_sketch(age), 0.95)).alias("age_p95"),
        F.count_if(both_keys).alias("keyed"),
        F.count_distinct(F.when(both_keys, F.struct("vehicle_id", "timestamp"))).alias("distinct_keyed"))
    metric = F.explode(F.array(
        F.struct(F.lit("completeness").alias("metric"), F.try_divide("complete", "n").alias("value"),
                 F.lit(0.995).alias("target"), F.lit(True).alias("above")),
        F.struct(F.lit("validity").alias("metric"), F.try_divide("valid", "n").alias("value"),
                 F.lit(0.999).alias("target"), F.lit(True).alias("above")),
        F.struct(F.lit("ingest_age_p95_s").alias("metric"), F.col("age_p95").cast("double").alias("value"),
                 F.lit(30.0).alias("target"), F.lit(False).alias("above")),
        F.struct(F.lit("duplicate_share").alias("metric"),
                 (F.lit(1.0) - F.try_divide("distinct_keyed", "keyed")).alias("value"),
                 F.lit(0.001).alias("target"), F.lit(False).alias("above"))))
    return (stats.select(metric.alias("_m"))
            .select("_m.metric", "_m.value", "_m.target",
                    F.when(F.col("_m.above"), F.col("_m.value") > F.col("_m.target"))
                    .otherwise(F.col("_m.value") < F.col("_m.target")).alias("passed")))


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per event date: bronze messages, duplicates removed, silver rows, invalid rows and rows lost.

    Duplicates are what deduplication removes from bronze: keyed messages
    beyond the first per (vehicle, time).  Both sides are aggregated per date
    before a join on the date (null dates form their own row).
    """
    keyed = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    day = utc_date(F.col("timestamp"))
    b = (bronze.groupBy(day.alias("event_date"))
         .agg(F.count(F.lit(1)).alias("bronze_rows"),
              (F.count_if(keyed) - F.count_distinct(F.when(keyed, F.struct("vehicle_id", "timestamp"))))
              .alias("duplicate_rows")))
    s = (silver.groupBy(day.alias("event_date"))
         .agg(F.count(F.lit(1)).alias("silver_rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows")))
    joined = b.join(s, b["event_date"].eqNullSafe(s["event_date"]), "full")
    return (joined.select(F.coalesce(b["event_date"], s["event_date"]).alias("event_date"),
                          F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
                          F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
                          F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
                          F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"))
            .withColumn("missing_rows", F.col("bronze_rows") - F.col("duplicate_rows") - F.col("silver_rows"))
            .orderBy(F.col("event_date").asc_nulls_first()))

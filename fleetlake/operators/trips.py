"""Gold trip models: staged events, segments, daily vehicle statistics and facts.

A segment pairs an event with the same vehicle's previous event (across
midnight).  Its distance is the *later* event's reported speed times the
elapsed time, not the distance between the two positions; the great-circle
alternative is :func:`geodesic_segment_distance`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.timeutil import seconds_between, utc_date
from .sequence import with_previous, with_recent_previous

STAGED_COLUMNS = ["event_id", "vehicle_id", "event_at", "event_type", "latitude", "longitude",
                  "speed_kmh", "heading", "fuel_level_percent", "weather_condition", "region",
                  "processed_at"]

SEGMENT_COLUMNS = STAGED_COLUMNS + ["prev_event_at", "prev_lat", "prev_lon", "duration_seconds",
                                    "distance_km", "segment_qa_status"]

TRIP_FACT_COLUMNS = ["event_id", "vehicle_id", "event_at", "event_type", "latitude", "longitude",
                     "region", "speed_kmh", "duration_seconds", "distance_km", "fuel_level_percent",
                     "weather_condition", "date_day"]

DAILY_COLUMNS = ["vehicle_day_id", "vehicle_id", "date_day", "total_events", "total_distance_km",
                 "total_drive_hours", "avg_speed_kmh", "max_speed_kmh", "est_fuel_consumed_percent"]

MAX_GAP_SECONDS = 3600
TELEPORT_KMH = 150


def stage_trips(enriched: DataFrame, valid_only: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Staging view of enriched events: twelve columns, ``timestamp`` renamed ``event_at``.

    Only valid events reach gold models.  ``keep`` names further columns.
    """
    rows = enriched.filter(F.col("is_valid")) if valid_only else enriched
    return rows.withColumnRenamed("timestamp", "event_at").select(*STAGED_COLUMNS, *(keep or []))


def flag_segment_quality(segments: DataFrame, max_kmh: float = TELEPORT_KMH) -> DataFrame:
    """``invalid_teleportation_error`` when reported speed exceeds ``max_kmh``, else ``valid``."""
    return segments.withColumn(
        "segment_qa_status",
        F.when(F.col("speed_kmh") > max_kmh, F.lit("invalid_teleportation_error")).otherwise(F.lit("valid")))


def trip_segments(staged: DataFrame, max_gap_s: int = MAX_GAP_SECONDS,
                  extra_previous: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Consecutive-event segments per vehicle, dropping first events and gaps of ``max_gap_s`` or more.

    ``extra_previous`` names further columns whose predecessor value is kept as
    ``prev_<name>`` (for example the fuel level), ``keep`` further columns of
    the event that ends the segment.
    """
    extra = list(extra_previous or [])
    paired = with_recent_previous(staged, "vehicle_id", "event_at", "event_id",
                                  ["latitude", "longitude", *extra], max_gap_s, prefix="prev_")
    paired = paired.withColumnsRenamed({"prev_latitude": "prev_lat", "prev_longitude": "prev_lon"})
    duration = seconds_between(F.col("event_at"), F.col("prev_event_at"))
    segments = (paired
                .filter(F.col("prev_event_at").isNotNull())
                .withColumn("duration_seconds", duration)
                .filter(F.col("duration_seconds") < max_gap_s)
                .withColumn("distance_km",
                            F.when(F.col("speed_kmh").isNull() | (F.col("duration_seconds") == 0), F.lit(0.0))
                            .otherwise(F.col("speed_kmh") / 3600.0 * F.col("duration_seconds"))))
    return flag_segment_quality(segments).select(*SEGMENT_COLUMNS, *[f"prev_{c}" for c in extra], *(keep or []))


def daily_vehicle_stats(segments: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: segment count, km, drive hours, mean/max speed and fuel range."""
    daily = (segments
             .withColumn("date_day", utc_date(F.col("event_at")))
             .groupBy("vehicle_id", "date_day")
             .agg(F.count(F.lit(1)).alias("total_events"),
                  F.sum("distance_km").alias("total_distance_km"),
                  (F.sum("duration_seconds") / 3600.0).alias("total_drive_hours"),
                  F.avg("speed_kmh").alias("avg_speed_kmh"),
                  F.max("speed_kmh").alias("max_speed_kmh"),
                  (F.max("fuel_level_percent") - F.min("fuel_level_percent")).alias("est_fuel_consumed_percent")))
    return (daily
            .withColumn("vehicle_day_id", F.concat(F.col("vehicle_id"), F.lit("_"), F.col("date_day").cast("string")))
            .select(*DAILY_COLUMNS))


def trip_facts(segments: DataFrame) -> DataFrame:
    """Thirteen-column segment fact with its UTC ``date_day`` (the table's partition column)."""
    return segments.withColumn("date_day", utc_date(F.col("event_at"))).select(*TRIP_FACT_COLUMNS)


def daily_facts(daily: DataFrame) -> DataFrame:
    """Vehicle-day fact: the nine daily-statistics columns keyed by ``vehicle_day_id``."""
    return daily.select(*DAILY_COLUMNS)


def geodesic_segment_distance(segments: DataFrame) -> DataFrame:
    """Haversine length of every segment beside its speed-based distance."""
    return segments.select(
        "event_id", "vehicle_id", "event_at",
        F.col("distance_km").alias("speed_distance_km"),
        haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("latitude"), F.col("longitude")).alias("geodesic_km"))


def fuel_consumption(events: DataFrame, refuel_pct: float = 5.0) -> DataFrame:
    """Fuel used per vehicle and day allowing for refuels.

    Consecutive valid readings (no gap limit) form pairs dated by the later
    event; falls are summed as consumption, rises above ``refuel_pct`` count
    as refuels, smaller rises are noise.
    """
    readings = (events.filter(F.col("fuel_level_percent").isNotNull())
                .select("vehicle_id", "timestamp", "event_id", "fuel_level_percent"))
    pairs = (with_previous(readings, "vehicle_id", "timestamp", "event_id", ["fuel_level_percent"])
             .filter(F.col("prev_timestamp").isNotNull())
             .withColumn("_delta", F.col("fuel_level_percent") - F.col("prev_fuel_level_percent")))
    return (pairs
            .withColumn("date_day", utc_date(F.col("timestamp")))
            .groupBy("vehicle_id", "date_day")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.coalesce(F.sum(F.when(F.col("_delta") < 0, -F.col("_delta"))), F.lit(0.0)).alias("consumed_percent"),
                 F.count_if(F.col("_delta") > refuel_pct).alias("refuel_count"),
                 F.coalesce(F.sum(F.when(F.col("_delta") > refuel_pct, F.col("_delta"))), F.lit(0.0)).alias("refuelled_percent")))


def fuel_vs_speed(segments_with_prev_fuel: DataFrame, band_kmh: int = 10) -> DataFrame:
    """Fuel drop and distance per speed band of segments (needs ``prev_fuel_level_percent``)."""
    seg = segments_with_prev_fuel.filter(F.col("speed_kmh").isNotNull())
    drop = F.col("prev_fuel_level_percent") - F.col("fuel_level_percent")
    banded = seg.withColumn("band_start_kmh", (F.floor(F.col("speed_kmh") / band_kmh) * band_kmh).cast("int"))
    out = (banded.groupBy("band_start_kmh")
           .agg(F.count(F.lit(1)).alias("segments"),
                F.coalesce(F.sum(F.when(drop > 0, drop)), F.lit(0.0)).alias("fuel_drop_percent"),
                F.sum("distance_km").alias("distance_km")))
    return out.withColumn("drop_per_100km",
                          F.when(F.col("distance_km") != 0, F.col("fuel_drop_percent") / F.col("distance_km") * 100))

"""Dashboard reports over the gold models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import as_date, utc_hour


def fleet_daily_kpis(daily: DataFrame) -> DataFrame:
    """Per date: vehicles, total km and the unweighted mean of vehicles' mean speeds, newest first."""
    return (daily.groupBy("date_day")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.sum("total_distance_km").alias("total_km"),
                 F.avg("avg_speed_kmh").alias("avg_speed_kmh"))
            .orderBy(F.col("date_day").desc()))


def fleet_overview(dim: DataFrame, alerts: DataFrame) -> DataFrame:
    """Vehicles known, vehicles moving, alerts, and alerted vehicles present in the dimension.

    Alerts are reduced to one row per vehicle, full-joined to the dimension on
    the vehicle id, and everything is counted in one aggregate.
    """
    per_vehicle = alerts.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_alerts"))
    known = dim.select("vehicle_id", "latest_status", F.lit(True).alias("_known"))
    joined = known.join(per_vehicle, "vehicle_id", "full")
    in_dim = F.coalesce(F.col("_known"), F.lit(False))
    return joined.agg(
        F.count_if(in_dim).alias("vehicles"),
        F.count_if(in_dim & (F.col("latest_status") == "moving")).alias("moving_vehicles"),
        F.coalesce(F.sum("_alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.count_if(in_dim & F.col("_alerts").isNotNull()).alias("vehicles_with_alerts"))


def speed_by_hour(facts: DataFrame) -> DataFrame:
    """Mean reported speed per UTC hour of day, hours with facts only."""
    return (facts.groupBy(utc_hour(F.col("event_at")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("facts"), F.avg("speed_kmh").alias("avg_speed_kmh"))
            .orderBy("hour_of_day"))


def event_hotspots(facts: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Facts and distinct vehicles per latitude/longitude cell, densest first."""
    located = facts.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cell_lat = F.floor(F.col("latitude") / cell_deg).cast("bigint")
    cell_lon = F.floor(F.col("longitude") / cell_deg).cast("bigint")
    return (located.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("vehicle_id").alias("vehicles"))
            .orderBy(F.col("events").desc(), "cell_lat", "cell_lon"))


def distance_by_vehicle(facts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Total km and segments per vehicle since ``as_of`` minus ``days``, largest first."""
    since = as_date(as_of) - timedelta(days=days)
    return (facts.filter(F.col("date_day") >= F.lit(since))
            .groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("segments"), F.sum("distance_km").alias("total_km"))
            .select("vehicle_id", "segments", "total_km")
            .orderBy(F.col("total_km").desc(), "vehicle_id"))


def facts_with_vehicle(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Trip facts with the vehicle's latest status and last-seen time (left join on exact id)."""
    lookup = dim.select("vehicle_id", "latest_status", "last_seen_at").dropDuplicates(["vehicle_id"])
    return facts.join(lookup, "vehicle_id", "left")

"""How vehicles and drivers drive: harsh braking, trips and the weekly driver scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date
from .privacy import exclude_opt_outs
from .sequence import running_total, with_previous, with_recent_previous
from .trips import MAX_GAP_SECONDS

BRAKING_ALERT = "harsh_braking"
BRAKING_MESSAGE = "Vehicle braked harshly"
#: Speed loss, in km/h per second, above which braking is harsh.
MAX_DROP = 10.0
#: Speeds beyond this are measuring errors.
TOP_SPEED_KMH = 150
BRAKING_COLUMNS = ["vehicle_id", "alert_type", "message", "detection_time", "speed_before_kmh", "speed_after_kmh", "deceleration"]

TRIP_COLUMNS = ["vehicle_id", "trip_start", "trip_end", "segments", "duration_seconds", "standstill_seconds", "distance_km",
                "start_latitude", "start_longitude", "end_latitude", "end_longitude"]


def speed_readings(events: DataFrame) -> DataFrame:
    """Events with a credible speed; the others neither brake nor part two readings."""
    return events.filter(F.col("speed_kmh").between(0, TOP_SPEED_KMH)).select("vehicle_id", "timestamp", "event_id", "speed_kmh")


def brakings_from_pairs(paired: DataFrame, max_drop: float = MAX_DROP) -> DataFrame:
    """Harsh brakings among readings that carry their predecessor's ``prev_timestamp`` and ``prev_speed_kmh``."""
    seconds = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / 1_000_000
    lost = F.when(seconds > 0, (F.col("prev_speed_kmh") - F.col("speed_kmh")) / seconds)
    return (paired.withColumn("deceleration", lost).filter(F.round("deceleration", 6) > max_drop)
            .select("vehicle_id", F.lit(BRAKING_ALERT).alias("alert_type"), F.lit(BRAKING_MESSAGE).alias("message"),
                    F.col("timestamp").alias("detection_time"), F.col("prev_speed_kmh").alias("speed_before_kmh"),
                    F.col("speed_kmh").alias("speed_after_kmh"), "deceleration"))


def harsh_brakings(events: DataFrame, max_drop: float = MAX_DROP) -> DataFrame:
    """Readings at which a vehicle lost speed faster than ``max_drop`` since the reading before, however long ago."""
    return brakings_from_pairs(with_previous(speed_readings(events), "vehicle_id", "timestamp", "event_id", ["speed_kmh"]), max_drop)


def _is_still() -> Column:
    return F.coalesce(F.col("speed_kmh") < 1, F.lit(False))


def trip_log(segments: DataFrame) -> DataFrame:
    """Trips: longest chains of a vehicle's segments that each start where the one before ended.

    A running count of chain starts, kept in balance for busy vehicles, names
    the trip of each segment; the rest is one aggregate, so no vehicle's
    segments are gathered.
    """
    rows = segments.select("vehicle_id", "event_at", "event_id", "prev_event_at", "prev_lat", "prev_lon", "latitude", "longitude",
                           "speed_kmh", "duration_seconds", "distance_km")
    linked = with_recent_previous(rows, "vehicle_id", "event_at", "event_id", [], MAX_GAP_SECONDS, prefix="_linked_")
    starts = F.when(F.col("_linked_event_at") == F.col("prev_event_at"), 0).otherwise(1)
    numbered = running_total(linked.withColumn("_starts", starts), "vehicle_id", "event_at", "event_id", "_starts", "_trip")
    order = F.struct("event_at", "event_id")
    return (numbered.groupBy("vehicle_id", "_trip")
            .agg(F.min("prev_event_at").alias("trip_start"), F.max("event_at").alias("trip_end"),
                 F.count(F.lit(1)).alias("segments"), F.sum("duration_seconds").alias("duration_seconds"),
                 F.sum(F.when(_is_still(), F.col("duration_seconds")).otherwise(0)).alias("standstill_seconds"),
                 F.sum("distance_km").alias("distance_km"),
                 F.min_by(F.struct("prev_lat", "prev_lon"), order).alias("_from"),
                 F.max_by(F.struct("latitude", "longitude"), order).alias("_to"))
            .withColumns({"start_latitude": F.col("_from.prev_lat"), "start_longitude": F.col("_from.prev_lon"),
                          "end_latitude": F.col("_to.latitude"), "end_longitude": F.col("_to.longitude")})
            .select(*TRIP_COLUMNS))


def week_start(ts: Column) -> Column:
    """The Monday of an instant's UTC date."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def driver_scorecard(segments: DataFrame, brakings: DataFrame, events: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Distance, hours, idling and harsh braking per driver and week, without drivers who objected from then on.

    ``segments`` carry the ``driver_id`` and ``ignition`` of the event that
    ends them; a braking counts for the driver of the event at its vehicle and
    time.  Both kinds of rows are credited before they are added up, so a
    driver's week takes one aggregate.
    """
    driven = segments.select(
        "driver_id", F.col("event_at").alias("timestamp"), "distance_km", "duration_seconds",
        F.when(_is_still() & (F.col("ignition") == "on"), F.col("duration_seconds")).otherwise(0).alias("idle_seconds"),
        F.lit(1).alias("segments"), F.lit(0).alias("brakes"))
    at = brakings.select("vehicle_id", F.col("detection_time").alias("timestamp"))
    braked = (events.select("vehicle_id", "timestamp", "driver_id").join(at, ["vehicle_id", "timestamp"])
              .select("driver_id", "timestamp", F.lit(0.0).alias("distance_km"), F.lit(0).cast("long").alias("duration_seconds"),
                      F.lit(0).cast("long").alias("idle_seconds"), F.lit(0).alias("segments"), F.lit(1).alias("brakes")))
    credited = exclude_opt_outs(driven.unionByName(braked).filter(F.col("driver_id").isNotNull()), opt_outs)
    return (credited.groupBy("driver_id", week_start(F.col("timestamp")).alias("week_start"))
            .agg(F.sum("distance_km").alias("distance_km"), (F.sum("duration_seconds") / 3600).alias("drive_hours"),
                 (F.sum("idle_seconds") / 3600).alias("idle_hours"), F.sum("brakes").alias("harsh_brakes"), F.sum("segments").alias("_n"))
            .filter("_n > 0").drop("_n")
            .withColumn("harsh_brakes_per_100km", F.when(F.col("distance_km") > 0, F.col("harsh_brakes") / F.col("distance_km") * 100)))

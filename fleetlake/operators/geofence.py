"""Geofence and route-deviation detectors.

Neither forms an event-by-zone or event-by-leg product.  Zones are indexed
by the grid cells their bounding boxes touch, and an event meets only the
zones of its own cell through an equi-join on the cell; the containment
test then runs on that short candidate list.  Routes are gathered into one
array of legs per vehicle and joined on the vehicle id, so the distance to
the nearest leg is one ``array_min`` per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from ..functions.geo import EARTH_RADIUS_M, haversine_km, leg_distance2, point_segment_distance_m, ring_contains
from ..functions.timeutil import seconds_between, utc_date
from .sequence import with_previous

GEOFENCE_ALERT = "geofence_breach"
ROUTE_ALERT = "route_deviation"
ROUTE_MESSAGE = "Vehicle deviated from route > 500m"
ENTER_MESSAGE = "Vehicle entered forbidden zone"
LEAVE_MESSAGE = "Vehicle left mandatory zone"
DEFAULT_CELL_DEG = 0.1


def clean_rings(zones: DataFrame) -> DataFrame:
    """Zones with a usable ring: a closing vertex equal to the first is dropped; under 3 vertices are removed."""
    ring = F.col("ring")
    closed = (F.size(ring) >= 2) & (F.element_at(ring, 1) == F.element_at(ring, -1))
    cleaned = F.when(closed, F.slice(ring, 1, F.size(ring) - 1)).otherwise(ring)
    return (zones.filter(ring.isNotNull())
            .withColumn("ring", cleaned)
            .filter(F.size("ring") >= 3))


def zone_cells(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per grid cell touched by a zone's bounding box, holding that cell's candidate zones."""
    lats = F.transform("ring", lambda p: p["lat"])
    lons = F.transform("ring", lambda p: p["lon"])
    boxed = clean_rings(zones).select(
        "zone_id", "kind", "ring",
        F.floor(F.array_min(lats) / cell_deg).cast("long").alias("_lat0"),
        F.floor(F.array_max(lats) / cell_deg).cast("long").alias("_lat1"),
        F.floor(F.array_min(lons) / cell_deg).cast("long").alias("_lon0"),
        F.floor(F.array_max(lons) / cell_deg).cast("long").alias("_lon1"))
    return (boxed
            .withColumn("_clat", F.explode(F.sequence("_lat0", "_lat1")))
            .withColumn("_clon", F.explode(F.sequence("_lon0", "_lon1")))
            .groupBy("_clat", "_clon")
            .agg(F.collect_list(F.struct("zone_id", "kind", "ring")).alias("_zones")))


def zones_containing(events: DataFrame, zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Add ``inside``: the (zone_id, kind) of every zone containing each event's position."""
    cells = small(zone_cells(zones, cell_deg))
    lat, lon = F.col("latitude"), F.col("longitude")
    keyed = events.withColumns({"_clat": F.floor(lat / cell_deg).cast("long"),
                                "_clon": F.floor(lon / cell_deg).cast("long")})
    hits = F.filter(F.coalesce(F.col("_zones"), F.array()), lambda z: ring_contains(z["ring"], lat, lon))
    inside = F.array_sort(F.transform(hits, lambda z: F.struct(z["zone_id"].alias("zone_id"), z["kind"].alias("kind"))))
    return (keyed.join(cells, ["_clat", "_clon"], "left")
            .withColumn("inside", inside)
            .drop("_clat", "_clon", "_zones"))


def geofence_breaches(events: DataFrame, zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Entering a forbidden zone (first event inside counts) or leaving a mandatory one.

    Transitions compare each event with the vehicle's previous event, found
    with the skew-safe :func:`with_previous`.
    """
    located = (events.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("vehicle_id", "timestamp", "event_id", "latitude", "longitude"))
    marked = zones_containing(located, zones, cell_deg)
    return breaches_from_pairs(with_previous(marked, "vehicle_id", "timestamp", "event_id", ["inside"]))


INSIDE_TYPE = "array<struct<zone_id:string,kind:string>>"


def breaches_from_pairs(paired: DataFrame) -> DataFrame:
    """Breaches from events carrying ``inside`` and their predecessor's ``prev_inside``."""
    prev = F.coalesce(F.col("prev_inside"), F.array().cast(INSIDE_TYPE))
    entered = F.filter(F.array_except(F.col("inside"), prev), lambda z: z["kind"] == "forbidden")
    left = F.filter(F.array_except(prev, F.col("inside")), lambda z: z["kind"] == "mandatory")
    breaches = F.concat(
        F.transform(entered, lambda z: F.struct(z["zone_id"].alias("zone_id"), F.lit(ENTER_MESSAGE).alias("message"))),
        F.transform(left, lambda z: F.struct(z["zone_id"].alias("zone_id"), F.lit(LEAVE_MESSAGE).alias("message"))))
    return (paired.select("vehicle_id", "timestamp", F.explode(breaches).alias("_b"))
            .select("vehicle_id", F.col("_b.zone_id").alias("zone_id"), F.lit(GEOFENCE_ALERT).alias("alert_type"),
                    F.col("_b.message").alias("message"), F.col("timestamp").alias("detection_time")))


def route_legs(routes: DataFrame) -> DataFrame:
    """One row per (vehicle, route) with its legs; waypoints de-duplicated and ordered by ``seq``."""
    # Repeated waypoint rows are whole copies, so collecting a set removes them
    # in the same aggregation that gathers a route's (short) waypoint list.
    points = routes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    grouped = (points.groupBy("vehicle_id", "route_id")
               .agg(F.array_sort(F.collect_set(F.struct("seq", "lat", "lon"))).alias("_pts")))
    # Start and extent of each leg in metres, eastwards at the equator: an event only scales them by its latitude.
    metres = lambda degrees: F.lit(EARTH_RADIUS_M) * F.radians(degrees)
    ends = F.transform("_pts", lambda p: F.struct(metres(p["lon"]).alias("x"), metres(p["lat"]).alias("y")))
    leg = lambda a, b: F.struct(a["x"].alias("x"), a["y"].alias("y"), (b["x"] - a["x"]).alias("dx"), (b["y"] - a["y"]).alias("dy"))
    n = F.size("_ends")
    legs = F.when(n == 1, F.transform("_ends", lambda p: leg(p, p))) \
        .otherwise(F.transform(F.sequence(F.lit(1), n - 1), lambda i: leg(F.element_at("_ends", i), F.element_at("_ends", i + 1))))
    return grouped.withColumn("_ends", ends).select("vehicle_id", "route_id", legs.alias("legs"))


def route_deviations(events: DataFrame, routes: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Events farther than ``max_m`` metres from every leg of their vehicle's planned route."""
    return deviations_from_legs(events, small(route_legs(routes)), max_m)


def deviations_from_legs(events: DataFrame, legs: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Route deviations against prepared :func:`route_legs` (for example a broadcast, cached copy)."""
    located = events.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    dist = F.sqrt(F.array_min(F.transform("legs", lambda leg: leg_distance2(F.col("_x"), F.col("_y"), F.col("_scale"), leg))))
    located = located.withColumns({"_x": EARTH_RADIUS_M * F.radians("longitude"), "_y": EARTH_RADIUS_M * F.radians("latitude"),
                                   "_scale": F.pow(F.cos(F.radians("latitude")), 2)})
    return (located.join(legs, "vehicle_id", "inner")
            .withColumn("distance_m", dist)
            .filter(F.col("distance_m") > max_m)
            .select("vehicle_id", F.lit(ROUTE_ALERT).alias("alert_type"), F.lit(ROUTE_MESSAGE).alias("message"),
                    F.col("timestamp").alias("detection_time"), "route_id", "distance_m"))


def route_progress(segments: DataFrame, routes: DataFrame, reach_m: float = 500.0, max_kmh: float = 150.0) -> DataFrame:
    """How near each vehicle came to every waypoint of its route per UTC day, and when it first reached it.

    Distances are to the straight legs between readings, so a waypoint passed
    between two of them is reached.  Legs faster than ``max_kmh`` are position
    errors.  Waypoints and legs without coordinates are left out.  Each task
    folds its legs into one row per waypoint and day before they are shuffled.
    """
    hours = (F.unix_micros("event_at") - F.unix_micros("prev_event_at")) / 3.6e9
    km = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("latitude"), F.col("longitude"))
    legs = segments.where(km <= max_kmh * hours).select(
        "vehicle_id", "event_at", utc_date(F.col("event_at")).alias("date_day"), "prev_lat", "prev_lon", "latitude", "longitude")
    points = small(routes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                   .select("vehicle_id", "route_id", "seq", "lat", "lon").distinct())
    distance = point_segment_distance_m(*map(F.col, ("lat", "lon", "prev_lat", "prev_lon", "latitude", "longitude")))
    return (legs.join(points, "vehicle_id").withColumn("_m", distance)
            .groupBy("vehicle_id", "route_id", "seq", "date_day")
            .agg(F.min("_m").alias("distance_m"), F.min(F.when(F.col("_m") <= reach_m, F.col("event_at"))).alias("reached_at")))


def zone_dwell(events: DataFrame, zones: DataFrame, max_gap_s: int = 3600,
               cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Time each vehicle spends inside each zone per UTC day, and how often it enters.

    Consecutive events of a vehicle that are both inside a zone, less than
    ``max_gap_s`` apart, add their gap (whole seconds) to the later event's
    day; an event inside a zone its previous event was not in counts as a
    visit.  One row per vehicle, zone and day with dwell time or a visit.
    """
    located = (events.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("vehicle_id", "timestamp", "event_id", "latitude", "longitude"))
    paired = with_previous(zones_containing(located, zones, cell_deg), "vehicle_id", "timestamp", "event_id",
                           ["inside"])
    prev = F.coalesce(F.col("prev_inside"), F.array().cast(INSIDE_TYPE))
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    stayed = F.when(F.col("prev_timestamp").isNotNull() & (gap < max_gap_s),
                    F.array_intersect(F.col("inside"), prev)).otherwise(F.array())
    parts = F.concat(
        F.transform(stayed, lambda z: F.struct(z["zone_id"].alias("zone_id"), gap.alias("seconds"),
                                               F.lit(0).alias("entered"))),
        F.transform(F.array_except(F.col("inside"), prev),
                    lambda z: F.struct(z["zone_id"].alias("zone_id"), F.lit(0).cast("long").alias("seconds"),
                                       F.lit(1).alias("entered"))))
    return (paired.select("vehicle_id", utc_date(F.col("timestamp")).alias("date_day"), F.explode(parts).alias("_p"))
            .groupBy("vehicle_id", F.col("_p.zone_id").alias("zone_id"), "date_day")
            .agg(F.sum("_p.seconds").cast("bigint").alias("dwell_seconds"),
                 F.sum("_p.entered").cast("bigint").alias("visits")))

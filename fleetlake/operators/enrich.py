"""Enrichment joins of silver events with small reference tables.

Every lookup is made unique on its join key before the join, so a repeated
reference row can never multiply events, and each is broadcast only after
its size has been checked.  Range lookups (bounding boxes) become equi-joins
on whole-degree cells with the candidates pre-sorted per cell, so every event
keeps exactly one row and no event-by-box product is formed.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small

DEFAULT_REGION = "EU-West"
UNKNOWN_WEATHER = "Unknown"


def grid_cell(col: str):
    """Whole-degree cell of a coordinate, rounded half away from zero; null when not finite."""
    return F.round(F.col(col), 0).try_cast("bigint")


def enrich_weather(events: DataFrame, grid: DataFrame) -> DataFrame:
    """Add ``weather_condition`` from the whole-degree grid cell; 'Unknown' on a miss or null."""
    cells = small(grid.dropDuplicates(["grid_lat", "grid_lon"])
                  .select(F.col("grid_lat").alias("_glat"), F.col("grid_lon").alias("_glon"),
                          F.col("weather_lookup").alias("_weather")))
    keyed = events.withColumns({"_glat": grid_cell("latitude"), "_glon": grid_cell("longitude")})
    return (keyed.join(cells, ["_glat", "_glon"], "left")
            .withColumn("weather_condition", F.coalesce(F.col("_weather"), F.lit(UNKNOWN_WEATHER)))
            .drop("_glat", "_glon", "_weather"))


def enrich_region(events: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Add (or replace) ``region``.

    Without a region table every event is in the default region.  With one,
    the containing bounding box of lowest ``priority`` wins (ties by name);
    events outside all boxes or without coordinates get the default.
    """
    if regions is None:
        return events.withColumn("region", F.lit(DEFAULT_REGION))
    boxes = regions.select("region", "priority", "min_lat", "max_lat", "min_lon", "max_lon")
    # One row per whole-degree cell a box touches, holding that cell's boxes best-first.
    cells = (boxes
             .withColumn("_clat", F.explode(F.sequence(F.floor("min_lat"), F.floor("max_lat"))))
             .withColumn("_clon", F.explode(F.sequence(F.floor("min_lon"), F.floor("max_lon"))))
             .groupBy("_clat", "_clon")
             .agg(F.array_sort(F.collect_list(F.struct("priority", "region", "min_lat", "max_lat",
                                                       "min_lon", "max_lon"))).alias("_boxes")))
    keyed = events.withColumns({"_clat": F.floor("latitude"), "_clon": F.floor("longitude")})
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = F.filter("_boxes", lambda b: (b["min_lat"] <= lat) & (lat <= b["max_lat"])
                      & (b["min_lon"] <= lon) & (lon <= b["max_lon"]))
    return (keyed.join(small(cells), ["_clat", "_clon"], "left")
            .withColumn("region", F.coalesce(F.get(inside, 0)["region"], F.lit(DEFAULT_REGION)))
            .drop("_clat", "_clon", "_boxes"))


def enrich_vehicle(events: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``vehicle_type`` and ``fuel_capacity_l`` from the vehicle master (exact id match)."""
    lookup = (master.dropDuplicates(["vehicle_id"])
              .select("vehicle_id", "vehicle_type", "fuel_capacity_l"))
    return events.join(small(lookup), "vehicle_id", "left")


def silver_enrich(silver: DataFrame, grid: DataFrame) -> DataFrame:
    """Enriched trip events: every silver row plus weather and the default region."""
    return enrich_region(enrich_weather(silver, grid))

"""Diagnostic codes that vehicles report, for the workshop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import small


def text_elements(value: Column) -> Column:
    """Distinct text elements of a JSON array, verbatim; null for anything but an array."""
    elements = F.filter(F.try_variant_get(value, "$", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING")
    texts = F.transform(elements, lambda x: F.variant_get(x, "$", "string"))
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.array_distinct(texts))


def fault_codes(events: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each vehicle's diagnostic codes with their number of reports, first and last report, and whether they are current.

    ``events`` carry ``codes``, null where the event has no list.  A code is
    current if the vehicle's latest list has it.  An empty list counts as the
    report of no code, so the latest list is known after one aggregate per
    vehicle and code, without another look at the events.
    """
    reports = (events.filter(F.col("codes").isNotNull())
               .select("vehicle_id", "timestamp", F.explode_outer("codes").alias("code"))
               .groupBy("vehicle_id", "code")
               .agg(F.count(F.lit(1)).alias("reports"), F.min("timestamp").alias("first_seen_at"), F.max("timestamp").alias("last_seen_at")))
    latest = F.max("last_seen_at").over(Window.partitionBy("vehicle_id"))
    depots = small(vehicles.select("vehicle_id", "home_depot").dropDuplicates(["vehicle_id"]))
    return (reports.withColumn("is_current", F.col("last_seen_at") == latest).filter(F.col("code").isNotNull())
            .join(depots, "vehicle_id", "left")
            .select("vehicle_id", "code", "home_depot", "reports", "first_seen_at", "last_seen_at", "is_current"))

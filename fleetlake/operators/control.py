"""Control tables: alert feature flags and versioned logic parameters.

Both are tiny, fixed-size tables (one row per alert type; a handful of
versions per feature).  Jobs re-read them on every batch so an operator's
change takes effect without a restart.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import ts_lit
from .tables import update_where

log = logging.getLogger(__name__)

#: Attempts to read the flag table before its alerts count as disabled.
FLAG_READS = 3

FLAG_SCHEMA = T.StructType([
    T.StructField("alert_type", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("canary_vehicle_ids", T.ArrayType(T.StringType())),
    T.StructField("max_alerts_per_minute", T.IntegerType()),
])

# Default alert flags: (alert type, enabled, canary vehicle ids, alerts per minute).
DEFAULT_FLAGS = [
    ("idle_detection", True, ["VEH000101", "VEH000102"], 100),
    ("route_deviation", False, [], 50),
    ("geofence_breach", False, ["VEH000103"], 200),
    ("speeding", False, None, 60),
]

VERSION_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("parameters_json", T.StringType()),
    T.StructField("target_audience", T.StringType()),
])

# Default logic versions: (feature, version, active, parameters, audience).
DEFAULT_VERSIONS = [
    ("idle_detection_threshold", "v1.0", True, '{"min_duration_minutes": 5}', "ALL"),
    ("idle_detection_threshold", "v2.0-beta", False, '{"min_duration_minutes": 3}', "CANARY"),
]


def seed_config(target: DataFrame, seeds: DataFrame, key: list[str] | str) -> DataFrame:
    """Insert seed rows whose key is absent; existing rows are left exactly as they are."""
    keys = [key] if isinstance(key, str) else list(key)
    return target.unionByName(seeds.join(target.select(*keys), keys, "left_anti"))


def default_flag_seeds(spark: SparkSession, as_of) -> DataFrame:
    """The default alert flags, stamped ``as_of``."""
    return spark.createDataFrame(DEFAULT_FLAGS, FLAG_SCHEMA).withColumn("updated_at", ts_lit(as_of))


def default_version_seeds(spark: SparkSession, valid_from) -> DataFrame:
    """The default logic versions, valid from ``valid_from`` with no end."""
    return (spark.createDataFrame(DEFAULT_VERSIONS, VERSION_SCHEMA)
            .withColumn("valid_from", ts_lit(valid_from))
            .withColumn("valid_to", F.lit(None).cast("timestamp")))


def disable_alert(flags: DataFrame, alert_type: str, as_of) -> DataFrame:
    """Kill switch: the named alert type becomes disabled and is stamped; other rows unchanged."""
    hit = F.col("alert_type") == F.lit(alert_type)
    return update_where(flags, hit, {"enabled": F.lit(False), "updated_at": ts_lit(as_of)})


def close_version(versions: DataFrame, feature: str, version: str, at) -> DataFrame:
    """End a logic version at ``at`` (same update form as the kill switch)."""
    hit = (F.col("feature_name") == feature) & (F.col("version") == version)
    return update_where(versions, hit, {"valid_to": ts_lit(at)})


def promote_version(versions: DataFrame, feature: str, version: str) -> DataFrame:
    """Activate a version for everyone."""
    hit = (F.col("feature_name") == feature) & (F.col("version") == version)
    return update_where(versions, hit, {"is_active": F.lit(True), "target_audience": F.lit("ALL")})


def active_logic_version(versions: DataFrame, feature: str) -> DataFrame:
    """The active version of ``feature`` with the latest ``valid_from`` (ties: version descending)."""
    rows = versions.filter((F.col("feature_name") == feature) & F.col("is_active"))
    return (rows.orderBy(F.col("valid_from").desc(), F.col("version").desc()).limit(1)
            .select("feature_name", "version", "parameters_json", "target_audience", "valid_from"))


def read_flag(flags: DataFrame, alert_type: str):
    """The flag row of one alert type as a driver-side value, or None.

    Control tables hold one row per alert type, so this reads configuration,
    not data; it is called once per job or micro-batch, which is how a flag
    change takes effect without a restart.  A table that stays unreadable
    over several attempts counts as disabled.
    """
    for attempt in range(FLAG_READS):
        try:
            rows = flags.filter(F.col("alert_type") == alert_type).limit(1).collect()
            return rows[0] if rows else None
        except Exception as error:
            log.warning("Alert flags could not be read (attempt %d of %d): %s", attempt + 1, FLAG_READS, error)
            if attempt + 1 < FLAG_READS:
                time.sleep(1)
    return None


def gate_by_flag(df: DataFrame, flags: DataFrame, alert_type: str) -> DataFrame:
    """Kill switch: all rows when the alert type's flag is enabled; none when missing or disabled."""
    flag = read_flag(flags, alert_type)
    if flag is None or not flag["enabled"]:
        return df.filter(F.lit(False))
    return df


def canary_ids(flag) -> list[str] | None:
    """Listed vehicles of a flag row, or None when everyone passes (null, empty, or 'ALL')."""
    ids = flag["canary_vehicle_ids"] if flag is not None else None
    if not ids or "ALL" in ids:
        return None
    return [i for i in ids if i is not None]


def canary_filter(df: DataFrame, flags: DataFrame, alert_type: str) -> DataFrame:
    """Keep listed canary vehicles; a null or empty list, or one holding 'ALL', keeps everyone."""
    ids = canary_ids(read_flag(flags, alert_type))
    return df if ids is None else df.filter(F.col("vehicle_id").isin(ids))


def gate_and_canary(df: DataFrame, flags: DataFrame, alert_type: str) -> DataFrame:
    """Kill switch and canary filter from one read of the flag."""
    return admitted(df, read_flag(flags, alert_type))


def admitted(df: DataFrame, flag) -> DataFrame:
    """Rows that a flag row lets through: none if it is missing or disabled, else those of its canary vehicles."""
    if flag is None or not flag["enabled"]:
        return df.filter(F.lit(False))
    ids = canary_ids(flag)
    return df if ids is None else df.filter(F.col("vehicle_id").isin(ids))


def canary_vehicles(flags: DataFrame, alert_type: str = "idle_detection") -> list[str]:
    """Canary vehicle ids listed on an alert type's flag, without 'ALL'."""
    flag = read_flag(flags, alert_type)
    ids = flag["canary_vehicle_ids"] if flag is not None else None
    return sorted({i for i in (ids or []) if i is not None and i != "ALL"})


def apply_logic_version(events: DataFrame, versions: DataFrame, flags: DataFrame,
                        feature: str = "idle_detection_threshold", at: str = "timestamp") -> DataFrame:
    """Add the ``version`` and ``parameters_json`` of ``feature`` in force for each event's vehicle at the time ``at``.

    Applicable: active, ``valid_from <= at < valid_to`` (open end when
    null), audience ALL, or CANARY for canary vehicles.  Chosen: CANARY before
    ALL, then latest ``valid_from``, then version descending.  The few
    versions of a feature are read as configuration and become one ``CASE``
    expression, so every event keeps exactly one row and no join is needed.
    """
    rows = (versions.filter((F.col("feature_name") == feature) & F.col("is_active")
                            & F.col("target_audience").isin("ALL", "CANARY"))
            .select("version", "parameters_json", "target_audience", "valid_from", "valid_to").collect())
    ranked = sorted(rows, key=lambda r: (0 if r["target_audience"] == "CANARY" else 1,
                                         -r["valid_from"].timestamp(), _desc_text(r["version"])))
    canaries = canary_vehicles(flags)
    ts = F.col(at)
    is_canary = F.col("vehicle_id").isin(canaries) if canaries else F.lit(False)
    version = F.lit(None).cast("string")
    params = F.lit(None).cast("string")
    for r in reversed(ranked):
        applies = (ts >= F.lit(r["valid_from"]))
        if r["valid_to"] is not None:
            applies = applies & (ts < F.lit(r["valid_to"]))
        if r["target_audience"] == "CANARY":
            applies = applies & is_canary
        version = F.when(applies, F.lit(r["version"])).otherwise(version)
        params = F.when(applies, F.lit(r["parameters_json"]).cast("string")).otherwise(params)
    return events.withColumns({"version": version, "parameters_json": params})


def _desc_text(text: str):
    """Sort key that orders text descending."""
    return tuple(-ord(ch) for ch in text) + (1,)

"""Pseudonymisation, generalisation, retention and data-subject operations.

All are column rewrites or semi/anti joins on the events, so they run as
ordinary scans; the lookups (opt-outs, subject lists) are reduced to one row
per subject before any join.  These are pseudonymisation tools: an unsalted
hash of a small id space can be reversed, so ``salt`` should be set in
production.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from ..functions.jsontext import json_object, variant_text
from ..functions.timeutil import add_months, as_utc, midnight_before, ts_lit

HEX64 = "^[0-9a-fA-F]{64}$"


def half_away_round(col: Column, decimals: int) -> Column:
    """Round half away from zero on the value's shortest decimal text (1.005 -> 1.01)."""
    return F.round(col.cast("string").try_cast("decimal(38,18)"), decimals).cast("double")


def anonymize(df: DataFrame, time_col: str, as_of, days: int = 90, salt: str = "") -> DataFrame:
    """Hash ids, coarsen positions and stamp rows older than the cut-off; idempotent.

    Due rows: not yet stamped and ``time_col`` before midnight UTC ``days``
    days before ``as_of``.  Other rows pass unchanged.
    """
    cutoff = midnight_before(as_of, days)
    rows = df if "anonymized_at" in df.columns else df.withColumn("anonymized_at", F.lit(None).cast("timestamp"))
    due = F.col("anonymized_at").isNull() & (F.col(time_col) < F.lit(cutoff))
    due = F.coalesce(due, F.lit(False))
    vid = F.concat(F.lit(salt), F.col("vehicle_id")) if salt else F.col("vehicle_id")
    return rows.withColumns({
        "vehicle_id": F.when(due, F.sha2(vid, 256)).otherwise(F.col("vehicle_id")),
        "latitude": F.when(due, half_away_round(F.col("latitude"), 2)).otherwise(F.col("latitude")),
        "longitude": F.when(due, half_away_round(F.col("longitude"), 2)).otherwise(F.col("longitude")),
        "anonymized_at": F.when(due, ts_lit(as_of)).otherwise(F.col("anonymized_at")),
    })


_BLANK = re.compile(r"[ \t\n\r]*")
# Numbers are skipped, not read, as they may have any length; ``int`` refuses NaN and Infinity, which are not JSON.
_JSON = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=int)


def _members(text: str) -> Iterator[tuple[str, str]]:
    """(key, text of the value) of each member of a valid JSON object."""
    at = _BLANK.match(text, text.index("{") + 1).end()
    while text[at] != "}":
        key, at = _JSON.raw_decode(text, at)
        start = _BLANK.match(text, text.index(":", at) + 1).end()
        end = _JSON.raw_decode(text, start)[1]
        yield key, text[start:end]
        at = _BLANK.match(text, end).end()
        if text[at] == ",":
            at = _BLANK.match(text, at + 1).end()


def _with_members(text: str, values: dict) -> str:
    """A JSON object with new values for some keys that it has, or without them where the value is null; the rest stays verbatim."""
    kept = [(k, v if k not in values else json.dumps(values[k])) for k, v in _members(text) if values.get(k, v) is not None]
    return "{" + ", ".join(f"{json.dumps(k)}: {v}" for k, v in kept) + "}"


def anonymous_body(text: str | None, vehicle_id: str | None, latitude: float | None, longitude: float | None) -> str | None:
    """A message text with these values in place of its own and without its driver; null unless it and its payload are objects."""
    try:
        if text is None or not isinstance(_JSON.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    payloads = [value for key, value in _members(text) if key == "payload"]
    if any(value[0] != "{" for value in payloads):
        return None
    text = _with_members(text, {"vehicle_id": vehicle_id})
    if not payloads:
        return text
    inner = _with_members(payloads[-1], {"latitude": latitude, "longitude": longitude, "driver_id": None})
    members = [(k, v) for k, v in _members(text) if k != "payload"] + [("payload", inner)]
    return "{" + ", ".join(f"{json.dumps(k)}: {v}" for k, v in members) + "}"


def anonymize_messages(bronze: DataFrame, as_of, days: int = 90, salt: str = "") -> DataFrame:
    """Bronze rows with the personal data of old messages replaced inside their JSON text, as :func:`anonymize` does in silver.

    Due are rows not yet stamped whose event time, or arrival where that is
    null, lies before the cut-off.  The driver is always removed, and so are a
    vehicle id that is not text and a coordinate that is not a number.  A due
    text that is no JSON object, or whose payload is none, becomes null.
    ``latitude``, ``longitude`` and ``driver_id`` show what the text now holds.
    """
    rows = bronze if "anonymized_at" in bronze.columns else bronze.withColumn("anonymized_at", F.lit(None).cast("timestamp"))
    due = F.col("anonymized_at").isNull() & (F.coalesce("timestamp", "enqueued_time") < F.lit(midnight_before(as_of, days)))

    @F.pandas_udf("string")
    def rewrite(text: pd.Series, vehicle: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.Series:
        given = (column.astype(object).where(column.notna(), None) for column in (text, vehicle, lat, lon))
        return pd.Series([anonymous_body(*row) for row in zip(*given)], dtype=object)

    def changed(columns: dict[str, Column]) -> dict[str, Column]:
        return {name: F.when(F.col("_due"), value).otherwise(F.col(name)) for name, value in columns.items()}

    place = json_object(F.col("raw_payload"), "struct<payload: struct<latitude: double, longitude: double, driver_id: variant>>")
    read = (rows.withColumn("_due", F.coalesce(due, F.lit(False))).withColumn("_p", place)
            .withColumns({"latitude": F.col("_p.payload.latitude"), "longitude": F.col("_p.payload.longitude"),
                          "driver_id": variant_text(F.col("_p.payload.driver_id"))}).drop("_p")
            .withColumns(changed({"vehicle_id": F.sha2(F.concat(F.lit(salt), "vehicle_id"), 256),
                                  "latitude": half_away_round(F.col("latitude"), 2), "longitude": half_away_round(F.col("longitude"), 2),
                                  "driver_id": F.lit(None).cast("string"), "anonymized_at": ts_lit(as_of)})))
    # Only due texts go through Python.
    old = F.when(F.col("_due"), F.col("raw_payload"))
    return (read.withColumn("_new", rewrite(old, "vehicle_id", "latitude", "longitude"))
            .withColumn("raw_payload", F.when(F.col("_due"), F.col("_new")).otherwise(F.col("raw_payload"))).drop("_due", "_new"))


def audit_identifiers(df: DataFrame, as_of, days: int = 90, time_col: str = "timestamp") -> DataFrame:
    """Old rows, old rows with a non-hashed id, old rows with precise coordinates, and the verdict."""
    cutoff = midnight_before(as_of, days)
    old = F.col(time_col) < F.lit(cutoff)
    bad_id = old & F.col("vehicle_id").isNotNull() & ~F.col("vehicle_id").rlike(HEX64)
    precise = old & (
        (F.col("latitude").isNotNull() & (F.col("latitude") != half_away_round(F.col("latitude"), 2)))
        | (F.col("longitude").isNotNull() & (F.col("longitude") != half_away_round(F.col("longitude"), 2))))
    counts = df.agg(F.count_if(old).alias("old_rows"),
                    F.count_if(bad_id).alias("bad_identifier_rows"),
                    F.count_if(precise).alias("precise_coordinate_rows"))
    return counts.withColumn("passed", (F.col("bad_identifier_rows") == 0) & (F.col("precise_coordinate_rows") == 0))


def generalize(df: DataFrame, as_of, grid_deg: float = 0.001, days: int = 90,
               time_col: str = "timestamp") -> DataFrame:
    """Policy grade: snap positions to a grid, truncate time to the hour, drop the driver; idempotent."""
    old = F.coalesce(F.col(time_col) < F.lit(midnight_before(as_of, days)), F.lit(False))
    # Snapping works on decimals so that an already-snapped value maps to itself.
    def snap(c):
        scaled = F.col(c).cast("string").try_cast("decimal(38,18)") / F.lit(grid_deg).cast("decimal(38,18)")
        return (F.floor(scaled) * F.lit(grid_deg).cast("decimal(38,18)")).cast("double")
    out = df.withColumns({
        "latitude": F.when(old, snap("latitude")).otherwise(F.col("latitude")),
        "longitude": F.when(old, snap("longitude")).otherwise(F.col("longitude")),
        time_col: F.when(old, _hour_start(F.col(time_col))).otherwise(F.col(time_col)),
    })
    if "driver_id" in df.columns:
        out = out.withColumn("driver_id", F.when(old, F.lit(None).cast("string")).otherwise(F.col("driver_id")))
    return out


def _hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def apply_retention(df: DataFrame, as_of, years: int = 5, time_col: str = "timestamp") -> DataFrame:
    """Rows kept under a retention of ``years`` calendar years (null times are kept)."""
    start = as_utc(as_of)
    cutoff_day = add_months(start.date(), -12 * years)
    cutoff = start.replace(year=cutoff_day.year, month=cutoff_day.month, day=cutoff_day.day)
    return df.filter(F.col(time_col).isNull() | (F.col(time_col) >= F.lit(cutoff)))


def export_subject(df: DataFrame, ids: list[str], key: str = "driver_id") -> DataFrame:
    """Every row of the listed subjects (exact match), for access or portability requests."""
    spark = df.sparkSession
    wanted = spark.createDataFrame([(i,) for i in ids], f"{key} string").distinct()
    return df.join(F.broadcast(wanted), key, "left_semi")


def exclude_opt_outs(events: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Drop events at or after a driver's earliest objection; other events are unchanged."""
    earliest = small(opt_outs.groupBy("driver_id").agg(F.min("opted_out_at").alias("_since")))
    cond = (events["driver_id"] == earliest["driver_id"]) & (events["timestamp"] >= earliest["_since"])
    return events.join(earliest, cond, "left_anti")


ROLE_COLUMNS = {
    "planner": ["event_id", "vehicle_id", "timestamp", "event_type", "speed_kmh", "heading",
                "fuel_level_percent", "engine_temp_c", "ignition"],
}


def role_view(df: DataFrame, role: str, policy: dict[str, list[str]] | None = None) -> DataFrame:
    """Only the columns a role may see (a view, not access enforcement)."""
    allowed = (policy or ROLE_COLUMNS)[role]
    return df.select(*allowed)

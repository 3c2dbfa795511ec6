"""Bronze layer: capture broker messages verbatim, with just enough parsing to partition them.

The body is kept as text; only the root ``vehicle_id`` and ``timestamp`` are
extracted, and bad messages stay with null keys instead of failing the job.
The table is partitioned by event date (not by vehicle, which would make one
folder per vehicle and skew with the busiest one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import body_text, iso_instant, json_object, variant_text
from ..functions.timeutil import utc_date

ROOT_KEYS_SCHEMA = "struct<vehicle_id: variant, timestamp: variant>"

BRONZE_COLUMNS = ["sequence_number", "raw_payload", "enqueued_time", "partition_id",
                  "vehicle_id", "timestamp", "year", "month", "day"]


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Body as UTF-8 text and whether it was valid, broker arrival time and integer partition id."""
    return messages.select(
        "sequence_number",
        body_text(F.col("body")).alias("raw_payload"),
        "enqueued_time",
        F.col("partition_id").try_cast("int").alias("partition_id"),
        F.is_valid_utf8(F.col("body").cast("string")).alias("valid_utf8"),
    )


def extract_keys(envelopes: DataFrame) -> DataFrame:
    """Root ``vehicle_id`` (text, verbatim) and ``timestamp`` (ISO 8601 instant), else null."""
    keys = json_object(F.col("raw_payload"), ROOT_KEYS_SCHEMA)
    return (envelopes
            .withColumn("_keys", keys)
            .withColumn("vehicle_id", variant_text(F.col("_keys.vehicle_id")))
            .withColumn("timestamp", iso_instant(variant_text(F.col("_keys.timestamp"))))
            .drop("_keys"))


def add_date_parts(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """UTC ``year``, ``month`` and ``day`` of event time (not arrival time)."""
    day = utc_date(F.col(time_col))
    return df.withColumns({
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
    })


def bronze_rows(messages: DataFrame, *extra: str) -> DataFrame:
    """Messages shaped as bronze rows, one per delivery (redelivered copies not yet removed).

    ``extra`` names columns of the decoded envelope to keep besides.
    """
    return add_date_parts(extract_keys(decode_envelope(messages))).select(*BRONZE_COLUMNS, *extra)


def bronze_ingest(messages: DataFrame) -> DataFrame:
    """Bronze table contents: one row per distinct ``sequence_number``.

    Redelivered copies repeat the whole message, so any copy may be kept.
    They go before the parse: the shuffle that finds them also deals out the
    messages evenly, where a scan may find those of one day in a few files.
    """
    return bronze_rows(messages.dropDuplicates(["sequence_number"]))

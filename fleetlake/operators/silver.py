"""Silver layer: deduplicated, typed and validated trip events.

Deduplication keeps one event per (vehicle, event time): the earliest
arrival, then the lowest broker sequence number.  Events missing either key
bypass deduplication and are all kept, so that null keys never collapse
unrelated messages.  Invalid events are flagged, never dropped; downstream
gold models read only valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import body_text, iso_instant, json_object, variant_text
from ..functions.timeutil import ts_lit

READINGS = ["latitude", "longitude", "speed_kmh", "heading", "fuel_level_percent", "engine_temp_c"]

# Typed view of the event contract used by the silver parse: readings are JSON
# numbers, ignition and driver id are text; other payload keys are ignored.
EVENT_SCHEMA = (
    "struct<event_id: variant, event_type: variant, payload: struct<"
    + ", ".join(f"{r}: double" for r in READINGS)
    + ", ignition: variant, driver_id: variant>>"
)

# The same typed view plus the two bronze keys, for a single parse from raw messages.
FULL_SCHEMA = EVENT_SCHEMA.replace("struct<", "struct<vehicle_id: variant, timestamp: variant, ", 1)

SILVER_COLUMNS = ["event_id", "vehicle_id", "timestamp", "event_type", *READINGS,
                  "ignition", "driver_id", "is_valid", "validation_error", "processed_at"]

DEDUP_KEYS = ("vehicle_id", "timestamp")


def parse_events(bronze: DataFrame) -> DataFrame:
    """Typed fields from ``raw_payload``; ``vehicle_id`` and ``timestamp`` stay bronze's.

    Readings are doubles when they are JSON numbers, ignition and driver id are
    text verbatim; anything else, and non-object bodies, give null.
    """
    parsed = json_object(F.col("raw_payload"), EVENT_SCHEMA)
    return (bronze
            .withColumn("_e", parsed)
            .withColumns({
                "event_id": variant_text(F.col("_e.event_id")),
                "event_type": variant_text(F.col("_e.event_type")),
                **{r: F.col(f"_e.payload.{r}") for r in READINGS},
                "ignition": variant_text(F.col("_e.payload.ignition")),
                "driver_id": variant_text(F.col("_e.payload.driver_id")),
            })
            .drop("_e"))


def flag_invalid(events: DataFrame) -> DataFrame:
    """``is_valid`` when id, vehicle and time are present, and the first missing one as the error."""
    error = (F.when(F.col("event_id").isNull(), F.lit("Missing event_id"))
             .when(F.col("timestamp").isNull(), F.lit("Missing timestamp"))
             .when(F.col("vehicle_id").isNull(), F.lit("Missing vehicle_id")))
    return events.withColumns({
        "is_valid": F.col("event_id").isNotNull() & F.col("vehicle_id").isNotNull()
        & F.col("timestamp").isNotNull(),
        "validation_error": error,
    })


def _null_key_tiebreak(keys) -> Column:
    """Group discriminator: the sequence number for rows missing a key, else null."""
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    return F.when(missing, F.col("sequence_number"))


def deduplicate(bronze: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """One row per key: earliest ``enqueued_time``, then lowest ``sequence_number``.

    Rows missing a key are grouped by their own sequence number, which keeps
    each distinct message and folds redelivered copies.  One shuffle on the
    (high-cardinality) key and a rank; no key's rows are gathered beyond
    its own duplicates.  The window is partitioned by a single struct of the
    keys so that filters on the keys are not pushed below it, which would
    evaluate the JSON parse that produces them twice.
    """
    group = F.struct(*[F.col(k) for k in keys], _null_key_tiebreak(keys).alias("_tb"))
    w = Window.partitionBy("_group").orderBy(F.col("enqueued_time"), F.col("sequence_number"))
    return (bronze
            .withColumn("_group", group)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_group", "_rank"))


def deduplicate_stream(bronze_stream: DataFrame, keys=DEDUP_KEYS, delay: str = "10 minutes") -> DataFrame:
    """Streaming deduplication behind an event-time watermark.

    Keyed rows go through Spark's state store (evicted once the watermark
    passes); rows missing a key bypass it and are all kept.  Within one
    micro-batch Spark keeps whichever copy it meets first.
    """
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    keyed = (bronze_stream.filter(has_keys)
             .withWatermark("timestamp", delay)
             .dropDuplicates(list(keys)))
    unkeyed = bronze_stream.filter(~has_keys)
    return keyed.unionByName(unkeyed)


def to_silver(events: DataFrame, as_of) -> DataFrame:
    """Parse, flag and stamp deduplicated bronze rows into the silver trip-event shape."""
    return (flag_invalid(parse_events(events))
            .withColumn("processed_at", ts_lit(as_of))
            .select(*SILVER_COLUMNS))


def silver_batch(bronze: DataFrame, as_of) -> DataFrame:
    """Silver trip events from bronze rows in one batch (nothing is late).

    The body is parsed before the deduplication shuffle, so only typed
    columns, not raw JSON text, cross the network.  Also accepts bronze rows
    that still hold redelivered copies.
    """
    parsed = parse_events(bronze).select(
        "sequence_number", "enqueued_time", "vehicle_id", "timestamp", "event_id", "event_type",
        *READINGS, "ignition", "driver_id")
    return (flag_invalid(deduplicate(parsed))
            .withColumn("processed_at", ts_lit(as_of))
            .select(*SILVER_COLUMNS))


def silver_from_messages(messages: DataFrame, as_of, payload: dict | None = None) -> DataFrame:
    """Silver trip events straight from captured messages, parsing each body once.

    ``payload`` adds columns: it maps a key of the payload to a function that
    makes a plain column of the value found there.

    Equivalent to bronze ingest followed by :func:`silver_batch`, but the
    bronze keys and the typed fields come from a single JSON parse and the
    bronze deduplication shuffle is folded into silver's.
    """
    payload = payload or {}
    schema = FULL_SCHEMA.replace("payload: struct<", "payload: struct<" + "".join(f"{key}: variant, " for key in payload))
    parsed = json_object(body_text(F.col("body")), schema)
    rows = (messages
            .select("sequence_number", "enqueued_time", parsed.alias("_e"))
            .select("sequence_number", "enqueued_time",
                    variant_text(F.col("_e.vehicle_id")).alias("vehicle_id"),
                    iso_instant(variant_text(F.col("_e.timestamp"))).alias("timestamp"),
                    variant_text(F.col("_e.event_id")).alias("event_id"),
                    variant_text(F.col("_e.event_type")).alias("event_type"),
                    *[F.col(f"_e.payload.{r}").alias(r) for r in READINGS],
                    variant_text(F.col("_e.payload.ignition")).alias("ignition"),
                    variant_text(F.col("_e.payload.driver_id")).alias("driver_id"),
                    *[make(F.col(f"_e.payload.{key}")).alias(key) for key, make in payload.items()]))
    return (flag_invalid(deduplicate(rows))
            .withColumn("processed_at", ts_lit(as_of))
            .select(*SILVER_COLUMNS, *payload))

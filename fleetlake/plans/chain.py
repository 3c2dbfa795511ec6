"""The medallion chain as one lazy batch plan over a lake root.

Each function reads the tables it needs by name under ``root`` and returns a
DataFrame; nothing is collected or materialised, so Catalyst sees the whole
chain from the Parquet scans to the model and prunes columns and filters
through it.  Jobs that publish tables write these DataFrames with the
``streaming.sinks`` and ``operators.tables`` helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import body_text, may_hold_text
from ..operators import bronze as bronze_ops
from ..operators import control, enrich, silver, trips
from ..sources import read_messages, read_table, table_path

# Pinned clocks.  Every job takes its clock as a parameter; these defaults
# make repeated runs over the same lake give the same answer.
PIPELINE_AS_OF = "2025-03-17T00:00:00Z"


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows, one per distinct broker message."""
    return bronze_ops.bronze_ingest(read_messages(spark, root))


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Bronze-shaped rows of every delivery, redelivered copies included.

    Copies repeat the whole message, so anything computed from one row is the
    same for its copies.  Jobs that need only a few columns per message
    compute them here and then keep one row per sequence number, which
    shuffles those narrow columns instead of the message text.
    """
    return bronze_ops.bronze_rows(read_messages(spark, root), "valid_utf8")


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per ``sequence_number`` (copies are identical)."""
    return df.dropDuplicates(["sequence_number"])


def silver_events(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF, reuse: bool = False) -> DataFrame:
    """Silver trip events from all captured messages, as one batch (nothing is late).

    Reads the capture directly: the deduplication aggregate also folds
    redelivered copies, which saves bronze's separate shuffle.  Jobs that
    read silver several times pass ``reuse=True``: when the cluster names a
    shared checkpoint folder, silver is then parsed once, checkpointed there
    (which also cuts the lineage back to the raw JSON) and shared by every
    such job of the session over the same, unchanged capture.
    """
    events = silver.silver_from_messages(read_messages(spark, root), as_of)
    if not spark.sparkContext.getCheckpointDir():
        return events
    key = _shared_key(spark, root, as_of)
    shared = _SHARED.get(key)
    if shared is None and reuse:
        shared = events.checkpoint(eager=True)
        _SHARED[key] = shared
    return shared if shared is not None else events


def share_silver(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> None:
    """Parse silver once for the jobs that follow (when a shared checkpoint folder is configured)."""
    silver_events(spark, root, as_of, reuse=True)


def valid_events(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF, reuse: bool = False) -> DataFrame:
    """Silver trip events that passed validation."""
    return silver_events(spark, root, as_of, reuse).filter("is_valid")


def admitted_events(spark: SparkSession, root: str, flags: DataFrame, alert_type: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Valid events of the vehicles that an alert type's flag lets through.

    If the flag lists vehicles, only messages whose text may name one of them
    are parsed and deduplicated; copies of an event name the same vehicle.
    """
    flag = control.read_flag(flags, alert_type)
    ids = control.canary_ids(flag)
    if ids is None or _shared_key(spark, root, as_of) in _SHARED:
        return control.admitted(valid_events(spark, root, as_of), flag)
    messages = read_messages(spark, root).where(may_hold_text(body_text(F.col("body")), ids))
    return control.admitted(silver.silver_from_messages(messages, as_of).filter("is_valid"), flag)


_SHARED: dict[tuple, DataFrame] = {}


def _shared_key(spark: SparkSession, root: str, as_of) -> tuple:
    return id(spark), root, str(as_of), _fingerprint(spark, table_path(root, "telemetry_messages"))


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Total size and newest modification time of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    size, newest, count = 0, 0, 0
    while files.hasNext():
        status = files.next()
        size += status.getLen()
        newest = max(newest, status.getModificationTime())
        count += 1
    return size, newest, count


def enriched_events(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF, reuse: bool = False) -> DataFrame:
    """Silver events with weather and region."""
    return enrich.silver_enrich(silver_events(spark, root, as_of, reuse), read_table(spark, root, "weather_cells"))


def staged_trips(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF, reuse: bool = False) -> DataFrame:
    """Valid enriched events in the staging shape (``event_at``)."""
    return trips.stage_trips(enriched_events(spark, root, as_of, reuse))


def segments(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF,
             extra_previous: list[str] | None = None, reuse: bool = False) -> DataFrame:
    """Trip segments over all valid events."""
    return trips.trip_segments(staged_trips(spark, root, as_of, reuse), extra_previous=extra_previous)


def daily_stats(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF, reuse: bool = False) -> DataFrame:
    """Vehicle-day statistics over all segments."""
    return trips.daily_vehicle_stats(segments(spark, root, as_of, reuse=reuse))

"""Storage-level maintenance jobs: replay, retention, pseudonymisation, compaction and exports.

These change stored Parquet tables, so they follow three rules:

* only partitions that hold affected rows are read and rewritten (partition
  filters prune the scan, dynamic partition overwrite replaces just those);
* a table written by a stream (it has a ``_spark_metadata`` log, or the
  ledger of the silver job) is never rewritten in place, because its readers
  trust that log;
* nothing is deleted by hand: a job that must drop whole partitions writes
  the new version of the table to a new location instead.
"""

from __future__ import annotations

import math
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import as_date, midnight_before
from ..operators import bronze as bronze_ops
from ..operators import privacy, trips
from ..operators import silver as silver_ops
from ..operators.tables import cluster_table, overwrite_partitions, table_exists, upsert_partitions

DATE_PARTITIONS = ["year", "month", "day"]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def assert_not_stream_output(spark: SparkSession, path: str) -> None:
    """Refuse to rewrite a table that a streaming file sink or the streaming silver job maintains."""
    from ..streaming.jobs import LEDGER
    hpath, fs = _hadoop_fs(spark, path)
    logs = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, name) for name in ("_spark_metadata", LEDGER)]
    if any(fs.exists(log) for log in logs):
        raise ValueError(f"{path} is written by a streaming query; rewrite a copy, not the live table")


def _date_range_filter(first, last):
    """Partition predicate on (year, month, day) for UTC dates in [first, last]."""
    day = F.make_date("year", "month", "day")
    return (day >= F.lit(first)) & (day <= F.lit(last))


def replay_silver(spark: SparkSession, bronze_path: str, silver_path: str, start_date, end_date, as_of) -> int:
    """Rebuild silver for event dates in [start_date, end_date] from bronze; other dates untouched.

    Bronze is read with a partition filter on the range, the rows go through
    the same deduplication, parse and validation as the stream (in one batch,
    so nothing is late), and only the range's date partitions of silver are
    overwritten.  Rows with no event time have no date and are not replayed.
    Returns the number of rebuilt rows.
    """
    first, last = as_date(start_date), as_date(end_date)
    if table_exists(spark, silver_path):
        assert_not_stream_output(spark, silver_path)
    rows = spark.read.parquet(bronze_path).filter(_date_range_filter(first, last))
    rows = rows.filter(F.col("timestamp").isNotNull())
    rebuilt = silver_ops.silver_batch(rows.drop(*DATE_PARTITIONS), as_of)
    staged = f"{silver_path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    bronze_ops.add_date_parts(rebuilt).write.partitionBy(*DATE_PARTITIONS).parquet(staged)
    staged_rows = spark.read.parquet(staged)
    written = staged_rows.count()
    overwrite_partitions(staged_rows, silver_path, DATE_PARTITIONS)
    _remove_own(spark, staged)
    return written


def retain_into(spark: SparkSession, source_path: str, dest_path: str, as_of, years: int = 5,
                time_col: str = "timestamp") -> DataFrame:
    """Write the rows kept under retention as a new version of a date-partitioned table.

    Expired rows, and partitions left empty by their removal, are simply not
    written; the caller switches readers to ``dest_path``.  Rows without an
    event time are kept.  Run only on explicit request, per table.
    """
    if table_exists(spark, dest_path):
        raise ValueError(f"{dest_path} exists; retention writes a new table version")
    rows = spark.read.parquet(source_path)
    kept = privacy.apply_retention(rows, as_of, years, time_col)
    parts = [c for c in DATE_PARTITIONS if c in rows.columns]
    kept.write.partitionBy(*parts).parquet(dest_path)
    return spark.read.parquet(dest_path)


def anonymize_partitions(spark: SparkSession, path: str, as_of, time_col: str = "timestamp",
                         days: int = 90, salt: str = "") -> int:
    """Pseudonymise due rows in place, rewriting only date partitions older than the cut-off.

    Returns the number of partitions rewritten.  Errors propagate.
    """
    assert_not_stream_output(spark, path)
    cutoff_day = midnight_before(as_of, days).date()
    # Files written before a partition was first rewritten lack the stamp; their schemas are merged.
    table = spark.read.option("mergeSchema", "true").parquet(path)
    partition_cols = [c for c in DATE_PARTITIONS if c in table.columns] or ["date_day"]
    if partition_cols == ["date_day"]:
        old = table.filter(F.col("date_day") <= F.lit(cutoff_day))
    else:
        old = table.filter(F.make_date("year", "month", "day") <= F.lit(cutoff_day))
    due = F.col("anonymized_at").isNull() if "anonymized_at" in table.columns else F.lit(True)
    touched = old.filter(due & (F.col(time_col) < F.lit(midnight_before(as_of, days)))) \
        .select(*partition_cols).distinct()
    count = touched.count()
    if count == 0:
        return 0
    rewritten = privacy.anonymize(old.join(touched, partition_cols, "left_semi"), time_col, as_of, days, salt)
    staged = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rewritten.write.partitionBy(*partition_cols).parquet(staged)
    overwrite_partitions(spark.read.parquet(staged).select(*rewritten.columns), path, partition_cols)
    _remove_own(spark, staged)
    return count


def anonymize_bronze(spark: SparkSession, path: str, as_of, days: int = 90, salt: str = "") -> int:
    """Remove personal data from old stored messages in place, rewriting only the date partitions that hold due rows.

    Messages without an event time lie in a partition of their own and are
    judged by their arrival.  Returns the number of partitions rewritten.
    """
    assert_not_stream_output(spark, path)
    table = spark.read.option("mergeSchema", "true").parquet(path)
    due = F.coalesce("timestamp", "enqueued_time") < F.lit(midnight_before(as_of, days))
    if "anonymized_at" in table.columns:
        due = due & F.col("anonymized_at").isNull()
    touched = [tuple(r) for r in table.where(due).select(*DATE_PARTITIONS).distinct().collect()]
    if touched:
        within = F.lit(False)
        for values in touched:
            same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(DATE_PARTITIONS, values)]
            within = within | (same[0] & same[1] & same[2])
        rewritten = privacy.anonymize_messages(table.where(within), as_of, days, salt).select(
            *[c for c in table.columns if c not in (*DATE_PARTITIONS, "anonymized_at")], "anonymized_at", *DATE_PARTITIONS)
        staged = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
        rewritten.write.partitionBy(*DATE_PARTITIONS).parquet(staged)
        overwrite_partitions(spark.read.schema(rewritten.schema).parquet(staged), path, DATE_PARTITIONS)
        _remove_own(spark, staged)
    return len(touched)


def compact_into(spark: SparkSession, source_path: str, dest_path: str,
                 target_file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Rewrite a date-partitioned table into fewer, larger files clustered by vehicle and time.

    The number of output tasks follows the input size, and range
    partitioning on (date, vehicle, time) lets each date partition receive
    a few contiguous, sorted files.  Rows are unchanged; the copy goes to a
    new location.
    """
    if table_exists(spark, dest_path):
        raise ValueError(f"{dest_path} exists; compaction writes a new location")
    hpath, fs = _hadoop_fs(spark, source_path)
    size = fs.getContentSummary(hpath).getLength()
    files = max(1, math.ceil(size / target_file_bytes))
    rows = spark.read.parquet(source_path)
    clustered = cluster_table(rows, DATE_PARTITIONS, ["vehicle_id", "timestamp"], num_partitions=files)
    clustered.write.partitionBy(*DATE_PARTITIONS).parquet(dest_path)
    return spark.read.parquet(dest_path)


def export_subject_json(events: DataFrame, driver_ids: list[str], dest_path: str) -> DataFrame:
    """Write every row of the listed drivers as JSON lines for an access or portability request."""
    rows = privacy.export_subject(events, driver_ids)
    rows.write.mode("errorifexists").json(dest_path)
    return rows


def write_outbox(messages: DataFrame, outbox_path: str, batch_id: int) -> None:
    """Append push messages for the dashboard's push service, once per batch id."""
    from ..streaming.sinks import append_batch
    append_batch(messages, outbox_path, batch_id)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created in the same run."""
    hpath, fs = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def recent_trip_facts(enriched: DataFrame, as_of, days: int = 3, max_gap_s: int = 3600) -> DataFrame:
    """Trip facts of segments ending on or after midnight ``days`` before ``as_of``, from enriched events.

    Only events from one segment gap before the cut-off onward are read (a
    literal filter the Parquet reader can prune on), which is enough for the
    first segment after the cut-off to find its predecessor.
    """
    cutoff = midnight_before(as_of, days)
    window = enriched.filter(F.col("timestamp") >= F.lit(cutoff - timedelta(seconds=max_gap_s)))
    facts = trips.trip_facts(trips.trip_segments(trips.stage_trips(window), max_gap_s))
    return facts.filter(F.col("event_at") >= F.lit(cutoff))


def refresh_trip_facts(spark: SparkSession, enriched: DataFrame, facts_path: str, as_of, days: int = 3) -> None:
    """Incremental run of the trip fact table: full load the first time, then merge the last ``days``."""
    if not table_exists(spark, facts_path):
        trips.trip_facts(trips.trip_segments(trips.stage_trips(enriched))).write.partitionBy("date_day").parquet(facts_path)
        return
    upsert_partitions(spark, facts_path, recent_trip_facts(enriched, as_of, days), "event_id", "date_day")

"""Storage-level jobs: replay, retention, pseudonymisation in place, compaction and exports."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import bronze as bronze_ops
from fleetlake.operators import privacy, trips
from fleetlake.plans import maintenance, queries
from fleetlake.sources import read_messages
from fleetlake.streaming import jobs

from .conftest import lake

AS_OF = "2025-03-17T00:00:00Z"


@pytest.fixture()
def stored(spark, tmp_path):
    root = lake("sf0.001")
    bronze_path = str(tmp_path / "bronze")
    bronze_ops.bronze_ingest(read_messages(spark, root)).write.partitionBy("year", "month", "day").parquet(bronze_path)
    silver_path = str(tmp_path / "silver")
    (bronze_ops.add_date_parts(queries.silver_validate_dedup(spark, root, AS_OF))
     .write.partitionBy("year", "month", "day").parquet(silver_path))
    return root, bronze_path, silver_path


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs
                  if f.endswith(".parquet") and "_staging" not in d)


def test_replay_rewrites_only_the_range(spark, stored, tmp_path):
    root, bronze_path, silver_path = stored
    outside = [f for f in _files(silver_path) if "day=10" not in f and "day=11" not in f]
    before = {f: os.path.getmtime(f) for f in outside}
    rebuilt = maintenance.replay_silver(spark, bronze_path, silver_path, "2025-03-10", "2025-03-11",
                                        "2025-03-18T00:00:00Z")
    expected = queries.bronze_replay(spark, root, "2025-03-10", "2025-03-11", "2025-03-18T00:00:00Z")
    assert rebuilt == expected.count() > 0
    assert {f: os.path.getmtime(f) for f in outside} == before
    again = maintenance.replay_silver(spark, bronze_path, silver_path, "2025-03-10", "2025-03-11",
                                      "2025-03-18T00:00:00Z")
    assert again == rebuilt
    assert spark.read.parquet(silver_path).count() == queries.silver_validate_dedup(spark, root).count()


def test_replay_refuses_stream_output(spark, stored, tmp_path):
    _, bronze_path, _ = stored
    live = str(tmp_path / "live_silver")
    jobs.start_silver(spark, bronze_path, live, str(tmp_path / "ckpt"), as_of=AS_OF).awaitTermination()
    with pytest.raises(ValueError):
        maintenance.replay_silver(spark, bronze_path, live, "2025-03-10", "2025-03-10", AS_OF)


def test_retention_writes_a_new_version_without_empty_partitions(spark, stored, tmp_path):
    _, _, silver_path = stored
    kept = maintenance.retain_into(spark, silver_path, str(tmp_path / "silver_v2"), "2030-03-10T00:00:00Z", 5)
    src = spark.read.parquet(silver_path)
    assert kept.count() == src.filter("timestamp is null or timestamp >= timestamp'2025-03-10 00:00:00'").count()
    days = {d.split("day=")[1].split("/")[0] for d in _files(str(tmp_path / "silver_v2")) if "day=" in d}
    assert "3" not in days and "9" not in days


def test_anonymize_in_place_is_idempotent(spark, stored):
    _, _, silver_path = stored
    rewritten = maintenance.anonymize_partitions(spark, silver_path, "2025-06-10T00:00:00Z")
    assert rewritten > 0
    audit = privacy.audit_identifiers(
        spark.read.parquet(silver_path), "2025-06-10T00:00:00Z").collect()[0]
    assert audit.passed and audit.old_rows > 0
    snapshot = sorted(map(tuple, spark.read.parquet(silver_path).collect()), key=str)
    assert maintenance.anonymize_partitions(spark, silver_path, "2025-06-10T00:00:00Z") == 0
    assert sorted(map(tuple, spark.read.parquet(silver_path).collect()), key=str) == snapshot


def test_compaction_keeps_rows_and_sorts_files(spark, stored, tmp_path):
    _, bronze_path, _ = stored
    dest = str(tmp_path / "bronze_compact")
    out = maintenance.compact_into(spark, bronze_path, dest)
    src = spark.read.parquet(bronze_path)
    cols = ["sequence_number", "raw_payload"]
    assert out.count() == src.count()
    assert out.select(*cols).exceptAll(src.select(*cols)).count() == 0
    assert len(_files(dest)) <= len(_files(bronze_path))
    import pyarrow.parquet as pq
    for f in _files(dest):
        t = pq.ParquetFile(f).read(columns=["vehicle_id", "timestamp"]).to_pylist()
        keys = [((r["vehicle_id"] is None), r["vehicle_id"] or "", (r["timestamp"] is None), r["timestamp"] or 0)
                for r in t]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2], str(k[3])))


def test_subject_export_writes_json_lines(spark, stored, tmp_path):
    root, _, _ = stored
    events = queries.silver_validate_dedup(spark, root)
    some = events.filter(F.col("driver_id").isNotNull()).select("driver_id").first().driver_id
    dest = str(tmp_path / "export")
    rows = maintenance.export_subject_json(events, [some], dest)
    lines = [json.loads(l) for f in os.listdir(dest) if f.endswith(".json") for l in open(os.path.join(dest, f))]
    assert len(lines) == rows.count() > 0
    assert {l["driver_id"] for l in lines} == {some}


def test_anonymize_trip_facts_partitioned_by_date(spark, stored, tmp_path):
    root, _, _ = stored
    facts_path = str(tmp_path / "facts")
    queries.trip_facts_upsert(spark, root).write.partitionBy("date_day").parquet(facts_path)
    assert maintenance.anonymize_partitions(spark, facts_path, "2025-06-10T00:00:00Z", time_col="event_at") > 0
    audit = privacy.audit_identifiers(spark.read.parquet(facts_path), "2025-06-10T00:00:00Z", time_col="event_at")
    assert audit.collect()[0].passed


def test_outbox_written_once_per_batch(spark, stored, tmp_path):
    root, _, _ = stored
    messages = queries.alert_outbox(spark, root)
    path = str(tmp_path / "outbox")
    maintenance.write_outbox(messages, path, 7)
    maintenance.write_outbox(messages, path, 7)
    assert spark.read.parquet(path).count() == messages.count() > 0


def test_incremental_facts_equal_full_refresh(spark, tmp_path):
    root = lake("sf0.001")
    enriched = queries.silver_enrich(spark, root, AS_OF)
    path = str(tmp_path / "facts")
    early = enriched.filter(F.col("timestamp") < F.lit("2025-03-12 00:00:00").cast("timestamp"))
    maintenance.refresh_trip_facts(spark, early, path, "2025-03-12T00:00:00Z")
    maintenance.refresh_trip_facts(spark, enriched, path, "2025-03-15T06:00:00Z")
    maintenance.refresh_trip_facts(spark, enriched, path, "2025-03-17T00:00:00Z")
    stored = spark.read.parquet(path).select(*trips.TRIP_FACT_COLUMNS)
    full = queries.trip_facts_upsert(spark, root)
    # Segments before the last merge windows came from the first run over the early events;
    # every fact from 2025-03-12 on was merged from complete input.
    recent = F.col("event_at") >= F.lit("2025-03-12 00:00:00").cast("timestamp")
    assert stored.filter(recent).exceptAll(full.filter(recent)).count() == 0
    assert full.filter(recent).exceptAll(stored.filter(recent)).count() == 0
    assert stored.count() == full.count()

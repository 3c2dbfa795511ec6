"""Hand-worked edge cases: strict JSON, late captures, shared event ids, reruns on partly rewritten tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlake.operators import bronze, enrich, quality, silver
from fleetlake.plans import maintenance
from fleetlake.sources.messages import MESSAGE_SCHEMA
from fleetlake.streaming import jobs

NOON = datetime(2025, 3, 10, 12)


def _messages(spark, bodies, times=None):
    rows = [(i, "3", (times or {}).get(i, NOON), None, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _event(vehicle="VEH000042", speed="12.5", at="2025-03-10T11:00:00Z"):
    return (f'{{"event_id":"e","vehicle_id":"{vehicle}","timestamp":"{at}","event_type":"position",'
            f'"payload":{{"speed_kmh":{speed}}}}}').encode()


def test_late_message_is_captured_once_across_restarts(spark, tmp_path):
    inbox, stored, checkpoint = (str(tmp_path / x) for x in ("inbox", "bronze", "checkpoint"))
    late = NOON - timedelta(minutes=90)
    for deliveries in ([(1, NOON)], [(2, late), (1, NOON)], [(2, late), (3, late), (3, late)]):
        rows = [(n, "3", at, None, _event(vehicle=f"VEH00000{n}")) for n, at in deliveries]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        jobs.start_bronze(spark, inbox, stored, checkpoint).awaitTermination()
    assert sorted(r.sequence_number for r in spark.read.parquet(stored).collect()) == [1, 2, 3]


def test_pseudonymised_partitions_are_left_alone_on_rerun(spark, tmp_path):
    days = [datetime(2025, 3, d, 8) for d in (12, 3, 4)]
    rows = spark.createDataFrame([(f"e{i}", f"VEH00000{i}", at, 52.123, 4.567) for i, at in enumerate(days)],
                                 "event_id string, vehicle_id string, timestamp timestamp, latitude double, longitude double")
    path = str(tmp_path / "silver")
    bronze.add_date_parts(rows).write.partitionBy("year", "month", "day").parquet(path)
    as_of = "2025-06-08T00:00:00Z"
    read = lambda: sorted(tuple(r) for r in spark.read.option("mergeSchema", "true").parquet(path)
                          .select("event_id", "vehicle_id", F.col("anonymized_at").isNotNull()).collect())
    assert maintenance.anonymize_partitions(spark, path, as_of) == 2
    once = read()
    assert [len(r[1]) for r in once] == [9, 64, 64]
    assert maintenance.anonymize_partitions(spark, path, as_of) == 0
    assert read() == once


def test_region_between_boxes_is_the_default(spark):
    boxes = spark.createDataFrame([("North", 1, 52.0, 52.2, 4.0, 4.2)],
                                  "region string, priority int, min_lat double, max_lat double, min_lon double, max_lon double")
    events = spark.createDataFrame([(1, 52.1, 4.1), (2, 52.9, 4.9), (3, None, 4.1)], "n int, latitude double, longitude double")
    assert {r.n: r.region for r in enrich.enrich_region(events, boxes).collect()} == {1: "North", 2: "EU-West", 3: "EU-West"}


def test_freshness_truncates_the_age(spark):
    events = spark.createDataFrame([(NOON + timedelta(microseconds=600_000),)], "timestamp timestamp")
    assert quality.freshness(events, check_at="2025-03-10T12:00:10Z").first().age_seconds == 9


def test_scorecard_of_messages_without_times(spark):
    inputs = spark.createDataFrame([], "sequence_number long, complete boolean, is_valid boolean, enqueued_time timestamp, "
                                       "vehicle_id string, timestamp timestamp")
    assert [r.value for r in quality.quality_scorecard(inputs).collect()] == [None] * 4

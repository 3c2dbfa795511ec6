"""Streaming jobs over several availableNow runs on one checkpoint equal the batch jobs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import bronze as bronze_ops
from fleetlake.plans import queries
from fleetlake.sources import read_messages
from fleetlake.streaming import jobs

from .conftest import lake

AS_OF = "2025-03-17T00:00:00Z"


def _split_capture(spark, root, folder, parts=3):
    """Write the capture as ``parts`` files in arrival order, returned as paths to drop in one by one."""
    table = pq.read_table(f"{root}/telemetry_messages.parquet").sort_by("sequence_number")
    size = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        out.append(path)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bronze_stream_restarts_without_loss_or_repeats(spark, tmp_path, scale):
    root = lake(scale)
    staged = tmp_path / "staged"
    staged.mkdir()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    files = _split_capture(spark, root, str(staged))
    bronze_path, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt_bronze")
    for f in files:
        (inbox / f.split("/")[-1]).write_bytes(open(f, "rb").read())
        q = jobs.start_bronze(spark, str(inbox), bronze_path, ckpt)
        q.awaitTermination()
    streamed = spark.read.parquet(bronze_path)
    expected = queries.bronze_ingest(spark, root)
    assert streamed.count() == expected.count()
    assert streamed.select("sequence_number").distinct().count() == streamed.count()
    cols = ["sequence_number", "vehicle_id", "timestamp", "partition_id"]
    diff = streamed.select(*cols).exceptAll(expected.select(*cols))
    assert diff.count() == 0
    # A restart with no new input changes nothing.
    jobs.start_bronze(spark, str(inbox), bronze_path, ckpt).awaitTermination()
    assert spark.read.parquet(bronze_path).count() == expected.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_stream_single_drain_equals_batch(spark, tmp_path, scale):
    root = lake(scale)
    bronze_path = str(tmp_path / "bronze")
    bronze_ops.bronze_ingest(read_messages(spark, root)).write.partitionBy("year", "month", "day").parquet(bronze_path)
    silver_path = str(tmp_path / "silver")
    q = jobs.start_silver(spark, bronze_path, silver_path, str(tmp_path / "ckpt"), as_of=AS_OF)
    q.awaitTermination()
    streamed = spark.read.parquet(silver_path).drop("year", "month", "day")
    batch = queries.silver_validate_dedup(spark, root, AS_OF)
    assert streamed.count() == batch.count()
    # Every column shows which of several copies was kept.
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
    assert set(jobs.late_rows(spark, silver_path).values()) == {0}


def _bronze_row(seq, vehicle, ts, event_id):
    body = ('{"event_id":"%s","timestamp":"%s","vehicle_id":"%s","event_type":"position",'
            '"payload":{"latitude":52.0,"longitude":4.0,"speed_kmh":0.0,"ignition":"on"}}'
            % (event_id, ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), vehicle))
    return (seq, body, ts + timedelta(seconds=2), 0, vehicle, ts, True, ts.year, ts.month, ts.day)


def test_silver_stream_drops_rows_behind_the_watermark(spark, tmp_path):
    t = datetime(2025, 3, 5, 12, 0, tzinfo=timezone.utc)
    bronze_path = str(tmp_path / "bronze")
    first = [_bronze_row(1, "VEH000001", t, "e-1200")]
    # Made-up late rows: a repeat of the newest event, two at or behind the watermark, one inside it.
    second = [_bronze_row(2, "VEH000001", t, "e-1200b"),
              _bronze_row(3, "VEH000001", t - timedelta(minutes=11), "e-1149"),
              _bronze_row(4, "VEH000001", t - timedelta(minutes=10), "e-1150"),
              _bronze_row(5, "VEH000001", t - timedelta(minutes=9), "e-1151")]
    silver_path, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    for rows in (first, second):
        spark.createDataFrame(rows, jobs.BRONZE_SCHEMA).write.mode("append").partitionBy(
            "year", "month", "day").parquet(bronze_path)
        jobs.start_silver(spark, bronze_path, silver_path, ckpt, as_of=AS_OF).awaitTermination()
    kept = sorted(r.event_id for r in spark.read.parquet(silver_path).collect())
    assert kept == ["e-1151", "e-1200"]
    assert list(jobs.late_rows(spark, silver_path).values()) == [0, 2]


def test_idle_alert_stream_alerts_each_window_once(spark, tmp_path):
    root = lake("sf0.01")
    silver_path = str(tmp_path / "silver")
    (queries.silver_validate_dedup(spark, root, AS_OF)
     .withColumns({"year": F.year("timestamp"), "month": F.month("timestamp"), "day": F.dayofmonth("timestamp")})
     .write.partitionBy("year", "month", "day").parquet(silver_path))
    out_root, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    flags_path = f"{root}/alert_flags.parquet"

    def clock():
        return datetime(2025, 3, 17, 0, 10, tzinfo=timezone.utc)

    q = jobs.start_idle_alerts(spark, silver_path, flags_path, out_root, ckpt,
                               trigger={"availableNow": True}, clock=clock)
    q.awaitTermination()
    history = spark.read.parquet(f"{out_root}/alert_history")
    dlq = spark.read.parquet(f"{out_root}/dead_letters")
    batch = queries.idle_alert_stream(spark, root)
    assert history.count() == batch.filter("outcome = 'delivered'").count()
    assert dlq.count() == batch.filter("outcome = 'dead_letter'").count()
    # Running again over the same checkpoint raises nothing new.
    jobs.start_idle_alerts(spark, silver_path, flags_path, out_root, ckpt,
                           trigger={"availableNow": True}, clock=clock).awaitTermination()
    assert spark.read.parquet(f"{out_root}/alert_history").count() == history.count()


def _silver_by_day(spark, root):
    silver = queries.silver_validate_dedup(spark, root, AS_OF).withColumns(
        {"year": F.year("timestamp"), "month": F.month("timestamp"), "day": F.dayofmonth("timestamp")})
    days = sorted({r.day for r in silver.select("day").distinct().collect() if r.day is not None})
    return silver, days


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_idle_episode_stream_equals_batch(spark, tmp_path, scale):
    from fleetlake.streaming import detectors
    root = lake(scale)
    silver, days = _silver_by_day(spark, root)
    silver_path, out, ckpt = str(tmp_path / "silver"), str(tmp_path / "episodes"), str(tmp_path / "ckpt")
    for d in days:
        silver.filter(F.col("day") == d).write.mode("append").partitionBy("year", "month", "day").parquet(silver_path)
        detectors.start_idle_episodes(spark, silver_path, out, ckpt).awaitTermination()
    streamed = detectors.episodes_table(spark, out)
    batch = queries.idle_episodes(spark, root)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_geofence_stream_equals_batch(spark, tmp_path):
    from fleetlake.streaming import detectors
    root = lake("sf0.01")
    silver, days = _silver_by_day(spark, root)
    silver_path, out, ckpt = str(tmp_path / "silver"), str(tmp_path / "geo"), str(tmp_path / "ckpt")
    zones = spark.read.parquet(f"{root}/geofences.parquet")
    for d in days:
        silver.filter(F.col("day") == d).write.mode("append").partitionBy("year", "month", "day").parquet(silver_path)
        detectors.start_geofence_alerts(spark, silver_path, f"{root}/alert_flags.parquet", zones, out,
                                        ckpt).awaitTermination()
    streamed = spark.read.parquet(f"{out}/geofence_alerts").drop("batch_id")
    batch = queries.geofence_breach_alerts(spark, root)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_geofence_stream_knows_where_a_late_event_came_from(spark, tmp_path):
    from fleetlake.operators import geofence
    from fleetlake.streaming import detectors
    root = lake("sf0.01")
    zones = spark.read.parquet(f"{root}/geofences.parquet")
    flags = spark.createDataFrame([(geofence.GEOFENCE_ALERT, True, 100, None)],
                                  "alert_type string, enabled boolean, max_alerts_per_minute int, canary_vehicle_ids array<string>")
    # A place where a vehicle was when it entered a forbidden zone.
    breach = queries.geofence_breach_alerts(spark, root).filter(F.col("message") == geofence.ENTER_MESSAGE).first()
    silver = queries.silver_validate_dedup(spark, root, AS_OF).filter(
        (F.col("vehicle_id") == breach.vehicle_id) & (F.col("timestamp") == breach.detection_time))
    inside = silver.select("latitude", "longitude").first()
    t, out = datetime(2025, 3, 5, 12, 0), str(tmp_path / "geo")

    def run(batch_id, *minutes):
        # Made-up events of a vehicle that stays inside.
        rows = [("VEH000001", t + timedelta(minutes=m), f"e{m:03d}", *inside) for m in minutes]
        batch = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp, event_id string, latitude double, longitude double")
        detectors.geofence_batch(spark, batch, batch_id, flags, zones, out, AS_OF)

    run(0, 0, 20, 25)
    first = spark.read.parquet(f"{out}/geofence_alerts").count()
    run(1, 17, 22, 30)
    run(1, 17, 22, 30)  # retried
    run(2, 24, 31)
    assert spark.read.parquet(f"{out}/geofence_alerts").count() == first > 0
    assert spark.read.parquet(f"{out}/alert_history").count() == 1


def _shuffled(rows, minutes, seed=5, parts=6):
    """``rows`` (vehicle, time, ...) in arrival order with delays under ``minutes``, cut into batches."""
    import random
    rng = random.Random(seed)
    rows = sorted(rows, key=lambda r: r[1] + timedelta(minutes=rng.uniform(0, minutes)))
    size = -(-len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_late_events_correct_brakings_and_episodes(spark, tmp_path):
    import random
    from fleetlake.operators import driving, episodes
    from fleetlake.streaming import detectors
    rng, t = random.Random(3), datetime(2025, 3, 5, 12, 0)
    # Made-up readings of three vehicles that mostly stand still, and brake at times.
    rows = [(f"VEH00000{v}", t + timedelta(seconds=20 * i + v), f"{v}-{i:04d}", rng.choice([0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 200.0 * rng.random()]), "on")
            for v in range(3) for i in range(250)]
    schema = "vehicle_id string, timestamp timestamp, event_id string, speed_kmh double, ignition string"
    flags = spark.createDataFrame([("harsh_braking", True, 100, None)],
                                  "alert_type string, enabled boolean, max_alerts_per_minute int, canary_vehicle_ids array<string>")
    events = spark.createDataFrame(rows, schema)
    brakings, idle = driving.harsh_brakings(events, 3.0), episodes.idle_episodes(events, 3)
    out, runs = str(tmp_path / "brake"), str(tmp_path / "episodes")
    for batch_id, part in enumerate(_shuffled(rows, 9)):
        batch = spark.createDataFrame(part, schema)
        for _ in range(1 + (batch_id == 2)):  # one batch is retried
            detectors.braking_batch(spark, batch, batch_id, flags, out, AS_OF, max_drop=3.0)
            detectors.episode_batch(spark, batch, batch_id, runs, 3)
    found = detectors.detections(spark, f"{out}/braking_alerts").select(*brakings.columns)
    assert brakings.count() > 5 and sorted(map(tuple, found.collect())) == sorted(map(tuple, brakings.collect()))
    assert idle.count() > 5 and sorted(map(tuple, detectors.episodes_table(spark, runs).collect())) == sorted(map(tuple, idle.collect()))


def test_route_stream_equals_batch(spark, tmp_path):
    from fleetlake.streaming import detectors
    root = lake("sf0.001")
    silver, days = _silver_by_day(spark, root)
    silver_path, out, ckpt = str(tmp_path / "silver"), str(tmp_path / "route"), str(tmp_path / "ckpt")
    routes = spark.read.parquet(f"{root}/planned_routes.parquet")
    for d in days[:3]:
        silver.filter(F.col("day") == d).write.mode("append").partitionBy("year", "month", "day").parquet(silver_path)
    for d in days[3:]:
        silver.filter(F.col("day") == d).write.mode("append").partitionBy("year", "month", "day").parquet(silver_path)
        detectors.start_route_alerts(spark, silver_path, f"{root}/alert_flags.parquet", routes, out, ckpt,
                                     trigger={"availableNow": True}).awaitTermination()
    streamed = spark.read.parquet(f"{out}/route_alerts").drop("batch_id")
    limited = [spark.read.parquet(f"{out}/{t}").count() for t in ("alert_history", "dead_letters")]
    assert sum(limited) == streamed.count() and all(limited)
    assert spark.read.parquet(f"{out}/latency_metrics").agg(F.sum("alert_count")).first()[0] == limited[0]
    batch = queries.route_deviation_alerts(spark, root)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_idle_alert_stream_over_many_batches_alerts_each_window_once(spark, tmp_path):
    root = lake("sf0.01")
    silver, days = _silver_by_day(spark, root)
    silver_path, out_root, ckpt = str(tmp_path / "silver"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    flags_path = f"{root}/alert_flags.parquet"

    def clock():
        return datetime(2025, 3, 17, 0, 10, tzinfo=timezone.utc)

    for d in days:
        silver.filter(F.col("day") == d).write.mode("append").partitionBy("year", "month", "day").parquet(silver_path)
        jobs.start_idle_alerts(spark, silver_path, flags_path, out_root, ckpt, trigger={"availableNow": True},
                               clock=clock, max_files_per_trigger=2).awaitTermination()
    key = ["vehicle_id", "detection_time"]
    history = spark.read.parquet(f"{out_root}/alert_history").select(*key)
    dlq = spark.read.parquet(f"{out_root}/dead_letters").select(*key)
    both = history.unionByName(dlq)
    assert both.count() == both.distinct().count()
    windows = queries.idle_windows(spark, root).select("vehicle_id", F.col("window_end").alias("detection_time"))
    assert both.exceptAll(windows).count() == 0
    assert both.count() == windows.count()


def _window_counts(spark, root):
    """Window counts shaped like the streaming aggregation's output, from the batch silver table."""
    from fleetlake.operators import alerts
    ticks = queries.silver_validate_dedup(spark, root, AS_OF).filter("is_valid").filter(alerts.is_idle_tick())
    return ticks.groupBy(F.window("timestamp", "5 minutes"), "vehicle_id").count()


def test_replayed_batch_id_writes_once(spark, tmp_path):
    root = lake("sf0.001")
    flags = spark.read.parquet(f"{root}/alert_flags.parquet")
    counts = _window_counts(spark, root)
    out = str(tmp_path / "alerts")
    at = datetime(2025, 3, 17, 0, 10, tzinfo=timezone.utc)
    jobs.idle_alert_batch(spark, counts, 3, flags, out, at)
    first = spark.read.parquet(f"{out}/alert_history").count() + spark.read.parquet(f"{out}/dead_letters").count()
    jobs.idle_alert_batch(spark, counts, 3, flags, out, at)
    again = spark.read.parquet(f"{out}/alert_history").count() + spark.read.parquet(f"{out}/dead_letters").count()
    assert again == first > 0
    # A later batch with the same windows raises nothing new.
    jobs.idle_alert_batch(spark, counts, 4, flags, out, at)
    assert spark.read.parquet(f"{out}/alert_history").count() + spark.read.parquet(f"{out}/dead_letters").count() \
        == first


def test_streaming_pipeline_end_to_end(spark, tmp_path):
    """Capture -> bronze -> silver -> alerts and vehicle state, fed in three arrival-ordered parts."""
    root = lake("sf0.001")
    staged, inbox = tmp_path / "staged", tmp_path / "inbox"
    staged.mkdir()
    inbox.mkdir()
    paths = {name: str(tmp_path / name) for name in ["bronze", "silver", "state", "alerts"]}
    flags_path = f"{root}/alert_flags.parquet"

    def clock():
        return datetime(2025, 3, 17, 0, 10, tzinfo=timezone.utc)

    for f in _split_capture(spark, root, str(staged)):
        (inbox / f.split("/")[-1]).write_bytes(open(f, "rb").read())
        jobs.start_bronze(spark, str(inbox), paths["bronze"], str(tmp_path / "ck_b")).awaitTermination()
        jobs.start_silver(spark, paths["bronze"], paths["silver"], str(tmp_path / "ck_s"), as_of=AS_OF).awaitTermination()
        jobs.start_vehicle_state(spark, paths["silver"], paths["state"], str(tmp_path / "ck_v")).awaitTermination()
        jobs.start_idle_alerts(spark, paths["silver"], flags_path, paths["alerts"], str(tmp_path / "ck_a"),
                               trigger={"availableNow": True}, clock=clock).awaitTermination()
    bronze = spark.read.parquet(paths["bronze"])
    assert bronze.count() == queries.bronze_ingest(spark, root).count()
    streamed = spark.read.parquet(paths["silver"]).drop("year", "month", "day")
    batch = queries.silver_validate_dedup(spark, root, AS_OF)
    keys = ["vehicle_id", "timestamp", "event_id"]
    # Every streamed row is a batch row; the only rows missing are those dropped behind the watermark.
    assert streamed.select(*keys).exceptAll(batch.select(*keys)).count() == 0
    assert 0 <= batch.count() - streamed.count() <= sum(jobs.late_rows(spark, paths["silver"]).values())
    state = jobs.vehicle_state_table(spark, paths["state"])
    assert state.count() == streamed.filter("is_valid").select("vehicle_id").distinct().count()
    history = spark.read.parquet(f"{paths['alerts']}/alert_history")
    windows = queries.idle_windows(spark, root).select("vehicle_id", F.col("window_end").alias("detection_time"))
    assert history.select("vehicle_id", "detection_time").exceptAll(windows).count() == 0

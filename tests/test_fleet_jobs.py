"""Driving, diagnostics and dated runs: against independent SQL, and hand-worked cases with made-up readings."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from fleetlake.operators import diagnostics, driving, episodes
from fleetlake.plans import queries, reference_sql

from .conftest import assert_rows_equal, duck_run, lake, spark_rows

CASES = [
    ("harsh_braking_alerts", reference_sql.HARSH_BRAKING_ALERTS_SQL),
    ("alert_delivery", reference_sql.ALERT_DELIVERY_SQL),
    ("trip_log", reference_sql.TRIP_LOG_SQL),
    ("driver_scorecard", reference_sql.DRIVER_SCORECARD_SQL),
    ("vehicle_fault_codes", reference_sql.VEHICLE_FAULT_CODES_SQL),
    ("idle_threshold_backtest", reference_sql.IDLE_THRESHOLD_BACKTEST_SQL),
    ("device_alert_relay", reference_sql.DEVICE_ALERT_RELAY_SQL),
    ("route_progress", reference_sql.ROUTE_PROGRESS_SQL),
    ("schema_drift_profile", reference_sql.SCHEMA_DRIFT_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_reference_sql(spark, scale, name, sql):
    root = lake(scale)
    cols, expected = duck_run(root, sql)
    assert_rows_equal(spark_rows(getattr(queries, name)(spark, root).select(*cols)), expected)


UTC = timezone.utc
START = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


# ------------------------------------------------------- hand-worked cases ---

def test_braking_is_judged_between_credible_readings(spark):
    rows = [("A", at(0), "1", 80.0), ("A", at(3), "2", 50.0), ("A", at(10), "3", 80.0), ("A", at(11), "4", 200.0), ("A", at(12), "5", None),
            ("A", at(13), "6", 49.0), ("B", at(0), "7", 30.0), ("B", at(0.5), "8", 24.9), ("C", at(0), "9", 150.0)]
    events = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp, event_id string, speed_kmh double")
    found = driving.harsh_brakings(events).selectExpr("vehicle_id", "speed_before_kmh", "speed_after_kmh", "round(deceleration, 3)").collect()
    # From 80 to 50 in three seconds is no alert, to 49 is.
    assert sorted(map(tuple, found)) == [("A", 80.0, 49.0, 10.333), ("B", 30.0, 24.9, 10.2)]


def test_trips_are_unbroken_chains(spark):
    def segment(vehicle, start, end, speed, place=1.0):
        return (vehicle, at(end), f"{vehicle}{end}", at(start), place, place, place + 1, place + 1, speed, end - start, (speed or 0) / 3600 * (end - start))
    rows = [segment("A", 0, 3000, 36.0), segment("A", 3000, 6500, 0.5, 2.0), segment("A", 6500, 6500.0, None, 3.0),
            segment("A", 11000, 11060, None, 4.0), segment("B", 5, 10, -1.0)]
    rows = [(*r[:9], int(r[9]), r[10]) for r in rows]
    segments = spark.createDataFrame(rows, "vehicle_id string, event_at timestamp, event_id string, prev_event_at timestamp, prev_lat double, "
                                     "prev_lon double, latitude double, longitude double, speed_kmh double, duration_seconds long, distance_km double")
    found = {(r.vehicle_id, r.segments, r.duration_seconds, r.standstill_seconds, round(r.distance_km, 4), r.start_latitude, r.end_latitude)
             for r in driving.trip_log(segments.where("event_id != 'A6500.0'")).collect()}
    assert found == {("A", 2, 6500, 3500, round(30 + 0.5 / 3600 * 3500, 4), 1.0, 3.0), ("A", 1, 60, 0, 0.0, 4.0, 5.0), ("B", 1, 5, 5, round(-5 / 3600, 4), 1.0, 2.0)}


def test_fault_codes_follow_the_latest_list(spark):
    rows = [("V", at(0), '["A", "A", 7]'), ("V", at(9), '["B"]'), ("W", at(0), '["A", " a"]'), ("W", at(5), "[]"), ("W", at(6), '"A"'), ("W", at(7), None)]
    events = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp, list string").selectExpr("*", "parse_json(list) as v")
    events = events.select("vehicle_id", "timestamp", diagnostics.text_elements(events.v).alias("codes"))
    depots = spark.createDataFrame([("V", "north")], "vehicle_id string, home_depot string")
    found = {tuple(r[:4]) + (r.is_current,) for r in diagnostics.fault_codes(events, depots).collect()}
    assert found == {("V", "A", "north", 1, False), ("V", "B", "north", 1, True), ("W", "A", None, 1, False), ("W", " a", None, 1, False)}


def test_every_version_is_judged_on_the_ladder(spark):
    rows = [("A", at(0), 4 * 60_000_000), ("A", at(9000), 11 * 60_000_000), ("B", at(50), 6 * 60_000_000), ("B", at(90000), 5 * 60_000_000)]
    runs = spark.createDataFrame(rows, "vehicle_id string, episode_start timestamp, _duration_us long")
    found = {tuple(r) for r in episodes.threshold_backtest(runs, [("low", 3.0), ("now", 5.0), ("high", 10.0)], 5.0).collect()}
    first, second = date(2025, 3, 3), date(2025, 3, 4)
    assert found == {("low", first, 3.0, 3, 2, 1, 0), ("now", first, 5.0, 2, 2, 0, 0), ("high", first, 10.0, 1, 1, 0, 1), ("low", second, 3.0, 1, 1, 1, 0)}


# -------------------------------------------------------------- dated runs ---

@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    """Three made-up days of three vehicles that stand and drive by turns; some messages are late, repeated or broken."""
    import json
    import random
    rng, rows = random.Random(4), []
    for vehicle in range(3):
        for tick in range(0, 3 * 86400, 1500):
            for i in range(6):
                sent = at(tick + 40 * i + vehicle)
                late = rng.choice([0, 1, 2, 2, 3, 700, 90_000]) if rng.random() < 0.3 else 1
                body = {"event_id": f"{vehicle}-{tick}-{i}", "vehicle_id": f"VEH00000{vehicle}", "timestamp": sent.isoformat(), "event_type": "position",
                        "payload": {"speed_kmh": 0.0 if tick // 1500 % 2 else 60.0 + i, "ignition": "on", "latitude": 52.0, "longitude": 5.0,
                                    "fuel_level_percent": 90.0 - i}}
                text = json.dumps(body) if rng.random() > 0.02 else json.dumps(body)[:30]
                rows += [(text, sent + timedelta(seconds=late + again)) for again in ([0, 20, 80_000] if rng.random() < 0.05 else [0])]
    rows = [(n, str(n % 4), arrived, None, bytearray(text.encode())) for n, (text, arrived) in enumerate(sorted(rows, key=lambda r: r[1]))]
    root = str(tmp_path_factory.mktemp("lake"))
    spark.createDataFrame(rows, "sequence_number long, partition_id string, enqueued_time timestamp, partition_key string, body binary").coalesce(1).write.parquet(
        f"{root}/telemetry_messages.parquet")
    spark.createDataFrame([("idle_detection", True, None, 2, START)], "alert_type string, enabled boolean, canary_vehicle_ids array<string>, "
                          "max_alerts_per_minute int, updated_at timestamp").coalesce(1).write.parquet(f"{root}/alert_flags.parquet")
    spark.createDataFrame([(52, 5, "Rain")], "grid_lat long, grid_lon long, weather_lookup string").coalesce(1).write.parquet(f"{root}/weather_cells.parquet")
    return root


def duck_folder(root, sql):
    """Like ``duck_run``, over tables that Spark wrote as folders."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("telemetry_messages", "alert_flags", "weather_cells"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    found = con.execute(sql)
    return [d[0] for d in found.description], found.fetchall()


class Stopped(Exception):
    """Stands for a lost driver."""


# ------------------------------------------------- messages (all made up) ---

def captured(spark, bodies):
    rows = [(n, str(n % 2), at(60 * n), None, bytearray(body if isinstance(body, bytes) else body.encode())) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "sequence_number long, partition_id string, enqueued_time timestamp, partition_key string, body binary")


def test_fields_of_messages_at_any_depth(spark):
    from fleetlake.operators.drift import schema_drift
    deep = '{"a": [1, 2.5, "x", [null]], "schema_version": "2", "~/": {"*": true}}'
    bodies = [deep, deep, '{"payload": {"latitude": 1e999}, "schema_version": 2}', "7", '{"a": 1, "a": 2}', '{"b": {"a": 1, "a": 2}}', "{} {}", "",
              "[NaN]", b'"\xff"', '{"n": ' + "9" * 5000 + "}"]
    messages = captured(spark, bodies)
    found = {(r.schema_version, r.path, r.json_type, r.messages, r.in_contract) for r in schema_drift(messages.union(messages)).collect()}
    assert found == {
        ("2", "", "object", 2, True), ("2", "/a", "array", 2, False), ("2", "/a/*", "number", 2, False), ("2", "/a/*", "string", 2, False),
        ("2", "/a/*", "array", 2, False), ("2", "/a/*/*", "null", 2, False), ("2", "/schema_version", "string", 2, True),
        ("2", "/~0~1", "object", 2, False), ("2", "/~0~1/*", "boolean", 2, False),
        ("1.0.0", "", "object", 2, True), ("1.0.0", "/payload", "object", 1, True), ("1.0.0", "/payload/latitude", "number", 1, True),
        ("1.0.0", "/schema_version", "number", 1, False), ("1.0.0", "", "number", 1, False), ("1.0.0", "/n", "number", 1, False)}
    assert schema_drift(messages.limit(0)).count() == 0


def test_device_alerts_reach_the_history_once(spark, tmp_path):
    from fleetlake.operators import alerts
    from fleetlake.operators.bronze import bronze_ingest
    from fleetlake.streaming import jobs
    alert = '{"event_type": "alert", "event_id": "%s", "vehicle_id": "V", "timestamp": "2025-03-02T23:59:59.9Z", "payload": {"alert_code": %s}}'
    nameless = '{"event_type": "alert", "payload": 3}'
    bodies = [alert % ("a", '"SOS"'), alert % ("b", "1"), nameless, '{"event_type": "Alert", "event_id": "c"}', alert % ("a", '"late copy"'), nameless,
              nameless + " ", "alert"]
    bronze = bronze_ingest(captured(spark, bodies))
    expected = {(0, "a", "V", "SOS", 1), (1, "b", "V", None, 61), (2, None, None, None, None), (6, None, None, None, None)}
    columns = ["sequence_number", "event_id", "vehicle_id", "alert_code", "delay_seconds"]
    assert {tuple(r) for r in alerts.device_alerts(bronze).select(columns).collect()} == expected
    table, history = str(tmp_path / "bronze"), str(tmp_path / "history")
    for numbers in ((0, 1, 2), (3, 4, 5), (6, 7)):
        bronze.where(bronze.sequence_number.isin(*numbers)).write.mode("append").partitionBy("year", "month", "day").parquet(table)
        jobs.start_device_alerts(spark, table, history, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    assert sorted(map(str, spark.read.parquet(history).select(columns).collect())) == sorted(map(str, alerts.device_alerts(bronze).select(columns).collect()))


def test_personal_data_leaves_old_message_texts(spark, tmp_path):
    import hashlib
    import json
    from fleetlake.operators.bronze import bronze_ingest
    from fleetlake.operators.privacy import anonymize_messages
    from fleetlake.plans.maintenance import anonymize_bronze
    old, new = "2025-03-01T00:00:00Z", "2025-03-02T12:00:00Z"
    body = '{"vehicle_id": %s, "timestamp": "%s", "n": 1.10, "payload": {"latitude": %s, "longitude": -5.005, "driver_id": "D", "x": [1e999, {"driver_id": 1}]}}'
    bodies = [body % ('"V"', old, "52.126"), body % ("7", old, '"north"'), body % ('"V"', new, "52.126"), '{"timestamp": "%s", "payload": []}' % old,
              '{"timestamp": "%s", "vehicle_id": "W"}' % old, "broken", '{"timestamp": "%s", "payload": {"driver_id": "D", "driver_id": 5}}' % old]
    bronze = bronze_ingest(captured(spark, bodies))
    as_of = "2025-05-31T08:00:00Z"
    once = anonymize_messages(bronze, as_of)
    rows = {r.sequence_number: r for r in once.collect()}
    name = hashlib.sha256(b"V").hexdigest()
    rest = '"timestamp": "%s", "n": 1.10, "payload": {%s"longitude": -5.01, "x": [1e999, {"driver_id": 1}]}}'
    assert rows[0].raw_payload == f'{{"vehicle_id": "{name}", ' + rest % (old, '"latitude": 52.13, ')
    assert rows[1].raw_payload == "{" + rest % (old, "")
    assert (rows[0].vehicle_id, rows[0].latitude, rows[0].longitude, rows[0].driver_id) == (name, 52.13, -5.01, None)
    # Not old enough: a newer event, and a broken message that arrived later.
    assert [(rows[n].raw_payload, rows[n].anonymized_at) for n in (2, 5)] == [(bodies[2], None), (bodies[5], None)]
    assert (rows[2].driver_id, rows[2].latitude) == ("D", 52.126)
    assert rows[3].raw_payload is None and rows[3].anonymized_at is not None
    assert json.loads(rows[4].raw_payload) == {"timestamp": old, "vehicle_id": hashlib.sha256(b"W").hexdigest()}
    assert json.loads(rows[6].raw_payload) == {"timestamp": old, "payload": {}}
    assert sorted(map(str, anonymize_messages(once, as_of).collect())) == sorted(map(str, rows.values()))
    table = str(tmp_path / "bronze")
    bronze.write.partitionBy("year", "month", "day").parquet(table)
    assert anonymize_bronze(spark, table, as_of) == 1
    columns = ["sequence_number", "vehicle_id", "raw_payload", "anonymized_at"]
    stored = spark.read.option("mergeSchema", "true").parquet(table).select(columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, once.select(columns).collect()))
    assert anonymize_bronze(spark, table, as_of) == 0
    # Later the broken message, which has no event time, is due by its arrival.
    assert anonymize_bronze(spark, table, "2025-06-02T00:00:00Z") == 2
    assert spark.read.parquet(table).where("raw_payload is not null").count() == 5

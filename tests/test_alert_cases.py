"""Hand-worked cases for idle detection, limits, episodes, geofences, routes and delivery shaping."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from fleetlake.functions.jsontext import may_hold_text
from fleetlake.operators import alerts, control, episodes, geofence
from fleetlake.plans import chain
from fleetlake.sources import MESSAGE_SCHEMA, read_messages

UTC = timezone.utc
T0 = datetime(2025, 3, 5, 12, 0)
EVENT_SCHEMA = ("event_id string, vehicle_id string, timestamp timestamp, speed_kmh double, ignition string, "
                "latitude double, longitude double")


def _ticks(spark, minutes, vehicle="VEH000001", speed=0.0, ignition="on"):
    rows = [(f"{vehicle}-{m}", vehicle, T0 + timedelta(minutes=m), speed, ignition, 52.0, 4.0) for m in minutes]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _windows(df):
    return sorted((r.vehicle_id, r.window_end) for r in alerts.idle_windows(df).collect())


def test_idle_windows(spark):
    assert _windows(_ticks(spark, range(0, 5))) == [("VEH000001", T0 + timedelta(minutes=5))]
    assert _windows(_ticks(spark, range(0, 4))) == []
    assert _windows(_ticks(spark, range(3, 8))) == []
    assert _windows(_ticks(spark, range(0, 5), speed=1.0)) == []
    assert _windows(_ticks(spark, range(0, 5), ignition="ON")) == []


def test_limits_deliver_earliest_per_vehicle_and_cap_per_minute(spark):
    cands = alerts.idle_candidates(alerts.idle_windows(_ticks(spark, range(0, 10))))
    out = alerts.finalize_alerts(alerts.limit_per_minute(alerts.limit_per_vehicle(cands), 100), T0 + timedelta(hours=1))
    rows = sorted((r.detection_time, r.outcome, r.failure_reason) for r in out.collect())
    assert rows == [(T0 + timedelta(minutes=5), "delivered", None),
                    (T0 + timedelta(minutes=10), "dead_letter", "rate_limit_exceeded")]
    many = _ticks(spark, range(0, 5), "VEH000001").unionByName(_ticks(spark, range(0, 5), "VEH000002")) \
        .unionByName(_ticks(spark, range(0, 5), "VEH000003"))
    cands = alerts.idle_candidates(alerts.idle_windows(many))
    capped = alerts.finalize_alerts(alerts.limit_per_minute(alerts.limit_per_vehicle(cands), 2), T0)
    by_vehicle = {r.vehicle_id: r.failure_reason for r in capped.collect()}
    assert by_vehicle == {"VEH000001": None, "VEH000002": None, "VEH000003": "minute_limit_exceeded"}
    latency = {r.vehicle_id: r.latency_seconds for r in capped.collect()}
    assert latency["VEH000001"] == -300


def test_gate_and_canary(spark):
    flags = spark.createDataFrame(
        [("idle_detection", True, ["VEH000002"], 10), ("route_deviation", False, None, 10),
         ("geofence_breach", True, ["ALL", "VEH000009"], 10), ("speeding", True, [], 5)],
        "alert_type string, enabled boolean, canary_vehicle_ids array<string>, max_alerts_per_minute int")
    ev = _ticks(spark, [0], "VEH000001").unionByName(_ticks(spark, [0], "VEH000002"))

    def ids(df):
        return sorted(r.vehicle_id for r in df.collect())

    assert ids(control.gate_and_canary(ev, flags, "idle_detection")) == ["VEH000002"]
    assert ids(control.gate_and_canary(ev, flags, "route_deviation")) == []
    assert ids(control.gate_and_canary(ev, flags, "missing_type")) == []
    assert ids(control.gate_and_canary(ev, flags, "geofence_breach")) == ["VEH000001", "VEH000002"]
    assert ids(control.gate_and_canary(ev, flags, "speeding")) == ["VEH000001", "VEH000002"]


def _brute_episodes(rows, min_minutes):
    """Reference: walk each vehicle's events in order and cut runs of ticks."""
    out = []
    by_vehicle = {}
    for r in rows:
        by_vehicle.setdefault(r[1], []).append(r)
    for v, evs in by_vehicle.items():
        evs.sort(key=lambda r: (r[2], r[0]))
        run = []
        for r in evs + [None]:
            tick = r is not None and r[3] is not None and r[3] < 1 and r[4] == "on"
            if tick:
                run.append(r)
                continue
            if run:
                dur = run[-1][2] - run[0][2]
                if dur > timedelta(minutes=min_minutes):
                    out.append((v, run[0][2], run[-1][2], len(run), int(dur.total_seconds() // 1)))
            run = []
    return sorted(out)


@pytest.mark.parametrize("seed", [11, 12])
def test_idle_episodes_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(800):
        v = "HOT" if rnd.random() < 0.5 else f"V{rnd.randint(1, 3)}"
        t = T0 + timedelta(seconds=30 * rnd.randint(0, 2000))
        speed = rnd.choice([0.0, 0.0, 0.0, 0.5, 1.0, 30.0, None])
        ign = rnd.choice(["on", "on", "on", "off", None, "ON"])
        rows.append((f"e{i:04d}", v, t, speed, ign, 52.0, 4.0))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted(tuple(r) for r in episodes.idle_episodes(df, 5).collect())
    assert got == _brute_episodes(rows, 5)


def _py_contains(ring, lat, lon):
    inside = False
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if (a[0] > lat) != (b[0] > lat):
            x = (b[1] - a[1]) * (lat - a[0]) / (b[0] - a[0]) + a[1]
            if lon < x:
                inside = not inside
    return inside


def test_geofence_breaches(spark):
    zones = spark.createDataFrame(
        [("F1", "site", "forbidden", [(52.0, 4.0), (52.0, 4.1), (52.1, 4.1), (52.1, 4.0), (52.0, 4.0)]),
         ("M1", "area", "mandatory", [(51.0, 3.0), (51.0, 6.0), (53.0, 6.0), (53.0, 3.0)]),
         ("X1", "bad", "forbidden", [(52.0, 4.0), (52.05, 4.05)]), ("X2", "none", "forbidden", None)],
        "zone_id string, zone_name string, kind string, ring array<struct<lat:double,lon:double>>")
    path = [(52.05, 4.05), (52.2, 4.2), (52.06, 4.06), (54.0, 4.0), (54.0, 4.1), (52.5, 4.5)]
    rows = [(f"e{i}", "VEH000001", T0 + timedelta(minutes=i), 0.0, "on", la, lo) for i, (la, lo) in enumerate(path)]
    out = sorted((r.zone_id, r.message, r.detection_time) for r in
                 geofence.geofence_breaches(spark.createDataFrame(rows, EVENT_SCHEMA), zones).collect())
    assert out == [("F1", "Vehicle entered forbidden zone", T0),
                   ("F1", "Vehicle entered forbidden zone", T0 + timedelta(minutes=2)),
                   ("M1", "Vehicle left mandatory zone", T0 + timedelta(minutes=3))]


def _py_route_distance(lat, lon, pts):
    r = 6371000.0
    c = math.cos(math.radians(lat))

    def proj(la, lo):
        return (r * math.radians(lo) * c, r * math.radians(la))

    px, py = proj(lat, lon)
    legs = [(pts[0], pts[0])] if len(pts) == 1 else list(zip(pts, pts[1:]))
    best = float("inf")
    for a, b in legs:
        ax, ay = proj(*a)
        bx, by = proj(*b)
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
        best = min(best, math.hypot(px - (ax + t * dx), py - (ay + t * dy)))
    return best


def test_route_deviation_matches_python(spark):
    routes = spark.createDataFrame(
        [("VEH000001", "R1", 30, 52.02, 4.05), ("VEH000001", "R1", 10, 52.0, 4.0), ("VEH000001", "R1", 20, 52.01, 4.0),
         ("VEH000001", "R1", 20, 52.01, 4.0), ("VEH000001", "R1", 40, None, 4.1),
         ("VEH000002", "R2", 1, 51.0, 5.0)],
        "vehicle_id string, route_id string, seq int, lat double, lon double")
    rnd = random.Random(3)
    rows = []
    for i in range(200):
        v = rnd.choice(["VEH000001", "VEH000002", "VEH000003"])
        rows.append((f"e{i}", v, T0 + timedelta(seconds=i), 10.0, "on",
                     52.0 + rnd.uniform(-0.02, 0.04) if v != "VEH000002" else 51.0 + rnd.uniform(-0.01, 0.01),
                     4.0 + rnd.uniform(-0.02, 0.08) if v != "VEH000002" else 5.0 + rnd.uniform(-0.01, 0.01)))
    got = {r.detection_time: r.distance_m for r in
           geofence.route_deviations(spark.createDataFrame(rows, EVENT_SCHEMA), routes, 500.0).collect()}
    pts = {"VEH000001": [(52.0, 4.0), (52.01, 4.0), (52.02, 4.05)], "VEH000002": [(51.0, 5.0)]}
    expected = {}
    for r in rows:
        if r[1] in pts:
            d = _py_route_distance(r[5], r[6], pts[r[1]])
            if d > 500.0:
                expected[r[2]] = d
    assert set(got) == set(expected)
    for k in got:
        assert got[k] == pytest.approx(expected[k], rel=1e-9)


def test_outbox_and_serving_set(spark):
    feed = spark.createDataFrame(
        [("idle_detection", "VEH000001", "Vehicle idle > 5 min", T0, T0 + timedelta(minutes=1), None),
         ("geofence_breach", "VEH000002", "Vehicle left mandatory zone", T0, T0 - timedelta(days=2), "M1")],
        "alert_type string, vehicle_id string, message string, detection_time timestamp, "
        "alert_timestamp timestamp, source_key string")
    out = alerts.alert_outbox(feed).orderBy("vehicle_id").collect()
    msg = json.loads(out[0].payload_json)
    assert out[0].target == "newAlert"
    assert msg["target"] == "newAlert" and len(msg["arguments"]) == 1
    assert msg["arguments"][0]["detection_time"] == "2025-03-05T12:00:00.000000Z"
    assert msg["arguments"][0]["vehicle_id"] == "VEH000001"
    assert alerts.alert_outbox(feed.limit(0)).count() == 0
    active = alerts.active_alerts(feed, T0 + timedelta(hours=1)).collect()
    assert [r.vehicle_id for r in active] == ["VEH000001"]
    assert alerts.active_alerts(feed, T0 + timedelta(days=5)).count() == 0


def test_mutes_apply_at_detection_time(spark):
    hist = spark.createDataFrame(
        [("VEH000001", "idle_detection", "m", T0), ("VEH000002", "idle_detection", "m", T0),
         ("VEH000003", "idle_detection", "m", T0)],
        "vehicle_id string, alert_type string, message string, detection_time timestamp")
    muted = spark.createDataFrame(
        [("VEH000001", T0 - timedelta(hours=1), None), ("VEH000001", T0 - timedelta(hours=1), None),
         ("VEH000002", T0 - timedelta(hours=2), T0), ("VEH000003", T0 + timedelta(seconds=1), None)],
        "vehicle_id string, muted_at timestamp, muted_until timestamp")
    kept = sorted(r.vehicle_id for r in alerts.mute_vehicles(hist, muted).collect())
    assert kept == ["VEH000002", "VEH000003"]


def test_zone_dwell(spark):
    zones = spark.createDataFrame(
        [("D1", "depot", "mandatory", [(52.0, 4.0), (52.0, 4.1), (52.1, 4.1), (52.1, 4.0)])],
        "zone_id string, zone_name string, kind string, ring array<struct<lat:double,lon:double>>")
    inside, outside = (52.05, 4.05), (53.0, 5.0)
    path = [(0, inside), (1, inside), (3, inside), (4, outside), (5, inside), (125, inside)]
    rows = [(f"e{i}", "VEH000001", T0 + timedelta(minutes=m), 0.0, "on", p[0], p[1]) for i, (m, p) in enumerate(path)]
    out = geofence.zone_dwell(spark.createDataFrame(rows, EVENT_SCHEMA), zones).collect()
    assert [(r.zone_id, r.dwell_seconds, r.visits) for r in out] == [("D1", 180, 2)]


def test_kill_switch_volume_zero_fill(spark):
    from fleetlake.operators import monitoring
    metrics = spark.createDataFrame(
        [("idle_detection", 1.0, 1, 1, 3, T0 - timedelta(minutes=10)),
         ("idle_detection", 1.0, 1, 1, 2, T0 - timedelta(minutes=10, seconds=-20))],
        "alert_type string, avg_latency double, p95_latency bigint, max_latency bigint, alert_count bigint, "
        "log_time timestamp")
    sparse = monitoring.kill_switch_volume(metrics, "idle_detection", T0).collect()
    assert [(r.minute_start, r.alerts_sent) for r in sparse] == [(T0 - timedelta(minutes=10), 5)]
    filled = monitoring.kill_switch_volume(metrics, "idle_detection", T0, zero_fill=True).collect()
    assert len(filled) == 61 and sum(r.alerts_sent for r in filled) == 5
    assert {r.minute_start: r.alerts_sent for r in filled}[T0 - timedelta(minutes=10)] == 5


def test_latency_breach_needs_two_adjacent_windows(spark):
    from fleetlake.operators import monitoring
    rollup = spark.createDataFrame(
        [(T0, "idle_detection", 20), (T0 + timedelta(minutes=5), "idle_detection", 15),
         (T0 + timedelta(minutes=15), "idle_detection", 30), (T0 + timedelta(minutes=20), "idle_detection", 10),
         (T0 + timedelta(minutes=5), "route_deviation", 50)],
        "window_start timestamp, alert_type string, p95_latency_s bigint")
    out = [(r.alert_type, r.window_start, r.p95_latency_s, r.previous_p95_latency_s)
           for r in monitoring.latency_breach(rollup, 10).collect()]
    assert out == [("idle_detection", T0 + timedelta(minutes=5), 15, 20)]


def test_noisiest_vehicles_ranks_with_ties_by_id(spark):
    from fleetlake.operators import monitoring
    dlq = spark.createDataFrame(
        [("B", T0), ("A", T0), ("B", T0), ("A", T0), ("C", T0), ("D", T0 - timedelta(days=3))],
        "vehicle_id string, dlq_ingest_time timestamp")
    out = [(r.rank, r.vehicle_id, r.blocked_count) for r in monitoring.noisiest_vehicles(dlq, T0, k=2).collect()]
    assert out == [(1, "A", 2), (2, "B", 2)]


def test_only_messages_that_may_name_an_admitted_vehicle_are_parsed(spark, tmp_path):
    # Made-up messages: a plain id, one written with an escape, and other vehicles.
    bodies = ['{"event_id":"a","timestamp":"2025-03-10T08:00:00Z","vehicle_id":"VEH000002"}',
              '{"event_id":"b","timestamp":"2025-03-10T08:01:00Z","vehicle_id":"\\u0056EH000002"}',
              '{"event_id":"c","timestamp":"2025-03-10T08:02:00Z","vehicle_id":"VEH000003"}',
              '{"event_id":"VEH000002","timestamp":"2025-03-10T08:03:00Z","vehicle_id":"VEH000004"}']
    rows = [(i, "0", T0, None, body.encode()) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "telemetry_messages.parquet"))
    flags = spark.createDataFrame([("route_deviation", True, ["VEH000002"], 10)], control.FLAG_SCHEMA)
    events = chain.admitted_events(spark, str(tmp_path), flags, "route_deviation")
    assert sorted(r.event_id for r in events.collect()) == ["a", "b"]
    text = F.col("body").cast("string")
    kept = read_messages(spark, str(tmp_path)).where(may_hold_text(text, ["VEH000002"]))
    assert sorted(r.sequence_number for r in kept.collect()) == [0, 1, 3]


def test_idle_runs_read_the_events_once(spark, tmp_path):
    # Made-up ticks across hours, with a drive between two of the stretches.
    ticks = _ticks(spark, [0, 30, 59, 61, 200, 260]).union(_ticks(spark, [100], speed=30.0))
    ticks.write.parquet(str(tmp_path / "events"))
    runs = episodes.idle_runs(spark.read.parquet(str(tmp_path / "events")))
    assert sorted((r.episode_start, r.episode_end, r.ticks) for r in runs.collect()) == [
        (T0, T0 + timedelta(minutes=61), 4), (T0 + timedelta(minutes=200), T0 + timedelta(minutes=260), 2)]
    assert runs._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1

"""Hand-worked cases for segments, daily statistics, weather and the ordered per-vehicle operators."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import enrich, sequence, trips

UTC = timezone.utc


def _staged(spark, rows):
    schema = ("event_id string, vehicle_id string, event_at timestamp, event_type string, latitude double, "
              "longitude double, speed_kmh double, heading double, fuel_level_percent double, "
              "weather_condition string, region string, processed_at timestamp")
    return spark.createDataFrame(rows, schema)


def _row(eid, t, speed, fuel, vehicle="VEH000001"):
    return (eid, vehicle, t, "position", 52.0, 4.0, speed, 0.0, fuel, "Unknown", "EU-West", t)


def test_segment_table(spark):
    day = datetime(2025, 3, 4, tzinfo=UTC)
    def at(h, m, s=0):
        return day.replace(hour=h, minute=m, second=s)

    rows = [_row("e1", at(10, 0), 50.0, 80.0), _row("e2", at(10, 1), 60.0, 79.0),
            _row("e3", at(10, 2), None, 78.0), _row("e4", at(10, 3), 150.0, 77.0),
            _row("e5", at(10, 4), 180.0, 76.0), _row("e6", at(11, 4), 40.0, 95.0),
            _row("e7", at(12, 3, 59), 36.0, 90.0)]
    segs = trips.trip_segments(_staged(spark, rows)).orderBy("event_at").collect()
    assert [s.event_id for s in segs] == ["e2", "e3", "e4", "e5", "e7"]
    assert [s.duration_seconds for s in segs] == [60, 60, 60, 60, 3599]
    assert [round(s.distance_km, 6) for s in segs] == [1.0, 0.0, 2.5, 3.0, 35.99]
    assert [s.segment_qa_status for s in segs] == ["valid", "valid", "valid", "invalid_teleportation_error", "valid"]
    daily = trips.daily_vehicle_stats(trips.trip_segments(_staged(spark, rows))).collect()
    assert len(daily) == 1
    d = daily[0]
    assert d.vehicle_day_id == "VEH000001_2025-03-04"
    assert d.total_events == 5
    assert d.total_distance_km == pytest.approx(42.49)
    assert d.total_drive_hours == pytest.approx(3839 / 3600)
    assert d.avg_speed_kmh == pytest.approx(106.5)
    assert d.max_speed_kmh == 180.0
    assert d.est_fuel_consumed_percent == pytest.approx(14.0)


def test_weather_cells(spark):
    grid = spark.createDataFrame(
        [(52, 4, "Rainy"), (52, 5, "Cloudy"), (51, 4, "Sunny"), (51, 5, "Stormy"), (51, 5, "Stormy"),
         (50, 4, None)], "grid_lat bigint, grid_lon bigint, weather_lookup string")
    events = spark.createDataFrame(
        [("a", 52.3676, 4.9041), ("b", 51.49, 4.5), ("c", 52.5, 4.0), ("d", None, 4.0), ("e", 50.2, 3.6),
         ("f", -0.5, 4.0)], "event_id string, latitude double, longitude double")
    out = {r.event_id: r.weather_condition for r in enrich.enrich_weather(events, grid).collect()}
    assert out == {"a": "Cloudy", "b": "Stormy", "c": "Unknown", "d": "Unknown", "e": "Unknown", "f": "Unknown"}


def test_region_boxes_pick_lowest_priority(spark):
    regions = spark.createDataFrame(
        [("wide", 9, 49.0, 54.0, 2.0, 8.0), ("inner", 1, 51.8, 52.6, 4.0, 5.3), ("tie_b", 1, 51.8, 52.1, 3.9, 4.6),
         ("edge", 2, 53.0, 53.5, 5.0, 6.0)],
        "region string, priority int, min_lat double, max_lat double, min_lon double, max_lon double")
    events = spark.createDataFrame(
        [("a", 52.0, 4.2), ("b", 52.3, 5.0), ("c", 50.0, 3.0), ("d", 53.5, 6.0), ("e", 10.0, 10.0), ("f", None, 4.0)],
        "event_id string, latitude double, longitude double")
    out = {r.event_id: r.region for r in enrich.enrich_region(events, regions).collect()}
    assert out == {"a": "inner", "b": "inner", "c": "wide", "d": "edge", "e": "EU-West", "f": "EU-West"}


def _random_events(spark, seed, n=600):
    rnd = random.Random(seed)
    base = datetime(2025, 3, 3, tzinfo=UTC)
    rows = []
    for i in range(n):
        # One hot vehicle, several quiet ones, gaps from seconds to days, and tied times.
        vehicle = "HOT" if rnd.random() < 0.4 else f"V{rnd.randint(1, 6)}"
        t = base + timedelta(seconds=rnd.choice([rnd.randint(0, 7200), rnd.randint(0, 5 * 86400)]))
        value = None if rnd.random() < 0.3 else float(rnd.randint(0, 100))
        rows.append((f"e{i:04d}", vehicle, t, value))
    rows.append(("e9998", "HOT", rows[0][2], 1.0))
    return spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp, value double")


@pytest.mark.parametrize("seed", [1, 2])
def test_with_previous_equals_plain_window(spark, seed):
    df = _random_events(spark, seed)
    w = Window.partitionBy("vehicle_id").orderBy("ts", "event_id")
    expected = df.select("event_id", F.lag("ts").over(w).alias("prev_ts"), F.lag("value").over(w).alias("prev_value"))
    got = sequence.with_previous(df, "vehicle_id", "ts", "event_id", ["value"], bucket_seconds=1800)
    got = got.select("event_id", "prev_ts", "prev_value")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("seed", [3, 4])
def test_recent_previous_equals_plain_window_within_horizon(spark, seed):
    df = _random_events(spark, seed)
    w = Window.partitionBy("vehicle_id").orderBy("ts", "event_id")
    gap = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    expected = (df.select("event_id", "ts", F.lag("ts").over(w).alias("prev_ts"))
                .filter(F.col("prev_ts").isNotNull() & (gap < 3600)).select("event_id", "prev_ts"))
    got = (sequence.with_recent_previous(df, "vehicle_id", "ts", "event_id", [], 3600)
           .filter(F.col("prev_ts").isNotNull() & (gap < 3600)).select("event_id", "prev_ts"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("seed", [5])
def test_carry_forward_equals_plain_window(spark, seed):
    df = _random_events(spark, seed)
    w = Window.partitionBy("vehicle_id").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("event_id", F.last("value", ignorenulls=True).over(w).alias("carried"))
    got = sequence.carry_forward(df, "vehicle_id", "ts", "event_id", "value", "carried", bucket_seconds=1800)
    assert sorted(map(tuple, got.select("event_id", "carried").collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)


def test_fuel_consumption_counts_refuels(spark):
    t0 = datetime(2025, 3, 4, 10, tzinfo=UTC)
    rows = [("a", "V", t0, 80.0), ("b", "V", t0 + timedelta(minutes=1), 78.0),
            ("c", "V", t0 + timedelta(minutes=2), 81.0), ("d", "V", t0 + timedelta(minutes=3), 95.0),
            ("e", "V", t0 + timedelta(days=1), 90.0), ("f", "V", t0 + timedelta(days=1, minutes=1), None)]
    df = spark.createDataFrame(rows, "event_id string, vehicle_id string, timestamp timestamp, fuel_level_percent double")
    out = {str(r.date_day): r for r in trips.fuel_consumption(df, 5.0).collect()}
    first, second = out["2025-03-04"], out["2025-03-05"]
    assert (first.pairs, first.consumed_percent, first.refuel_count, first.refuelled_percent) == (3, 2.0, 1, 14.0)
    assert (second.pairs, second.consumed_percent, second.refuel_count) == (1, 5.0, 0)


def test_broadcast_only_under_the_measured_limits(spark):
    from fleetlake.functions.broadcast import measure, small
    df = spark.range(100).withColumn("payload", F.lit("x" * 100))
    rows, size = measure(df)
    assert rows == 100 and size > 100 * 100
    hinted = small(df)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in small(df, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in small(df, max_bytes=1000)._jdf.queryExecution().analyzed().toString().lower()


@pytest.mark.parametrize("seed", [6])
def test_running_total_equals_plain_window(spark, seed):
    df = _random_events(spark, seed).withColumn("one", F.when(F.col("value").isNull(), 0).otherwise(1))
    w = Window.partitionBy("vehicle_id").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("event_id", F.sum("one").over(w).alias("total"))
    got = sequence.running_total(df, "vehicle_id", "ts", "event_id", "one", "total", bucket_seconds=1800)
    assert sorted(map(tuple, got.select("event_id", "total").collect())) == sorted(map(tuple, expected.collect()))


def test_fleet_reports_on_hand_rows(spark):
    from datetime import date

    from fleetlake.operators import reports
    daily = spark.createDataFrame(
        [("A_2025-03-04", "A", date(2025, 3, 4), 10.0, 50.0), ("B_2025-03-04", "B", date(2025, 3, 4), 5.0, None),
         ("A_2025-03-05", "A", date(2025, 3, 5), 2.0, 30.0)],
        "vehicle_day_id string, vehicle_id string, date_day date, total_distance_km double, avg_speed_kmh double")
    kpis = [(str(r.date_day), r.vehicles, r.total_km, r.avg_speed_kmh) for r in reports.fleet_daily_kpis(daily).collect()]
    assert kpis == [("2025-03-05", 1, 2.0, 30.0), ("2025-03-04", 2, 15.0, 50.0)]
    t = datetime(2025, 3, 4, 23, 59, 59, tzinfo=UTC)
    facts = spark.createDataFrame(
        [("A", t, 10.0, 52.05, 4.05), ("A", t + timedelta(seconds=1), None, 52.05, 4.05),
         ("B", t, 30.0, 52.05, 4.15), ("C", t, 20.0, None, 4.0)],
        "vehicle_id string, event_at timestamp, speed_kmh double, latitude double, longitude double")
    hours = [(r.hour_of_day, r.facts, r.avg_speed_kmh) for r in reports.speed_by_hour(facts).collect()]
    assert hours == [(0, 1, None), (23, 3, 20.0)]
    cells = [(r.cell_lat, r.cell_lon, r.events, r.vehicles) for r in reports.event_hotspots(facts).collect()]
    assert cells == [(520, 40, 2, 1), (520, 41, 1, 1)]

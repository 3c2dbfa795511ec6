"""Hand-worked cases for the event contract, privacy jobs, costs and control tables."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import bronze, control, costs, privacy, silver


def test_only_whole_objects_give_keys_and_fields(spark):
    whole = '{"vehicle_id": "V", "timestamp": "2025-03-04T00:00:00Z", "event_id": "e"}'
    bodies = [whole, f" {whole}\n", whole + "]", whole + "] x", whole + ", 1", f"[{whole}]", whole + whole]
    rows = [(i, "0", datetime(2025, 3, 4), None, bytearray(b.encode())) for i, b in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "sequence_number long, partition_id string, enqueued_time timestamp, partition_key string, body binary")
    found = silver.parse_events(bronze.bronze_rows(messages)).collect()
    assert {r.sequence_number for r in found if r.vehicle_id == "V" and r.event_id == "e" and r.timestamp} == {0, 1}
    assert all(r.vehicle_id is None and r.event_id is None and r.timestamp is None for r in found if r.sequence_number > 1)


def test_anonymize_cutoff_and_idempotence(spark):
    as_of = "2024-04-15T08:00:00Z"
    cutoff = datetime(2024, 1, 16)
    rows = [("a", "VEH000001", cutoff, 52.123456, 4.987654), ("b", "VEH000002", cutoff - timedelta(seconds=1), 1.005, -2.675),
            ("c", None, cutoff - timedelta(days=10), None, 4.5), ("d", "VEH000004", None, 1.23456, 1.0)]
    df = spark.createDataFrame(rows, "event_id string, vehicle_id string, timestamp timestamp, latitude double, longitude double")
    before = privacy.audit_identifiers(df, as_of).collect()[0]
    assert (before.old_rows, before.bad_identifier_rows, before.passed) == (2, 1, False)
    once = privacy.anonymize(df, "timestamp", as_of)
    got = {r.event_id: r for r in once.collect()}
    assert got["a"].vehicle_id == "VEH000001" and got["a"].anonymized_at is None
    assert len(got["b"].vehicle_id) == 64 and got["b"].latitude == 1.01 and got["b"].longitude == -2.68
    assert got["c"].vehicle_id is None and got["c"].anonymized_at is not None
    assert got["d"].anonymized_at is None
    twice = privacy.anonymize(once, "timestamp", as_of)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    after = privacy.audit_identifiers(once, as_of).collect()[0]
    assert after.passed


def test_generalize_is_idempotent(spark):
    as_of = "2024-04-15"
    rows = [("a", datetime(2024, 1, 1, 10, 37, 12), 52.12345, -4.98765, "DRV1"),
            ("b", datetime(2024, 4, 1, 10, 37, 12), 52.12345, 4.98765, "DRV2")]
    df = spark.createDataFrame(rows, "event_id string, timestamp timestamp, latitude double, longitude double, driver_id string")
    once = privacy.generalize(df, as_of)
    got = {r.event_id: r for r in once.collect()}
    assert (got["a"].latitude, got["a"].longitude, got["a"].driver_id) == (52.123, -4.988, None)
    assert got["a"].timestamp == datetime(2024, 1, 1, 10)
    assert got["b"].latitude == 52.12345 and got["b"].driver_id == "DRV2"
    twice = privacy.generalize(once, as_of)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_retention_and_opt_outs(spark):
    rows = [("a", datetime(2025, 3, 9, 23, 59), "D1"), ("b", datetime(2025, 3, 10), "D1"), ("c", None, "D2"),
            ("d", datetime(2025, 3, 12), "D2"), ("e", datetime(2025, 3, 13), None)]
    df = spark.createDataFrame(rows, "event_id string, timestamp timestamp, driver_id string")
    kept = sorted(r.event_id for r in privacy.apply_retention(df, "2030-03-10T00:00:00Z", 5).collect())
    assert kept == ["b", "c", "d", "e"]
    opt = spark.createDataFrame([("D2", datetime(2025, 3, 12), "portal"), ("D2", datetime(2025, 3, 20), "mail")],
                                "driver_id string, opted_out_at timestamp, channel string")
    kept = sorted(r.event_id for r in privacy.exclude_opt_outs(df.filter("timestamp is not null"), opt).collect())
    assert kept == ["a", "b", "e"]
    assert sorted(r.event_id for r in privacy.export_subject(df, ["D1", "nobody"]).collect()) == ["a", "b"]


def _usage(spark, daily):
    rows = [(f"r{i}", d, "production", "JOBS", Decimal(str(q)), Decimal("1.00"), (job, None, None))
            for i, (d, q, job) in enumerate(daily)]
    return spark.createDataFrame(rows, "record_id string, usage_date date, environment string, sku_name string, "
                                       "usage_quantity decimal(18,2), list_price decimal(18,2), "
                                       "usage_metadata struct<job_id:string,cluster_id:string,warehouse_id:string>")


def test_cost_anomaly_thresholds(spark):
    start = date(2025, 1, 1)
    for value, status in [(120, "Normal"), (121, "Medium Warning"), (150, "Medium Warning"), (151, "High Anomaly")]:
        days = [(start + timedelta(days=i), 100, "j") for i in range(7)] + [(start + timedelta(days=9), value, "j")]
        out = {r.usage_date: r for r in costs.cost_anomalies(_usage(spark, days), start + timedelta(days=9), 60).collect()}
        assert out[start + timedelta(days=9)].status == status
        assert out[start].status == "Normal" and out[start].avg_7d is None


def test_costliest_jobs_and_budget(spark):
    d = date(2025, 3, 10)
    usage = _usage(spark, [(d, 5, "b"), (d, 5, "a"), (d, 3, "c"), (d, 2, None), (date(2024, 3, 10), 100, "z")])
    top = [(r.rank, r.job_id) for r in costs.costliest_jobs(usage, d, k=2).collect()]
    assert top == [(1, "a"), (2, "b")]
    burn = costs.budget_burn(usage, d).collect()[0]
    assert burn.current_spend == Decimal("15.0000") and burn.burn_percent == pytest.approx(0.75)
    budgets = spark.createDataFrame([("production", Decimal("10.00"), "EUR"), ("development", Decimal("5.00"), "EUR")],
                                    "environment string, monthly_budget decimal(18,2), currency string")
    status = {r.environment: r for r in costs.budget_status(usage, budgets, d).collect()}
    assert status["production"].reached_100 and status["production"].forecast == pytest.approx(15 / 10 * 31)
    assert status["development"].spend == 0 and not status["development"].reached_80


def test_seed_config_and_kill_switch(spark):
    flags = spark.createDataFrame([("idle_detection", False, None, 5, datetime(2025, 1, 1))],
                                  "alert_type string, enabled boolean, canary_vehicle_ids array<string>, "
                                  "max_alerts_per_minute int, updated_at timestamp")
    seeded = control.seed_config(flags, control.default_flag_seeds(spark, "2025-03-01"), "alert_type")
    rows = {r.alert_type: r for r in seeded.collect()}
    assert set(rows) == {"idle_detection", "route_deviation", "geofence_breach", "speeding"}
    assert rows["idle_detection"].enabled is False and rows["idle_detection"].max_alerts_per_minute == 5
    again = control.seed_config(seeded, control.default_flag_seeds(spark, "2025-03-02"), "alert_type")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, seeded.collect()), key=str)
    off = {r.alert_type: r for r in control.disable_alert(seeded, "speeding", "2025-03-03").collect()}
    assert off["speeding"].enabled is False and off["speeding"].updated_at == datetime(2025, 3, 3)
    assert off["geofence_breach"].updated_at == rows["geofence_breach"].updated_at


def test_logic_version_assignment(spark):
    versions = spark.createDataFrame(
        [("idle_detection_threshold", "v1", True, '{"min_duration_minutes": 5}', "ALL", datetime(2025, 1, 1), None),
         ("idle_detection_threshold", "v2", True, '{"min_duration_minutes": 4}', "ALL", datetime(2025, 3, 1), datetime(2025, 3, 5)),
         ("idle_detection_threshold", "v3-c", True, '{"min_duration_minutes": 3}', "CANARY", datetime(2025, 2, 1), None),
         ("idle_detection_threshold", "v9", False, '{"min_duration_minutes": 1}', "ALL", datetime(2025, 3, 1), None)],
        "feature_name string, version string, is_active boolean, parameters_json string, target_audience string, "
        "valid_from timestamp, valid_to timestamp")
    flags = spark.createDataFrame([("idle_detection", True, ["VEH000002", "ALL"], 5)],
                                  "alert_type string, enabled boolean, canary_vehicle_ids array<string>, max_alerts_per_minute int")
    events = spark.createDataFrame(
        [("a", "VEH000001", datetime(2025, 3, 2)), ("b", "VEH000001", datetime(2025, 3, 5)),
         ("c", "VEH000002", datetime(2025, 3, 2)), ("d", "VEH000001", datetime(2024, 12, 1))],
        "event_id string, vehicle_id string, timestamp timestamp")
    got = {r.event_id: r.version for r in control.apply_logic_version(events, versions, flags).collect()}
    assert got == {"a": "v2", "b": "v1", "c": "v3-c", "d": None}
    active = control.active_logic_version(versions, "idle_detection_threshold").collect()
    assert [r.version for r in active] == ["v2"]


def test_cost_per_event_without_events_and_anomaly_filter_after_window(spark):
    d = date(2025, 3, 10)
    usage = _usage(spark, [(d, 2, "a"), (d + timedelta(days=1), 3, "a")])
    events = spark.createDataFrame([("e1", datetime(2025, 3, 10, 12))], "event_id string, timestamp timestamp")
    out = {r.usage_date: r for r in costs.cost_per_event(usage, events).collect()}
    assert out[d].events == 1 and out[d].cost_per_event == pytest.approx(2.0) and out[d].within_target is False
    later = out[d + timedelta(days=1)]
    assert later.events == 0 and later.cost_per_event is None and later.within_target is None
    # The 7-row mean is computed over all billed days before the 30-day filter.
    days = [(date(2025, 1, 1) + timedelta(days=i), 100, "a") for i in range(7)] + [(date(2025, 3, 1), 160, "a")]
    rows = costs.cost_anomalies(_usage(spark, days), date(2025, 3, 10)).collect()
    assert [(r.usage_date, r.status) for r in rows] == [(date(2025, 3, 1), "High Anomaly")]
    assert rows[0].avg_7d == pytest.approx(100.0)

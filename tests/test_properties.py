"""Property tests: idempotence, conservation of rows, and balanced partitioning of per-vehicle work."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.operators import alerts, privacy, silver
from fleetlake.plans import queries

from .conftest import lake

T0 = datetime(2025, 3, 5, 12, 0)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["V1", "V2", None]), st.integers(0, 20), st.integers(0, 5)),
    min_size=1, max_size=40)


def _bronze(spark, rows):
    data = [(i, v, None if t == 20 else T0 + timedelta(seconds=t), T0 + timedelta(seconds=a + t), f"e{i}")
            for i, (v, t, a) in enumerate(rows)]
    return spark.createDataFrame(data, "sequence_number long, vehicle_id string, timestamp timestamp, "
                                       "enqueued_time timestamp, event_id string")


@SLOW
@given(rows_strategy)
def test_deduplication_keeps_one_per_key_and_all_keyless(spark, rows):
    df = _bronze(spark, rows)
    out = silver.deduplicate(df).collect()
    keyed = {(r[0], r[1]) for r in rows if r[0] is not None and r[1] != 20}
    keyless = [r for r in rows if r[0] is None or r[1] == 20]
    assert len(out) == len(keyed) + len(keyless)
    again = silver.deduplicate(silver.deduplicate(df))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out), key=str)
    # The survivor of each key is its earliest arrival, then lowest sequence number.
    by_key = {}
    for i, (v, t, a) in enumerate(rows):
        if v is not None and t != 20:
            cand = (T0 + timedelta(seconds=a + t), i)
            by_key[(v, t)] = min(by_key.get((v, t), cand), cand)
    kept = {(r.vehicle_id, int((r.timestamp - T0).total_seconds())): (r.enqueued_time, r.sequence_number)
            for r in out if r.vehicle_id is not None and r.timestamp is not None}
    assert kept == by_key


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["V1", "V2", "V3"]), st.integers(0, 40)), min_size=1, max_size=30),
       st.integers(1, 3))
def test_kept_plus_dead_letters_equals_candidates(spark, cands, cap):
    df = spark.createDataFrame([(v, "idle_detection", "m", T0 + timedelta(minutes=m)) for v, m in set(cands)],
                               "vehicle_id string, alert_type string, message string, detection_time timestamp")
    out = alerts.finalize_alerts(alerts.limit_per_minute(alerts.limit_per_vehicle(df), cap), T0)
    assert out.count() == df.count()
    delivered = out.filter("outcome = 'delivered'")
    assert delivered.groupBy("vehicle_id").count().filter("count > 1").count() == 0
    per_minute = delivered.groupBy(F.date_trunc("minute", "detection_time")).count()
    assert per_minute.filter(F.col("count") > cap).count() == 0


@SLOW
@given(st.lists(st.tuples(st.integers(0, 400), st.floats(-80, 80, allow_nan=False), st.booleans()),
                min_size=1, max_size=20))
def test_anonymize_is_idempotent(spark, rows):
    data = [(f"e{i}", f"VEH{i:06d}", datetime(2024, 1, 1) + timedelta(days=d), lat,
             datetime(2024, 2, 1) if stamped else None)
            for i, (d, lat, stamped) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id string, vehicle_id string, timestamp timestamp, latitude double, "
                                     "anonymized_at timestamp").withColumn("longitude", F.col("latitude"))
    once = privacy.anonymize(df, "timestamp", "2024-06-01")
    twice = privacy.anonymize(once, "timestamp", "2024-06-01")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_per_vehicle_windows_are_partitioned_by_time_bucket(spark):
    plan = queries.trip_segments(spark, lake("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.split("\n") if "Exchange hashpartitioning(vehicle_id" in line]
    assert windows and all("_b" in line for line in windows), windows


def test_sketch_quantiles_stay_within_one_percent_of_rank(spark):
    import math

    from fleetlake.functions.quantiles import long_quantile, long_sketch
    n = 200_000
    # Skewed values: many repeats of a few small numbers and a long tail.
    df = spark.range(n).select(((F.col("id") * 7919) % 1000 * ((F.col("id") % 13) + 1)).alias("v")).repartition(32)
    got = df.agg(*[long_quantile(long_sketch(F.col("v")), q).alias(f"q{i}")
                   for i, q in enumerate([0.5, 0.95, 0.99])]).first()
    values = sorted(r.v for r in df.collect())
    for i, q in enumerate([0.5, 0.95, 0.99]):
        target = math.ceil(q * n)
        lo = sum(1 for v in values if v < got[f"q{i}"]) + 1
        hi = sum(1 for v in values if v <= got[f"q{i}"])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n

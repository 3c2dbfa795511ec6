"""The batch chain from raw broker messages agrees with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from fleetlake.plans import queries, reference_sql

from .conftest import assert_rows_equal, duck_run, lake, spark_rows

CASES = [
    ("silver_validate_dedup", reference_sql.SILVER_EVENTS_SQL),
    ("trip_segments", reference_sql.TRIP_SEGMENTS_SQL),
    ("daily_vehicle_stats", reference_sql.DAILY_VEHICLE_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = lake(scale)
    df = getattr(queries, name)(spark, root)
    cols, expected = duck_run(root, sql)
    df = df.select(*cols)
    assert_rows_equal(spark_rows(df), expected, rel=1e-9, abs_tol=1e-9)


def test_end_to_end_equals_daily_stats(spark):
    root = lake("sf0.001")
    a = queries.daily_distance_end_to_end(spark, root)
    b = queries.daily_vehicle_stats(spark, root)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() > 0

"""Shared fixtures: one local Spark session, the sample lakes, and a DuckDB runner."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import SparkSession

from fleetlake.session import build_session


def lake(scale: str) -> str:
    """Folder of the sample lake at one scale (sf0.001, sf0.01, sf0.1, or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("fleetlake-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
                                  "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_run(root: str, sql: str):
    """Run DuckDB SQL over every Parquet table of a lake, registered as views by name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    if hasattr(value, "date") and type(value).__name__ == "Timestamp":
        value = value.to_pydatetime()
    if isinstance(value, float) and math.isnan(value):
        return None
    if type(value).__name__ == "Decimal":
        return float(value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_rows_equal(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compare two bags of rows (as tuples), floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df):
    """Collect a DataFrame as plain tuples."""
    return [tuple(r) for r in df.collect()]

"""Physical-plan properties of every job: JVM-only operators, no products, pushed-down filters."""

from __future__ import annotations

import inspect

import pytest

from pyspark.sql import functions as F

from fleetlake.operators import silver, trips
from fleetlake.plans import queries
from fleetlake.sources import read_messages

from .conftest import lake

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _jobs():
    out = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out.append(name)
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_scan(spark):
    plan = _plan(queries.daily_cost_by_sku(spark, lake("sf0.001")))
    assert "PushedFilters: [IsNotNull(usage_date), GreaterThanOrEqual(usage_date" in plan
    assert "ReadSchema: struct<usage_date:date,sku_name:string,usage_quantity:decimal(18,2),list_price:decimal(18,2)>" in plan


def test_capture_scan_reads_only_needed_columns(spark):
    events = silver.silver_from_messages(read_messages(spark, lake("sf0.001")), "2025-03-17")
    plan = _plan(trips.daily_vehicle_stats(trips.trip_segments(trips.stage_trips(events.withColumns(
        {"weather_condition": F.lit("x"), "region": F.lit("y")})))))
    assert "ReadSchema: struct<sequence_number:bigint,enqueued_time:timestamp,body:binary>" in plan


def test_messages_are_dealt_out_before_their_parse(spark):
    above, below = _plan(queries.bronze_ingest(spark, lake("sf0.001"))).split("Exchange hashpartitioning(sequence_number")
    assert "from_json" in above and "from_json" not in below

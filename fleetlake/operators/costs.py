"""Platform cost reports over billing usage records.

Money stays decimal end to end: quantity (18,2) times price (18,2) is an
exact decimal(37,4) per record and sums exactly, so no row order can change
a total.  Date cut-offs are literals computed from ``as_of``, which lets the
Parquet reader skip files by their min/max statistics.
"""

from __future__ import annotations

import calendar
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import small
from ..functions.timeutil import as_date

DEV_BUDGET = 2000
COST_PER_EVENT_TARGET = 0.001


def record_cost():
    """Cost of one usage record: quantity times list price, exact."""
    return F.col("usage_quantity") * F.col("list_price")


def daily_cost_by_sku(usage: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Usage and cost per date and SKU since ``as_of`` minus ``days``, newest first."""
    since = as_date(as_of) - timedelta(days=days)
    return (usage.filter(F.col("usage_date") >= F.lit(since))
            .groupBy("usage_date", "sku_name")
            .agg(F.sum("usage_quantity").cast("decimal(28,2)").alias("dbu_consumed"),
                 F.sum(record_cost()).cast("decimal(38,4)").alias("estimated_cost"))
            .orderBy(F.col("usage_date").desc(), F.col("sku_name")))


def costliest_jobs(usage: DataFrame, as_of, k: int = 10, days: int = 30) -> DataFrame:
    """The ``k`` jobs with the highest cost over the last ``days``, ties by job id."""
    since = as_date(as_of) - timedelta(days=days)
    totals = (usage.filter((F.col("usage_date") >= F.lit(since)) & F.col("usage_metadata.job_id").isNotNull())
              .groupBy(F.col("usage_metadata.job_id").alias("job_id"))
              .agg(F.sum(record_cost()).cast("decimal(38,4)").alias("total_cost")))
    top = totals.orderBy(F.col("total_cost").desc(), F.col("job_id")).limit(k)
    # ``top`` holds at most k rows, so the unpartitioned rank runs on k rows only.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_cost").desc(), F.col("job_id"))))
            .select(F.col("rank").cast("int"), "job_id", "total_cost"))


def month_bounds(as_of):
    """First day of ``as_of``'s month, ``as_of``'s date and the month's length."""
    day = as_date(as_of)
    return day.replace(day=1), day, calendar.monthrange(day.year, day.month)[1]


def budget_burn(usage: DataFrame, as_of, budget: int = DEV_BUDGET) -> DataFrame:
    """Spend in ``as_of``'s calendar month (same year) against a fixed budget."""
    first, day, length = month_bounds(as_of)
    last = first.replace(day=length)
    spend = (usage.filter((F.col("usage_date") >= F.lit(first)) & (F.col("usage_date") <= F.lit(last)))
             .agg(F.coalesce(F.sum(record_cost()), F.lit(0)).cast("decimal(38,4)").alias("current_spend")))
    return spend.select("current_spend", F.lit(budget).cast("int").alias("budget_limit"),
                        (F.col("current_spend").cast("double") / budget * 100).alias("burn_percent"))


def budget_status(usage: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """Month-to-date spend, linear month-end forecast and threshold flags per budgeted environment."""
    first, day, length = month_bounds(as_of)
    spend = (usage.filter((F.col("usage_date") >= F.lit(first)) & (F.col("usage_date") <= F.lit(day)))
             .groupBy("environment").agg(F.sum(record_cost()).alias("_spend")))
    out = (budgets.select("environment", "monthly_budget")
           .join(spend, "environment", "left")
           .withColumn("spend", F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(38,4)")))
    forecast = F.col("spend").cast("double") / day.day * length
    return out.select(
        "environment", "monthly_budget", "spend",
        forecast.alias("forecast"),
        (F.col("spend") >= F.col("monthly_budget") * F.lit(0.8).cast("decimal(2,1)")).alias("reached_80"),
        (F.col("spend") >= F.col("monthly_budget")).alias("reached_100"),
        (forecast > F.col("monthly_budget").cast("double")).alias("forecast_over"))


def daily_costs(usage: DataFrame) -> DataFrame:
    """Total cost per usage date."""
    return usage.groupBy("usage_date").agg(F.sum(record_cost()).cast("decimal(38,4)").alias("daily_cost"))


def cost_per_event(usage: DataFrame, valid_events: DataFrame, target: float = COST_PER_EVENT_TARGET) -> DataFrame:
    """Daily cost divided by valid events of that UTC date, against ``target``.

    Both sides are aggregated to one row per date before they are joined.
    """
    from ..functions.timeutil import utc_date
    events = (valid_events.groupBy(utc_date(F.col("timestamp")).alias("usage_date"))
              .agg(F.count(F.lit(1)).alias("_events")))
    out = (daily_costs(usage).withColumnRenamed("daily_cost", "cost")
           .join(events, "usage_date", "left")
           .withColumn("events", F.coalesce(F.col("_events"), F.lit(0)).cast("bigint")))
    per_event = F.when(F.col("events") > 0, F.col("cost").cast("double") / F.col("events"))
    return out.select("usage_date", "cost", "events", per_event.alias("cost_per_event"),
                      (per_event <= target).alias("within_target"))


def cost_anomalies(usage: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily cost against the mean of the seven previous billed days; filter after the window.

    The window has no partition key but runs over one row per billed day
    (a few thousand rows over a decade), after the aggregate.
    """
    since = as_date(as_of) - timedelta(days=days)
    w = Window.orderBy("usage_date").rowsBetween(-7, -1)
    daily = daily_costs(usage)
    cost = F.col("daily_cost").cast("double")
    scored = (daily
              .withColumn("avg_7d", F.avg(cost).over(w))
              .withColumn("stddev_7d", F.stddev_samp(cost).over(w))
              .withColumn("cost_excess", cost - F.col("avg_7d"))
              .withColumn("status",
                          F.when(cost > F.col("avg_7d") * 1.5, F.lit("High Anomaly"))
                          .when(cost > F.col("avg_7d") * 1.2, F.lit("Medium Warning"))
                          .otherwise(F.lit("Normal"))))
    return (scored.filter(F.col("usage_date") >= F.lit(since))
            .select("usage_date", "daily_cost", "avg_7d", "stddev_7d", "cost_excess", "status")
            .orderBy(F.col("usage_date").desc()))


def weekly_cost_review(usage: DataFrame, budgets: DataFrame, as_of) -> dict[str, DataFrame]:
    """The weekly review pack: SKU trend, top five jobs, budget status and anomalies."""
    return {
        "sku_trend": daily_cost_by_sku(usage, as_of, days=7),
        "top_jobs": costliest_jobs(usage, as_of, k=5, days=7),
        "budget_status": budget_status(usage, small(budgets), as_of),
        "anomalies": cost_anomalies(usage, as_of, days=7),
    }

"""Every published job as a function of (spark, lake root).

Each function reads the lake's tables by name, composes operators, and
returns the job's result as a lazy DataFrame.  Clocks (``as_of``,
``report_at`` ...) are parameters; their defaults are pinned instants inside
the telemetry and billing periods so that repeated runs agree.  Jobs whose
contract is "the table after a merge" compute the merge as a DataFrame; the
``operators.tables`` and ``streaming`` modules perform the same steps
against stored tables.
"""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.broadcast import small
from ..operators import alerts as alert_ops
from ..operators import control, costs, diagnostics, drift, driving, enrich, episodes, geofence, monitoring, privacy, quality, reports
from ..operators import silver as silver_ops
from ..operators import trips
from ..operators.bronze import add_date_parts
from ..session import shared_folder
from ..sources import read_messages, read_table
from ..streaming import jobs
from . import chain
from .chain import PIPELINE_AS_OF

ALERT_AS_OF = "2025-03-17T00:10:00Z"
REPORT_AT = ALERT_AS_OF
CHECK_AT = "2025-03-17T12:00:00Z"
#: Time of day at which a batch of the daily idle-alert job ends.
ALERT_CUT = timedelta(hours=12, minutes=2, seconds=30)
BILLING_AS_OF = "2025-03-16"
PRIVACY_AS_OF = "2025-06-10T00:00:00Z"
RETENTION_AS_OF = "2030-03-10T00:00:00Z"


# ---------------------------------------------------------------- ingest ----

def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows: one per distinct broker message, with vehicle, event time and date parts."""
    return chain.bronze(spark, root)


def silver_validate_dedup(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Silver trip events: deduplicated, typed and flagged, drained as one batch."""
    return chain.silver_events(spark, root, as_of)


def silver_enrich(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Enriched trip events: silver plus weather cell lookup and region."""
    return chain.enriched_events(spark, root, as_of)


def bronze_replay(spark: SparkSession, root: str, start_date="2025-03-10", end_date="2025-03-11",
                  as_of=PIPELINE_AS_OF) -> DataFrame:
    """Silver rows rebuilt from bronze for event dates in [start_date, end_date]."""
    from ..functions.timeutil import as_date, utc_date
    first, last = as_date(start_date), as_date(end_date)
    # Parsed delivery by delivery: copies fold in silver's own deduplication, which shuffles no message text.
    rows = chain.deliveries(spark, root)
    day = utc_date(F.col("timestamp"))
    in_range = rows.filter(F.col("timestamp").isNotNull() & (day >= F.lit(first)) & (day <= F.lit(last)))
    return silver_ops.silver_batch(in_range, as_of)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: messages later than the 10-minute lateness bound, early ones and the worst lag."""
    rows = chain.deliveries(spark, root).select("sequence_number", "enqueued_time", "timestamp")
    return monitoring.late_arrival_report(chain.one_per_message(rows))


# ------------------------------------------------------------------ gold ----

def trip_segments(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Segments between consecutive valid events of a vehicle, with duration, distance and QA flag."""
    return chain.segments(spark, root, as_of)


def daily_vehicle_stats(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Per vehicle and day: segment count, distance, drive hours, speeds and fuel used."""
    return chain.daily_stats(spark, root, as_of)


def daily_distance_end_to_end(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """How far and how fast each vehicle drove each day, from raw broker messages in one batch."""
    return chain.daily_stats(spark, root, as_of)


def trip_facts_upsert(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Trip facts, one row per segment.

    A merge of the latest days into a full load of the same segments changes
    nothing; ``plans.maintenance.refresh_trip_facts`` runs it on a stored table.
    """
    return trips.trip_facts(chain.segments(spark, root, as_of))


def daily_fleet_summary_upsert(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Vehicle-day facts, one row per vehicle and day."""
    return trips.daily_facts(chain.daily_stats(spark, root, as_of))


def geodesic_segment_distance(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Great-circle length of every segment beside its speed-based distance."""
    return trips.geodesic_segment_distance(chain.segments(spark, root, as_of))


def fuel_consumption_with_refuels(spark: SparkSession, root: str, refuel_pct: float = 5.0) -> DataFrame:
    """Fuel used per vehicle and day, counting large rises as refuels."""
    chain.share_silver(spark, root)
    return trips.fuel_consumption(chain.valid_events(spark, root), refuel_pct)


def trip_log(spark: SparkSession, root: str) -> DataFrame:
    """Every trip of every vehicle with its start, end, distance and standstill."""
    return driving.trip_log(chain.segments(spark, root))


def route_progress(spark: SparkSession, root: str) -> DataFrame:
    """Which waypoints of its planned route each vehicle reached on each day, when, and which it missed."""
    return geofence.route_progress(chain.segments(spark, root), read_table(spark, root, "planned_routes"))


def driver_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Weekly distance, hours, idling and harsh braking per driver, without drivers who objected."""
    chain.share_silver(spark, root)
    more = ["driver_id", "ignition"]
    segments = trips.trip_segments(trips.stage_trips(chain.enriched_events(spark, root), keep=more), keep=more)
    return driving.driver_scorecard(segments, harsh_braking_alerts(spark, root), chain.valid_events(spark, root),
                                    read_table(spark, root, "driver_opt_outs"))


def vehicle_fault_codes(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic codes that each vehicle reported, since when, and whether its latest list still has them."""
    events = silver_ops.silver_from_messages(read_messages(spark, root), PIPELINE_AS_OF,
                                             {"diagnostic_codes": diagnostics.text_elements}).filter("is_valid")
    return diagnostics.fault_codes(events.withColumnRenamed("diagnostic_codes", "codes"), read_table(spark, root, "fleet_vehicles"))


def _new_store(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder."""
    folder = shared_folder(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def device_alert_relay(spark: SparkSession, root: str) -> DataFrame:
    """Every alert that a device raised itself, once, with the time it took to arrive."""
    return alert_ops.device_alerts(chain.deliveries(spark, root)).select(*alert_ops.DEVICE_ALERT_COLUMNS)


def fuel_vs_speed(spark: SparkSession, root: str, band_kmh: int = 10) -> DataFrame:
    """Fuel drop and distance per speed band of segments."""
    segs = chain.segments(spark, root, extra_previous=["fuel_level_percent"])
    return trips.fuel_vs_speed(segs, band_kmh)


# -------------------------------------------------------------- vehicles ----


def vehicle_state_stream(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """The vehicle-state table after its streaming job has consumed all silver events.

    Silver, the state table and the stream's checkpoint go to a new folder
    under the cluster's shared checkpoint folder.
    """
    folder = f"{(shared_folder(spark) or spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/vehicle-state-{uuid.uuid4().hex}"
    silver = add_date_parts(chain.silver_events(spark, root, as_of))
    silver.write.partitionBy(*jobs.DATE_PARTITIONS).parquet(f"{folder}/silver")
    jobs.start_vehicle_state(spark, f"{folder}/silver", f"{folder}/state", f"{folder}/checkpoint",
                             max_files_per_trigger=100).awaitTermination()
    return jobs.vehicle_state_table(spark, f"{folder}/state")


def vehicle_master_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Enriched events with vehicle type and tank capacity from the vehicle master."""
    out = enrich.enrich_vehicle(chain.enriched_events(spark, root), read_table(spark, root, "fleet_vehicles"))
    return out.select("event_id", "vehicle_id", "timestamp", "event_type", "latitude", "longitude", "speed_kmh",
                      "is_valid", "weather_condition", "region", "vehicle_type", "fuel_capacity_l")


def region_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Enriched events with the highest-priority containing region box."""
    out = enrich.enrich_region(chain.enriched_events(spark, root), read_table(spark, root, "region_boxes"))
    return out.select("event_id", "vehicle_id", "timestamp", "latitude", "longitude", "is_valid", "region")


# ---------------------------------------------------------------- alerts ----

def idle_windows(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and 5-minute windows with at least five idle ticks."""
    return alert_ops.idle_windows(chain.valid_events(spark, root))


def idle_alert_outcomes(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Idle alert candidates of gated vehicles with their outcome, as one drained micro-batch."""
    flags = read_table(spark, root, "alert_flags")
    events = chain.admitted_events(spark, root, flags, alert_ops.IDLE_ALERT)
    candidates = alert_ops.idle_candidates(alert_ops.idle_windows(events))
    flag = control.read_flag(flags, alert_ops.IDLE_ALERT)
    cap = flag["max_alerts_per_minute"] if flag is not None else None
    limited = alert_ops.limit_per_minute(alert_ops.limit_per_vehicle(candidates), cap)
    return alert_ops.finalize_alerts(limited, as_of)


def idle_alert_stream(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Idle alerts with outcome (delivered or dead letter) for the whole table as one micro-batch."""
    return idle_alert_outcomes(spark, root, as_of)


def delivered_idle_alerts(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Delivered idle alerts in the alert-history shape."""
    return alert_ops.delivered(idle_alert_outcomes(spark, root, as_of))


def idle_dead_letters(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Dead-lettered idle alerts with ``dlq_ingest_time``."""
    return alert_ops.dead_letters(idle_alert_outcomes(spark, root, as_of), as_of)


def alert_latency_metrics(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Latency metrics of the delivered idle alerts of one micro-batch."""
    return alert_ops.alert_latency_metrics(delivered_idle_alerts(spark, root, as_of), as_of)


def staged_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of alert history."""
    return alert_ops.stage_alerts(delivered_idle_alerts(spark, root))


def muted_vehicle_suppression(spark: SparkSession, root: str) -> DataFrame:
    """Delivered alerts minus those of vehicles muted at detection time."""
    return alert_ops.mute_vehicles(delivered_idle_alerts(spark, root), read_table(spark, root, "muted_vehicles"))


def route_deviation_alerts(spark: SparkSession, root: str, max_m: float = 500.0) -> DataFrame:
    """Events of gated vehicles farther than ``max_m`` from their planned route."""
    flags = read_table(spark, root, "alert_flags")
    events = chain.admitted_events(spark, root, flags, geofence.ROUTE_ALERT)
    return geofence.route_deviations(events, read_table(spark, root, "planned_routes"), max_m)


def geofence_breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Forbidden-zone entries and mandatory-zone exits of gated vehicles."""
    chain.share_silver(spark, root)
    flags = read_table(spark, root, "alert_flags")
    events = chain.admitted_events(spark, root, flags, geofence.GEOFENCE_ALERT)
    return geofence.geofence_breaches(events, read_table(spark, root, "geofences"))


def harsh_braking_alerts(spark: SparkSession, root: str, max_drop: float = driving.MAX_DROP) -> DataFrame:
    """Readings at which a vehicle lost more than ``max_drop`` km/h per second, for the whole fleet.

    Shows what the alert type would report once it is rolled out, whatever
    its flag says now; without a flag row there are no alerts.
    """
    chain.share_silver(spark, root)
    events = chain.valid_events(spark, root)
    if control.read_flag(read_table(spark, root, "alert_flags"), driving.BRAKING_ALERT) is None:
        events = events.filter(F.lit(False))
    return driving.harsh_brakings(events, max_drop)


def alert_delivery(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Route, geofence and braking alerts, each type within its own limits, with their outcome."""
    chain.share_silver(spark, root)
    flags, out = read_table(spark, root, "alert_flags"), None
    for name, found, key in (
            (geofence.ROUTE_ALERT, route_deviation_alerts(spark, root), F.col("route_id")),
            (geofence.GEOFENCE_ALERT, geofence_breach_alerts(spark, root), F.col("zone_id")),
            (driving.BRAKING_ALERT, harsh_braking_alerts(spark, root), F.lit(None))):
        flag = control.read_flag(flags, name)
        candidates = found.select(*alert_ops.ALERT_COLUMNS, key.cast("string").alias("source_key"))
        limited = alert_ops.limit_per_minute(alert_ops.limit_per_vehicle(candidates, ("source_key", "message")),
                                             flag["max_alerts_per_minute"] if flag is not None else None)
        outcomes = alert_ops.finalize_alerts(limited, as_of, "source_key")
        out = outcomes if out is None else out.unionByName(outcomes)
    return out.select("alert_type", "vehicle_id", "detection_time", "source_key", "message", "alert_timestamp", "latency_seconds",
                      "outcome", "failure_reason")


def geofence_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds inside and entries per vehicle, zone and day, from consecutive valid positions."""
    chain.share_silver(spark, root)
    return geofence.zone_dwell(chain.valid_events(spark, root), read_table(spark, root, "geofences"))


def combined_alert_feed(spark: SparkSession, root: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Idle, route and geofence alerts in one shape."""
    chain.share_silver(spark, root)
    return alert_ops.combined_feed(delivered_idle_alerts(spark, root, as_of),
                                   route_deviation_alerts(spark, root),
                                   geofence_breach_alerts(spark, root), as_of)


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard push message per alert."""
    chain.share_silver(spark, root)
    return alert_ops.alert_outbox(combined_alert_feed(spark, root))


def active_alerts(spark: SparkSession, root: str, serve_at=ALERT_AS_OF) -> DataFrame:
    """Alerts younger than 24 hours at ``serve_at``."""
    chain.share_silver(spark, root)
    return alert_ops.active_alerts(combined_alert_feed(spark, root), serve_at)


def idle_threshold_backtest(spark: SparkSession, root: str, feature: str = "idle_detection_threshold") -> DataFrame:
    """Idle episodes that each version of the threshold would have reported, against the version now in force."""
    chain.share_silver(spark, root)
    rows = (read_table(spark, root, "logic_versions").filter(F.col("feature_name") == feature).dropDuplicates(["version"])
            .withColumn("minutes", episodes.min_minutes_of(F.col("parameters_json"))).collect())
    live = [r for r in rows if r["is_active"] and r["target_audience"] == "ALL"]
    current = max(live, key=lambda r: (r["valid_from"], r["version"]))["minutes"] if live else float(episodes.DEFAULT_MIN_MINUTES)
    runs = episodes.idle_runs(chain.valid_events(spark, root))
    if not rows:
        rows, runs = [{"version": None, "minutes": current}], runs.filter(F.lit(False))
    return episodes.threshold_backtest(runs, [(r["version"], r["minutes"]) for r in rows], current)


def idle_episodes(spark: SparkSession, root: str, min_minutes: float = 5) -> DataFrame:
    """Continuous idle stretches longer than ``min_minutes``."""
    return episodes.idle_episodes(chain.valid_events(spark, root), min_minutes)


def logic_version_assignment(spark: SparkSession, root: str,
                             feature: str = "idle_detection_threshold") -> DataFrame:
    """Each valid event's logic version and parameters for ``feature``."""
    events = chain.valid_events(spark, root).select("event_id", "vehicle_id", "timestamp")
    return control.apply_logic_version(events, read_table(spark, root, "logic_versions"),
                                       read_table(spark, root, "alert_flags"), feature)


def versioned_idle_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Idle episodes judged by the minimum duration of the version in force at their start."""
    chain.share_silver(spark, root)
    runs = episodes.idle_runs(chain.valid_events(spark, root))
    with_version = control.apply_logic_version(runs, read_table(spark, root, "logic_versions"),
                                               read_table(spark, root, "alert_flags"), at="episode_start")
    return episodes.versioned_idle_episodes(with_version)


# --------------------------------------------------------------- control ----

def seed_config(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Alert flags with missing defaults inserted; existing rows untouched."""
    flags = read_table(spark, root, "alert_flags")
    seeds = control.default_flag_seeds(spark, as_of)
    return control.seed_config(flags.select(*seeds.columns), seeds, "alert_type")


def config_update(spark: SparkSession, root: str, alert_type: str = "idle_detection",
                  as_of=PIPELINE_AS_OF) -> DataFrame:
    """Alert flags with one alert type switched off (kill switch)."""
    return control.disable_alert(read_table(spark, root, "alert_flags"), alert_type, as_of)


def active_logic_version(spark: SparkSession, root: str, feature: str = "idle_detection_threshold") -> DataFrame:
    """The active version of a feature with the latest start."""
    return control.active_logic_version(read_table(spark, root, "logic_versions"), feature)


# ----------------------------------------------------------------- costs ----

def daily_cost_by_sku(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Usage and cost per day and SKU over the last 30 days."""
    return costs.daily_cost_by_sku(read_table(spark, root, "billing_usage"), as_of)


def costliest_jobs(spark: SparkSession, root: str, as_of=BILLING_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` costliest jobs of the last 30 days."""
    return costs.costliest_jobs(read_table(spark, root, "billing_usage"), as_of, k)


def budget_burn(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Current-month spend against the development budget."""
    return costs.budget_burn(read_table(spark, root, "billing_usage"), as_of)


def budget_status(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Month-to-date spend, forecast and threshold flags per environment."""
    return costs.budget_status(read_table(spark, root, "billing_usage"),
                               small(read_table(spark, root, "cost_budgets")), as_of)


def cost_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Daily cost divided by valid events of that day."""
    return costs.cost_per_event(read_table(spark, root, "billing_usage"), chain.valid_events(spark, root))


def cost_anomalies(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Days whose cost exceeds the mean of the seven previous billed days."""
    return costs.cost_anomalies(read_table(spark, root, "billing_usage"), as_of)


def weekly_cost_review(spark: SparkSession, root: str, as_of=BILLING_AS_OF) -> DataFrame:
    """The weekly review pack as one table of (section, item, day, amount, status) rows."""
    pack = costs.weekly_cost_review(read_table(spark, root, "billing_usage"),
                                    read_table(spark, root, "cost_budgets"), as_of)
    amount = "decimal(38,4)"
    parts = [
        pack["sku_trend"].select(F.lit("sku_trend").alias("section"), F.col("sku_name").alias("item"),
                                 F.col("usage_date").alias("day"), F.col("estimated_cost").cast(amount).alias("amount"),
                                 F.lit(None).cast("string").alias("status")),
        pack["top_jobs"].select(F.lit("top_jobs").alias("section"), F.col("job_id").alias("item"),
                                F.lit(None).cast("date").alias("day"), F.col("total_cost").cast(amount).alias("amount"),
                                F.col("rank").cast("string").alias("status")),
        pack["budget_status"].select(F.lit("budget_status").alias("section"), F.col("environment").alias("item"),
                                     F.lit(None).cast("date").alias("day"), F.col("spend").cast(amount).alias("amount"),
                                     F.when(F.col("reached_100"), "over_budget").when(F.col("reached_80"), "above_80")
                                     .when(F.col("forecast_over"), "forecast_over").otherwise("ok").alias("status")),
        pack["anomalies"].select(F.lit("anomalies").alias("section"), F.lit(None).cast("string").alias("item"),
                                 F.col("usage_date").alias("day"), F.col("daily_cost").cast(amount).alias("amount"),
                                 F.col("status")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- reports ----

def weekly_distance_by_vehicle(spark: SparkSession, root: str, as_of=PIPELINE_AS_OF) -> DataFrame:
    """Total km and segments per vehicle over the last seven days."""
    return reports.distance_by_vehicle(trip_facts_upsert(spark, root), as_of)


def fleet_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet km and mean of vehicle mean speeds per day."""
    return reports.fleet_daily_kpis(daily_fleet_summary_upsert(spark, root))


def speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per UTC hour of day over trip facts."""
    return reports.speed_by_hour(trip_facts_upsert(spark, root))


def event_hotspots(spark: SparkSession, root: str, cell_deg: float = 0.1) -> DataFrame:
    """Facts and vehicles per grid cell."""
    return reports.event_hotspots(trip_facts_upsert(spark, root), cell_deg)


# ------------------------------------------------------------ contracts ----


def schema_drift_profile(spark: SparkSession, root: str) -> DataFrame:
    """JSON fields and types that devices really send, since when, and whether the event contract knows them."""
    return drift.schema_drift(read_messages(spark, root))


# --------------------------------------------------------------- quality ----


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bronze versus silver per event date."""
    return quality.reconcile_layers(chain.bronze(spark, root), chain.silver_events(spark, root))


def freshness_check(spark: SparkSession, root: str, check_at=CHECK_AT, days: int = 2) -> DataFrame:
    """Whether the newest valid event is recent enough."""
    return quality.freshness(chain.valid_events(spark, root), check_at, days)


def negative_distance_check(spark: SparkSession, root: str) -> DataFrame:
    """Trip facts with negative distance."""
    bad = quality.check_expression(trip_facts_upsert(spark, root), F.col("distance_km") >= 0)
    return bad.select("event_id", "vehicle_id", "event_at", "speed_kmh", "distance_km")


def orphan_vehicle_check(spark: SparkSession, root: str) -> DataFrame:
    """Facts of vehicles missing from the vehicle master, per vehicle."""
    orphans = quality.check_references(trip_facts_upsert(spark, root),
                                       read_table(spark, root, "fleet_vehicles"), "vehicle_id")
    return (orphans.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.min("event_at").alias("first_event_at"),
                 F.max("event_at").alias("last_event_at")))


# --------------------------------------------------------------- privacy ----

def anonymize_history(spark: SparkSession, root: str, as_of=PRIVACY_AS_OF) -> DataFrame:
    """Silver trip events with rows older than 90 days pseudonymised."""
    return privacy.anonymize(chain.silver_events(spark, root), "timestamp", as_of)


def bronze_anonymize(spark: SparkSession, root: str, as_of=PRIVACY_AS_OF) -> DataFrame:
    """Captured messages with the personal data of those older than 90 days removed from their JSON text."""
    return privacy.anonymize_messages(chain.bronze(spark, root), as_of).select(
        "sequence_number", "vehicle_id", "timestamp", "latitude", "longitude", "driver_id", "raw_payload", "anonymized_at")


def gdpr_audit(spark: SparkSession, root: str, as_of=PRIVACY_AS_OF) -> DataFrame:
    """Audit of old trip events after pseudonymisation."""
    return privacy.audit_identifiers(anonymize_history(spark, root, as_of), as_of)


def generalize_locations(spark: SparkSession, root: str, as_of=PRIVACY_AS_OF, grid_deg: float = 0.001) -> DataFrame:
    """Old trip events snapped to a grid, truncated to the hour, driver removed."""
    out = privacy.generalize(chain.silver_events(spark, root), as_of, grid_deg)
    return out.select("event_id", "vehicle_id", "timestamp", "event_type", "latitude", "longitude", "speed_kmh",
                      "driver_id", "is_valid")


def retention_purge(spark: SparkSession, root: str, as_of=RETENTION_AS_OF, years: int = 5) -> DataFrame:
    """Trip events kept under the retention period."""
    return privacy.apply_retention(chain.silver_events(spark, root), as_of, years).select(
        "event_id", "vehicle_id", "timestamp", "event_type", "is_valid")


def subject_export(spark: SparkSession, root: str, driver_ids: list[str] | None = None) -> DataFrame:
    """Every trip event of the requested drivers (default: every driver with a filed privacy request)."""
    events = chain.silver_events(spark, root)
    if driver_ids is None:
        requests = read_table(spark, root, "driver_opt_outs").select("driver_id").distinct()
        out = events.join(small(requests), "driver_id", "left_semi")
    else:
        out = privacy.export_subject(events, driver_ids)
    return out.select("event_id", "vehicle_id", "timestamp", "event_type", "latitude", "longitude", "speed_kmh",
                      "driver_id", "is_valid")


def opt_out_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Valid events minus those of drivers at or after their objection."""
    out = privacy.exclude_opt_outs(chain.valid_events(spark, root), read_table(spark, root, "driver_opt_outs"))
    return out.select("event_id", "vehicle_id", "timestamp", "driver_id", "latitude", "longitude", "speed_kmh")


def planner_view(spark: SparkSession, root: str) -> DataFrame:
    """Valid trip events without coordinates or driver."""
    return privacy.role_view(chain.valid_events(spark, root), "planner")


# ------------------------------------------------------------ monitoring ----

def latency_rollup(spark: SparkSession, root: str, report_at=REPORT_AT) -> DataFrame:
    """Last hour of alert-latency metrics per 5-minute window and type."""
    return monitoring.latency_rollup(alert_latency_metrics(spark, root), report_at)


def processing_delay_report(spark: SparkSession, root: str, report_at=PIPELINE_AS_OF) -> DataFrame:
    """Processing-delay percentiles per 5-minute window of processing time."""
    return monitoring.processing_delay(chain.enriched_events(spark, root), report_at)


def dead_letter_volume(spark: SparkSession, root: str, report_at=REPORT_AT) -> DataFrame:
    """Dead letters of the last hour per window, type and reason."""
    return monitoring.dead_letter_volume(idle_dead_letters(spark, root), report_at)


def alert_storm(spark: SparkSession, root: str, report_at=REPORT_AT, limit: int = 1000) -> DataFrame:
    """A row when more than ``limit`` alerts were dead-lettered in the last minute."""
    return monitoring.alert_storm(idle_dead_letters(spark, root), report_at, limit)


def kill_switch_volume(spark: SparkSession, root: str, alert_type: str = "idle_detection",
                       report_at=REPORT_AT) -> DataFrame:
    """Delivered alerts per minute of one type over the last hour."""
    return monitoring.kill_switch_volume(alert_latency_metrics(spark, root), alert_type, report_at)


def latency_breach(spark: SparkSession, root: str, limit_s: int = 10, report_at=REPORT_AT) -> DataFrame:
    """Windows with p95 latency over the limit twice in a row."""
    return monitoring.latency_breach(latency_rollup(spark, root, report_at), limit_s)


def noisiest_vehicles(spark: SparkSession, root: str, report_at=REPORT_AT, k: int = 10) -> DataFrame:
    """Vehicles with most dead letters since the start of yesterday."""
    return monitoring.noisiest_vehicles(idle_dead_letters(spark, root), report_at, k)

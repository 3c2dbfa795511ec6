"""Independent SQL statements (DuckDB dialect) of what the batch models compute.

Tests run them over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark jobs.  They are written
from the model definitions, not from the Spark code, so they check it.
Timestamps are naive UTC; the pipeline clock is the literal below.
"""

PIPELINE_AS_OF_SQL = "TIMESTAMP '2025-03-17 00:00:00'"

_READINGS = ["latitude", "longitude", "speed_kmh", "heading", "fuel_level_percent", "engine_temp_c"]

# One row per distinct message: body text, a JSON object copy (j, null when the
# body is not a JSON object) and the bronze keys.
BRONZE_ROWS_SQL = r"""
SELECT sequence_number, enqueued_time, partition_id, raw_payload, j,
       CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN timezone('UTC', CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END AS timestamp
FROM (
  SELECT sequence_number, enqueued_time, partition_id, raw_payload,
         CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' THEN raw_payload END AS j
  FROM (SELECT DISTINCT sequence_number, timezone('UTC', enqueued_time) AS enqueued_time,
               CAST(partition_id AS INTEGER) AS partition_id, decode(body) AS raw_payload
        FROM telemetry_messages)
)
"""

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

# Payload fields, reading the last occurrence of a repeated key.
_PAYLOAD_FIELDS = ",\n    ".join(
    [f"max(CASE WHEN key = '{r}' AND type IN {_NUMBER_TYPES} THEN CAST(value AS DOUBLE) END) AS {r}"
     for r in _READINGS]
    + [f"max(CASE WHEN key = '{t}' AND type = 'VARCHAR' THEN json_extract_string(value, '$') END) AS {t}"
       for t in ["ignition", "driver_id"]])

SILVER_EVENTS_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL}),
ranked AS (
  SELECT *, CASE WHEN vehicle_id IS NULL OR timestamp IS NULL THEN 1
                 ELSE row_number() OVER (PARTITION BY vehicle_id, timestamp
                                         ORDER BY enqueued_time, sequence_number) END AS rk
  FROM bronze
),
kept AS (SELECT * FROM ranked WHERE rk = 1),
payload_kv AS (
  SELECT k.sequence_number, e.key, arg_max(e.value, e.id) AS value, arg_max(e.type, e.id) AS type
  FROM kept k, json_each(k.j, '$.payload') e
  WHERE json_type(k.j, '$.payload') = 'OBJECT'
  GROUP BY k.sequence_number, e.key
),
payload AS (
  SELECT sequence_number,
    {_PAYLOAD_FIELDS}
  FROM payload_kv GROUP BY sequence_number
),
typed AS (
  SELECT k.vehicle_id, k.timestamp,
    CASE WHEN json_type(k.j, '$.event_id') = 'VARCHAR' THEN json_extract_string(k.j, '$.event_id') END AS event_id,
    CASE WHEN json_type(k.j, '$.event_type') = 'VARCHAR' THEN json_extract_string(k.j, '$.event_type') END AS event_type,
    p.* EXCLUDE (sequence_number)
  FROM kept k LEFT JOIN payload p USING (sequence_number)
)
SELECT event_id, vehicle_id, timestamp, event_type, {", ".join(_READINGS)}, ignition, driver_id,
       event_id IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL AS is_valid,
       CASE WHEN event_id IS NULL THEN 'Missing event_id' WHEN timestamp IS NULL THEN 'Missing timestamp'
            WHEN vehicle_id IS NULL THEN 'Missing vehicle_id' END AS validation_error,
       {PIPELINE_AS_OF_SQL} AS processed_at
FROM typed
"""

TRIP_SEGMENTS_SQL = f"""
WITH silver AS ({SILVER_EVENTS_SQL}),
cells AS (SELECT DISTINCT grid_lat, grid_lon, weather_lookup FROM weather_cells),
staged AS (
  SELECT s.event_id, s.vehicle_id, s.timestamp AS event_at, s.event_type, s.latitude, s.longitude,
         s.speed_kmh, s.heading, s.fuel_level_percent,
         coalesce(c.weather_lookup, 'Unknown') AS weather_condition, 'EU-West' AS region, s.processed_at
  FROM silver s
  LEFT JOIN cells c
    ON c.grid_lat = CAST(round(CAST(s.latitude AS DECIMAL(18, 8)), 0) AS BIGINT)
   AND c.grid_lon = CAST(round(CAST(s.longitude AS DECIMAL(18, 8)), 0) AS BIGINT)
  WHERE s.is_valid
),
paired AS (
  SELECT *,
    lag(event_at) OVER w AS prev_event_at, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon,
    lag(fuel_level_percent) OVER w AS prev_fuel_level_percent
  FROM staged
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_at, event_id)
),
seg AS (
  SELECT *, (epoch_us(event_at) // 1000000) - (epoch_us(prev_event_at) // 1000000) AS duration_seconds
  FROM paired WHERE prev_event_at IS NOT NULL
)
SELECT event_id, vehicle_id, event_at, event_type, latitude, longitude, speed_kmh, heading, fuel_level_percent,
       weather_condition, region, processed_at, prev_event_at, prev_lat, prev_lon,
       CAST(duration_seconds AS BIGINT) AS duration_seconds,
       CASE WHEN speed_kmh IS NULL OR duration_seconds = 0 THEN 0.0
            ELSE speed_kmh / 3600.0 * duration_seconds END AS distance_km,
       CASE WHEN speed_kmh > 150 THEN 'invalid_teleportation_error' ELSE 'valid' END AS segment_qa_status
FROM seg WHERE duration_seconds < 3600
"""

DAILY_VEHICLE_STATS_SQL = f"""
WITH seg AS ({TRIP_SEGMENTS_SQL})
SELECT vehicle_id || '_' || strftime(CAST(event_at AS DATE), '%Y-%m-%d') AS vehicle_day_id,
       vehicle_id, CAST(event_at AS DATE) AS date_day,
       CAST(count(*) AS BIGINT) AS total_events,
       sum(distance_km) AS total_distance_km,
       sum(duration_seconds) / 3600.0 AS total_drive_hours,
       avg(speed_kmh) AS avg_speed_kmh,
       max(speed_kmh) AS max_speed_kmh,
       max(fuel_level_percent) - min(fuel_level_percent) AS est_fuel_consumed_percent
FROM seg GROUP BY vehicle_id, CAST(event_at AS DATE)
"""

# ---------------------------------------------------------------------------
# Further models, built from the statements above as common table expressions.

BILLING_AS_OF_SQL = "DATE '2025-03-16'"
ALERT_AS_OF_SQL = "TIMESTAMP '2025-03-17 00:10:00'"
PRIVACY_CUTOFF_SQL = "TIMESTAMP '2025-03-12 00:00:00'"

_SILVER = f"silver AS ({SILVER_EVENTS_SQL})"
_VALID = "valid AS (SELECT * FROM silver WHERE is_valid)"
_SEGMENTS = f"seg AS ({TRIP_SEGMENTS_SQL})"
_DAILY = f"daily AS ({DAILY_VEHICLE_STATS_SQL})"
_FACTS = ("facts AS (SELECT event_id, vehicle_id, event_at, event_type, latitude, longitude, region, speed_kmh, "
          "duration_seconds, distance_km, fuel_level_percent, weather_condition, CAST(event_at AS DATE) AS date_day "
          "FROM seg)")

BRONZE_INGEST_SQL = f"""
SELECT sequence_number, raw_payload, enqueued_time, partition_id, vehicle_id, timestamp,
       CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(day(timestamp) AS INTEGER) AS day
FROM ({BRONZE_ROWS_SQL})
"""

SILVER_ENRICH_SQL = f"""
WITH {_SILVER},
cells AS (SELECT DISTINCT grid_lat, grid_lon, weather_lookup FROM weather_cells)
SELECT s.*, coalesce(c.weather_lookup, 'Unknown') AS weather_condition, 'EU-West' AS region
FROM silver s LEFT JOIN cells c
  ON c.grid_lat = CAST(round(CAST(s.latitude AS DECIMAL(18, 8)), 0) AS BIGINT)
 AND c.grid_lon = CAST(round(CAST(s.longitude AS DECIMAL(18, 8)), 0) AS BIGINT)
"""

TRIP_FACTS_SQL = f"WITH {_SEGMENTS}, {_FACTS} SELECT * FROM facts"

GEODESIC_SEGMENT_DISTANCE_SQL = f"""
WITH {_SEGMENTS}
SELECT event_id, vehicle_id, event_at, distance_km AS speed_distance_km,
       2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin(radians(latitude - prev_lat) / 2), 2)
         + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2)))) AS geodesic_km
FROM seg
"""

VEHICLE_STATE_SQL = f"""
WITH {_SILVER}, {_VALID}
SELECT vehicle_id, max(timestamp) AS last_seen,
  arg_max({{'lat': latitude, 'lon': longitude}}, (timestamp, event_id))
      FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS current_location,
  arg_max(CASE WHEN speed_kmh >= 1 THEN 'moving' WHEN ignition = 'on' THEN 'idle' ELSE 'stopped' END,
          (timestamp, event_id)) FILTER (WHERE speed_kmh IS NOT NULL) AS status,
  arg_max(fuel_level_percent, (timestamp, event_id)) FILTER (WHERE fuel_level_percent IS NOT NULL) AS fuel_level
FROM valid GROUP BY vehicle_id
"""

VEHICLE_DIMENSION_SQL = f"""
SELECT vehicle_id, status AS latest_status, fuel_level AS latest_fuel_level, last_seen AS last_seen_at,
       current_location.lat AS current_latitude, current_location.lon AS current_longitude,
       {PIPELINE_AS_OF_SQL} AS dwh_updated_at
FROM ({VEHICLE_STATE_SQL})
"""

IDLE_WINDOWS_SQL = f"""
WITH {_SILVER}, {_VALID}
SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS idle_ticks
FROM valid WHERE speed_kmh < 1 AND ignition = 'on'
GROUP BY ALL HAVING count(*) >= 5
"""

IDLE_EPISODES_SQL = f"""
WITH {_SILVER}, {_VALID},
marked AS (
  SELECT vehicle_id, timestamp, event_id, coalesce(speed_kmh < 1 AND ignition = 'on', false) AS tick
  FROM valid
),
runs AS (
  SELECT *, sum(CASE WHEN tick THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id ORDER BY timestamp, event_id
                                                       ROWS UNBOUNDED PRECEDING) AS run_id
  FROM marked
),
episodes AS (
  SELECT vehicle_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, CAST(count(*) AS BIGINT) AS ticks
  FROM runs WHERE tick GROUP BY vehicle_id, run_id
)
SELECT vehicle_id, episode_start, episode_end, ticks,
       CAST((epoch_us(episode_end) - epoch_us(episode_start)) // 1000000 AS BIGINT) AS duration_seconds
FROM episodes WHERE epoch_us(episode_end) - epoch_us(episode_start) > 300000000
"""

FUEL_CONSUMPTION_WITH_REFUELS_SQL = f"""
WITH {_SILVER}, {_VALID},
pairs AS (
  SELECT vehicle_id, timestamp,
         fuel_level_percent - lag(fuel_level_percent) OVER (PARTITION BY vehicle_id ORDER BY timestamp, event_id) AS delta,
         lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp, event_id) AS prev_ts
  FROM valid WHERE fuel_level_percent IS NOT NULL
)
SELECT vehicle_id, CAST(timestamp AS DATE) AS date_day, CAST(count(*) AS BIGINT) AS pairs,
       coalesce(sum(-delta) FILTER (WHERE delta < 0), 0.0) AS consumed_percent,
       CAST(count(*) FILTER (WHERE delta > 5) AS BIGINT) AS refuel_count,
       coalesce(sum(delta) FILTER (WHERE delta > 5), 0.0) AS refuelled_percent
FROM pairs WHERE prev_ts IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH b AS ({BRONZE_ROWS_SQL}),
lagged AS (SELECT timestamp, (epoch_us(enqueued_time) // 1000000) - (epoch_us(timestamp) // 1000000) AS lag_s
           FROM b WHERE timestamp IS NOT NULL)
SELECT CAST(timestamp AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE lag_s > 600) AS BIGINT) AS late_messages,
       CAST(count(*) FILTER (WHERE lag_s < 0) AS BIGINT) AS early_messages,
       CAST(max(lag_s) AS BIGINT) AS max_lag_seconds
FROM lagged GROUP BY ALL
"""

_COST = "CAST(usage_quantity AS DECIMAL(18, 2)) * CAST(list_price AS DECIMAL(18, 2))"

DAILY_COST_BY_SKU_SQL = f"""
SELECT usage_date, sku_name, CAST(sum(usage_quantity) AS DECIMAL(28, 2)) AS dbu_consumed,
       CAST(sum({_COST}) AS DECIMAL(38, 4)) AS estimated_cost
FROM billing_usage WHERE usage_date >= {BILLING_AS_OF_SQL} - INTERVAL 30 DAY
GROUP BY ALL
"""

COSTLIEST_JOBS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, job_id) AS INTEGER) AS rank, job_id, total_cost
FROM (SELECT usage_metadata.job_id AS job_id, CAST(sum({_COST}) AS DECIMAL(38, 4)) AS total_cost
      FROM billing_usage
      WHERE usage_date >= {BILLING_AS_OF_SQL} - INTERVAL 30 DAY AND usage_metadata.job_id IS NOT NULL
      GROUP BY 1)
QUALIFY rank <= 10
"""

BUDGET_BURN_SQL = f"""
SELECT CAST(coalesce(sum({_COST}), 0) AS DECIMAL(38, 4)) AS current_spend, 2000 AS budget_limit,
       CAST(coalesce(sum({_COST}), 0) AS DOUBLE) / 2000 * 100 AS burn_percent
FROM billing_usage
WHERE year(usage_date) = year({BILLING_AS_OF_SQL}) AND month(usage_date) = month({BILLING_AS_OF_SQL})
"""

COST_ANOMALIES_SQL = f"""
WITH d AS (SELECT usage_date, CAST(sum({_COST}) AS DECIMAL(38, 4)) AS daily_cost FROM billing_usage GROUP BY 1),
w AS (
  SELECT usage_date, daily_cost,
         avg(CAST(daily_cost AS DOUBLE)) OVER win AS avg_7d,
         stddev_samp(CAST(daily_cost AS DOUBLE)) OVER win AS stddev_7d
  FROM d WINDOW win AS (ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT usage_date, daily_cost, avg_7d, stddev_7d, CAST(daily_cost AS DOUBLE) - avg_7d AS cost_excess,
       CASE WHEN CAST(daily_cost AS DOUBLE) > avg_7d * 1.5 THEN 'High Anomaly'
            WHEN CAST(daily_cost AS DOUBLE) > avg_7d * 1.2 THEN 'Medium Warning' ELSE 'Normal' END AS status
FROM w WHERE usage_date >= {BILLING_AS_OF_SQL} - INTERVAL 30 DAY
"""

COST_PER_EVENT_SQL = f"""
WITH {_SILVER}, {_VALID},
c AS (SELECT usage_date, CAST(sum({_COST}) AS DECIMAL(38, 4)) AS cost FROM billing_usage GROUP BY 1),
e AS (SELECT CAST(timestamp AS DATE) AS usage_date, count(*) AS n FROM valid GROUP BY 1)
SELECT c.usage_date, c.cost, CAST(coalesce(e.n, 0) AS BIGINT) AS events,
       CASE WHEN coalesce(e.n, 0) > 0 THEN CAST(c.cost AS DOUBLE) / e.n END AS cost_per_event,
       CASE WHEN coalesce(e.n, 0) > 0 THEN CAST(c.cost AS DOUBLE) / e.n <= 0.001 END AS within_target
FROM c LEFT JOIN e USING (usage_date)
"""

WEEKLY_DISTANCE_BY_VEHICLE_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS segments, sum(distance_km) AS total_km
FROM facts WHERE date_day >= DATE '2025-03-10' GROUP BY 1
"""

SPEED_BY_HOUR_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}
SELECT CAST(hour(event_at) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS facts, avg(speed_kmh) AS avg_speed_kmh
FROM facts GROUP BY 1
"""

EVENT_HOTSPOTS_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}
SELECT CAST(floor(latitude / 0.1) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.1) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM facts WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

FLEET_DAILY_KPIS_SQL = f"""
WITH {_SEGMENTS}, {_DAILY}
SELECT date_day, CAST(count(*) AS BIGINT) AS vehicles, sum(total_distance_km) AS total_km, avg(avg_speed_kmh) AS avg_speed_kmh
FROM daily GROUP BY 1
"""

NEGATIVE_DISTANCE_CHECK_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}
SELECT event_id, vehicle_id, event_at, speed_kmh, distance_km FROM facts WHERE distance_km < 0
"""

ORPHAN_VEHICLE_CHECK_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS fact_rows, min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM facts WHERE vehicle_id NOT IN (SELECT vehicle_id FROM fleet_vehicles) GROUP BY 1
"""

PLANNER_VIEW_SQL = f"""
WITH {_SILVER}, {_VALID}
SELECT event_id, vehicle_id, timestamp, event_type, speed_kmh, heading, fuel_level_percent, engine_temp_c, ignition
FROM valid
"""

OPT_OUT_EXCLUSION_SQL = f"""
WITH {_SILVER}, {_VALID},
o AS (SELECT driver_id, min(opted_out_at) AS since FROM driver_opt_outs GROUP BY 1)
SELECT v.event_id, v.vehicle_id, v.timestamp, v.driver_id, v.latitude, v.longitude, v.speed_kmh
FROM valid v LEFT JOIN o ON v.driver_id = o.driver_id
WHERE o.since IS NULL OR v.timestamp < timezone('UTC', o.since)
"""

RETENTION_PURGE_SQL = f"""
WITH {_SILVER}
SELECT event_id, vehicle_id, timestamp, event_type, is_valid FROM silver
WHERE timestamp IS NULL OR timestamp >= TIMESTAMP '2025-03-10 00:00:00'
"""

FRESHNESS_CHECK_SQL = f"""
WITH {_SILVER}, {_VALID}
SELECT max(timestamp) AS newest_event_at,
       (epoch_us(TIMESTAMP '2025-03-17 12:00:00') - epoch_us(max(timestamp))) // 1000000 AS age_seconds,
       coalesce(max(timestamp) >= TIMESTAMP '2025-03-15 12:00:00', false) AS passed
FROM valid
"""

VEHICLE_MASTER_ENRICHMENT_SQL = f"""
WITH e AS ({SILVER_ENRICH_SQL})
SELECT e.event_id, e.vehicle_id, e.timestamp, e.event_type, e.latitude, e.longitude, e.speed_kmh, e.is_valid,
       e.weather_condition, e.region, f.vehicle_type, f.fuel_capacity_l
FROM e LEFT JOIN fleet_vehicles f ON e.vehicle_id = f.vehicle_id
"""

REGION_ENRICHMENT_SQL = f"""
WITH e AS ({SILVER_ENRICH_SQL}),
ranked AS (
  SELECT e.event_id, e.vehicle_id, e.timestamp, e.latitude, e.longitude, e.is_valid, r.region AS box,
         row_number() OVER (PARTITION BY e.rowid_ ORDER BY r.priority, r.region) AS rk
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM e) e
  LEFT JOIN region_boxes r
    ON e.latitude BETWEEN r.min_lat AND r.max_lat AND e.longitude BETWEEN r.min_lon AND r.max_lon
)
SELECT event_id, vehicle_id, timestamp, latitude, longitude, is_valid, coalesce(box, 'EU-West') AS region
FROM ranked WHERE rk = 1
"""

SUBJECT_EXPORT_SQL = f"""
WITH {_SILVER}
SELECT event_id, vehicle_id, timestamp, event_type, latitude, longitude, speed_kmh, driver_id, is_valid
FROM silver WHERE driver_id IN (SELECT driver_id FROM driver_opt_outs)
"""

GDPR_AUDIT_RAW_SQL = f"""
WITH {_SILVER}
SELECT CAST(count(*) FILTER (WHERE timestamp < {PRIVACY_CUTOFF_SQL}) AS BIGINT) AS old_rows
FROM silver
"""

_IDLE_OUTCOMES = f"""
WITH {_SILVER}, {_VALID},
flag AS (SELECT * FROM alert_flags WHERE alert_type = 'idle_detection' AND enabled),
win AS (
  SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end
  FROM valid WHERE speed_kmh < 1 AND ignition = 'on'
  GROUP BY ALL HAVING count(*) >= 5
),
cand AS (
  SELECT w.vehicle_id, 'idle_detection' AS alert_type, 'Vehicle idle > 5 min' AS message,
         w.window_end AS detection_time, f.max_alerts_per_minute AS cap
  FROM win w, flag f
  WHERE f.canary_vehicle_ids IS NULL OR len(f.canary_vehicle_ids) = 0
     OR list_contains(f.canary_vehicle_ids, 'ALL') OR list_contains(f.canary_vehicle_ids, w.vehicle_id)
),
per_vehicle AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY detection_time) AS rv FROM cand
),
per_minute AS (
  SELECT *, CASE WHEN rv = 1 THEN row_number() OVER (PARTITION BY rv = 1, time_bucket(INTERVAL 1 MINUTE, detection_time)
                                                   ORDER BY detection_time, vehicle_id) END AS rm
  FROM per_vehicle
)
SELECT vehicle_id, alert_type, message, detection_time, {ALERT_AS_OF_SQL} AS alert_timestamp,
       CAST(epoch({ALERT_AS_OF_SQL}) - (epoch_us(detection_time) // 1000000) AS BIGINT) AS latency_seconds,
       CASE WHEN rv > 1 OR rm > cap THEN 'dead_letter' ELSE 'delivered' END AS outcome,
       CASE WHEN rv > 1 THEN 'rate_limit_exceeded' WHEN rm > cap THEN 'minute_limit_exceeded' END AS failure_reason
FROM per_minute
"""

IDLE_ALERT_STREAM_SQL = _IDLE_OUTCOMES

STAGED_ALERTS_SQL = f"""
SELECT vehicle_id, alert_type, message, alert_timestamp AS triggered_at, detection_time, latency_seconds
FROM ({_IDLE_OUTCOMES}) WHERE outcome = 'delivered'
"""

MUTED_VEHICLE_SUPPRESSION_SQL = f"""
SELECT a.vehicle_id, a.alert_type, a.message, a.detection_time, a.alert_timestamp, a.latency_seconds
FROM ({_IDLE_OUTCOMES}) a
WHERE a.outcome = 'delivered' AND NOT EXISTS (
  SELECT 1 FROM muted_vehicles m
  WHERE m.vehicle_id = a.vehicle_id AND timezone('UTC', m.muted_at) <= a.detection_time
    AND (m.muted_until IS NULL OR timezone('UTC', m.muted_until) > a.detection_time))
"""

ALERT_LATENCY_METRICS_SQL = f"""
SELECT alert_type, avg(latency_seconds) AS avg_latency,
       CAST(list_sort(list(latency_seconds))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS BIGINT) AS p95_latency,
       max(latency_seconds) AS max_latency, CAST(count(*) AS BIGINT) AS alert_count, {ALERT_AS_OF_SQL} AS log_time
FROM ({_IDLE_OUTCOMES}) WHERE outcome = 'delivered' GROUP BY alert_type
"""

_DLQ = f"(SELECT *, {ALERT_AS_OF_SQL} AS dlq_ingest_time FROM ({_IDLE_OUTCOMES}) WHERE outcome = 'dead_letter')"

DEAD_LETTER_VOLUME_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, dlq_ingest_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, dlq_ingest_time) + INTERVAL 5 MINUTE AS window_end,
       alert_type, failure_reason, CAST(count(*) AS BIGINT) AS blocked_alert_count
FROM {_DLQ} d WHERE dlq_ingest_time > {ALERT_AS_OF_SQL} - INTERVAL 1 HOUR GROUP BY ALL
"""

ALERT_STORM_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS blocked_last_minute FROM {_DLQ} d
WHERE dlq_ingest_time > {ALERT_AS_OF_SQL} - INTERVAL 1 MINUTE AND dlq_ingest_time <= {ALERT_AS_OF_SQL}
HAVING count(*) > 1000
"""

NOISIEST_VEHICLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, n AS blocked_count
FROM (SELECT vehicle_id, CAST(count(*) AS BIGINT) AS n FROM {_DLQ} d
      WHERE dlq_ingest_time >= TIMESTAMP '2025-03-16 00:00:00' GROUP BY 1)
QUALIFY rank <= 10
"""

KILL_SWITCH_VOLUME_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, log_time) AS minute_start,
       time_bucket(INTERVAL 1 MINUTE, log_time) + INTERVAL 1 MINUTE AS minute_end,
       CAST(sum(alert_count) AS BIGINT) AS alerts_sent
FROM ({ALERT_LATENCY_METRICS_SQL}) m
WHERE alert_type = 'idle_detection' AND log_time > {ALERT_AS_OF_SQL} - INTERVAL 1 HOUR GROUP BY ALL
"""

LATENCY_ROLLUP_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, log_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, log_time) + INTERVAL 5 MINUTE AS window_end, alert_type,
       avg(avg_latency) AS avg_latency_s, max(p95_latency) AS p95_latency_s, max(max_latency) AS max_latency_s
FROM ({ALERT_LATENCY_METRICS_SQL}) m WHERE log_time > {ALERT_AS_OF_SQL} - INTERVAL 1 HOUR GROUP BY ALL
"""

SEED_CONFIG_SQL = f"""
WITH seeds(alert_type, enabled, canary_vehicle_ids, max_alerts_per_minute) AS (VALUES
  ('idle_detection', true, ['VEH000101', 'VEH000102'], 100),
  ('route_deviation', false, CAST([] AS VARCHAR[]), 50),
  ('geofence_breach', false, ['VEH000103'], 200),
  ('speeding', false, CAST(NULL AS VARCHAR[]), 60))
SELECT alert_type, enabled, canary_vehicle_ids, max_alerts_per_minute, timezone('UTC', updated_at) AS updated_at
FROM alert_flags
UNION ALL
SELECT alert_type, enabled, canary_vehicle_ids, max_alerts_per_minute, {PIPELINE_AS_OF_SQL}
FROM seeds WHERE alert_type NOT IN (SELECT alert_type FROM alert_flags)
"""

CONFIG_UPDATE_SQL = f"""
SELECT alert_type, CASE WHEN alert_type = 'idle_detection' THEN false ELSE enabled END AS enabled,
       canary_vehicle_ids, max_alerts_per_minute,
       CASE WHEN alert_type = 'idle_detection' THEN {PIPELINE_AS_OF_SQL} ELSE timezone('UTC', updated_at) END AS updated_at
FROM alert_flags
"""

ACTIVE_LOGIC_VERSION_SQL = """
SELECT feature_name, version, parameters_json, target_audience, timezone('UTC', valid_from) AS valid_from
FROM logic_versions WHERE feature_name = 'idle_detection_threshold' AND is_active
ORDER BY valid_from DESC, version DESC LIMIT 1
"""

LOGIC_VERSION_ASSIGNMENT_SQL = f"""
WITH {_SILVER}, {_VALID},
canary AS (SELECT DISTINCT unnest(canary_vehicle_ids) AS vehicle_id FROM alert_flags WHERE alert_type = 'idle_detection'),
v AS (SELECT version, parameters_json, target_audience, timezone('UTC', valid_from) AS vf, timezone('UTC', valid_to) AS vt
      FROM logic_versions WHERE feature_name = 'idle_detection_threshold' AND is_active),
cand AS (
  SELECT e.event_id, e.vehicle_id, e.timestamp, v.version, v.parameters_json,
         row_number() OVER (PARTITION BY e.event_id, e.vehicle_id, e.timestamp
                            ORDER BY CASE WHEN v.target_audience = 'CANARY' THEN 0 ELSE 1 END, v.vf DESC, v.version DESC) AS rk
  FROM valid e LEFT JOIN v
    ON v.vf <= e.timestamp AND (v.vt IS NULL OR e.timestamp < v.vt)
   AND (v.target_audience = 'ALL' OR (v.target_audience = 'CANARY'
        AND e.vehicle_id IN (SELECT vehicle_id FROM canary WHERE vehicle_id <> 'ALL')))
)
SELECT event_id, vehicle_id, timestamp, version, parameters_json FROM cand WHERE rk = 1
"""

BUDGET_STATUS_SQL = f"""
WITH s AS (SELECT environment, sum({_COST}) AS spend FROM billing_usage
           WHERE usage_date >= DATE '2025-03-01' AND usage_date <= {BILLING_AS_OF_SQL} GROUP BY 1)
SELECT b.environment, b.monthly_budget, CAST(coalesce(s.spend, 0) AS DECIMAL(38, 4)) AS spend,
       CAST(coalesce(s.spend, 0) AS DOUBLE) / 16 * 31 AS forecast,
       coalesce(s.spend, 0) >= b.monthly_budget * 0.8 AS reached_80,
       coalesce(s.spend, 0) >= b.monthly_budget AS reached_100,
       CAST(coalesce(s.spend, 0) AS DOUBLE) / 16 * 31 > CAST(b.monthly_budget AS DOUBLE) AS forecast_over
FROM cost_budgets b LEFT JOIN s USING (environment)
"""

RECENT_VEHICLES_SQL = f"""
SELECT * FROM ({VEHICLE_DIMENSION_SQL}) WHERE last_seen_at >= TIMESTAMP '2025-03-16 00:00:00'
"""

DAILY_FLEET_SUMMARY_UPSERT_SQL = DAILY_VEHICLE_STATS_SQL

BRONZE_COMPACTION_SQL = BRONZE_INGEST_SQL

_SEGMENTS_WITH_FUEL = "seg AS (" + TRIP_SEGMENTS_SQL.replace(
    "END AS segment_qa_status\nFROM seg", "END AS segment_qa_status, prev_fuel_level_percent\nFROM seg") + ")"

FUEL_VS_SPEED_SQL = f"""
WITH {_SEGMENTS_WITH_FUEL}
SELECT CAST(floor(speed_kmh / 10) * 10 AS INTEGER) AS band_start_kmh, CAST(count(*) AS BIGINT) AS segments,
       coalesce(sum(prev_fuel_level_percent - fuel_level_percent)
                FILTER (WHERE prev_fuel_level_percent - fuel_level_percent > 0), 0.0) AS fuel_drop_percent,
       sum(distance_km) AS distance_km,
       CASE WHEN sum(distance_km) <> 0 THEN coalesce(sum(prev_fuel_level_percent - fuel_level_percent)
                FILTER (WHERE prev_fuel_level_percent - fuel_level_percent > 0), 0.0) / sum(distance_km) * 100 END
         AS drop_per_100km
FROM seg WHERE speed_kmh IS NOT NULL GROUP BY 1
"""

FUEL_RANGE_CHECK_SQL = f"""
SELECT vehicle_id, latest_fuel_level FROM ({VEHICLE_DIMENSION_SQL})
WHERE latest_fuel_level < 0 OR latest_fuel_level > 100
"""

TRIP_DRILLDOWN_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}, dim AS ({VEHICLE_DIMENSION_SQL})
SELECT f.*, d.latest_status, d.last_seen_at FROM facts f LEFT JOIN dim d USING (vehicle_id)
"""

LAYER_RECONCILIATION_SQL = f"""
WITH {_SILVER}, b AS ({BRONZE_ROWS_SQL}),
bd AS (SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS bronze_rows,
              count(*) FILTER (WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL)
              - count(DISTINCT (vehicle_id, timestamp)) FILTER (WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL)
              AS duplicate_rows
       FROM b GROUP BY 1),
sd AS (SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS silver_rows,
              count(*) FILTER (WHERE NOT is_valid) AS invalid_rows FROM silver GROUP BY 1)
SELECT coalesce(bd.event_date, sd.event_date) AS event_date,
       CAST(coalesce(bronze_rows, 0) AS BIGINT) AS bronze_rows, CAST(coalesce(duplicate_rows, 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(silver_rows, 0) AS BIGINT) AS silver_rows, CAST(coalesce(invalid_rows, 0) AS BIGINT) AS invalid_rows,
       CAST(coalesce(bronze_rows, 0) - coalesce(duplicate_rows, 0) - coalesce(silver_rows, 0) AS BIGINT) AS missing_rows
FROM bd FULL OUTER JOIN sd ON bd.event_date IS NOT DISTINCT FROM sd.event_date
"""

ANONYMIZE_HISTORY_SQL = f"""
WITH {_SILVER}
SELECT event_id,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL} THEN sha256(vehicle_id) ELSE vehicle_id END AS vehicle_id,
       timestamp, event_type,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL}
            THEN CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) ELSE latitude END AS latitude,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL}
            THEN CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) ELSE longitude END AS longitude,
       speed_kmh, heading, fuel_level_percent, engine_temp_c, ignition, driver_id, is_valid, validation_error, processed_at,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL} THEN TIMESTAMP '2025-06-10 00:00:00' END AS anonymized_at
FROM silver
"""

GDPR_AUDIT_SQL = f"""
WITH a AS ({ANONYMIZE_HISTORY_SQL}),
c AS (SELECT count(*) FILTER (WHERE timestamp < {PRIVACY_CUTOFF_SQL}) AS old_rows,
             count(*) FILTER (WHERE timestamp < {PRIVACY_CUTOFF_SQL} AND vehicle_id IS NOT NULL
                               AND NOT regexp_full_match(vehicle_id, '[0-9a-fA-F]{{64}}')) AS bad_identifier_rows,
             count(*) FILTER (WHERE timestamp < {PRIVACY_CUTOFF_SQL} AND (
                 (latitude IS NOT NULL AND latitude <> CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE))
              OR (longitude IS NOT NULL AND longitude <> CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE))))
               AS precise_coordinate_rows
      FROM a)
SELECT CAST(old_rows AS BIGINT) AS old_rows, CAST(bad_identifier_rows AS BIGINT) AS bad_identifier_rows,
       CAST(precise_coordinate_rows AS BIGINT) AS precise_coordinate_rows,
       bad_identifier_rows = 0 AND precise_coordinate_rows = 0 AS passed
FROM c
"""

NOT_NULL_CHECKS_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}, {_DAILY}, enr AS ({SILVER_ENRICH_SQL}), dim AS ({VEHICLE_DIMENSION_SQL}),
counts AS (
  SELECT 'staged_trips' AS model, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS n FROM enr WHERE is_valid
  UNION ALL SELECT 'staged_trips', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM enr WHERE is_valid
  UNION ALL SELECT 'staged_trips', 'event_at', count(*) FILTER (WHERE timestamp IS NULL) FROM enr WHERE is_valid
  UNION ALL SELECT 'trip_segments', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM seg
  UNION ALL SELECT 'daily_vehicle_stats', 'vehicle_day_id', count(*) FILTER (WHERE vehicle_day_id IS NULL) FROM daily
  UNION ALL SELECT 'daily_vehicle_stats', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM daily
  UNION ALL SELECT 'trip_facts_upsert', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM facts
  UNION ALL SELECT 'trip_facts_upsert', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM facts
  UNION ALL SELECT 'vehicle_dimension', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM dim
)
SELECT model, column_name, CAST(n AS BIGINT) AS null_rows, n = 0 AS passed FROM counts
"""

BRONZE_REPLAY_SQL = SILVER_EVENTS_SQL.replace(
    "  FROM bronze\n),\nkept AS",
    "  FROM bronze WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-03-10' AND DATE '2025-03-11'\n),\nkept AS")

KEY_UNIQUENESS_CHECKS_SQL = f"""
WITH {_SEGMENTS}, {_FACTS}, {_DAILY}, enr AS ({SILVER_ENRICH_SQL}), st AS ({VEHICLE_STATE_SQL}),
keys AS (
  SELECT 'staged_trips' AS model, 'event_id' AS key_column, event_id AS key_value FROM enr WHERE is_valid
  UNION ALL SELECT 'trip_segments', 'event_id', event_id FROM seg
  UNION ALL SELECT 'daily_vehicle_stats', 'vehicle_day_id', vehicle_day_id FROM daily
  UNION ALL SELECT 'trip_facts_upsert', 'event_id', event_id FROM facts
  UNION ALL SELECT 'daily_fleet_summary_upsert', 'vehicle_day_id', vehicle_day_id FROM daily
  UNION ALL SELECT 'vehicle_state', 'vehicle_id', vehicle_id FROM st
  UNION ALL SELECT 'vehicle_dimension', 'vehicle_id', vehicle_id FROM st
)
SELECT model, key_column, key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

LATENCY_BREACH_SQL = f"""
WITH r AS ({LATENCY_ROLLUP_SQL}), hot AS (SELECT * FROM r WHERE p95_latency_s > 10)
SELECT h.alert_type, h.window_start, h.p95_latency_s, p.p95_latency_s AS previous_p95_latency_s
FROM hot h JOIN hot p ON p.alert_type = h.alert_type AND p.window_start = h.window_start - INTERVAL 5 MINUTE
"""

_VERSION_EPISODES = f"""
WITH {_SILVER}, {_VALID},
marked AS (SELECT vehicle_id, timestamp, event_id, coalesce(speed_kmh < 1 AND ignition = 'on', false) AS tick FROM valid),
runs AS (SELECT *, sum(CASE WHEN tick THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id ORDER BY timestamp, event_id
                                                          ROWS UNBOUNDED PRECEDING) AS run_id FROM marked),
ep AS (SELECT vehicle_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, CAST(count(*) AS BIGINT) AS ticks
       FROM runs WHERE tick GROUP BY vehicle_id, run_id),
canary AS (SELECT DISTINCT unnest(canary_vehicle_ids) AS vehicle_id FROM alert_flags WHERE alert_type = 'idle_detection'),
v AS (SELECT version, parameters_json, target_audience, timezone('UTC', valid_from) AS vf, timezone('UTC', valid_to) AS vt
      FROM logic_versions WHERE feature_name = 'idle_detection_threshold' AND is_active),
cand AS (
  SELECT e.*, v.version, v.parameters_json,
         row_number() OVER (PARTITION BY e.vehicle_id, e.episode_start
                            ORDER BY CASE WHEN v.target_audience = 'CANARY' THEN 0 ELSE 1 END, v.vf DESC, v.version DESC) AS rk
  FROM ep e LEFT JOIN v
    ON v.vf <= e.episode_start AND (v.vt IS NULL OR e.episode_start < v.vt)
   AND (v.target_audience = 'ALL' OR (v.target_audience = 'CANARY'
        AND e.vehicle_id IN (SELECT vehicle_id FROM canary WHERE vehicle_id <> 'ALL')))
)
SELECT vehicle_id, episode_start, episode_end, ticks,
       CAST((epoch_us(episode_end) - epoch_us(episode_start)) // 1000000 AS BIGINT) AS duration_seconds, version,
       coalesce(CASE WHEN json_valid(parameters_json)
                          AND json_type(parameters_json, '$.min_duration_minutes') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN CAST(json_extract(parameters_json, '$.min_duration_minutes') AS DOUBLE) END, 5.0) AS min_minutes
FROM cand WHERE rk = 1
"""

VERSIONED_IDLE_EPISODES_SQL = f"""
SELECT * FROM ({_VERSION_EPISODES})
WHERE epoch_us(episode_end) - epoch_us(episode_start) > min_minutes * 60000000
"""

_GATE = """
  (SELECT * FROM alert_flags WHERE alert_type = '{t}' AND enabled) f
  WHERE (f.canary_vehicle_ids IS NULL OR len(f.canary_vehicle_ids) = 0 OR list_contains(f.canary_vehicle_ids, 'ALL')
         OR list_contains(f.canary_vehicle_ids, e.vehicle_id))
"""

ROUTE_DEVIATION_ALERTS_SQL = f"""
WITH {_SILVER}, {_VALID},
ev AS (SELECT e.* FROM valid e, {_GATE.format(t='route_deviation')} AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL),
pts AS (SELECT DISTINCT route_id, seq, vehicle_id, lat, lon FROM planned_routes WHERE lat IS NOT NULL AND lon IS NOT NULL),
rt AS (SELECT vehicle_id, route_id, list([lat, lon] ORDER BY seq) AS p FROM pts GROUP BY ALL),
legs AS (
  SELECT vehicle_id, route_id, p[i] AS a, p[CASE WHEN len(p) = 1 THEN i ELSE i + 1 END] AS b
  FROM rt, range(1, greatest(len(p) - 1, 1) + 1) AS t(i)
),
d AS (
  SELECT e.vehicle_id, e.timestamp, l.route_id,
         6371000.0 * radians(e.longitude) * cos(radians(e.latitude)) AS px, 6371000.0 * radians(e.latitude) AS py,
         6371000.0 * radians(l.a[2]) * cos(radians(e.latitude)) AS ax, 6371000.0 * radians(l.a[1]) AS ay,
         6371000.0 * radians(l.b[2]) * cos(radians(e.latitude)) AS bx, 6371000.0 * radians(l.b[1]) AS by_
  FROM ev e JOIN legs l USING (vehicle_id)
),
t AS (
  SELECT *, CASE WHEN (bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay) > 0
                 THEN greatest(0.0, least(1.0, ((px - ax) * (bx - ax) + (py - ay) * (by_ - ay))
                                               / ((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay)))) ELSE 0.0 END AS tt
  FROM d
),
m AS (
  SELECT vehicle_id, timestamp, route_id,
         min(sqrt((px - (ax + tt * (bx - ax))) ** 2 + (py - (ay + tt * (by_ - ay))) ** 2)) AS distance_m
  FROM t GROUP BY ALL
)
SELECT vehicle_id, 'route_deviation' AS alert_type, 'Vehicle deviated from route > 500m' AS message,
       timestamp AS detection_time, route_id, distance_m
FROM m WHERE distance_m > 500
"""

GEOFENCE_BREACH_ALERTS_SQL = f"""
WITH {_SILVER}, {_VALID},
ev AS (SELECT e.vehicle_id, e.timestamp, e.event_id, e.latitude AS lat, e.longitude AS lon
       FROM valid e, {_GATE.format(t='geofence_breach')} AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL),
z0 AS (SELECT zone_id, kind, ring FROM geofences WHERE ring IS NOT NULL),
z AS (
  SELECT zone_id, kind,
         CASE WHEN len(ring) >= 2 AND ring[1] = ring[len(ring)] THEN ring[1:len(ring) - 1] ELSE ring END AS r
  FROM z0
),
zc AS (SELECT * FROM z WHERE len(r) >= 3),
inside AS (
  SELECT e.vehicle_id, e.timestamp, e.event_id, zc.zone_id, zc.kind,
         list_sum(list_transform(range(1, len(zc.r) + 1), lambda i: CASE
           WHEN (zc.r[i].lat > e.lat) <> (zc.r[(i % len(zc.r)) + 1].lat > e.lat)
            AND e.lon < (zc.r[(i % len(zc.r)) + 1].lon - zc.r[i].lon) * (e.lat - zc.r[i].lat)
                        / (zc.r[(i % len(zc.r)) + 1].lat - zc.r[i].lat) + zc.r[i].lon
           THEN 1 ELSE 0 END)) % 2 = 1 AS is_in
  FROM ev e CROSS JOIN zc
),
seq AS (
  SELECT *, lag(is_in) OVER (PARTITION BY vehicle_id, zone_id ORDER BY timestamp, event_id) AS prev_in FROM inside
)
SELECT vehicle_id, zone_id, 'geofence_breach' AS alert_type,
       CASE WHEN kind = 'forbidden' THEN 'Vehicle entered forbidden zone' ELSE 'Vehicle left mandatory zone' END AS message,
       timestamp AS detection_time
FROM seq
WHERE (kind = 'forbidden' AND is_in AND NOT coalesce(prev_in, false))
   OR (kind = 'mandatory' AND NOT is_in AND coalesce(prev_in, false))
"""

COMBINED_ALERT_FEED_SQL = f"""
SELECT alert_type, vehicle_id, message, detection_time, alert_timestamp, CAST(NULL AS VARCHAR) AS source_key
FROM ({_IDLE_OUTCOMES}) WHERE outcome = 'delivered'
UNION ALL
SELECT alert_type, vehicle_id, message, detection_time, {ALERT_AS_OF_SQL}, route_id FROM ({ROUTE_DEVIATION_ALERTS_SQL})
UNION ALL
SELECT alert_type, vehicle_id, message, detection_time, {ALERT_AS_OF_SQL}, zone_id FROM ({GEOFENCE_BREACH_ALERTS_SQL})
"""

ACTIVE_ALERTS_SQL = f"""
SELECT * FROM ({COMBINED_ALERT_FEED_SQL})
WHERE alert_timestamp > {ALERT_AS_OF_SQL} - INTERVAL 86400 SECOND AND alert_timestamp <= {ALERT_AS_OF_SQL}
"""

FLEET_OVERVIEW_SQL = f"""
WITH dim AS ({VEHICLE_DIMENSION_SQL}), feed AS ({COMBINED_ALERT_FEED_SQL})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM dim) AS vehicles,
       (SELECT CAST(count(*) AS BIGINT) FROM dim WHERE latest_status = 'moving') AS moving_vehicles,
       (SELECT CAST(count(*) AS BIGINT) FROM feed) AS alerts,
       (SELECT CAST(count(DISTINCT vehicle_id) AS BIGINT) FROM feed WHERE vehicle_id IN (SELECT vehicle_id FROM dim))
         AS vehicles_with_alerts
"""

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_BOUNDS = [("latitude", -90, 90), ("longitude", -180, 180), ("speed_kmh", 0, None), ("heading", 0, 360),
           ("fuel_level_percent", 0, 100)]
_TEXT_FIELDS = ["event_id", "timestamp", "vehicle_id", "event_type", "schema_version"]
_READ_FIELDS = ["latitude", "longitude", "speed_kmh", "heading", "fuel_level_percent", "engine_temp_c"]


def _bound_check(field, low, high):
    parts = []
    if low is not None:
        parts.append(f"CAST(json_extract(js, '$.payload.{field}') AS DOUBLE) < {low}")
    if high is not None:
        parts.append(f"CAST(json_extract(js, '$.payload.{field}') AS DOUBLE) > {high}")
    return f"(json_type(js, '$.payload.{field}') IN {_NUM} AND ({' OR '.join(parts)}))"


CONTRACT_VALIDATION_SQL = f"""
WITH m AS (SELECT DISTINCT sequence_number, decode(body) AS raw FROM telemetry_messages),
p AS (
  SELECT sequence_number, raw,
         CASE WHEN json_valid(raw) THEN raw END AS js0
  FROM m
),
q AS (
  SELECT *,
    CASE WHEN js0 IS NOT NULL AND json_type(js0) = 'OBJECT'
          AND (len(json_keys(js0)) <> len(list_distinct(json_keys(js0)))
               OR (json_type(js0, '$.payload') = 'OBJECT'
                   AND len(json_keys(js0, '$.payload')) <> len(list_distinct(json_keys(js0, '$.payload')))))
         THEN true ELSE false END AS dup
  FROM p
),
r AS (
  SELECT sequence_number, raw, CASE WHEN dup THEN NULL ELSE js0 END AS js,
         coalesce(CASE WHEN js0 IS NOT NULL AND json_type(js0) = 'OBJECT' AND json_type(js0, '$.schema_version') = 'VARCHAR'
                       THEN json_extract_string(js0, '$.schema_version') END, '1.0.0') AS schema_version
  FROM q
),
v AS (
  SELECT sequence_number, schema_version, js,
    CASE
      WHEN schema_version <> '1.0.0' THEN ['unknown_version']
      WHEN js IS NULL THEN ['json']
      WHEN json_type(js) <> 'OBJECT' THEN ['type']
      ELSE list_sort(list_filter([
        CASE WHEN {" OR ".join(f"(json_type(js, '$.{f}') IS NOT NULL AND json_type(js, '$.{f}') <> 'VARCHAR')" for f in _TEXT_FIELDS)}
               OR (json_type(js, '$.payload') IS NOT NULL AND json_type(js, '$.payload') <> 'OBJECT')
               OR {" OR ".join(f"(json_type(js, '$.payload.{f}') IS NOT NULL AND json_type(js, '$.payload.{f}') NOT IN {_NUM})" for f in _READ_FIELDS)}
               OR (json_type(js, '$.payload.diagnostic_codes') IS NOT NULL
                   AND (json_type(js, '$.payload.diagnostic_codes') <> 'ARRAY'
                        OR NOT coalesce(list_bool_and(list_transform(json_extract(js, '$.payload.diagnostic_codes[*]'),
                                                                    lambda x: json_type(x) = 'VARCHAR')), true)))
             THEN 'type' END,
        CASE WHEN {" OR ".join(f"json_type(js, '$.{f}') IS NULL" for f in ["event_id", "timestamp", "vehicle_id", "event_type"])}
             THEN 'required' END,
        CASE WHEN len(list_filter(json_keys(js), lambda k: k NOT IN
                  ('event_id', 'timestamp', 'vehicle_id', 'event_type', 'schema_version', 'payload'))) > 0
             THEN 'additional_property' END,
        CASE WHEN json_type(js, '$.event_type') IS NOT NULL
              AND (json_type(js, '$.event_type') <> 'VARCHAR'
                   OR json_extract_string(js, '$.event_type') NOT IN ('position', 'ignition', 'diagnostic', 'alert'))
             THEN 'enum' END,
        CASE WHEN json_type(js, '$.vehicle_id') = 'VARCHAR'
              AND NOT regexp_full_match(json_extract_string(js, '$.vehicle_id'), 'VEH[0-9]{{6}}')
             THEN 'pattern' END,
        CASE WHEN {" OR ".join(_bound_check(*b) for b in _BOUNDS)} THEN 'bound' END
      ], lambda x: x IS NOT NULL))
    END AS rules
  FROM r
)
SELECT sequence_number, schema_version, len(rules) = 0 AS is_valid, rules FROM v
"""

CONTRACT_QUARANTINE_SQL = f"""
WITH v AS ({CONTRACT_VALIDATION_SQL}),
b AS (SELECT DISTINCT sequence_number, timezone('UTC', enqueued_time) AS enqueued_time, decode(body) AS raw_payload
      FROM telemetry_messages)
SELECT v.sequence_number, b.enqueued_time, v.schema_version, v.rules, b.raw_payload, {PIPELINE_AS_OF_SQL} AS quarantined_at
FROM v JOIN b USING (sequence_number) WHERE NOT v.is_valid
"""

VALIDATION_ERRORS_BY_DAY_SQL = f"""
SELECT CAST(enqueued_time AS DATE) AS error_date, schema_version, CAST(count(DISTINCT sequence_number) AS BIGINT) AS rejected_count
FROM ({CONTRACT_QUARANTINE_SQL}) GROUP BY ALL
"""

PROCESSING_DELAY_REPORT_SQL = f"""
WITH e AS ({SILVER_ENRICH_SQL}),
d AS (SELECT processed_at, (epoch_us(processed_at) // 1000000) - (epoch_us(timestamp) // 1000000) AS delay
      FROM e WHERE timestamp IS NOT NULL AND timestamp >= TIMESTAMP '2025-03-16 00:00:00')
SELECT time_bucket(INTERVAL 5 MINUTE, processed_at) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, processed_at) + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(list_sort(list(delay))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS BIGINT) AS p50_delay_s,
       CAST(list_sort(list(delay))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS BIGINT) AS p95_delay_s,
       CAST(list_sort(list(delay))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS BIGINT) AS p99_delay_s,
       CAST(max(delay) AS BIGINT) AS max_delay_s
FROM d GROUP BY ALL
"""

GENERALIZE_LOCATIONS_SQL = f"""
WITH {_SILVER}
SELECT event_id, vehicle_id,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL} THEN date_trunc('hour', timestamp) ELSE timestamp END AS timestamp,
       event_type,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL}
            THEN CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)) * 1000) / 1000 AS DOUBLE) ELSE latitude END AS latitude,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL}
            THEN CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)) * 1000) / 1000 AS DOUBLE) ELSE longitude END AS longitude,
       speed_kmh,
       CASE WHEN timestamp < {PRIVACY_CUTOFF_SQL} THEN NULL ELSE driver_id END AS driver_id, is_valid
FROM silver
"""

GEOFENCE_DWELL_TIME_SQL = f"""
WITH {_SILVER}, {_VALID},
ev AS (SELECT vehicle_id, timestamp, event_id, latitude AS lat, longitude AS lon FROM valid
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
z0 AS (SELECT zone_id, ring FROM geofences WHERE ring IS NOT NULL),
z AS (SELECT zone_id, CASE WHEN len(ring) >= 2 AND ring[1] = ring[len(ring)] THEN ring[1:len(ring) - 1] ELSE ring END AS r
      FROM z0),
zc AS (SELECT * FROM z WHERE len(r) >= 3),
inside AS (
  SELECT e.vehicle_id, e.timestamp, e.event_id, zc.zone_id,
         list_sum(list_transform(range(1, len(zc.r) + 1), lambda i: CASE
           WHEN (zc.r[i].lat > e.lat) <> (zc.r[(i % len(zc.r)) + 1].lat > e.lat)
            AND e.lon < (zc.r[(i % len(zc.r)) + 1].lon - zc.r[i].lon) * (e.lat - zc.r[i].lat)
                        / (zc.r[(i % len(zc.r)) + 1].lat - zc.r[i].lat) + zc.r[i].lon
           THEN 1 ELSE 0 END)) % 2 = 1 AS is_in
  FROM ev e CROSS JOIN zc
),
seq AS (
  SELECT *, lag(is_in) OVER w AS prev_in, lag(timestamp) OVER w AS prev_ts
  FROM inside WINDOW w AS (PARTITION BY vehicle_id, zone_id ORDER BY timestamp, event_id)
),
g AS (SELECT *, (epoch_us(timestamp) // 1000000) - (epoch_us(prev_ts) // 1000000) AS gap FROM seq)
SELECT vehicle_id, zone_id, CAST(timestamp AS DATE) AS date_day,
       CAST(coalesce(sum(gap) FILTER (WHERE is_in AND prev_in AND gap < 3600), 0) AS BIGINT) AS dwell_seconds,
       CAST(count(*) FILTER (WHERE is_in AND NOT coalesce(prev_in, false)) AS BIGINT) AS visits
FROM g GROUP BY ALL
HAVING count(*) FILTER (WHERE is_in AND NOT coalesce(prev_in, false)) > 0
    OR count(*) FILTER (WHERE is_in AND prev_in AND gap < 3600) > 0
"""

ALERT_OUTBOX_SQL = f"""
SELECT alert_type, vehicle_id, detection_time, source_key, 'newAlert' AS target,
       CAST(json_object('target', 'newAlert', 'arguments', json_array(json_object(
         'vehicle_id', vehicle_id, 'alert_type', alert_type, 'message', message,
         'detection_time', strftime(detection_time, '%Y-%m-%dT%H:%M:%S.%fZ'),
         'alert_timestamp', strftime(alert_timestamp, '%Y-%m-%dT%H:%M:%S.%fZ')))) AS VARCHAR) AS payload_json
FROM ({COMBINED_ALERT_FEED_SQL})
"""

HARSH_BRAKING_ALERTS_SQL = f"""
WITH {_SILVER}, {_VALID},
pairs AS (
  SELECT vehicle_id, timestamp, speed_kmh, lag(speed_kmh) OVER w AS before,
         (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1000000.0 AS seconds
  FROM valid WHERE speed_kmh BETWEEN 0 AND 150
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
)
SELECT vehicle_id, 'harsh_braking' AS alert_type, 'Vehicle braked harshly' AS message, timestamp AS detection_time,
       before AS speed_before_kmh, speed_kmh AS speed_after_kmh, (before - speed_kmh) / seconds AS deceleration
FROM pairs WHERE round((before - speed_kmh) / seconds, 6) > 10
  AND EXISTS (SELECT 1 FROM alert_flags WHERE alert_type = 'harsh_braking')
"""

ALERT_DELIVERY_SQL = f"""
WITH candidates AS (
  SELECT alert_type, vehicle_id, detection_time, route_id AS source_key, message FROM ({ROUTE_DEVIATION_ALERTS_SQL})
  UNION ALL SELECT alert_type, vehicle_id, detection_time, zone_id, message FROM ({GEOFENCE_BREACH_ALERTS_SQL})
  UNION ALL SELECT alert_type, vehicle_id, detection_time, NULL, message FROM ({HARSH_BRAKING_ALERTS_SQL})
),
first AS (SELECT *, row_number() OVER (PARTITION BY alert_type, vehicle_id ORDER BY detection_time, source_key) AS nth FROM candidates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert_type, nth = 1, date_trunc('minute', detection_time)
                               ORDER BY detection_time, vehicle_id) AS place FROM first
),
judged AS (
  SELECT r.*, CASE WHEN nth > 1 THEN 'rate_limit_exceeded' WHEN place > f.max_alerts_per_minute THEN 'minute_limit_exceeded' END AS failure_reason
  FROM ranked r LEFT JOIN alert_flags f USING (alert_type)
)
SELECT alert_type, vehicle_id, detection_time, source_key, message, {ALERT_AS_OF_SQL} AS alert_timestamp,
       CAST(epoch_us({ALERT_AS_OF_SQL}) // 1000000 - epoch_us(detection_time) // 1000000 AS BIGINT) AS latency_seconds,
       CASE WHEN failure_reason IS NULL THEN 'delivered' ELSE 'dead_letter' END AS outcome, failure_reason
FROM judged
"""

TRIP_LOG_SQL = f"""
WITH {_SEGMENTS},
linked AS (SELECT *, lag(event_at) OVER (PARTITION BY vehicle_id ORDER BY event_at) AS last_end FROM seg),
chained AS (
  SELECT *, sum(CASE WHEN last_end = prev_event_at THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id ORDER BY event_at) AS trip FROM linked
)
SELECT vehicle_id, min(prev_event_at) AS trip_start, max(event_at) AS trip_end, count(*) AS segments,
       CAST(sum(duration_seconds) AS BIGINT) AS duration_seconds,
       CAST(coalesce(sum(duration_seconds) FILTER (WHERE speed_kmh < 1), 0) AS BIGINT) AS standstill_seconds, sum(distance_km) AS distance_km,
       first(prev_lat ORDER BY event_at) AS start_latitude, first(prev_lon ORDER BY event_at) AS start_longitude,
       last(latitude ORDER BY event_at) AS end_latitude, last(longitude ORDER BY event_at) AS end_longitude
FROM chained GROUP BY vehicle_id, trip
"""

DRIVER_SCORECARD_SQL = f"""
WITH {_SILVER}, {_VALID}, {_SEGMENTS},
credited AS (
  SELECT v.driver_id, v.timestamp, s.distance_km, s.duration_seconds, 0 AS brakes, 1 AS segments,
         CASE WHEN v.speed_kmh < 1 AND v.ignition = 'on' THEN s.duration_seconds ELSE 0 END AS idle
  FROM seg s JOIN valid v ON v.vehicle_id = s.vehicle_id AND v.timestamp = s.event_at
  UNION ALL
  SELECT v.driver_id, v.timestamp, 0, 0, 1, 0, 0
  FROM ({HARSH_BRAKING_ALERTS_SQL}) a JOIN valid v ON v.vehicle_id = a.vehicle_id AND v.timestamp = a.detection_time
),
objected AS (SELECT driver_id, min(timezone('UTC', opted_out_at)) AS since FROM driver_opt_outs GROUP BY ALL)
SELECT c.driver_id, CAST(date_trunc('week', c.timestamp) AS DATE) AS week_start, sum(distance_km) AS distance_km,
       sum(duration_seconds) / 3600.0 AS drive_hours, sum(idle) / 3600.0 AS idle_hours, CAST(sum(brakes) AS BIGINT) AS harsh_brakes,
       CASE WHEN sum(distance_km) > 0 THEN sum(brakes) / sum(distance_km) * 100 END AS harsh_brakes_per_100km
FROM credited c LEFT JOIN objected o USING (driver_id)
WHERE c.driver_id IS NOT NULL AND (o.since IS NULL OR c.timestamp < o.since)
GROUP BY ALL HAVING sum(segments) > 0
"""

VEHICLE_FAULT_CODES_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL}),
kept AS (
  SELECT * FROM bronze WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY enqueued_time, sequence_number) = 1
),
lists AS (
  SELECT sequence_number, vehicle_id, timestamp, j FROM kept
  WHERE json_type(j, '$.event_id') = 'VARCHAR' AND json_type(j, '$.payload.diagnostic_codes') = 'ARRAY'
),
codes AS (
  SELECT DISTINCT l.sequence_number, l.vehicle_id, l.timestamp, json_extract_string(e.value, '$') AS code
  FROM lists l, json_each(l.j, '$.payload.diagnostic_codes') e WHERE e.type = 'VARCHAR'
),
latest AS (SELECT vehicle_id, max(timestamp) AS latest FROM lists GROUP BY ALL)
SELECT c.vehicle_id, c.code, f.home_depot, count(*) AS reports, min(c.timestamp) AS first_seen_at, max(c.timestamp) AS last_seen_at,
       max(c.timestamp) = any_value(l.latest) AS is_current
FROM codes c JOIN latest l USING (vehicle_id) LEFT JOIN fleet_vehicles f USING (vehicle_id)
GROUP BY c.vehicle_id, c.code, f.home_depot
"""

IDLE_THRESHOLD_BACKTEST_SQL = f"""
WITH runs AS ({IDLE_EPISODES_SQL.replace('> 300000000', '>= 0')}),
versions AS (
  SELECT DISTINCT version, is_active, target_audience, valid_from,
         CASE WHEN json_valid(parameters_json) AND json_type(parameters_json, '$.min_duration_minutes') IN {_NUMBER_TYPES}
              THEN CAST(json_extract(parameters_json, '$.min_duration_minutes') AS DOUBLE) ELSE 5.0 END AS min_minutes
  FROM logic_versions WHERE feature_name = 'idle_detection_threshold'
),
base AS (
  SELECT coalesce((SELECT min_minutes FROM versions WHERE is_active AND target_audience = 'ALL'
                   ORDER BY valid_from DESC, version DESC LIMIT 1), 5.0) AS minutes
),
judged AS (
  SELECT version, min_minutes, CAST(episode_start AS DATE) AS date_day, vehicle_id,
         epoch_us(episode_end) - epoch_us(episode_start) > min_minutes * 60000000 AS own,
         epoch_us(episode_end) - epoch_us(episode_start) > minutes * 60000000 AS current
  FROM runs, versions, base
)
SELECT version, date_day, min_minutes, count(*) FILTER (WHERE own) AS episodes, count(DISTINCT vehicle_id) FILTER (WHERE own) AS vehicles,
       count(*) FILTER (WHERE own AND NOT current) AS added, count(*) FILTER (WHERE current AND NOT own) AS missed
FROM judged WHERE own OR current GROUP BY ALL
"""


def _batched_silver(shift_seconds: int) -> str:
    """Silver events with the day of their batch, without rows that came late; a batch begins so long after midnight."""
    with_arrival = (SILVER_EVENTS_SQL.replace("SELECT k.vehicle_id, k.timestamp,", "SELECT k.enqueued_time, k.vehicle_id, k.timestamp,")
                    .replace("SELECT event_id, vehicle_id", "SELECT enqueued_time, event_id, vehicle_id"))
    day = f"CAST(floor((epoch_us(enqueued_time) / 1000000 - {shift_seconds}) / 86400) AS BIGINT)"
    return f"""
  arrivals AS (SELECT {day} AS batch, max(timestamp) AS newest FROM ({BRONZE_ROWS_SQL}) GROUP BY 1),
  marks AS (SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM arrivals),
  events AS (
    SELECT s.*, m.batch FROM (SELECT *, {day} AS batch FROM ({with_arrival})) s JOIN marks m USING (batch)
    WHERE s.vehicle_id IS NULL OR s.timestamp IS NULL OR m.before IS NULL OR s.timestamp > m.before - INTERVAL 10 MINUTE
  )"""


NIGHTLY_REFRESH_SQL = f"""
WITH {_batched_silver(0)},
known AS (SELECT r.batch AS run, e.* EXCLUDE (batch) FROM marks r JOIN events e ON e.batch <= r.batch WHERE e.is_valid),
paired AS (
  SELECT *, (epoch_us(timestamp) // 1000000) - (epoch_us(lag(timestamp) OVER w) // 1000000) AS seconds
  FROM known WINDOW w AS (PARTITION BY run, vehicle_id ORDER BY timestamp, event_id)
),
daily AS (
  SELECT run, vehicle_id, CAST(timestamp AS DATE) AS date_day, count(*) AS total_events,
         sum(coalesce(speed_kmh, 0) / 3600.0 * seconds) AS total_distance_km, sum(seconds) / 3600.0 AS total_drive_hours,
         avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh,
         max(fuel_level_percent) - min(fuel_level_percent) AS est_fuel_consumed_percent
  FROM paired WHERE seconds < 3600 GROUP BY ALL
)
SELECT vehicle_id || '_' || strftime(date_day, '%Y-%m-%d') AS vehicle_day_id, * EXCLUDE (run) FROM daily
WHERE run = (SELECT min(run) FROM daily) OR date_day >= DATE '1970-01-01' + CAST(run + 1 - 3 AS INTEGER)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, date_day ORDER BY run DESC) = 1
"""

IDLE_ALERT_STREAM_MULTI_BATCH_SQL = f"""
WITH {_batched_silver(43350)},
flag AS (SELECT * FROM alert_flags WHERE alert_type = 'idle_detection' AND enabled),
ticks AS (
  SELECT e.vehicle_id, e.batch, time_bucket(INTERVAL 5 MINUTE, e.timestamp) + INTERVAL 5 MINUTE AS detection_time,
         row_number() OVER (PARTITION BY e.vehicle_id, time_bucket(INTERVAL 5 MINUTE, e.timestamp) ORDER BY e.batch) AS nth
  FROM events e, flag f
  WHERE e.is_valid AND e.speed_kmh < 1 AND e.ignition = 'on'
    AND (f.canary_vehicle_ids IS NULL OR len(f.canary_vehicle_ids) = 0 OR list_contains(f.canary_vehicle_ids, 'ALL')
         OR list_contains(f.canary_vehicle_ids, e.vehicle_id))
),
candidates AS (SELECT *, row_number() OVER (PARTITION BY batch, vehicle_id ORDER BY detection_time) AS own FROM ticks WHERE nth = 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY batch, own = 1, detection_time ORDER BY vehicle_id) AS place FROM candidates),
judged AS (
  SELECT r.*, TIMESTAMP '1970-01-01 12:02:30' + INTERVAL 1 DAY * (batch + 1) AS alert_timestamp,
         CASE WHEN own > 1 THEN 'rate_limit_exceeded' WHEN place > f.max_alerts_per_minute THEN 'minute_limit_exceeded' END AS failure_reason
  FROM ranked r, flag f
)
SELECT vehicle_id, 'idle_detection' AS alert_type, 'Vehicle idle > 5 min' AS message, detection_time, alert_timestamp,
       CAST(epoch_us(alert_timestamp) // 1000000 - epoch_us(detection_time) // 1000000 AS BIGINT) AS latency_seconds,
       CASE WHEN failure_reason IS NULL THEN 'delivered' ELSE 'dead_letter' END AS outcome, failure_reason
FROM judged
"""

DEVICE_ALERT_RELAY_SQL = f"""
WITH raised AS (
  SELECT *, CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
         CASE WHEN json_type(j, '$.payload.alert_code') = 'VARCHAR' THEN json_extract_string(j, '$.payload.alert_code') END AS alert_code
  FROM ({BRONZE_ROWS_SQL}) WHERE json_type(j, '$.event_type') = 'VARCHAR' AND json_extract_string(j, '$.event_type') = 'alert'
)
SELECT sequence_number, event_id, vehicle_id, alert_code, timestamp AS detection_time, enqueued_time AS received_at,
       CAST(epoch_us(enqueued_time) // 1000000 - epoch_us(timestamp) // 1000000 AS BIGINT) AS delay_seconds
FROM raised
QUALIFY row_number() OVER (PARTITION BY event_id, CASE WHEN event_id IS NULL THEN raw_payload END ORDER BY enqueued_time, sequence_number) = 1
"""

ROUTE_PROGRESS_SQL = f"""
WITH {_SEGMENTS}, lengths AS ({GEODESIC_SEGMENT_DISTANCE_SQL}),
legs AS (
  SELECT s.* FROM seg s JOIN (SELECT DISTINCT event_id, vehicle_id, event_at, geodesic_km FROM lengths) l USING (event_id, vehicle_id, event_at)
  WHERE l.geodesic_km IS NOT NULL AND NOT l.geodesic_km / ((epoch_us(s.event_at) - epoch_us(s.prev_event_at)) / 3.6e9) > 150
),
points AS (SELECT DISTINCT vehicle_id, route_id, seq, lat, lon FROM planned_routes WHERE lat IS NOT NULL AND lon IS NOT NULL),
flat AS (
  SELECT p.vehicle_id, p.route_id, p.seq, g.event_at, 6371000.0 * cos(radians(p.lat)) AS kx,
         kx * radians(g.prev_lon - p.lon) AS ax, 6371000.0 * radians(g.prev_lat - p.lat) AS ay,
         kx * radians(g.longitude - g.prev_lon) AS dx, 6371000.0 * radians(g.latitude - g.prev_lat) AS dy
  FROM points p JOIN legs g USING (vehicle_id)
),
near AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0 THEN greatest(0.0, least(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS t,
         sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2) AS m
  FROM flat
)
SELECT vehicle_id, route_id, seq, CAST(event_at AS DATE) AS date_day, min(m) AS distance_m, min(event_at) FILTER (WHERE m <= 500) AS reached_at
FROM near GROUP BY ALL
"""

_CONTRACT_FIELDS = (["object ", "object /payload", "array /payload/diagnostic_codes", "string /payload/diagnostic_codes/*"]
                    + [f"string /{f}" for f in _TEXT_FIELDS] + [f"number /payload/{f}" for f in _READ_FIELDS])

SCHEMA_DRIFT_PROFILE_SQL = f"""
WITH RECURSIVE bodies AS (
  SELECT DISTINCT sequence_number, timezone('UTC', enqueued_time) AS enqueued_time, decode(body) AS raw
  FROM telemetry_messages WHERE json_valid(decode(body))
),
nodes AS (SELECT b.sequence_number, t.id, t.parent, t.key, t.type FROM bodies b, json_tree(b.raw) t),
repeated AS (
  SELECT DISTINCT n.sequence_number FROM nodes n JOIN nodes p ON p.sequence_number = n.sequence_number AND p.id = n.parent
  WHERE p.type = 'OBJECT' GROUP BY n.sequence_number, n.parent, n.key HAVING count(*) > 1
),
walked AS (
  SELECT sequence_number, id, type, '' AS path FROM nodes WHERE parent IS NULL
  UNION ALL
  SELECT n.sequence_number, n.id, n.type,
         w.path || '/' || CASE WHEN w.type = 'ARRAY' THEN '*' ELSE replace(replace(n.key, '~', '~0'), '/', '~1') END
  FROM walked w JOIN nodes n ON n.sequence_number = w.sequence_number AND n.parent = w.id
),
named AS (
  SELECT DISTINCT w.sequence_number, w.path,
         CASE w.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM walked w ANTI JOIN repeated r USING (sequence_number)
)
SELECT CASE WHEN json_type(b.raw) = 'OBJECT' AND json_type(b.raw, '$.schema_version') = 'VARCHAR'
            THEN json_extract_string(b.raw, '$.schema_version') ELSE '1.0.0' END AS schema_version,
       n.path, n.json_type, count(*) AS messages, min(b.enqueued_time) AS first_seen_at, max(b.enqueued_time) AS last_seen_at,
       n.json_type || ' ' || n.path IN ({", ".join(f"'{f}'" for f in _CONTRACT_FIELDS)}) AS in_contract
FROM named n JOIN bodies b USING (sequence_number)
GROUP BY ALL
"""

_MEASURES = ["total_events", "total_distance_km", "total_drive_hours", "avg_speed_kmh", "max_speed_kmh", "est_fuel_consumed_percent"]

LATE_DATA_BACKFILL_SQL = f"""
WITH published AS ({NIGHTLY_REFRESH_SQL}), corrected AS ({DAILY_VEHICLE_STATS_SQL})
SELECT c.vehicle_day_id, c.vehicle_id, c.date_day, p.total_events AS published_events, c.total_events AS corrected_events,
       p.total_distance_km AS published_distance_km, c.total_distance_km AS corrected_distance_km,
       p.total_drive_hours AS published_drive_hours, c.total_drive_hours AS corrected_drive_hours
FROM corrected c LEFT JOIN published p USING (vehicle_day_id)
WHERE p.vehicle_day_id IS NULL
   OR {" OR ".join(f"(p.{m} IS NULL) <> (c.{m} IS NULL) OR coalesce(abs(p.{m} - c.{m}) > 1e-6, false)" for m in _MEASURES)}
"""

"""DuckDB reference SQL for the monitoring queries, excluding approximate aggregations."""

from isohyet.queries.shared_sql import (
    CONVERSIONS,
    FACT_CTE,
    MEASURE_COLUMNS_SQL,
    BATCH_KEY,
    SILVER_CTE,
    utc_sql,
    with_run_start_sql,
)

QUALITY_METRICS = f"""WITH {FACT_CTE}
SELECT count(*) AS total_rows, count(DISTINCT location_id) AS locations_loaded, max(timestamp) AS latest_timestamp,
       (DATE '2026-01-08' - latest_timestamp::DATE)::INT AS days_behind
FROM fact"""

LOCATION_FRESHNESS = f"""WITH {FACT_CTE}
SELECT location_id, max(timestamp) AS last_record, (DATE '2026-01-08' - last_record::DATE)::INT AS days_behind,
       count(DISTINCT timestamp::DATE) AS days_with_data,
       coalesce(last_record::DATE - min(timestamp)::DATE + 1 - days_with_data, 0) AS missing_days,
       count(*) FILTER (ingested_at::DATE - timestamp::DATE > 1) AS late_rows
FROM location_catalog LEFT JOIN fact USING (location_id) GROUP BY location_id"""

_MISSING_DAYS_SQL = """
    SELECT location_id, unnest(range(first_day, DATE '2026-01-08', INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT location_id, coalesce(min(timestamp)::DATE, '2026-01-07') AS first_day
        FROM location_catalog LEFT JOIN fact USING (location_id) GROUP BY ALL
    )
    EXCEPT SELECT location_id, timestamp::DATE FROM fact"""

BACKFILL_PLAN = f"""WITH {FACT_CTE}
SELECT location_id, start_date AS first_date, max(date) AS last_date, count(*)::INT AS days
FROM {with_run_start_sql(_MISSING_DAYS_SQL)} GROUP BY ALL"""

DAILY_COVERAGE = f"""WITH {FACT_CTE}
SELECT timestamp::DATE AS day, count(DISTINCT location_id) AS locations, count(*) AS total_rows
FROM fact GROUP BY ALL"""

TIMESTAMP_COVERAGE = f"""WITH {FACT_CTE}
SELECT timestamp, count(DISTINCT location_id) AS locations_per_timestamp FROM fact GROUP BY ALL"""

FIRST_TIMESTAMPS = f"{TIMESTAMP_COVERAGE} ORDER BY timestamp LIMIT 3"

LAYER_INVENTORY = f"""WITH {FACT_CTE}, stored AS (
    SELECT DISTINCT 'bronze' AS layer, {BATCH_KEY} FROM bronze_documents
    UNION ALL SELECT 'silver', {BATCH_KEY} FROM silver_observations
    UNION ALL SELECT 'gold', location_id, timestamp::DATE FROM fact
)
SELECT layer, business_date, count(DISTINCT location_id) AS partitions, count(*) AS stored_rows
FROM stored GROUP BY ALL"""

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT location_id, {utc_sql("timestamp")}::DATE AS date, '{name}' AS measure, count(*) AS total_rows,
               count({name}) AS non_null_rows, count(*) FILTER (isnan({name})) AS nan_rows
        FROM hourly_observations GROUP BY ALL"""
    for name in CONVERSIONS
)

OBSERVATION_GAPS = f"""WITH {FACT_CTE}
SELECT location_id, lag(timestamp) OVER (PARTITION BY location_id ORDER BY timestamp) AS gap_start,
       timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM fact QUALIFY gap_hours > 1"""

STUCK_READINGS = f"""WITH {FACT_CTE}, marked AS (
    SELECT location_id, timestamp, temperature_c,
           temperature_c = lag(temperature_c) OVER w AND timestamp - lag(timestamp) OVER w <= INTERVAL 1 HOUR AS same
    FROM fact WINDOW w AS (PARTITION BY location_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (same IS NOT TRUE) OVER (PARTITION BY location_id ORDER BY timestamp) AS run FROM marked
)
SELECT location_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings, temperature_c
FROM numbered GROUP BY location_id, run, temperature_c HAVING end_time - start_time >= INTERVAL 6 HOUR"""

FILL_MISSING_TEMPERATURES = f"""WITH {FACT_CTE}, measured AS (FROM fact WHERE temperature_c IS NOT NULL)
SELECT m.location_id, m.timestamp, p.timestamp AS previous_time, n.timestamp AS next_time,
       CASE WHEN next_time - previous_time <= INTERVAL 6 HOUR THEN p.temperature_c + (n.temperature_c - p.temperature_c)
           * epoch(m.timestamp - previous_time) / epoch(next_time - previous_time) END AS filled_temp_c
FROM (FROM fact WHERE temperature_c IS NULL) m
ASOF LEFT JOIN measured p ON p.location_id = m.location_id AND m.timestamp > p.timestamp
ASOF LEFT JOIN measured n ON n.location_id = m.location_id AND m.timestamp < n.timestamp"""

RESAMPLE_HOURLY = f"""WITH {FACT_CTE}, voted AS (
    SELECT *, date_trunc('hour', timestamp) AS hour_start,
           count(weather_code) OVER (PARTITION BY location_id, hour_start, weather_code) AS votes
    FROM fact
)
SELECT location_id, hour_start, count(*) AS readings, avg(temperature_c) AS temperature_c,
       avg(humidity_pct) AS humidity_pct, avg(pressure_hpa) AS pressure_hpa, avg(wind_speed_kmh) AS wind_speed_kmh,
       sum(precipitation_mm) AS precipitation_mm, max(wind_gusts_kmh) AS wind_gusts_kmh,
       first(weather_code ORDER BY votes DESC, weather_code DESC) AS weather_code
FROM voted GROUP BY ALL"""

CONSTRAINT_VIOLATIONS = f"""WITH breaches AS (
    SELECT {BATCH_KEY}, 'not_null' AS rule FROM silver_observations WHERE timestamp IS NULL
    UNION ALL
    SELECT {BATCH_KEY}, 'primary_key' FROM silver_observations
    QUALIFY count(timestamp) OVER (PARTITION BY location_id, timestamp) > 1
    UNION ALL
    SELECT {BATCH_KEY}, 'foreign_key'
    FROM silver_observations ANTI JOIN locations USING (location_id) ANTI JOIN location_catalog USING (location_id)
)
SELECT *, count(*) AS violating_rows FROM breaches GROUP BY ALL"""

SILVER_GOLD_RECONCILIATION = f"""WITH {FACT_CTE}, {SILVER_CTE}, compared AS (
    SELECT {BATCH_KEY}, min(timestamp) AS first_time, max(timestamp) AS last_time,
           count(*) FILTER (old IS NULL) AS new_rows, count(*) FILTER (old IS NOT DISTINCT FROM new) AS same_rows,
           count(*) - new_rows - same_rows AS changed_rows
    FROM (SELECT {BATCH_KEY}, timestamp, [{MEASURE_COLUMNS_SQL}] AS new FROM silver WHERE timestamp IS NOT NULL)
    LEFT JOIN (SELECT location_id, timestamp, [{MEASURE_COLUMNS_SQL}] AS old FROM fact) USING (location_id, timestamp)
    GROUP BY {BATCH_KEY}
)
SELECT {BATCH_KEY}, new_rows, same_rows, changed_rows,
       (SELECT count(*) FROM fact WHERE location_id = c.location_id AND timestamp BETWEEN first_time AND last_time)
           - same_rows - changed_rows AS lost_rows
FROM compared c"""

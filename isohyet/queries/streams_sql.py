"""DuckDB SQL that computes the final results of the streaming jobs."""

from isohyet.queries.shared_sql import (
    FACT_CTE,
    MEASURE_COLUMNS_SQL,
    BATCH_KEY,
    READINGS_CTE,
    complete_dates_sql,
    days,
    document_validation_ctes,
    heatwaves,
    load,
    utc_sql,
)

INCREMENTAL_INGEST = f"""WITH {document_validation_ctes("bronze_documents")}, winners AS (
    SELECT {BATCH_KEY}, last(upload_id ORDER BY uploaded_at, upload_id) AS upload_id
    FROM bronze_documents WHERE upload_id IN (SELECT upload_id FROM verdicts WHERE verdict = 'ok') GROUP BY ALL
), published AS (
    FROM prepared SEMI JOIN winners USING (upload_id) WHERE business_date IN {complete_dates_sql("winners")}
), {load("published")}
SELECT location_id, timestamp, business_date, upload_id, {MEASURE_COLUMNS_SQL} FROM survive"""

STREAM_DATE_READINESS = f"""WITH arrivals AS (
    SELECT {BATCH_KEY}, {utc_sql("min(uploaded_at)")} AS arrived_at
    FROM bronze_documents SEMI JOIN location_catalog USING (location_id) GROUP BY ALL
)
SELECT business_date, expected, arrived, arrived = expected AS ready, CASE WHEN ready THEN last_arrival END AS ready_at
FROM (
    SELECT business_date, (SELECT count(*) FROM location_catalog) AS expected, count(*) AS arrived,
           max(arrived_at) AS last_arrival
    FROM arrivals GROUP BY business_date
)"""

STREAM_EXTREME_ALERTS = f"""WITH {READINGS_CTE}, qualifying AS (
    SELECT location_id, timestamp, 'heat' AS kind, temperature_2m AS value FROM readings WHERE temperature_2m > 35
    UNION ALL SELECT location_id, timestamp, 'cold', temperature_2m FROM readings WHERE temperature_2m < -10
    UNION ALL SELECT location_id, timestamp, 'rain', precipitation FROM readings WHERE precipitation > 10
    UNION ALL SELECT location_id, timestamp, 'wind', wind_speed_10m FROM readings WHERE wind_speed_10m > 89
    UNION ALL SELECT location_id, timestamp, 'gust', wind_gusts_10m FROM readings WHERE wind_gusts_10m > 117
)
SELECT location_id, timestamp::DATE AS date, kind, name AS location_name, min(timestamp) AS first_time,
       CASE kind WHEN 'cold' THEN min(value) ELSE max(value) END AS peak_value
FROM qualifying JOIN location_catalog USING (location_id) WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3, 4"""

STREAM_DAILY_SUMMARY = f"""WITH {FACT_CTE}
SELECT location_id, date, hourly_records, valid_temp_records, avg_temp_c, min_temp_c, max_temp_c, total_precip_mm,
       max_gusts_kmh
FROM {days()}"""

STREAM_HEATWAVES = f"WITH {FACT_CTE} FROM {heatwaves()}"

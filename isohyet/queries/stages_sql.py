"""DuckDB SQL equivalents of the stage queries."""

from isohyet.queries.shared_sql import (
    CURRENT_DOCUMENTS_CTE,
    FACT_CTE,
    FETCH_CTES,
    LOADED_DIMENSION_CTE,
    LOADED_FACT_CTE,
    BATCH_KEY,
    SILVER_CTE,
    complete_dates_sql,
    days,
    document_validation_ctes,
    load,
    utc_sql,
)

_COLLECTED_CTES = f"""{FETCH_CTES}, collected AS (
    SELECT * REPLACE ('{{"response":' || body || '}}' AS body), response_id AS upload_id
    FROM fetches JOIN location_catalog USING (location_id) WHERE succeeded
)"""

_EMPTY_SILVER_CTE = "silver AS (SELECT NULL::VARCHAR AS location_id, NULL::DATE AS business_date WHERE false)"


def _prepare_stage_ctes(bronze: str, targets: str = "location_catalog") -> str:
    """Build the CTEs ``prepared`` (new Silver rows) and ``all_silver`` (new and existing rows)."""
    return f"""pending AS (
    FROM {bronze} SEMI JOIN {targets} USING (location_id) ANTI JOIN silver USING ({BATCH_KEY})
    WHERE business_date IN {complete_dates_sql(bronze, targets)}
), {document_validation_ctes("pending")}, all_silver AS (
    SELECT * EXCLUDE (upload_id) FROM prepared UNION ALL BY NAME FROM silver
)"""


def _publish_stage_ctes(silver: str, targets: str = "location_catalog") -> str:
    return f"""ready AS (
    FROM {silver} WHERE business_date IN {complete_dates_sql(silver, targets)}
), {load("ready", targets)}"""


_BRONZE_BATCH_KEYS_SQL = f"(SELECT {BATCH_KEY} FROM collected UNION SELECT {BATCH_KEY} FROM bronze_documents)"

COLLECT_WEATHER = f"""WITH {_COLLECTED_CTES}
SELECT {BATCH_KEY}, name AS location_name, latitude, longitude, 'climate_hourly_weather' AS dataset, 'replay' AS run_id,
       {utc_sql("requested_at")} AS fetched_at,
       CASE WHEN json_type(body, '$.response.hourly.time') = 'ARRAY'
            THEN json_array_length(body, '$.response.hourly.time')::INT END AS readings,
       business_date IN {complete_dates_sql(_BRONZE_BATCH_KEYS_SQL)} AS date_ready
FROM collected"""

PREPARE_WEATHER = f"""WITH {SILVER_CTE}, {CURRENT_DOCUMENTS_CTE}, {_prepare_stage_ctes("current_documents")}
SELECT * EXCLUDE (upload_id), business_date IN {complete_dates_sql("all_silver")} AS date_ready FROM prepared"""

PUBLISH_ANALYTICS = f"""WITH {FACT_CTE}, {SILVER_CTE}, {_publish_stage_ctes("silver")}, {LOADED_FACT_CTE}, {LOADED_DIMENSION_CTE}
SELECT location_id, date, name AS location_name, country, avg_temp_c, min_temp_c, max_temp_c, total_precip_mm,
       max_wind_kmh, hourly_records, valid_temp_records
FROM {days("loaded_fact")} JOIN loaded_dimension USING (location_id)"""

DAILY_RUN = f"""WITH {FACT_CTE}, {_EMPTY_SILVER_CTE}, {_COLLECTED_CTES},
of_the_day AS (FROM collected WHERE business_date = '2026-01-31'),
{_prepare_stage_ctes("of_the_day")}, {_publish_stage_ctes("all_silver")}, {LOADED_FACT_CTE}, {LOADED_DIMENSION_CTE}
SELECT location_id, name AS location_name, min(timestamp) AS first_record, max(timestamp) AS last_record,
       count(*) AS total_hours, count(*) FILTER (timestamp::DATE = '2026-01-31') AS day_rows,
       avg(temperature_f) FILTER (timestamp::DATE = '2026-01-31') AS day_avg_temp_f,
       sum(precipitation_mm) FILTER (timestamp::DATE = '2026-01-31') AS day_precip_mm
FROM loaded_fact JOIN loaded_dimension USING (location_id) GROUP BY ALL"""

BACKFILL_DATES = f"""WITH {_EMPTY_SILVER_CTE}, {_COLLECTED_CTES}, {_prepare_stage_ctes("collected")}, {_publish_stage_ctes("all_silver")}, counts AS (
    SELECT business_date, (SELECT count(*) FROM location_catalog) AS targets,
           (SELECT count(*) FROM collected WHERE business_date = d.business_date) AS bronze_documents,
           (SELECT count(DISTINCT location_id) FROM prepared WHERE business_date = d.business_date) AS silver_batches,
           (SELECT count(*) FROM prepared WHERE business_date = d.business_date) AS silver_rows,
           (SELECT count(*) FROM ranges WHERE business_date = d.business_date) AS published_batches,
           (SELECT coalesce(sum(size), 0)::BIGINT FROM ranges WHERE business_date = d.business_date) AS published_rows
    FROM (SELECT DISTINCT business_date FROM archive_responses) d
)
SELECT business_date,
       CASE WHEN bronze_documents < targets THEN 'bronze_incomplete'
            WHEN silver_batches < targets THEN 'silver_incomplete' ELSE 'published' END AS status,
       * EXCLUDE (business_date)
FROM counts"""

RESUME_STOPPED_RUNS = f"""WITH {FACT_CTE}, {SILVER_CTE}, {CURRENT_DOCUMENTS_CTE},
{_prepare_stage_ctes("current_documents")}, {_publish_stage_ctes("all_silver")}, {LOADED_FACT_CTE}
SELECT location_id, timestamp::DATE AS date, count(*) AS hourly_records, count(*) FILTER (is_loaded) AS loaded_records,
       avg(temperature_c) AS avg_temp_c, sum(precipitation_mm) AS total_precip_mm
FROM loaded_fact GROUP BY ALL"""

STAGE_METRICS = f"""WITH {_EMPTY_SILVER_CTE}, {CURRENT_DOCUMENTS_CTE}, {_prepare_stage_ctes("current_documents")}, {_publish_stage_ctes("all_silver")}
SELECT stage, (SELECT count(*) FROM location_catalog) AS targets, batches, rows
FROM (
    SELECT 'prepare' AS stage, count(DISTINCT upload_id) AS batches, count(*) AS rows FROM prepared
    UNION ALL SELECT 'publish', count(*), coalesce(sum(size), 0)::BIGINT FROM ranges
)"""

ONBOARD_NEW_LOCATIONS = f"""WITH {FACT_CTE}, {SILVER_CTE}, {CURRENT_DOCUMENTS_CTE},
newcomers AS (FROM location_catalog ANTI JOIN locations USING (location_id)),
{_prepare_stage_ctes("current_documents", "newcomers")}, {_publish_stage_ctes("all_silver", "newcomers")}, {LOADED_FACT_CTE}
SELECT location_id, name, country, timezone, min(timestamp) AS first_record, max(timestamp) AS last_record,
       count(*) AS total_hours, avg(temperature_c) AS avg_temp_c, sum(precipitation_mm) AS total_precip_mm
FROM loaded_fact JOIN newcomers USING (location_id) SEMI JOIN ranges USING (location_id) GROUP BY ALL"""

REPROCESS_CORRECTIONS = f"""WITH {SILVER_CTE}, {CURRENT_DOCUMENTS_CTE}, corrections AS (
    FROM current_documents SEMI JOIN silver USING ({BATCH_KEY}) WHERE uploads > 1
), {document_validation_ctes("corrections")}
SELECT * EXCLUDE (upload_id), true AS reprocessed FROM prepared
UNION ALL SELECT *, false FROM silver ANTI JOIN prepared USING ({BATCH_KEY})"""

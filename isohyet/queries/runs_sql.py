"""DuckDB reference SQL for the queries over run requests."""

from isohyet.queries.shared_sql import (
    CURRENT_DOCUMENTS_CTE,
    BATCH_KEY,
    document_validation_ctes,
    utc_sql,
)

_TARGETS_CTES = rf"""runs AS (
    SELECT *, {utc_sql("logical_time")}::DATE - 1 AS business_date,
           coalesce([regexp_replace(item, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR item IN split(target_location_ids, ',')],
                    (SELECT list(location_id ORDER BY location_id) FROM location_catalog)) AS items
    FROM run_requests
), targets AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place)::INT AS position, {BATCH_KEY}
    FROM (SELECT *, unnest(items) AS location_id, generate_subscripts(items, 1) AS place FROM runs)
    SEMI JOIN location_catalog USING (location_id) WHERE location_id != ''
)"""

_OBJECT_KEYS_SQL = """
    'climate_hourly_bronze/location=' || location_id || strftime(business_date, '/%Y/%Y%m%d.json') AS bronze_key,
    'climate_hourly_silver/location=' || location_id || strftime(business_date, '/%Y/%Y%m%d.parquet') AS silver_key"""

LOCATION_CATALOG = "FROM location_catalog"

BUSINESS_DATE = f"WITH {_TARGETS_CTES} SELECT run_id, {utc_sql('logical_time')} AS logical_time, business_date FROM runs"

TARGET_LOCATIONS = f"WITH {_TARGETS_CTES} FROM targets"

EXPECTED_PARTITIONS = f"WITH {_TARGETS_CTES} SELECT *, {_OBJECT_KEYS_SQL} FROM targets"

PARTITION_KEYS = (
    f"SELECT DISTINCT {BATCH_KEY}, {_OBJECT_KEYS_SQL} FROM bronze_documents"
)

MISSING_PARTITIONS = f"""WITH {_TARGETS_CTES}
SELECT run_id, 'bronze' AS layer, {BATCH_KEY} FROM targets ANTI JOIN bronze_documents USING ({BATCH_KEY})
UNION SELECT run_id, 'silver', {BATCH_KEY} FROM targets ANTI JOIN silver_observations USING ({BATCH_KEY})"""

PENDING_PARTITIONS = f"""
SELECT {BATCH_KEY}, last(upload_id ORDER BY uploaded_at, upload_id) AS upload_id, {utc_sql("min(uploaded_at)")} AS waiting_since
FROM bronze_documents ANTI JOIN silver_observations USING ({BATCH_KEY}) GROUP BY ALL"""

RUN_STAGE_METRICS = f"""WITH {_TARGETS_CTES}, {CURRENT_DOCUMENTS_CTE}, {document_validation_ctes("current_documents")}, fates AS (
    SELECT DISTINCT run_id, location_id, kept_rows,
           CASE WHEN verdict IS NULL THEN 'missing' WHEN in_silver THEN 'skipped'
                WHEN verdict IN ('ok', 'bad_time') THEN 'prepared' ELSE 'rejected' END AS fate
    FROM targets LEFT JOIN verdicts USING ({BATCH_KEY})
    LEFT JOIN (SELECT DISTINCT {BATCH_KEY}, true AS in_silver FROM silver_observations) USING ({BATCH_KEY})
), gated AS (
    SELECT run_id, kept_rows,
           CASE WHEN bool_or(fate = 'missing') OVER (PARTITION BY run_id) THEN 'missing' ELSE fate END AS fate
    FROM fates
)
SELECT run_id, business_date,
       CASE WHEN bool_or(fate = 'missing') THEN 'bronze_incomplete'
            WHEN bool_or(fate = 'rejected') THEN 'silver_incomplete' ELSE 'ready' END AS status,
       count(fate) AS targets, count(*) FILTER (fate = 'skipped') AS skipped_batches,
       count(*) FILTER (fate = 'prepared') AS prepared_batches,
       coalesce(sum(kept_rows) FILTER (fate = 'prepared'), 0)::BIGINT AS prepared_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_batches
FROM runs LEFT JOIN gated USING (run_id) GROUP BY ALL"""

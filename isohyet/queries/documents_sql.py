"""DuckDB reference SQL for the document queries."""

from isohyet.queries.shared_sql import (
    CURRENT_DOCUMENTS_CTE,
    FETCH_CTES,
    BATCH_KEY,
    VARIABLES,
    document_validation_ctes,
    json_number_sql,
    json_object_sql,
    utc_sql,
)


def _text(path: str) -> str:
    return f"CASE WHEN json_type(envelope, '{path}') = 'VARCHAR' THEN envelope ->> '{path}' END"


ARCHIVE_FETCH_OUTCOMES = f"""WITH {FETCH_CTES}
SELECT {BATCH_KEY}, succeeded, attempt::INT AS attempts, response_id, http_status,
       [0, 5, 15, 35, 75][attempt] AS backoff_seconds
FROM fetches"""

BRONZE_JSON_SINK = f"""WITH {CURRENT_DOCUMENTS_CTE}
SELECT * REPLACE ({utc_sql("uploaded_at")} AS uploaded_at) FROM current_documents"""

BRONZE_JSON_SCAN = f"""WITH {CURRENT_DOCUMENTS_CTE}
SELECT {BATCH_KEY}, upload_id, uploads, envelope IS NOT NULL AS parsed,
       {_text("$.location.id")} AS envelope_location_id, {_text("$.location.name")} AS location_name,
       {_text("$.business_date")} AS envelope_date, {_text("$.source")} AS source,
       {_text("$._ingest_metadata.run_id")} AS run_id, {_text("$._ingest_metadata.fetched_at")} AS fetched_at,
       {json_number_sql("envelope -> '$.response.elevation'")} AS api_elevation,
       (envelope_location_id = location_id AND envelope_date = business_date::VARCHAR) IS TRUE AS matches_path
FROM (SELECT *, {json_object_sql("body")} AS envelope FROM current_documents)"""

FLATTEN_PAYLOAD = f"""WITH {CURRENT_DOCUMENTS_CTE}, {document_validation_ctes("current_documents")}
SELECT * EXCLUDE (upload_id) RENAME (timestamp AS time) FROM positions"""

DOCUMENT_VERDICTS = f"WITH {document_validation_ctes('bronze_documents')} FROM verdicts"

SCHEMA_DRIFT = f"""WITH {CURRENT_DOCUMENTS_CTE}, named AS (
    SELECT {BATCH_KEY}, json_keys({json_object_sql("body")}, '$.response.hourly') AS members
    FROM current_documents WHERE len(members) > 0
)
SELECT {BATCH_KEY}, variable, CASE WHEN variable IN members THEN 'extra' ELSE 'missing' END AS drift
FROM (SELECT *, unnest(list_distinct(members || {VARIABLES})) AS variable FROM named)
WHERE variable != 'time' AND (variable IN members) != (variable IN {VARIABLES})"""

"""DuckDB reference SQL for the revision queries."""

from isohyet.queries.shared_sql import (
    CONVERSIONS,
    CURRENT_DOCUMENTS_CTE,
    FACT_CTE,
    LOADED_DIMENSION_CTE,
    LOADED_FACT_CTE,
    MEASURE_COLUMNS_SQL,
    BATCH_KEY,
    SILVER_CTE,
    complete_dates_sql,
    days,
    document_validation_ctes,
    json_number_sql,
    load,
    utc_sql,
    with_run_start_sql,
)
from isohyet.queries.stages_sql import REPROCESS_CORRECTIONS

CORRECTED_OVERLAPS = f"""WITH first_load AS (
    WITH {FACT_CTE}, {SILVER_CTE}, {load("silver")}, {LOADED_FACT_CTE}
    SELECT f.* EXCLUDE (is_loaded), business_date FROM loaded_fact f LEFT JOIN survive USING (location_id, timestamp)
), corrected AS ({REPROCESS_CORRECTIONS}), again AS (
    FROM corrected SEMI JOIN (FROM corrected WHERE reprocessed OR timestamp::DATE > business_date) USING ({BATCH_KEY})
), {load("again")}, second_load AS (
    FROM first_load f
    WHERE NOT EXISTS (FROM ranges r WHERE r.location_id = f.location_id AND timestamp BETWEEN first_time AND last_time)
    UNION ALL BY NAME SELECT *, TIMESTAMP '2026-01-14 06:00:00' AS ingested_at FROM survive
)
SELECT location_id, timestamp, business_date, previous_business_date, {MEASURE_COLUMNS_SQL}, ingested_at
FROM second_load LEFT JOIN (SELECT location_id, timestamp, business_date AS previous_business_date FROM first_load)
USING (location_id, timestamp)"""

_PROMOTED_CTES = f"""{CURRENT_DOCUMENTS_CTE}, {document_validation_ctes("current_documents")}, promoted AS (
    SELECT {BATCH_KEY}, timestamp, temperature_2m AS temperature_c, {json_number_sql("dew_points[pos + 1]")} AS dew_point_c,
           dew_point_c * 9 / 5 + 32 AS dew_point_f, upload_id IN (SELECT upload_id FROM prepared) AS accepted
    FROM kept
    JOIN (SELECT upload_id, json_extract(hourly, '$.dew_point_2m[*]') AS dew_points FROM opened) USING (upload_id)
)"""

PROMOTE_NEW_VARIABLE = f"WITH {_PROMOTED_CTES} FROM promoted"

EXTEND_GOLD_SCHEMA = f"""WITH {FACT_CTE}, {_PROMOTED_CTES},
ready AS (FROM promoted WHERE accepted AND business_date IN {complete_dates_sql("prepared")}),
{load("ready")}, {LOADED_DIMENSION_CTE}, extended AS (
    FROM fact f
    WHERE NOT EXISTS (FROM ranges r WHERE r.location_id = f.location_id AND timestamp BETWEEN first_time AND last_time)
    UNION ALL BY NAME FROM survive
)
SELECT location_id, timestamp::DATE AS date, count(*) AS hourly_records, count(dew_point_c) AS dew_point_records,
       round(avg(dew_point_c), 6) AS avg_dew_point_c, max(dew_point_f) AS max_dew_point_f,
       avg(temperature_c) AS avg_temp_c
FROM extended SEMI JOIN loaded_dimension USING (location_id) GROUP BY ALL"""


def _event_count_joins_sql(fact_table: str, suffix: str) -> str:
    matched_fact_sql = f"(FROM {fact_table} SEMI JOIN locations USING (location_id))"
    return f"""LEFT JOIN (
    SELECT location_id, count(*) AS heatwaves_{suffix}, sum(length)::BIGINT AS heatwave_days_{suffix}
    FROM (
        SELECT location_id, start_date, count(*) AS length
        FROM {with_run_start_sql(f"FROM {days(matched_fact_sql)} WHERE avg_temp_c > 35")} GROUP BY ALL HAVING length >= 3
    ) GROUP BY ALL
) USING (location_id) LEFT JOIN (
    SELECT location_id, count(*) AS heavy_rain_{suffix} FROM {days(matched_fact_sql)} WHERE total_precip_mm >= 50 GROUP BY ALL
) USING (location_id) LEFT JOIN (
    SELECT location_id, count(*) FILTER (
        temperature_c > 35 OR temperature_c < -10 OR precipitation_mm > 10
        OR wind_speed_kmh > 89 OR wind_gusts_kmh > 117
    ) AS extremes_{suffix}
    FROM {matched_fact_sql} GROUP BY ALL
) USING (location_id)"""


_NAN_COUNT_SQL = " + ".join(
    f"coalesce(isnan({name}), false)::INT" for name in CONVERSIONS
)
_EVENT_COUNT_COLUMNS = [
    f"{metric}_{suffix}"
    for metric in ("heatwaves", "heavy_rain", "extremes", "heatwave_days")
    for suffix in ("before", "after")
]

MIGRATE_NAN_TO_NULL = f"""WITH {FACT_CTE},
with_nan AS (SELECT * REPLACE ({utc_sql("timestamp")} AS timestamp), {_NAN_COUNT_SQL} AS nans FROM hourly_observations),
repairs AS (
    SELECT location_id, count(*) AS total_rows, count(*) FILTER (nans > 0) AS repaired_rows,
           sum(nans)::BIGINT AS repaired_values
    FROM with_nan GROUP BY ALL
)
SELECT repairs.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _EVENT_COUNT_COLUMNS)}
FROM repairs {_event_count_joins_sql("with_nan", "before")} {_event_count_joins_sql("fact", "after")}"""

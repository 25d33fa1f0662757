"""DuckDB SQL equivalents of the table maintenance queries."""

from isohyet.queries import analytics_sql
from isohyet.queries.shared_sql import (
    FACT_CTE,
    LOADED_DIMENSION_CTE,
    LOADED_FACT_CTE,
    MEASURE_COLUMNS_SQL,
    BATCH_KEY,
    SILVER_CTE,
    complete_dates_sql,
    days,
    heatwaves,
    load,
    monthly_volatility_sql,
    yearly_profiles_sql,
)

_LOAD_CTES = f"{FACT_CTE}, {SILVER_CTE}, {load('silver')}, {LOADED_FACT_CTE}"
_BATCH_POSITION_SQL = f"row_number() OVER (PARTITION BY {BATCH_KEY} ORDER BY timestamp NULLS LAST) AS batch_position"


def _upsert_sql(
    target_sql: str, source_sql: str, join_keys: str, *preserved_columns: str
) -> str:
    replace_clause = (
        "REPLACE ({})".format(
            ", ".join(f"old.{name} AS {name}" for name in preserved_columns)
        )
        if preserved_columns
        else ""
    )
    return f"""old AS {target_sql}, new AS {source_sql}
SELECT *, 'inserted' AS state FROM new ANTI JOIN old USING ({join_keys})
UNION ALL SELECT new.* {replace_clause}, 'matched' FROM new JOIN old USING ({join_keys})
UNION ALL SELECT *, 'stale' FROM old ANTI JOIN new USING ({join_keys})"""


def _row_count_sql(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


SILVER_PARQUET_SINK = f"WITH {SILVER_CTE} FROM silver"

SILVER_PARQUET_SCAN = (
    f"{SILVER_PARQUET_SINK} SEMI JOIN location_catalog USING (location_id)"
)

SILVER_STORE_ROUNDTRIP = f"SELECT {BATCH_KEY}, timestamp, {_BATCH_POSITION_SQL}, {MEASURE_COLUMNS_SQL} FROM ({SILVER_PARQUET_SCAN})"

SORT_BY_TIME = f"WITH {SILVER_CTE} SELECT {BATCH_KEY}, timestamp, {_BATCH_POSITION_SQL} FROM silver"

UPSERT_LOCATIONS = """
SELECT *, 'inserted' AS action FROM location_catalog ANTI JOIN locations USING (location_id)
UNION ALL SELECT *, 'kept' FROM locations ANTI JOIN location_catalog USING (location_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM location_catalog INTERSECT FROM locations)
UNION ALL
SELECT *, 'updated' FROM (FROM location_catalog EXCEPT FROM locations) SEMI JOIN locations USING (location_id)"""

REPLACE_TIME_RANGE = f"WITH {_LOAD_CTES} SELECT * EXCLUDE (is_loaded) FROM loaded_fact"

REFRESH_SERVE_LAYER = f"""FROM (VALUES
    ('mv_daily_summary', 1, 'refreshed', {_row_count_sql(analytics_sql.DAILY_SUMMARY)}),
    ('mv_monthly_summary', 2, 'refreshed', {_row_count_sql(analytics_sql.MONTHLY_SUMMARY)}),
    ('heatwave_periods', 3, 'upserted', {_row_count_sql(analytics_sql.HEATWAVE_PERIODS)}),
    ('heavy_rain_events', 4, 'upserted', {_row_count_sql(analytics_sql.HEAVY_RAIN_EVENTS)}),
    ('climate_volatility', 5, 'upserted', {_row_count_sql(analytics_sql.CLIMATE_VOLATILITY)}),
    ('city_comparison', 6, 'upserted', {_row_count_sql(analytics_sql.CITY_COMPARISON)})
) datasets(dataset, position, status, row_count)"""

REFRESH_TOUCHED_DAYS = f"""WITH {_LOAD_CTES}, touched AS (
    SELECT location_id, timestamp::DATE AS date FROM silver SEMI JOIN ranges USING ({BATCH_KEY})
    UNION
    SELECT location_id, timestamp::DATE FROM fact JOIN ranges USING (location_id)
    WHERE timestamp BETWEEN first_time AND last_time
)
SELECT location_id, date, coalesce(old.hourly_records, 0) AS previous_records,
       coalesce(new.hourly_records, 0) AS hourly_records,
       new.avg_temp_c, new.min_temp_c, new.max_temp_c, new.total_precip_mm
FROM touched LEFT JOIN {days()} old USING (location_id, date)
LEFT JOIN {days("loaded_fact")} new USING (location_id, date)"""

UPSERT_HEATWAVE_PERIODS = f"""WITH {_LOAD_CTES},
{_upsert_sql(heatwaves(), heatwaves("loaded_fact"), "location_id, start_date")}"""

_POST_LOAD_TABLES = ("loaded_fact", "loaded_dimension")

UPSERT_CITY_COMPARISON = f"""WITH {_LOAD_CTES}, {LOADED_DIMENSION_CTE},
{_upsert_sql(yearly_profiles_sql(), yearly_profiles_sql(*_POST_LOAD_TABLES), "location_id, year", "location_name", "country")}"""

UPSERT_CLIMATE_VOLATILITY = f"""WITH {_LOAD_CTES}, {LOADED_DIMENSION_CTE},
{_upsert_sql(monthly_volatility_sql(), monthly_volatility_sql(*_POST_LOAD_TABLES), "location_id, month", "location_name")}"""

PRUNE_HEAVY_RAIN_EVENTS = f"""WITH {_LOAD_CTES},
old AS (FROM {days()} WHERE total_precip_mm >= 50), new AS (FROM {days("loaded_fact")} WHERE total_precip_mm >= 50)
SELECT location_id, date,
       CASE WHEN old.date IS NULL THEN 'inserted' WHEN new.date IS NULL THEN 'deleted' ELSE 'kept' END AS action,
       old.total_precip_mm AS old_total_mm, new.total_precip_mm, new.max_hourly_precip_mm AS max_hourly_mm
FROM old FULL JOIN new USING (location_id, date)"""

GOLD_CATALOG = f"""FROM (VALUES
    ('locations', 'table', 7, {_row_count_sql("FROM locations")}),
    ('hourly_observations', 'table', 24, {_row_count_sql("FROM hourly_observations")}),
    ('heatwave_periods', 'table', 6, 0),
    ('heavy_rain_events', 'table', 4, 0),
    ('climate_volatility', 'table', 9, 0),
    ('city_comparison', 'table', 11, 0),
    ('mv_daily_summary', 'summary', 23, 0),
    ('mv_monthly_summary', 'summary', 18, 0),
    ('vw_extreme_events', 'view', 14, {_row_count_sql(analytics_sql.EXTREME_EVENTS)}),
    ('vw_location_stats', 'view', 15, {_row_count_sql(analytics_sql.LOCATION_STATS)})
) objects(object_name, kind, column_count, row_count)"""

TIME_RANGE_SQL = f"""WITH {FACT_CTE}, objects AS (
    SELECT 'hourly_observations' AS object_name, location_id, timestamp, pressure_hpa FROM fact
    UNION ALL SELECT 'vw_extreme_events', location_id, timestamp, pressure_hpa FROM ({analytics_sql.EXTREME_EVENTS})
), in_range AS (
    SELECT *, timestamp::DATE AS day, min(timestamp) OVER (PARTITION BY object_name, timestamp::DATE) AS first_timestamp
    FROM objects WHERE timestamp >= '2025-12-29 12:00:00' AND timestamp < '2026-01-03'
)
SELECT object_name, day, count(*) AS total_rows, count(DISTINCT location_id) AS locations, first_timestamp,
       count(*) FILTER (timestamp = first_timestamp) AS locations_at_first, count(pressure_hpa) AS pressure_rows
FROM in_range GROUP BY ALL"""

PUBLISH_TO_DATABASE = f"""WITH {FACT_CTE}, {SILVER_CTE},
ready AS (FROM silver WHERE business_date IN {complete_dates_sql("silver")}),
{load("ready")}, {LOADED_FACT_CTE}, {LOADED_DIMENSION_CTE}
SELECT location_id, timestamp::DATE AS date, name, country, count(*) AS hourly_records,
       count(*) FILTER (is_loaded) AS loaded_records, min(timestamp) AS first_record, max(timestamp) AS last_record,
       avg(temperature_c) AS avg_temp_c, sum(precipitation_mm) AS total_precip_mm
FROM loaded_fact JOIN loaded_dimension USING (location_id)
WHERE is_loaded OR location_id IN (SELECT location_id FROM locations) GROUP BY ALL"""

EXPORT_TO_DATABASE = f"""WITH {FACT_CTE}
SELECT location_id, name, count(timestamp) AS row_count, count(temperature_c) AS valid_temp_records,
       min(timestamp) AS first_record, max(timestamp) AS last_record, avg(temperature_c) AS avg_temp_c,
       sum(precipitation_mm) AS total_precip_mm
FROM locations LEFT JOIN fact USING (location_id) GROUP BY ALL"""

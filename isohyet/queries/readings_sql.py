"""DuckDB reference SQL for the queries over flattened readings."""

from isohyet.queries.shared_sql import (
    CONVERSIONS,
    FACT_CTE,
    BATCH_KEY,
    READINGS_CTE,
    VARIABLES,
    conversions_sql,
    round_sql,
)

_DEDUPLICATED_CTES = f"{READINGS_CTE}, kept AS (SELECT DISTINCT ON ({BATCH_KEY}, timestamp) * EXCLUDE (time) FROM readings ORDER BY pos)"
_IS_INVALID_WEATHER_CODE = (
    f"(weather_code IS NOT NULL AND {CONVERSIONS['weather_code']} IS NULL)"
)


def _select_readings_sql(columns: str) -> str:
    return f"WITH {READINGS_CTE} SELECT {BATCH_KEY}, pos, {columns} FROM readings"


REQUIRE_COLUMNS = "FROM raw_readings"

CONFORM_SCHEMA = f"WITH {READINGS_CTE} SELECT * EXCLUDE (timestamp) FROM readings"

DEDUP_KEEP_FIRST = f"WITH {_DEDUPLICATED_CTES} FROM kept"

DUPLICATE_CONFLICTS = f"""WITH {READINGS_CTE}
SELECT {BATCH_KEY}, timestamp, count(*) AS copies, min(pos) AS kept_pos, first(temperature_2m ORDER BY pos) AS kept_temp_c,
       min(temperature_2m) AS min_temp_c, max(temperature_2m) AS max_temp_c,
       count(DISTINCT [{", ".join(VARIABLES)}]) > 1 AS conflicting
FROM (SELECT DISTINCT * FROM readings) WHERE timestamp IS NOT NULL GROUP BY ALL HAVING copies > 1"""

NULL_RATIO_GATE = f"""WITH {_DEDUPLICATED_CTES}
SELECT {BATCH_KEY}, count(*) AS kept_rows, count(*) - count(temperature_2m) AS missing_temps,
       missing_temps / kept_rows AS null_ratio, missing_temps * 2 <= kept_rows AS passed
FROM kept GROUP BY {BATCH_KEY}"""

RANGE_VIOLATIONS = f"""WITH {_DEDUPLICATED_CTES}, violating AS (
    SELECT {BATCH_KEY}, 'temperature_2m' AS variable FROM kept WHERE temperature_2m NOT BETWEEN -90 AND 60
    UNION ALL SELECT {BATCH_KEY}, 'relative_humidity_2m' FROM kept WHERE relative_humidity_2m NOT BETWEEN 0 AND 100
    UNION ALL SELECT {BATCH_KEY}, 'precipitation' FROM kept WHERE precipitation NOT BETWEEN 0 AND 500
    UNION ALL SELECT {BATCH_KEY}, 'wind_speed_10m' FROM kept WHERE wind_speed_10m NOT BETWEEN 0 AND 400
    UNION ALL SELECT {BATCH_KEY}, 'pressure_msl' FROM kept WHERE pressure_msl NOT BETWEEN 870 AND 1085
)
SELECT *, count(*) AS violations FROM violating GROUP BY ALL"""

STANDARDIZE_OBSERVATIONS = f"""WITH {_DEDUPLICATED_CTES}
SELECT {BATCH_KEY}, timestamp, {conversions_sql()}
FROM kept ANTI JOIN (SELECT {BATCH_KEY} FROM kept WHERE {_IS_INVALID_WEATHER_CODE}) USING ({BATCH_KEY})"""

CONVERT_TEMPERATURE = _select_readings_sql(
    conversions_sql("temperature_c", "temperature_f")
)

CONVERT_DEPTH = _select_readings_sql(
    conversions_sql(
        *[name for name in CONVERSIONS if name.endswith(("_mm", "_cm", "_in"))]
    )
)

CONVERT_WIND = _select_readings_sql(
    conversions_sql(
        *[name for name in CONVERSIONS if name.endswith(("_kmh", "_mph", "_ms"))]
    )
)

CONVERT_PRESSURE = _select_readings_sql(
    conversions_sql("pressure_hpa", "pressure_inhg")
)

CAST_WEATHER_CODE = _select_readings_sql(
    f"{conversions_sql('weather_code')}, {_IS_INVALID_WEATHER_CODE} AS is_invalid"
)

PARSE_UTC_TIMESTAMP = _select_readings_sql("time, timestamp")

CALENDAR_BUCKETS = f"""WITH {FACT_CTE}
SELECT location_id, timestamp, date_trunc('hour', timestamp) AS hour_start, timestamp::DATE AS date,
       date_trunc('month', timestamp)::DATE AS month, year(timestamp)::INT AS year
FROM fact"""

ROUND_DECIMAL = f"""WITH {FACT_CTE}
SELECT location_id, timestamp, {round_sql("temperature_f", 1)} AS temperature_f,
       {round_sql("wind_speed_mph", 1)} AS wind_speed_mph, {round_sql("pressure_inhg", 2)} AS pressure_inhg,
       {round_sql("precipitation_in", 3)} AS precipitation_in
FROM fact"""

"""DuckDB reference SQL for the analytics queries."""

from isohyet.queries.shared_sql import (
    FACT_CTE,
    MEASURE_COLUMNS_SQL,
    days,
    heatwaves,
    monthly_volatility_sql,
    round_sql,
    with_run_start_sql,
    yearly_profiles_sql,
)

DAILY_SUMMARY = f"""WITH {FACT_CTE}
SELECT location_id, name AS location_name, country, latitude, longitude, d.* EXCLUDE (location_id)
FROM {days()} d JOIN locations USING (location_id)"""

MONTHLY_SUMMARY = f"""
SELECT location_id, location_name, country, date - (day(date) - 1)::INT AS month,
       avg(d.avg_temp_c) AS avg_temp_c, min(d.min_temp_c) AS min_temp_c, max(d.max_temp_c) AS max_temp_c,
       stddev_samp(d.avg_temp_c) AS stddev_daily_temp_c,
       sum(d.total_precip_mm) AS total_precip_mm, avg(d.total_precip_mm) AS avg_daily_precip_mm,
       max(d.max_hourly_precip_mm) AS max_hourly_precip_mm, sum(d.total_snowfall_cm) AS total_snowfall_cm,
       max(d.max_wind_kmh) AS max_wind_kmh, avg(d.avg_wind_kmh) AS avg_wind_kmh,
       avg(d.avg_humidity_pct) AS avg_humidity_pct, sum(d.hourly_records)::BIGINT AS hourly_records,
       count(*) AS days_with_data, count(*) FILTER (d.total_precip_mm >= 1) AS rainy_days
FROM ({DAILY_SUMMARY}) d GROUP BY ALL"""

LOCAL_DAY_SUMMARY = f"""WITH {FACT_CTE}, zones AS (
    SELECT location_id,
           CASE WHEN timezone LIKE '%/%' AND timezone IN (SELECT name FROM pg_timezone_names())
                THEN timezone ELSE 'UTC' END AS zone_used
    FROM locations
)
SELECT location_id, timezone(zone_used, timezone('UTC', timestamp))::DATE AS local_date, zone_used,
       count(*) AS hourly_records, avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c,
       max(temperature_c) AS max_temp_c, sum(precipitation_mm) AS total_precip_mm
FROM fact JOIN zones USING (location_id) GROUP BY ALL"""

LOCATION_STATS = f"""WITH {FACT_CTE}
SELECT location_id, name AS location_name, country, latitude, longitude, elevation,
       min(timestamp) AS first_record, max(timestamp) AS last_record, count(*) AS total_hours,
       {round_sql("avg(temperature_c)", 2)} AS mean_temp_c, {round_sql("stddev_samp(temperature_c)", 2)} AS stddev_temp_c,
       {round_sql("min(temperature_c)", 2)} AS record_low_c, {round_sql("max(temperature_c)", 2)} AS record_high_c,
       {round_sql("sum(precipitation_mm)", 1)} AS total_precip_mm, {round_sql("max(wind_gusts_kmh)", 1)} AS record_gust_kmh
FROM fact JOIN locations USING (location_id) GROUP BY ALL"""

CLIMATE_VOLATILITY = f"WITH {FACT_CTE} FROM {monthly_volatility_sql()}"

CITY_COMPARISON = f"WITH {FACT_CTE} FROM {yearly_profiles_sql()}"


def _rank_sql(measure: str) -> str:
    rank = f"rank() OVER (PARTITION BY year ORDER BY {measure} DESC NULLS LAST)"
    return f"CASE WHEN {measure} IS NOT NULL THEN {rank} END"


CITY_RANKINGS = f"""
SELECT location_id, year, location_name, country, avg_temp_c, stddev_temp_c, total_precip_mm,
       {_rank_sql("avg_temp_c")} AS warm_rank, {_rank_sql("stddev_temp_c")} AS volatile_rank,
       {_rank_sql("total_precip_mm")} AS wet_rank
FROM ({CITY_COMPARISON})"""

EXTREME_EVENTS = f"""WITH {FACT_CTE}
SELECT location_id, name AS location_name, country, timestamp,
       temperature_c, precipitation_mm, wind_speed_kmh, wind_gusts_kmh, pressure_hpa,
       temperature_c > 35 AS is_heat_extreme, temperature_c < -10 AS is_cold_extreme,
       precipitation_mm > 10 AS is_heavy_rain, wind_speed_kmh > 89 AS is_strong_wind,
       wind_gusts_kmh > 117 AS is_violent_gust
FROM fact JOIN locations USING (location_id)
WHERE true IN (is_heat_extreme, is_cold_extreme, is_heavy_rain, is_strong_wind, is_violent_gust)"""

EXTREME_EPISODES = f"""WITH {FACT_CTE}, qualifying AS (
    SELECT location_id, timestamp, 'heat' AS kind, temperature_c AS value FROM fact WHERE temperature_c > 35
    UNION ALL SELECT location_id, timestamp, 'cold', temperature_c FROM fact WHERE temperature_c < -10
    UNION ALL SELECT location_id, timestamp, 'rain', precipitation_mm FROM fact WHERE precipitation_mm > 10
    UNION ALL SELECT location_id, timestamp, 'wind', wind_speed_kmh FROM fact WHERE wind_speed_kmh > 89
    UNION ALL SELECT location_id, timestamp, 'gust', wind_gusts_kmh FROM fact WHERE wind_gusts_kmh > 117
), spaced AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY location_id, kind ORDER BY timestamp) AS pause
    FROM qualifying
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1 HOUR) OVER (PARTITION BY location_id, kind ORDER BY timestamp) AS run
    FROM spaced
)
SELECT location_id, kind, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       CASE kind WHEN 'cold' THEN min(value) ELSE max(value) END AS peak_value
FROM numbered GROUP BY location_id, kind, run"""

HEATWAVE_PERIODS = (
    f"WITH {FACT_CTE} FROM {heatwaves()} SEMI JOIN locations USING (location_id)"
)

HEATWAVE_CONDITIONS = f"""WITH {FACT_CTE}
SELECT f.location_id, start_date, max(date) AS end_date, count(*) AS readings,
       count(*) FILTER (temperature_c > 35) AS hot_readings, max(temperature_c) AS max_temp_c,
       first(timestamp ORDER BY temperature_c DESC NULLS LAST, timestamp) AS hottest_time,
       max(min_temp_c) AS highest_daily_min_c, avg(humidity_pct) AS avg_humidity_pct, sum(et0_mm) AS total_et0_mm
FROM {with_run_start_sql(f"FROM {days()} WHERE avg_temp_c > 35")} d
JOIN fact f ON f.location_id = d.location_id AND timestamp::DATE = date
GROUP BY ALL HAVING count(DISTINCT date) >= 3"""

HEAVY_RAIN_EVENTS = f"""
SELECT location_id, date, total_precip_mm, max_hourly_precip_mm AS max_hourly_mm
FROM ({DAILY_SUMMARY}) WHERE total_precip_mm >= 50"""

COUNTRY_EXTREMES = f"""
SELECT country, date, count(*) AS reporting_locations,
       count(*) FILTER (max_temp_c > 35) AS heat_locations, count(*) FILTER (min_temp_c < -10) AS cold_locations,
       count(*) FILTER (total_precip_mm >= 50) AS rain_locations, count(*) FILTER (max_wind_kmh > 89) AS wind_locations,
       count(*) FILTER (max_temp_c > 35 OR min_temp_c < -10 OR total_precip_mm >= 50 OR max_wind_kmh > 89) / count(*)
           AS affected_share
FROM ({DAILY_SUMMARY}) GROUP BY ALL"""

NAN_MODE_IMPACT = f"""WITH {FACT_CTE}
SELECT location_id, timestamp::DATE AS date,
       count(*) - count(temperature_c) AS missing_temps, count(*) - count(precipitation_mm) AS missing_precips,
       avg(temperature_c) > 35 IS TRUE AS hot_with_null,
       avg(coalesce(temperature_c, 'NaN')) > 35 AS hot_with_nan,
       sum(precipitation_mm) >= 50 IS TRUE AS heavy_with_null,
       sum(coalesce(precipitation_mm, 'NaN')) >= 50 AS heavy_with_nan
FROM fact GROUP BY ALL HAVING missing_temps + missing_precips > 0"""

ENRICH_WITH_LOCATION = f"""WITH {FACT_CTE}
SELECT location_id, name AS location_name, country, latitude, longitude, timezone, elevation, timestamp, {MEASURE_COLUMNS_SQL}
FROM fact JOIN locations USING (location_id)"""

OBSERVATION_SLICE = f"{ENRICH_WITH_LOCATION} WHERE timestamp >= '2025-12-30' AND timestamp < '2026-01-02'"

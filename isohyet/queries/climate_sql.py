"""DuckDB reference SQL for the climate queries that have exact results."""

from isohyet.queries.shared_sql import (
    FACT_CTE,
    days,
    distance_km_sql,
    with_run_start_sql,
)

_DAILY_MEANS_CTE = f"means AS (FROM {days()} WHERE avg_temp_c IS NOT NULL)"

TEMPERATURE_ANOMALIES = f"""WITH {FACT_CTE}, {_DAILY_MEANS_CTE}
SELECT a.location_id, a.date, a.avg_temp_c, count(*) AS baseline_days, avg(b.avg_temp_c) AS baseline_c,
       stddev_samp(b.avg_temp_c) AS baseline_sd_c, (a.avg_temp_c - baseline_c) / baseline_sd_c AS z_score
FROM means a JOIN means b ON a.location_id = b.location_id AND a.date - b.date BETWEEN 1 AND 30
GROUP BY 1, 2, 3 HAVING baseline_days >= 10 AND baseline_sd_c > 0.000001 AND abs(z_score) > 2"""

DEGREE_DAYS = f"""WITH {FACT_CTE}, {_DAILY_MEANS_CTE}, months AS (
    SELECT location_id, date_trunc('month', date)::DATE AS month, count(*) AS days_counted,
           sum(greatest(18 - avg_temp_c, 0)) AS heating_degree_days,
           sum(greatest(avg_temp_c - 18, 0)) AS cooling_degree_days
    FROM means GROUP BY ALL
)
SELECT a.*, sum(b.heating_degree_days) AS heating_ytd, sum(b.cooling_degree_days) AS cooling_ytd
FROM months a JOIN months b ON a.location_id = b.location_id AND year(a.month) = year(b.month) AND b.month <= a.month
GROUP BY ALL"""

YEAR_OVER_YEAR = f"""WITH {FACT_CTE}, {_DAILY_MEANS_CTE}
SELECT a.location_id, date_trunc('month', a.date)::DATE AS month, count(*) AS matched_days,
       avg(a.avg_temp_c) AS avg_temp_c, avg(b.avg_temp_c) AS previous_avg_temp_c,
       sum(a.total_precip_mm) AS total_precip_mm, sum(b.total_precip_mm) AS previous_precip_mm
FROM means a JOIN means b ON a.location_id = b.location_id AND year(a.date) = year(b.date) + 1
                         AND month(a.date) = month(b.date) AND day(a.date) = day(b.date)
GROUP BY ALL"""

WIND_ROSE = f"""WITH {FACT_CTE}
SELECT location_id, floor(((wind_direction_deg + 11.25) % 360) / 22.5)::INT AS sector, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share, avg(wind_speed_kmh) AS avg_wind_kmh,
       max(wind_speed_kmh) AS max_wind_kmh, count(*) FILTER (wind_speed_kmh > 89) AS strong_readings
FROM fact WHERE wind_direction_deg BETWEEN 0 AND 360 AND wind_speed_kmh BETWEEN 0 AND 400 GROUP BY 1, 2"""

_DAILY_WATER_CTE = """water AS (
    SELECT location_id, timestamp::DATE AS date, sum(precipitation_mm) AS precip_mm, sum(et0_mm) AS et0_mm
    FROM fact GROUP BY ALL
)"""

DRY_SPELLS = f"""WITH {FACT_CTE}, {_DAILY_WATER_CTE}
SELECT location_id, start_date, max(date) AS end_date, count(*)::INT AS consecutive_days,
       sum(precip_mm) AS total_precip_mm, sum(et0_mm) AS total_et0_mm
FROM {with_run_start_sql("FROM water WHERE precip_mm < 1")} GROUP BY ALL HAVING consecutive_days >= 3"""

ROLLING_RAINFALL_PEAKS = f"""WITH {FACT_CTE}, totals AS (
    SELECT location_id, timestamp, round(sum(precipitation_mm) OVER (
        PARTITION BY location_id ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING), 6) AS total
    FROM fact WHERE precipitation_mm IS NOT NULL
)
SELECT location_id, date_trunc('month', timestamp)::DATE AS month, max(total) AS peak_24h_mm,
       first(timestamp ORDER BY total DESC, timestamp) AS peak_end, max(total) >= 50 AS is_heavy
FROM totals GROUP BY ALL"""

SOIL_WATER_BALANCE = f"""WITH RECURSIVE {FACT_CTE}, {_DAILY_WATER_CTE}, steps AS MATERIALIZED (
    SELECT location_id, date, coalesce(precip_mm, 0) AS precip_mm, coalesce(et0_mm, 0) AS et0_mm,
           row_number() OVER (PARTITION BY location_id ORDER BY date) AS step
    FROM water
), store AS (
    SELECT location_id, step, 100 + precip_mm - et0_mm AS level FROM steps WHERE step = 1
    UNION ALL
    SELECT s.location_id, s.step, least(greatest(level, 0), 100) + precip_mm - et0_mm
    FROM store JOIN steps s ON s.location_id = store.location_id AND s.step = store.step + 1
)
SELECT location_id, date, precip_mm, et0_mm, round(least(greatest(level, 0), 100), 6) AS storage_mm,
       round(greatest(level - 100, 0), 6) AS runoff_mm
FROM steps JOIN store USING (location_id, step)"""

NEAREST_LOCATIONS = f"""WITH pairs AS (
    SELECT a.location_id, b.location_id AS neighbour_id, round({distance_km_sql("a", "b")} * 1000)::BIGINT AS distance_m
    FROM location_catalog a JOIN location_catalog b ON a.location_id != b.location_id AND {distance_km_sql("a", "b")} <= 100
)
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance_m
FROM pairs QUALIFY neighbour_rank <= 3"""

_NEIGHBOURS_CTE = f"""neighbours AS (
    SELECT a.location_id, b.location_id AS neighbour_id
    FROM locations a JOIN locations b ON a.location_id != b.location_id AND {distance_km_sql("a", "b")} <= 100
)"""

NEIGHBOUR_CHECK = f"""WITH {FACT_CTE}, {_DAILY_MEANS_CTE}, {_NEIGHBOURS_CTE}
SELECT own.location_id, own.date, own.avg_temp_c, count(*) AS neighbours,
       median(other.avg_temp_c) AS neighbour_median_c, round(abs(own.avg_temp_c - neighbour_median_c), 6) > 3 AS suspect
FROM means own JOIN neighbours USING (location_id)
JOIN means other ON other.location_id = neighbour_id AND other.date = own.date
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

REGIONAL_HEAT_EVENTS = f"""WITH RECURSIVE {FACT_CTE}, {_DAILY_MEANS_CTE}, {_NEIGHBOURS_CTE}, hot AS MATERIALIZED (
    SELECT location_id, date, avg_temp_c, row_number() OVER (ORDER BY date, location_id) AS node
    FROM means SEMI JOIN locations USING (location_id) WHERE avg_temp_c > 35
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM hot a JOIN hot b ON a.location_id = b.location_id AND abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.node, b.node FROM hot a JOIN neighbours USING (location_id)
    JOIN hot b ON b.location_id = neighbour_id AND b.date = a.date
), reached AS (
    SELECT node, node AS origin FROM hot
    UNION SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT min(date) AS start_date, arg_min(location_id, node) AS first_location_id, max(date) AS end_date,
       count(DISTINCT location_id) AS locations, count(*) AS location_days, max(avg_temp_c) AS peak_temp_c
FROM hot JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY ALL) USING (node) GROUP BY event"""

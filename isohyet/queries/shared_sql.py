"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements say what a result is in the plainest way, with no regard for scale. Their timestamps are UTC, without a
zone.
"""

VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "snowfall",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "pressure_msl",
    "cloud_cover",
    "weather_code",
    "et0_fao_evapotranspiration",
]

# Each Silver measure in terms of the variables.
CONVERSIONS = {
    "temperature_c": "temperature_2m",
    "temperature_f": "temperature_2m * 9 / 5 + 32",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "precipitation_in": "precipitation / 25.4",
    "rain_mm": "rain",
    "rain_in": "rain / 25.4",
    "snowfall_cm": "snowfall",
    "snowfall_in": "snowfall / 2.54",
    "wind_speed_kmh": "wind_speed_10m",
    "wind_speed_mph": "wind_speed_10m * 0.621371",
    "wind_speed_ms": "wind_speed_10m / 3.6",
    "wind_direction_deg": "wind_direction_10m",
    "wind_gusts_kmh": "wind_gusts_10m",
    "wind_gusts_mph": "wind_gusts_10m * 0.621371",
    "pressure_hpa": "pressure_msl",
    "pressure_inhg": "pressure_msl * 0.02953",
    "cloud_cover_pct": "cloud_cover",
    "weather_code": "CASE WHEN weather_code = floor(weather_code) THEN try_cast(weather_code AS INT) END",
    "et0_mm": "et0_fao_evapotranspiration",
    "et0_in": "et0_fao_evapotranspiration / 25.4",
}

MEASURE_COLUMNS_SQL = ", ".join(CONVERSIONS)
BATCH_KEY = "location_id, business_date"


def conversions_sql(*measures: str) -> str:
    return ", ".join(
        f"{CONVERSIONS[name]} AS {name}" for name in measures or CONVERSIONS
    )


def utc_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def round_sql(value: str, places: int) -> str:
    return f"round(printf('%.14e', {value})::DECIMAL(38, 18), {places})::DOUBLE"


def parse_timestamp_sql(text: str) -> str:
    with_seconds = rf"regexp_replace({text}, '(T\d\d:\d\d)(Z|[+-]|$)', '\1:00\2')"
    with_zone = rf"regexp_replace({with_seconds}, '(T[\d:.]+)$', '\1Z')"
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
    instant = utc_sql(f"try_cast({with_zone} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {instant} END"


def json_object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_number_sql(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END"


def distance_km_sql(a: str, b: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(least(1, sin(radians({a}.latitude - {b}.latitude) / 2) ** 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * sin(radians({a}.longitude - {b}.longitude) / 2) ** 2))))"""


def _nan_to_null_sql(names: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in names
    )


_NORMALIZED_MEASURES_SQL = _nan_to_null_sql(
    [name for name in CONVERSIONS if name != "weather_code"]
)

FACT_CTE = f"""fact AS (
    SELECT * REPLACE ({utc_sql("timestamp")} AS timestamp, {utc_sql("ingested_at")} AS ingested_at, {_NORMALIZED_MEASURES_SQL})
    FROM hourly_observations
)"""

SILVER_CTE = f"""silver AS (
    SELECT * REPLACE ({utc_sql("timestamp")} AS timestamp, {_NORMALIZED_MEASURES_SQL}) FROM silver_observations
)"""

READINGS_CTE = f"""readings AS (
    SELECT * REPLACE ({_nan_to_null_sql(VARIABLES)}), {parse_timestamp_sql("time")} AS timestamp FROM raw_readings
)"""

CURRENT_DOCUMENTS_CTE = f"""current_documents AS (
    SELECT *, count(*) OVER (PARTITION BY {BATCH_KEY}) AS uploads
    FROM bronze_documents
    QUALIFY row_number() OVER (PARTITION BY {BATCH_KEY} ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

FETCH_CTES = f"""attempts AS (
    SELECT *, row_number() OVER (PARTITION BY {BATCH_KEY} ORDER BY requested_at, response_id) AS attempt,
           coalesce(http_status < 400 AND {json_object_sql("body")} IS NOT NULL, false) AS succeeded
    FROM archive_responses QUALIFY attempt <= 5
), fetches AS (
    SELECT * FROM attempts WINDOW pair AS (PARTITION BY {BATCH_KEY})
    QUALIFY attempt = coalesce(min(attempt) FILTER (succeeded) OVER pair, max(attempt) OVER pair)
)"""


def days(fact: str = "fact") -> str:
    """The weather of each location and day of a fact."""
    return f"""(
    SELECT location_id, timestamp::DATE AS date,
           avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
           avg(temperature_f) AS avg_temp_f, stddev_samp(temperature_c) AS stddev_temp_c,
           sum(precipitation_mm) AS total_precip_mm, max(precipitation_mm) AS max_hourly_precip_mm,
           sum(rain_mm) AS total_rain_mm, sum(snowfall_cm) AS total_snowfall_cm, avg(humidity_pct) AS avg_humidity_pct,
           max(wind_speed_kmh) AS max_wind_kmh, avg(wind_speed_kmh) AS avg_wind_kmh,
           max(wind_gusts_kmh) AS max_gusts_kmh, avg(pressure_hpa) AS avg_pressure_hpa,
           avg(cloud_cover_pct) AS avg_cloud_cover_pct,
           count(*) AS hourly_records, count(temperature_c) AS valid_temp_records
    FROM {fact} GROUP BY ALL
)"""


def with_run_start_sql(qualifying_days: str) -> str:
    """The days, each with the ``start_date`` of its run: the latest such day, up to itself, that follows no other."""
    return f"""(
    WITH qualifying AS ({qualifying_days}), starts AS (
        SELECT location_id, date AS start_date FROM qualifying
        EXCEPT SELECT location_id, date + 1 FROM qualifying
    )
    SELECT q.*, start_date FROM qualifying q ASOF JOIN starts s ON q.location_id = s.location_id AND date >= start_date
)"""


def heatwaves(fact: str = "fact") -> str:
    return f"""(
    SELECT location_id, start_date, max(date) AS end_date, count(*)::INT AS consecutive_days,
           max(avg_temp_c) AS peak_temp_c, {round_sql("avg(avg_temp_c)", 2)} AS mean_temp_c
    FROM {with_run_start_sql(f"FROM {days(fact)} WHERE avg_temp_c > 35")}
    GROUP BY ALL HAVING consecutive_days >= 3
)"""


def yearly_profiles_sql(fact: str = "fact", dimension: str = "locations") -> str:
    return f"""(
    SELECT location_id, name AS location_name, country, year(date)::INT AS year,
           {round_sql("avg(d.avg_temp_c)", 2)} AS avg_temp_c, {round_sql("sum(d.total_precip_mm)", 1)} AS total_precip_mm,
           {round_sql("max(d.max_temp_c)", 2)} AS max_temp_c, {round_sql("min(d.min_temp_c)", 2)} AS min_temp_c,
           {round_sql("stddev_samp(d.avg_temp_c)", 3)} AS stddev_temp_c,
           count(*) FILTER (d.max_temp_c > 35)::INT AS heatwave_days,
           count(*) FILTER (d.total_precip_mm >= 50)::INT AS heavy_rain_days
    FROM {days(fact)} d JOIN {dimension} USING (location_id) GROUP BY ALL
)"""


def monthly_volatility_sql(fact: str = "fact", dimension: str = "locations") -> str:
    return f"""(
    SELECT location_id, name AS location_name, date_trunc('month', date)::DATE AS month,
           {round_sql("stddev_samp(avg_temp_c)", 3)} AS stddev_temp_c,
           {round_sql("max(max_temp_c) - min(min_temp_c)", 2)} AS temp_range_c,
           count(*) FILTER (max_temp_c > 35)::INT AS extreme_heat_days,
           count(*) FILTER (min_temp_c < -10)::INT AS extreme_cold_days,
           count(*) FILTER (total_precip_mm >= 50)::INT AS heavy_rain_days,
           count(*) FILTER (max_wind_kmh > 89)::INT AS strong_wind_days
    FROM {days(fact)} JOIN {dimension} USING (location_id) GROUP BY ALL
)"""


def document_validation_ctes(documents: str) -> str:
    """Defines ``positions``, ``kept``, ``verdicts`` and ``prepared`` for documents with a unique upload_id."""
    elements = ", ".join(
        f"unnest(json_extract(hourly, '$.{name}[*]')) AS {name}"
        for name in ["time", *VARIABLES]
    )
    return f"""opened AS (
    SELECT upload_id, {BATCH_KEY}, {json_object_sql("body")} AS envelope, envelope -> '$.response.hourly' AS hourly,
           CASE WHEN json_type(hourly) = 'OBJECT' THEN
               [CASE WHEN json_type(m) = 'ARRAY' THEN json_array_length(m)::BIGINT ELSE -1 END
                FOR m IN json_extract(hourly, '$.*')]
           END AS lengths,
           CASE WHEN envelope IS NULL THEN 'unparsable'
                WHEN lengths IS NULL OR list_distinct(lengths) IN ([], [0]) THEN 'empty'
                WHEN len(list_distinct(lengths)) > 1 OR lengths[1] = -1 THEN 'ragged'
                WHEN NOT json_exists(hourly, '$.time') THEN 'no_time' END AS fault
    FROM {documents}
), positions AS (
    SELECT upload_id, {BATCH_KEY}, pos, {parse_timestamp_sql("(time ->> '$')")} AS timestamp,
           {", ".join(f"{json_number_sql(name)} AS {name}" for name in VARIABLES)}, api_elevation
    FROM (
        SELECT upload_id, {BATCH_KEY}, unnest(range(lengths[1])) AS pos, {elements}, api_elevation
        FROM (SELECT *, {json_number_sql("envelope -> '$.response.elevation'")} AS api_elevation FROM opened)
        WHERE fault IS NULL
    )
), kept AS (
    SELECT * FROM positions QUALIFY pos = min(pos) OVER (PARTITION BY upload_id, timestamp)
), verdicts AS (
    SELECT upload_id, {BATCH_KEY},
           coalesce(fault, CASE WHEN temperatures * 2 < kept_rows THEN 'null_gate' WHEN bad_codes > 0 THEN 'bad_code'
                                WHEN times < kept_rows THEN 'bad_time' ELSE 'ok' END) AS verdict,
           CASE WHEN fault IS NULL THEN lengths[1] END AS raw_rows, kept_rows
    FROM opened LEFT JOIN (
        SELECT upload_id, count(*) AS kept_rows, count(temperature_2m) AS temperatures, count(timestamp) AS times,
               count(weather_code) - count({CONVERSIONS["weather_code"]}) AS bad_codes
        FROM kept GROUP BY ALL
    ) USING (upload_id)
), prepared AS (
    SELECT upload_id, {BATCH_KEY}, timestamp, {conversions_sql()}
    FROM kept WHERE upload_id IN (SELECT upload_id FROM verdicts WHERE verdict IN ('ok', 'bad_time'))
)"""


def complete_dates_sql(layer: str, targets: str = "location_catalog") -> str:
    return f"""(
    SELECT business_date FROM {layer} SEMI JOIN {targets} USING (location_id)
    GROUP BY ALL HAVING count(DISTINCT location_id) = (SELECT count(*) FROM {targets})
)"""


def load(silver: str, targets: str = "location_catalog") -> str:
    """Defines the accepted ``ranges`` of some Silver rows, and the rows of them that ``survive`` the later ones."""
    return f"""ranges AS (
    SELECT {BATCH_KEY}, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS size
    FROM {silver} SEMI JOIN {targets} USING (location_id) GROUP BY ALL HAVING count(timestamp) = count(*)
), survive AS (
    SELECT * FROM {silver} s SEMI JOIN ranges USING ({BATCH_KEY})
    WHERE NOT EXISTS (
        FROM ranges r WHERE r.location_id = s.location_id AND r.business_date > s.business_date
                        AND s.timestamp BETWEEN first_time AND last_time
    )
)"""


LOADED_FACT_CTE = f"""loaded_fact AS (
    SELECT *, false AS is_loaded FROM fact f
    WHERE NOT EXISTS (FROM ranges r WHERE r.location_id = f.location_id AND timestamp BETWEEN first_time AND last_time)
    UNION ALL SELECT location_id, timestamp, {MEASURE_COLUMNS_SQL}, TIMESTAMP '2026-01-13 06:00:00', true FROM survive
)"""

LOADED_DIMENSION_CTE = """loaded_dimension AS (
    FROM location_catalog SEMI JOIN ranges USING (location_id)
    UNION ALL FROM locations ANTI JOIN ranges USING (location_id)
)"""

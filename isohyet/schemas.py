"""Schemas and keys for all input and stored tables. A schema is an ordered mapping of column names to SQL types."""

from collections.abc import Mapping, Sequence

from isohyet.variables import (
    VARIABLE_NAMES,
    VARIABLES,
    Variable,
    get_daily_statistics,
    get_measures,
)

Schema = Mapping[str, str]

# A location and a business date identify one Bronze document and one Silver batch.
BATCH_KEY = ["location_id", "business_date"]
LOCATION_DAY_KEY = ["location_id", "date"]
OBSERVATION_KEY = ["location_id", "timestamp"]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def _build_measure_schema(variables: Sequence[Variable]) -> Schema:
    return {
        measure.name: measure.data_type.simpleString()
        for measure in get_measures(variables)
    }


def silver(variables: Sequence[Variable] = VARIABLES) -> Schema:
    return {
        "location_id": "string",
        "business_date": "date",
        "timestamp": "timestamp",
        **_build_measure_schema(variables),
    }


def observations(variables: Sequence[Variable] = VARIABLES) -> Schema:
    return {
        "location_id": "string",
        "timestamp": "timestamp",
        **_build_measure_schema(variables),
        "ingested_at": "timestamp",
    }


LOCATIONS = {
    "location_id": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
    "country": "string",
    "elevation": "double",
}
REQUIRED_LOCATION_COLUMNS = ["location_id", "name", "latitude", "longitude", "timezone"]

RUN_REQUESTS = {
    "run_id": "string",
    "logical_time": "timestamp",
    "target_location_ids": "string",
}

ARCHIVE_CALLS = {
    "response_id": "bigint",
    "location_id": "string",
    "business_date": "date",
    "requested_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

UPLOADS = {
    "upload_id": "bigint",
    "location_id": "string",
    "business_date": "date",
    "uploaded_at": "timestamp",
    "body": "string",
}

# Bronze stores the latest upload and the upload count for each location and business date.
BRONZE = {**UPLOADS, "uploads": "bigint"}
BRONZE_INDEX = {name: sql_type for name, sql_type in BRONZE.items() if name != "body"}

RAW_READINGS = {
    "location_id": "string",
    "business_date": "date",
    "pos": "bigint",
    "time": "string",
    **dict.fromkeys(VARIABLE_NAMES, "double"),
    "api_elevation": "double",
}

ISSUES = {
    "run_id": "string",
    "started_at": "timestamp",
    "stage": "string",
    "location_id": "string",
    "business_date": "date",
    "issue": "string",
    "detail": "string",
}

# The last four columns are Gold data quality metrics, populated only by the publish stage.
STAGES = {
    "run_id": "string",
    "started_at": "timestamp",
    "stage": "string",
    "targets": "bigint",
    "batches": "bigint",
    "rows": "bigint",
    "total_rows": "bigint",
    "locations_loaded": "bigint",
    "latest_timestamp": "timestamp",
    "days_behind": "int",
}

PROGRESS = {
    "business_date": "date",
    "status": "string",
    "targets": "bigint",
    "bronze_documents": "bigint",
    "silver_batches": "bigint",
    "silver_rows": "bigint",
    "published_batches": "bigint",
    "published_rows": "bigint",
}

DAILY_MEASURES = {
    "avg_temp_c": "double",
    "min_temp_c": "double",
    "max_temp_c": "double",
    "avg_temp_f": "double",
    "stddev_temp_c": "double",
    "total_precip_mm": "double",
    "max_hourly_precip_mm": "double",
    "total_rain_mm": "double",
    "total_snowfall_cm": "double",
    "avg_humidity_pct": "double",
    "max_wind_kmh": "double",
    "avg_wind_kmh": "double",
    "max_gusts_kmh": "double",
    "avg_pressure_hpa": "double",
    "avg_cloud_cover_pct": "double",
    "hourly_records": "bigint",
    "valid_temp_records": "bigint",
}

DAILY_WEATHER = {"location_id": "string", "date": "date", **DAILY_MEASURES}

DAILY_SUMMARY = {
    "location_id": "string",
    "location_name": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "date": "date",
    **DAILY_MEASURES,
}


def daily_summary(variables: Sequence[Variable] = VARIABLES) -> Schema:
    return DAILY_SUMMARY | {
        stat.name: stat.data_type.simpleString()
        for stat in get_daily_statistics(variables)
    }


MONTHLY_SUMMARY = {
    "location_id": "string",
    "location_name": "string",
    "country": "string",
    "month": "date",
    "avg_temp_c": "double",
    "min_temp_c": "double",
    "max_temp_c": "double",
    "stddev_daily_temp_c": "double",
    "total_precip_mm": "double",
    "avg_daily_precip_mm": "double",
    "max_hourly_precip_mm": "double",
    "total_snowfall_cm": "double",
    "max_wind_kmh": "double",
    "avg_wind_kmh": "double",
    "avg_humidity_pct": "double",
    "hourly_records": "bigint",
    "days_with_data": "bigint",
    "rainy_days": "bigint",
}

HEATWAVE_PERIODS = {
    "location_id": "string",
    "start_date": "date",
    "end_date": "date",
    "consecutive_days": "int",
    "peak_temp_c": "double",
    "mean_temp_c": "double",
}

HEAVY_RAIN_EVENTS = {
    "location_id": "string",
    "date": "date",
    "total_precip_mm": "double",
    "max_hourly_mm": "double",
}

CLIMATE_VOLATILITY = {
    "location_id": "string",
    "location_name": "string",
    "month": "date",
    "stddev_temp_c": "double",
    "temp_range_c": "double",
    "extreme_heat_days": "int",
    "extreme_cold_days": "int",
    "heavy_rain_days": "int",
    "strong_wind_days": "int",
}

CITY_COMPARISON = {
    "location_id": "string",
    "location_name": "string",
    "country": "string",
    "year": "int",
    "avg_temp_c": "double",
    "total_precip_mm": "double",
    "max_temp_c": "double",
    "min_temp_c": "double",
    "stddev_temp_c": "double",
    "heatwave_days": "int",
    "heavy_rain_days": "int",
}

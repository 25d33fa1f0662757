"""Build and parse object keys for stores with one file per location and business date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    format_string,
    month,
    regexp_extract,
    regexp_replace,
    when,
    year,
)

# Keys are <prefix>/location=<id>/<yyyy>/<yyyymmdd>.<extension>.
BRONZE_PREFIX = "climate_hourly_bronze"
SILVER_PREFIX = "climate_hourly_silver"
_KEY_PATTERN = r"(?s)(?:\A|.*/)location=(.*)/\d{4}/(\d{8})\.(?:json|parquet)\z"


def _build_key(prefix: str, extension: str, location_id: Column, day: Column) -> Column:
    template = f"{prefix}/location=%s/%04d/%04d%02d%02d.{extension}"
    return format_string(
        template, location_id, year(day), year(day), month(day), dayofmonth(day)
    )


def bronze_key(location_id: Column, business_date: Column) -> Column:
    return _build_key(BRONZE_PREFIX, "json", location_id, business_date)


def silver_key(location_id: Column, business_date: Column) -> Column:
    return _build_key(SILVER_PREFIX, "parquet", location_id, business_date)


def extract_location_id(key: Column) -> Column:
    """Extract the location ID from an object key or a path ending in one. Return null if there is no match."""
    return when(key.rlike(_KEY_PATTERN), regexp_extract(key, _KEY_PATTERN, 1))


def key_date(key: Column) -> Column:
    """Extract the business date from an object key or a path ending in one. Return null if there is no match."""
    date_str = regexp_extract(key, _KEY_PATTERN, 2)
    return regexp_replace(date_str, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")

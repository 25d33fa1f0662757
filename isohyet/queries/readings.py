"""Queries that transform flattened readings into Silver rows, end to end and as individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from isohyet.findings import warn_on_findings
from isohyet.functions import numbers, times
from isohyet.operators import readings
from isohyet.operators.missing import without_nan
from isohyet.schemas import OBSERVATION_KEY, BATCH_KEY
from isohyet.session import configure_session
from isohyet.sources.inputs import read_table
from isohyet.variables import VARIABLES

_READING = [*BATCH_KEY, "pos"]


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with their source schema. If time or location_id is absent, fail and list the missing columns."""
    return readings.require_columns(
        configure_session(spark).read.parquet(f"{data_dir}/raw_readings.parquet")
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all twelve variables to double, using null for missing columns and values."""
    return readings.conform_schema(require_columns(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by payload and timestamp, keeping the first occurrence."""
    return readings.deduplicate_readings(
        readings.parse_readings(require_columns(spark, data_dir))
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and flag groups whose values conflict with the retained row."""
    return readings.find_duplicate_conflicts(
        readings.parse_readings(require_columns(spark, data_dir))
    )


def null_ratio_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's temperature null ratio and whether it is at most 50%."""
    return readings.compute_null_ratios(dedup_keep_first(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values per payload and variable."""
    return readings.count_range_violations(dedup_keep_first(spark, data_dir))


def standardize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, convert them to the Silver schema and warn about rejected payloads."""
    standardized = readings.standardize(require_columns(spark, data_dir))
    warn_on_findings(
        "Payloads rejected for their weather code", standardized.rejected_payloads
    )
    return standardized.rows


def _select_converted_measures(
    spark: SparkSession, data_dir: str, *variable_names: str
) -> DataFrame:
    measure_cols = [
        m.of(col(v.name))
        for v in VARIABLES
        if v.name in variable_names
        for m in v.measures
    ]
    return conform_schema(spark, data_dir).select(*_READING, *measure_cols)


def convert_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's temperature in Celsius and Fahrenheit."""
    return _select_converted_measures(spark, data_dir, "temperature_2m")


def convert_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's precipitation, rain, snowfall and evapotranspiration, metric and in inches."""
    return _select_converted_measures(
        spark,
        data_dir,
        "precipitation",
        "rain",
        "snowfall",
        "et0_fao_evapotranspiration",
    )


def convert_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's wind speed and gusts in km/h and mph, plus wind speed in m/s."""
    return _select_converted_measures(
        spark, data_dir, "wind_speed_10m", "wind_gusts_10m"
    )


def convert_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's pressure in hPa and inHg."""
    return _select_converted_measures(spark, data_dir, "pressure_msl")


def cast_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast weather codes to integers and flag non-integer values as invalid."""
    code_col = col("weather_code")
    return conform_schema(spark, data_dir).select(
        *_READING,
        numbers.whole_number(code_col).alias("weather_code"),
        numbers.is_fractional(code_col).alias("is_invalid"),
    )


def parse_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw time string and parsed UTC timestamp."""
    timestamp_col = times.parse_utc_timestamp(col("time"))
    return require_columns(spark, data_dir).select(
        *_READING, "time", timestamp_col.alias("timestamp")
    )


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC hour, day, month and year used to aggregate each observation."""
    return read_table(spark, data_dir, "hourly_observations").select(
        *OBSERVATION_KEY,
        times.hour_start("timestamp").alias("hour_start"),
        times.utc_date("timestamp").alias("date"),
        times.utc_month("timestamp").alias("month"),
        year(times.utc_date("timestamp")).alias("year"),
    )


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each observation's imperial measures to their usual reporting precision."""
    scale_by_column = {
        "temperature_f": 1,
        "wind_speed_mph": 1,
        "pressure_inhg": 2,
        "precipitation_in": 3,
    }
    rounded_cols = [
        numbers.round_decimal(name, scale).alias(name)
        for name, scale in scale_by_column.items()
    ]
    return without_nan(read_table(spark, data_dir, "hourly_observations")).select(
        *OBSERVATION_KEY, *rounded_cols
    )

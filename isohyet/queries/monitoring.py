"""Data quality queries for coverage, freshness, time series gaps and stuck sensors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import constraints, coverage, merge, series
from isohyet.sources.inputs import read_table, read_tables

AS_OF = date(2026, 1, 8)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_observations")


def quality_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the fact table's row count, location count and freshness lag in days."""
    return coverage.quality_metrics(_read_observations(spark, data_dir), as_of)


def location_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the freshness lag and counts of missing days and late-arriving rows per configured location."""
    return coverage.location_freshness(
        *read_tables(spark, data_dir, "location_catalog", "hourly_observations"), as_of
    )


def backfill_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the missing date ranges to backfill for each configured location."""
    return coverage.backfill_plan(
        *read_tables(spark, data_dir, "location_catalog", "hourly_observations"), as_of
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct locations per day."""
    return coverage.daily_coverage(_read_observations(spark, data_dir))


def timestamp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct locations per timestamp."""
    return coverage.timestamp_coverage(_read_observations(spark, data_dir))


def first_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct locations at the three earliest timestamps, as a smoke check."""
    return coverage.first_timestamps(_read_observations(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of locations and location-days per month, per year and overall."""
    return coverage.approx_coverage(_read_observations(spark, data_dir))


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partitions and rows per date in Bronze, Silver and Gold."""
    layers = read_tables(
        spark,
        data_dir,
        "bronze_documents",
        "silver_observations",
        "hourly_observations",
    )
    return coverage.layer_inventory(*layers)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and NaN values for each measure, per location and day."""
    return coverage.missing_value_profile(_read_observations(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each location's time series, for backfill planning."""
    return series.observation_gaps(_read_observations(spark, data_dir))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least six hours with a constant temperature."""
    return series.stuck_readings(_read_observations(spark, data_dir))


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing temperatures from the surrounding readings."""
    return series.fill_missing_temperatures(_read_observations(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample observations to one row per location and hour, regardless of reporting frequency."""
    return series.resample_hourly(_read_observations(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending Silver rows that would violate Gold's primary key, not-null or foreign key constraints."""
    silver_df, locations_df, catalog_df = read_tables(
        spark, data_dir, "silver_observations", "locations", "location_catalog"
    )
    return constraints.constraint_violations(silver_df, locations_df.union(catalog_df))


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Gold rows that each pending Silver batch would insert, update, delete or leave unchanged."""
    return merge.reconcile(
        *read_tables(spark, data_dir, "silver_observations", "hourly_observations")
    )

"""Gold analytical datasets, computed directly from the fact and dimension tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import extremes, locations, summaries
from isohyet.sources.inputs import read_table, read_tables


def _read_gold_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "hourly_observations", "locations")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by location and UTC date. Other datasets are derived from this summary."""
    return summaries.daily_summary(*_read_gold_tables(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily summary by location and month, weighting each day equally."""
    return summaries.monthly_summary(daily_summary(spark, data_dir))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by location and calendar date in the location's time zone."""
    return summaries.summarize_local_days(*_read_gold_tables(spark, data_dir))


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, observation count and all-time weather statistics for each location."""
    return summaries.location_stats(*_read_gold_tables(spark, data_dir))


def climate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature variability and extreme day counts per location and month."""
    return summaries.climate_volatility(daily_summary(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly climate profile of each location."""
    return summaries.city_comparison(daily_summary(spark, data_dir))


def city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations within each year by mean temperature, volatility and rainfall."""
    return summaries.rank_cities(city_comparison(spark, data_dir))


def extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that cross a heat, cold, rain, wind or gust threshold."""
    return extremes.extreme_events(*_read_gold_tables(spark, data_dir))


def extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive extreme observations into episodes with a start time, end time and peak value."""
    return extremes.extreme_episodes(read_table(spark, data_dir, "hourly_observations"))


def heatwave_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three consecutive days with a daily mean above 35 degrees Celsius."""
    return extremes.heatwave_periods(daily_summary(spark, data_dir))


def heatwave_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heatwave's peak temperature and its time, highest daily minimum, humidity and evapotranspiration."""
    return extremes.heatwave_conditions(
        read_table(spark, data_dir, "hourly_observations")
    )


def heavy_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location-days with at least 50 mm of precipitation."""
    return extremes.heavy_rain_events(daily_summary(spark, data_dir))


def country_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reporting locations with extreme weather per country and date."""
    return extremes.country_extremes(daily_summary(spark, data_dir))


def nan_mode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the false-positive hot and heavy-rain days that storing missing values as NaN would cause."""
    return extremes.nan_mode_impact(read_table(spark, data_dir, "hourly_observations"))


def enrich_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its location attributes."""
    return locations.enrich_observations(*_read_gold_tables(spark, data_dir))


def observation_slice(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 12, 30, tzinfo=UTC),
    end: datetime = datetime(2026, 1, 2, tzinfo=UTC),
    location_id: str | None = None,
) -> DataFrame:
    """Return the observations in ``[start, end)``, enriched with location attributes."""
    return locations.observation_slice(
        *_read_gold_tables(spark, data_dir), start, end, location_id
    )

"""Climate queries over the fact table: baselines, water balance, spatial analysis and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import baselines, climate, forecasts, groups, spatial, water
from isohyet.sources.inputs import read_table

FORECAST_SPLIT = date(2025, 12, 16)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_observations")


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily mean temperatures more than two standard deviations from the location's prior 30-day baseline."""
    return climate.temperature_anomalies(_read_observations(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days with a base of 18 degrees Celsius."""
    return climate.degree_days(_read_observations(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly weather with the same calendar days of the previous year."""
    return climate.year_over_year(_read_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each location's wind observations into 16 direction sectors."""
    return climate.wind_rose(_read_observations(spark, data_dir))


def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the diurnal temperature cycle per location and month."""
    return climate.diurnal_cycle_fit(_read_observations(spark, data_dir))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of temperature, gust speed and pressure per location."""
    return climate.approx_percentiles(_read_observations(spark, data_dir))


def approx_local_heat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hot days defined by each location's 90th percentile with those defined by the fixed threshold."""
    return climate.approx_local_heat_days(_read_observations(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature means and standard deviations, removing outliers by sigma clipping."""
    return baselines.sigma_clipped_baselines(_read_observations(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three consecutive days with less than 1 mm of precipitation per day."""
    return water.detect_dry_spells(_read_observations(spark, data_dir))


def rolling_rainfall_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak rolling 24-hour rainfall per location and month, capturing heavy rain that spans midnight."""
    return water.rolling_rainfall_peaks(_read_observations(spark, data_dir))


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily soil water storage with a 100 mm capacity, as a drought indicator."""
    return water.compute_soil_water_balance(_read_observations(spark, data_dir))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalog location's three nearest neighbours within 100 km, for use as fallbacks."""
    return spatial.find_nearest_locations(
        read_table(spark, data_dir, "location_catalog")
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily mean temperatures with the median of neighbours within 100 km to detect sensor bias."""
    return spatial.compare_with_neighbours(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "locations")
    )


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hot days into regional events connected by neighbouring locations and consecutive dates."""
    return spatial.detect_regional_heat_events(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "locations")
    )


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into five groups by temperature, humidity, wind and rainfall."""
    return groups.cluster_climate_profiles(
        groups.climate_profiles(_read_observations(spark, data_dir))
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, split: date = FORECAST_SPLIT
) -> DataFrame:
    """Train on dates before ``split`` and return predicted and actual daily mean temperatures from that date on."""
    return forecasts.temperature_forecast(_read_observations(spark, data_dir), split)


def rain_forecast(
    spark: SparkSession, data_dir: str, split: date = FORECAST_SPLIT
) -> DataFrame:
    """Train on dates before ``split`` and return daily rain probabilities and actual outcomes from that date on."""
    return forecasts.rain_forecast(_read_observations(spark, data_dir), split)

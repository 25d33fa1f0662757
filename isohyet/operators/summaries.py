"""Daily, monthly, yearly and all-time summaries per location.

Observations are aggregated before the join with the location dimension, so the fact table is never shuffled and a
location that reports every second causes no downstream skew. Monthly and yearly figures are rolled up from daily
ones, so every day has equal weight regardless of its number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    stddev_samp,
    trunc,
    year,
)

from isohyet import schemas
from isohyet.functions.numbers import round_decimal
from isohyet.functions.times import local_date, utc_date, zone_or_utc
from isohyet.operators.locations import join_skewed, with_location
from isohyet.operators.missing import MissingValueMode, normalize_missing, without_nan
from isohyet.session import materialize
from isohyet.thresholds import THRESHOLDS, Thresholds
from isohyet.variables import VARIABLES, Variable, get_daily_statistics


def aggregate_daily(
    observations: DataFrame, missing: MissingValueMode = "null", **aggregates: Column
) -> DataFrame:
    """Compute the given aggregates per location and UTC date."""
    grouped = normalize_missing(observations, missing).groupBy(
        "location_id", utc_date("timestamp").alias("date")
    )
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def compute_daily_means(observations: DataFrame) -> DataFrame:
    """Compute the mean temperature per location and UTC date, dropping null means."""
    return aggregate_daily(observations, avg_temp_c=avg("temperature_c")).filter(
        "avg_temp_c IS NOT NULL"
    )


def daily_weather(
    observations: DataFrame, missing: MissingValueMode = "null", **further: Column
) -> DataFrame:
    """Aggregate weather measures per location and UTC date. Column pruning skips those the caller does not select."""
    return aggregate_daily(
        observations,
        missing,
        avg_temp_c=avg("temperature_c"),
        min_temp_c=F.min("temperature_c"),
        max_temp_c=F.max("temperature_c"),
        avg_temp_f=avg("temperature_f"),
        stddev_temp_c=stddev_samp("temperature_c"),
        total_precip_mm=F.sum("precipitation_mm"),
        max_hourly_precip_mm=F.max("precipitation_mm"),
        total_rain_mm=F.sum("rain_mm"),
        total_snowfall_cm=F.sum("snowfall_cm"),
        avg_humidity_pct=avg("humidity_pct"),
        max_wind_kmh=F.max("wind_speed_kmh"),
        avg_wind_kmh=avg("wind_speed_kmh"),
        max_gusts_kmh=F.max("wind_gusts_kmh"),
        avg_pressure_hpa=avg("pressure_hpa"),
        avg_cloud_cover_pct=avg("cloud_cover_pct"),
        hourly_records=count("*"),
        valid_temp_records=count("temperature_c"),
        **further,
    )


def daily_summary(
    observations: DataFrame,
    locations: DataFrame,
    missing: MissingValueMode = "null",
    variables: Sequence[Variable] = VARIABLES,
) -> DataFrame:
    """Summarize daily weather for known locations, adding names, coordinates and per-variable statistics."""
    extra_aggregates = {
        stat.name: stat.aggregate(stat.measure)
        for stat in get_daily_statistics(variables)
    }
    daily = with_location(
        daily_weather(observations, missing, **extra_aggregates), locations
    )
    return daily.select(*schemas.daily_summary(variables))


def monthly_summary(daily: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Roll up the daily summary by location and month."""
    return daily.groupBy(
        "location_id", "location_name", "country", trunc("date", "month").alias("month")
    ).agg(
        avg("avg_temp_c").alias("avg_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        stddev_samp("avg_temp_c").alias("stddev_daily_temp_c"),
        F.sum("total_precip_mm").alias("total_precip_mm"),
        avg("total_precip_mm").alias("avg_daily_precip_mm"),
        F.max("max_hourly_precip_mm").alias("max_hourly_precip_mm"),
        F.sum("total_snowfall_cm").alias("total_snowfall_cm"),
        F.max("max_wind_kmh").alias("max_wind_kmh"),
        avg("avg_wind_kmh").alias("avg_wind_kmh"),
        avg("avg_humidity_pct").alias("avg_humidity_pct"),
        F.sum("hourly_records").alias("hourly_records"),
        count("*").alias("days_with_data"),
        count_if(col("total_precip_mm") >= thresholds.rainy_day_mm).alias("rainy_days"),
    )


def _days(condition: Column) -> Column:
    return count_if(condition).cast("int")


def climate_volatility(
    daily: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute temperature variability and counts of extreme weather days per location and month."""
    return daily.groupBy(
        "location_id", "location_name", trunc("date", "month").alias("month")
    ).agg(
        round_decimal("stddev_samp(avg_temp_c)", 3).alias("stddev_temp_c"),
        round_decimal("max(max_temp_c) - min(min_temp_c)", 2).alias("temp_range_c"),
        _days(col("max_temp_c") > thresholds.heat_c).alias("extreme_heat_days"),
        _days(col("min_temp_c") < thresholds.cold_c).alias("extreme_cold_days"),
        _days(col("total_precip_mm") >= thresholds.heavy_rain_day_mm).alias(
            "heavy_rain_days"
        ),
        _days(col("max_wind_kmh") > thresholds.strong_wind_kmh).alias(
            "strong_wind_days"
        ),
    )


def city_comparison(daily: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Build each location's yearly profile. ``heatwave_days`` uses daily maxima; the days need not be consecutive."""
    return daily.groupBy(
        "location_id", "location_name", "country", year("date").alias("year")
    ).agg(
        round_decimal("avg(avg_temp_c)", 2).alias("avg_temp_c"),
        round_decimal("sum(total_precip_mm)", 1).alias("total_precip_mm"),
        round_decimal("max(max_temp_c)", 2).alias("max_temp_c"),
        round_decimal("min(min_temp_c)", 2).alias("min_temp_c"),
        round_decimal("stddev_samp(avg_temp_c)", 3).alias("stddev_temp_c"),
        _days(col("max_temp_c") > thresholds.heat_c).alias("heatwave_days"),
        _days(col("total_precip_mm") >= thresholds.heavy_rain_day_mm).alias(
            "heavy_rain_days"
        ),
    )


def rank_cities(comparison: DataFrame) -> DataFrame:
    """Rank the yearly profiles by temperature, volatility and rainfall. Ties share a rank, and nulls are unranked.

    Avoids sorting all of a year's locations in a single task. The measures are rounded, so their cardinality per year
    is low regardless of the number of locations; ranks are computed from the value counts and joined back.
    """
    rank_measures = {
        "warm_rank": "avg_temp_c",
        "volatile_rank": "stddev_temp_c",
        "wet_rank": "total_precip_mm",
    }
    profiles = materialize(
        comparison.select(
            "location_id", "year", "location_name", "country", *rank_measures.values()
        )
    )
    grouped = profiles.unpivot(
        "year", list(rank_measures.values()), "measure", "value"
    ).groupBy("year", "measure", "value")
    rank_window = Window.partitionBy("year", "measure").orderBy(
        desc_nulls_last("value")
    )
    ranks = materialize(
        grouped.count().withColumn(
            "rank", F.sum("count").over(rank_window) - col("count") + 1
        )
    )
    result = profiles
    for rank_col, measure in rank_measures.items():
        lookup = (
            ranks.filter(col("measure") == measure)
            .select("year", "value", "rank")
            .toDF("year", measure, rank_col)
        )
        result = result.join(lookup, ["year", measure], "left")
    return result.select(*profiles.columns, *rank_measures)


def location_stats(
    observations: DataFrame, locations: DataFrame, missing: MissingValueMode = "null"
) -> DataFrame:
    """Compute each location's time range, row count and all-time statistics from individual readings."""
    stats = (
        normalize_missing(observations, missing)
        .groupBy("location_id")
        .agg(
            F.min("timestamp").alias("first_record"),
            F.max("timestamp").alias("last_record"),
            count("*").alias("total_hours"),
            round_decimal("avg(temperature_c)", 2).alias("mean_temp_c"),
            round_decimal("stddev_samp(temperature_c)", 2).alias("stddev_temp_c"),
            round_decimal("min(temperature_c)", 2).alias("record_low_c"),
            round_decimal("max(temperature_c)", 2).alias("record_high_c"),
            round_decimal("sum(precipitation_mm)", 1).alias("total_precip_mm"),
            round_decimal("max(wind_gusts_kmh)", 1).alias("record_gust_kmh"),
        )
    )
    return with_location(stats, locations).drop("timezone")


def compute_control_totals(observations: DataFrame, **further: Column) -> DataFrame:
    """Compute full-precision control totals per location, for reconciling a load or an export."""
    totals = {
        "first_record": F.min("timestamp"),
        "last_record": F.max("timestamp"),
        "total_hours": count("*"),
        "valid_temp_records": count("temperature_c"),
        "avg_temp_c": avg("temperature_c"),
        "total_precip_mm": F.sum("precipitation_mm"),
        **further,
    }
    return (
        without_nan(observations)
        .groupBy("location_id")
        .agg(*[total.alias(name) for name, total in totals.items()])
    )


def summarize_local_days(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate weather measures per location and local date. Unknown time zones fall back to UTC."""
    zones = locations.select(
        "location_id", zone_or_utc(col("timezone")).alias("zone_used")
    )
    return (
        join_skewed(without_nan(observations), zones)
        .groupBy(
            "location_id",
            local_date("timestamp", col("zone_used")).alias("local_date"),
            "zone_used",
        )
        .agg(
            count("*").alias("hourly_records"),
            avg("temperature_c").alias("avg_temp_c"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
            F.sum("precipitation_mm").alias("total_precip_mm"),
        )
    )

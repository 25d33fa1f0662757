"""Extreme weather detection for individual readings, episodes, days and runs of consecutive days."""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from isohyet.functions.numbers import round_decimal
from isohyet.functions.times import (
    MICROS_PER_HOUR,
    hour_start,
    micros_between,
    utc_date,
)
from isohyet.operators.locations import with_location
from isohyet.operators.missing import MissingValueMode, normalize_missing, without_nan
from isohyet.operators.runs import aggregate_consecutive_days, assign_run_numbers
from isohyet.operators.summaries import aggregate_daily
from isohyet.schemas import LOCATION_DAY_KEY, OBSERVATION_KEY
from isohyet.thresholds import THRESHOLDS, Thresholds

EVENT_MEASURES = [
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "wind_gusts_kmh",
    "pressure_hpa",
]


class ExtremeRule(NamedTuple):
    """A rule that flags a reading as extreme when a measure is strictly above or below a threshold."""

    kind: str
    flag: str
    measure: str
    beyond: Callable[[Column, float], Column]
    limit: float

    def holds(self) -> Column:
        return self.beyond(col(self.measure), self.limit)


def extremes(thresholds: Thresholds) -> list[ExtremeRule]:
    return [
        ExtremeRule(
            "heat", "is_heat_extreme", "temperature_c", operator.gt, thresholds.heat_c
        ),
        ExtremeRule(
            "cold", "is_cold_extreme", "temperature_c", operator.lt, thresholds.cold_c
        ),
        ExtremeRule(
            "rain",
            "is_heavy_rain",
            "precipitation_mm",
            operator.gt,
            thresholds.downpour_mm,
        ),
        ExtremeRule(
            "wind",
            "is_strong_wind",
            "wind_speed_kmh",
            operator.gt,
            thresholds.strong_wind_kmh,
        ),
        ExtremeRule(
            "gust",
            "is_violent_gust",
            "wind_gusts_kmh",
            operator.gt,
            thresholds.violent_gust_kmh,
        ),
    ]


def _filter_extreme_rows(
    observations: DataFrame, thresholds: Thresholds, missing: MissingValueMode = "null"
) -> DataFrame:
    is_extreme = reduce(operator.or_, [rule.holds() for rule in extremes(thresholds)])
    # Filter the raw values for Parquet predicate pushdown. NaN passes that filter, so reapply it after normalizing.
    candidates = observations.filter(is_extreme) if missing == "null" else observations
    return normalize_missing(candidates, missing).filter(is_extreme)


def extreme_events(
    observations: DataFrame,
    locations: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    missing: MissingValueMode = "null",
) -> DataFrame:
    """Return observations that breach any threshold, with one flag per threshold. A null measure gives a null flag."""
    flags = [rule.holds().alias(rule.flag) for rule in extremes(thresholds)]
    events = _filter_extreme_rows(observations, thresholds, missing).select(
        *OBSERVATION_KEY, *EVENT_MEASURES, *flags
    )
    return with_location(events, locations.select("location_id", "name", "country"))


def extreme_readings(
    observations: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return one row per observation and matching ``kind`` of extreme, with the ``value`` breaching the threshold."""
    rule_results = [
        struct(
            lit(rule.kind).alias("kind"),
            when(rule.holds(), col(rule.measure)).alias("value"),
        )
        for rule in extremes(thresholds)
    ]
    exploded = _filter_extreme_rows(observations, thresholds).select(
        *OBSERVATION_KEY, inline(array(*rule_results))
    )
    return exploded.filter("value IS NOT NULL")


def peak(value_col: str) -> Column:
    """Return the peak value of rows grouped by ``kind``: the minimum for cold, otherwise the maximum."""
    return when(col("kind") == "cold", F.min(value_col)).otherwise(F.max(value_col))


def extreme_episodes(
    observations: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Sessionize extreme readings into episodes per location and kind, with a maximum gap of one hour.

    Readings in the same clock hour always share an episode, so they are pre-aggregated by hour before sessionizing.
    """
    series_key = ["location_id", "kind"]
    hourly = (
        extreme_readings(observations, thresholds)
        .groupBy(*series_key, hour_start("timestamp").alias("hour"))
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("readings"),
            peak("value").alias("peak_value"),
        )
    )
    window = Window.partitionBy(*series_key).orderBy("start_time")
    return (
        assign_run_numbers(
            hourly,
            window,
            micros_between(lag("end_time").over(window), "start_time")
            <= MICROS_PER_HOUR,
        )
        .groupBy(*series_key, "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            peak("peak_value").alias("peak_value"),
        )
        .drop("run")
    )


def heavy_rain_events(
    daily: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the location-days whose total precipitation is at or above the heavy-rain threshold."""
    return daily.filter(col("total_precip_mm") >= thresholds.heavy_rain_day_mm).select(
        *LOCATION_DAY_KEY,
        "total_precip_mm",
        col("max_hourly_precip_mm").alias("max_hourly_mm"),
    )


def hot_days(daily: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return the location-days whose mean (not maximum) temperature exceeds the heat threshold."""
    return daily.filter(col("avg_temp_c") > thresholds.heat_c)


def heatwave_periods(
    daily: DataFrame, thresholds: Thresholds = THRESHOLDS, **further: Column
) -> DataFrame:
    """Return runs of hot days per location. A cooler day, a missing day or a day without temperatures ends a run."""
    return aggregate_consecutive_days(
        hot_days(daily, thresholds),
        thresholds.heatwave_days,
        peak_temp_c=F.max("avg_temp_c"),
        mean_temp_c=round_decimal("avg(avg_temp_c)", 2),
        **further,
    )


def heatwave_conditions(
    observations: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute reading-level statistics for each heatwave in a single scan by rolling up daily partial aggregates."""
    temperature = col("temperature_c")
    # A hot day's maximum always exceeds the threshold, so only values above it need their earliest timestamp.
    hot_value = when(temperature > thresholds.heat_c, temperature).alias("hot_value")
    partial_aggregates = (
        without_nan(observations)
        .groupBy("location_id", utc_date("timestamp").alias("date"), hot_value)
        .agg(
            count("*").alias("readings"),
            F.min("timestamp").alias("earliest"),
            F.min(temperature).alias("lowest"),
            F.sum(temperature).alias("temp_sum"),
            count(temperature).alias("temp_count"),
            F.sum("humidity_pct").alias("humidity_sum"),
            count("humidity_pct").alias("humidity_count"),
            F.sum("et0_mm").alias("et0_sum"),
        )
    )
    daily = partial_aggregates.groupBy(*LOCATION_DAY_KEY).agg(
        try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp_c"),
        F.sum(when(isnotnull("hot_value"), col("readings"))).alias("hot_readings"),
        F.max(
            struct(
                "hot_value", (-unix_micros("earliest")).alias("priority"), "earliest"
            )
        ).alias("hottest"),
        F.min("lowest").alias("lowest"),
        *[
            F.sum(name).alias(name)
            for name in ("readings", "humidity_sum", "humidity_count", "et0_sum")
        ],
    )
    return aggregate_consecutive_days(
        hot_days(daily, thresholds),
        thresholds.heatwave_days,
        readings=F.sum("readings"),
        hot_readings=F.sum("hot_readings"),
        max_temp_c=F.max("hottest")["hot_value"],
        hottest_time=F.max("hottest")["earliest"],
        highest_daily_min_c=F.max("lowest"),
        avg_humidity_pct=try_divide(F.sum("humidity_sum"), F.sum("humidity_count")),
        total_et0_mm=F.sum("et0_sum"),
    ).drop("consecutive_days")


def country_extremes(
    daily: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Count the reporting locations with extreme weather per country and date, using the daily summary."""
    conditions = {
        "heat_locations": col("max_temp_c") > thresholds.heat_c,
        "cold_locations": col("min_temp_c") < thresholds.cold_c,
        "rain_locations": col("total_precip_mm") >= thresholds.heavy_rain_day_mm,
        "wind_locations": col("max_wind_kmh") > thresholds.strong_wind_kmh,
    }
    return daily.groupBy("country", "date").agg(
        count("*").alias("reporting_locations"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
        (count_if(reduce(operator.or_, conditions.values())) / count("*")).alias(
            "affected_share"
        ),
    )


def nan_mode_impact(
    observations: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """For days with missing values, compare the hot-day and heavy-rain flags in null mode and NaN mode."""
    daily = aggregate_daily(
        observations,
        missing_temps=count_if(isnull("temperature_c")),
        missing_precips=count_if(isnull("precipitation_mm")),
        hot_with_null=coalesce(avg("temperature_c") > thresholds.heat_c, lit(False)),
        heavy_with_null=coalesce(
            F.sum("precipitation_mm") >= thresholds.heavy_rain_day_mm, lit(False)
        ),
    )
    has_missing_temp = col("missing_temps") > 0
    has_missing_precip = col("missing_precips") > 0
    return daily.filter(has_missing_temp | has_missing_precip).select(
        *LOCATION_DAY_KEY,
        "missing_temps",
        "missing_precips",
        "hot_with_null",
        (col("hot_with_null") | has_missing_temp).alias("hot_with_nan"),
        "heavy_with_null",
        (col("heavy_with_null") | has_missing_precip).alias("heavy_with_nan"),
    )

"""Per-location climate statistics and anomaly detection."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    dayofmonth,
    expr,
    floor,
    get,
    greatest,
    hypot,
    inline,
    lag,
    lit,
    month,
    percentile_approx,
    sin,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
)

from isohyet.functions.times import hour_of_day, utc_month
from isohyet.operators.missing import without_nan
from isohyet.operators.summaries import (
    compute_daily_means,
    daily_weather,
    aggregate_daily,
)
from isohyet.thresholds import THRESHOLDS, Thresholds
from isohyet.variables import MEASURE_RANGES

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def temperature_anomalies(
    observations: DataFrame,
    window_days: int = 30,
    min_days: int = 10,
    min_z_score: float = 2.0,
) -> DataFrame:
    """Return days whose mean temperature is a z-score outlier against the location's trailing daily means."""
    trailing_window = (
        Window.partitionBy("location_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    with_baseline = compute_daily_means(observations).withColumns(
        {
            "baseline_days": count("*").over(trailing_window),
            "baseline_c": avg("avg_temp_c").over(trailing_window),
            "baseline_sd_c": stddev_samp("avg_temp_c").over(trailing_window),
        }
    )
    z_score = try_divide(col("avg_temp_c") - col("baseline_c"), "baseline_sd_c")
    has_baseline = (col("baseline_days") >= min_days) & (col("baseline_sd_c") > 1e-6)
    return with_baseline.withColumn("z_score", z_score).filter(
        has_baseline & (F.abs("z_score") > min_z_score)
    )


def degree_days(observations: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per location and month, with year-to-date totals."""
    monthly_totals = (
        compute_daily_means(observations)
        .groupBy("location_id", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("days_counted"),
            F.sum(greatest(base_c - col("avg_temp_c"), lit(0.0))).alias(
                "heating_degree_days"
            ),
            F.sum(greatest(col("avg_temp_c") - base_c, lit(0.0))).alias(
                "cooling_degree_days"
            ),
        )
    )
    ytd_window = Window.partitionBy("location_id", year("month")).orderBy("month")
    return monthly_totals.withColumns(
        {
            f"{demand}_ytd": F.sum(f"{demand}_degree_days").over(ytd_window)
            for demand in ("heating", "cooling")
        }
    )


def year_over_year(observations: DataFrame) -> DataFrame:
    """Compare each location-month with the previous year, using only days that have a temperature in both years."""
    # Ordering by calendar day lets lag() find the previous year's row, which avoids a self-join and suits the groupBy.
    calendar_day_window = Window.partitionBy("location_id").orderBy(
        month("date"), dayofmonth("date"), "date"
    )
    daily = daily_weather(observations).filter("avg_temp_c IS NOT NULL")
    return (
        daily.withColumn(
            "previous",
            lag(struct("date", "avg_temp_c", "total_precip_mm")).over(
                calendar_day_window
            ),
        )
        .filter(col("previous.date") == add_months("date", -12))
        .filter(dayofmonth("previous.date") == dayofmonth("date"))
        .groupBy("location_id", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("matched_days"),
            avg("avg_temp_c").alias("avg_temp_c"),
            avg("previous.avg_temp_c").alias("previous_avg_temp_c"),
            F.sum("total_precip_mm").alias("total_precip_mm"),
            F.sum("previous.total_precip_mm").alias("previous_precip_mm"),
        )
    )


def wind_rose(
    observations: DataFrame, n_sectors: int = 16, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute wind frequency and speed per direction sector. Sectors run clockwise from 0, centred on north."""
    direction = col("wind_direction_deg")
    speed = col("wind_speed_kmh")
    width = 360 / n_sectors
    sector_stats = (
        observations.filter(
            direction.between(0, 360) & speed.between(*MEASURE_RANGES["wind_speed_kmh"])
        )
        .groupBy(
            "location_id",
            (floor((direction + width / 2) / width) % n_sectors)
            .cast("int")
            .alias("sector"),
        )
        .agg(
            count("*").alias("readings"),
            avg(speed).alias("avg_wind_kmh"),
            F.max(speed).alias("max_wind_kmh"),
            count_if(speed > thresholds.strong_wind_kmh).alias("strong_readings"),
        )
    )
    share = col("readings") / F.sum("readings").over(Window.partitionBy("location_id"))
    return sector_stats.select(
        "location_id",
        "sector",
        "readings",
        share.alias("share"),
        "avg_wind_kmh",
        "max_wind_kmh",
        "strong_readings",
    )


def diurnal_cycle_fit(observations: DataFrame, min_clock_hours: int = 12) -> DataFrame:
    """Fit an intercept and a 24-hour sinusoid to each location-month's in-range temperatures by least squares.

    The fit is solved in closed form from means and covariances, so it needs only one aggregation.
    """
    hour = hour_of_day("timestamp")
    readings = observations.filter(
        col("temperature_c").between(*MEASURE_RANGES["temperature_c"])
    ).select(
        "location_id",
        utc_month("timestamp").alias("month"),
        hour.cast("int").alias("clock_hour"),
        cos(hour * (math.tau / 24)).alias("c"),
        sin(hour * (math.tau / 24)).alias("s"),
        col("temperature_c").alias("t"),
    )
    covariance_pairs = ["cc", "cs", "ss", "ct", "st", "tt"]
    moments = readings.groupBy("location_id", "month").agg(
        count("*").alias("readings"),
        expr("bit_count(bit_or(shiftleft(1, clock_hour)))").alias("clock_hours"),
        *[avg(term).alias(term) for term in "cst"],
        *[covar_pop(*pair).alias(pair) for pair in covariance_pairs],
    )
    cc, cs, ss, ct, st, tt = map(col, covariance_pairs)
    cos_coef = try_divide(ct * ss - st * cs, cc * ss - cs * cs)
    sin_coef = try_divide(st * cc - ct * cs, cc * ss - cs * cs)
    intercept = col("t") - cos_coef * col("c") - sin_coef * col("s")
    return moments.filter(col("clock_hours") >= min_clock_hours).select(
        "location_id",
        "month",
        "readings",
        intercept.alias("level_c"),
        hypot(cos_coef, sin_coef).alias("amplitude_c"),
        (intercept - cos_coef).alias("noon_temp_c"),
        (intercept - sin_coef).alias("evening_temp_c"),
        sqrt(greatest(tt - cos_coef * ct - sin_coef * st, lit(0.0))).alias("rmse_c"),
    )


def approx_percentiles(
    observations: DataFrame,
    measures: Sequence[str] = ("temperature_c", "wind_gusts_kmh", "pressure_hpa"),
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles over each location's full history, using sketches that merge across partitions."""
    sketches = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    estimates = [
        get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        without_nan(observations)
        .groupBy("location_id")
        .agg(array(*sketches).alias("sketches"))
        .select("location_id", inline("sketches"))
        .filter("value_count > 0")
        .select("location_id", "measure", "value_count", *estimates)
    )


def approx_local_heat_days(
    observations: DataFrame, quantile: float = 0.9, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Count each location's hot days by the fixed heat threshold and by an approximate quantile of its daily highs."""
    local_threshold = percentile_approx("high", quantile, QUANTILE_ACCURACY).over(
        Window.partitionBy("location_id")
    )
    return (
        aggregate_daily(observations, high=F.max("temperature_c"))
        .filter("high IS NOT NULL")
        .withColumn("threshold_c", local_threshold)
        .groupBy("location_id")
        .agg(
            count("*").alias("days_counted"),
            count_if(col("high") > thresholds.heat_c).alias("fixed_hot_days"),
            F.max("threshold_c").alias("threshold_c"),
            count_if(col("high") > col("threshold_c")).alias("local_hot_days"),
        )
    )

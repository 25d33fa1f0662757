"""Rainfall and drought operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from isohyet.functions.numbers import nan_to_null
from isohyet.functions.times import MICROS_PER_DAY, utc_date
from isohyet.operators.runs import aggregate_consecutive_days
from isohyet.operators.summaries import aggregate_daily
from isohyet.schemas import LOCATION_DAY_KEY
from isohyet.session import estimate_sort_partitions
from isohyet.thresholds import THRESHOLDS, Thresholds


def _aggregate_daily_water(observations: DataFrame) -> DataFrame:
    return aggregate_daily(
        observations, precip_mm=F.sum("precipitation_mm"), et0_mm=F.sum("et0_mm")
    )


def detect_dry_spells(
    observations: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Find spells of consecutive dry days per location. A day without precipitation data ends a spell."""
    return aggregate_consecutive_days(
        _aggregate_daily_water(observations).filter(
            col("precip_mm") < thresholds.rainy_day_mm
        ),
        thresholds.dry_spell_days,
        total_precip_mm=F.sum("precip_mm"),
        total_et0_mm=F.sum("et0_mm"),
    )


def rolling_rainfall_peaks(
    observations: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Find the peak rolling 24-hour rainfall per location and month, and its earliest end time.

    Each window ends on a reading and covers today's readings up to that time of day plus yesterday's after it. Each
    nonzero reading is therefore duplicated into the next day, so two running sums per location-day give every total.
    A sliding window would re-aggregate a whole day for each reading.
    """
    readings = observations.filter(nan_to_null("precipitation_mm").isNotNull()).select(
        "location_id",
        "timestamp",
        col("precipitation_mm").alias("mm"),
        explode(
            when(col("precipitation_mm") != 0, lit([0, 1])).otherwise(lit([0]))
        ).alias("age"),
    )
    readings_by_day = readings.select(
        "location_id",
        date_add(utc_date("timestamp"), "age").alias("date"),
        pmod(unix_micros("timestamp"), lit(MICROS_PER_DAY)).alias("clock"),
        when(col("age") == 0, col("mm")).alias("today_mm"),
        when(col("age") == 1, col("mm")).alias("yesterday_mm"),
    )
    day_window = Window.partitionBy(*LOCATION_DAY_KEY)
    day_to_time_window = day_window.orderBy("clock").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rest_of_day_window = day_window.orderBy(desc("clock")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    total_24h = F.sum("today_mm").over(day_to_time_window) + zeroifnull(
        F.sum("yesterday_mm").over(rest_of_day_window)
    )
    distinct_totals = (
        readings_by_day.repartition(
            estimate_sort_partitions(observations), *LOCATION_DAY_KEY
        )
        .withColumn("total", total_24h)
        .filter("today_mm IS NOT NULL")
        .groupBy(*LOCATION_DAY_KEY, "total")
        .agg(
            (unix_date("date").cast("bigint") * MICROS_PER_DAY + F.min("clock")).alias(
                "end"
            )
        )
    )
    peak = F.max(
        struct(F.round("total", 6).alias("mm"), (-col("end")).alias("priority"), "end")
    )
    monthly_peaks = distinct_totals.groupBy(
        "location_id", trunc("date", "month").alias("month")
    ).agg(peak.alias("peak"))
    return monthly_peaks.select(
        "location_id",
        "month",
        col("peak.mm").alias("peak_24h_mm"),
        timestamp_micros("peak.end").alias("peak_end"),
        (col("peak.mm") >= thresholds.heavy_rain_day_mm).alias("is_heavy"),
    )


def compute_soil_water_balance(
    observations: DataFrame, capacity_mm: float = 100.0
) -> DataFrame:
    """Compute daily soil water storage per location, starting at capacity. Any excess over capacity is runoff.

    Each day adds its net water and clamps the result, and any sequence of such steps composes into one step of the
    same form. Each month is therefore reduced to one step, the preceding months give its opening storage, and its days
    are replayed from there. No array exceeds one element per day of a month or per month of history.
    """
    zero = lit(0.0)
    capacity = lit(float(capacity_mm))

    def clamp(storage: Column, low: Column, high: Column) -> Column:
        return least(greatest(storage, low), high)

    def add_net_water(storage: Column, day: Column) -> Column:
        return storage + day["precip_mm"] - day["et0_mm"]

    def apply_daily_steps(days: Column | str, storage: Column) -> Column:
        return aggregate(
            days,
            storage,
            lambda acc, day: clamp(add_net_water(acc, day), zero, capacity),
        )

    def apply_monthly_step(storage: Column, step: Column) -> Column:
        return clamp(storage + step["net"], step["low"], step["high"])

    months = (
        _aggregate_daily_water(observations)
        .fillna(0.0)
        .repartition("location_id")
        .groupBy("location_id", trunc("date", "month").alias("month"))
        .agg(
            sort_array(collect_list(struct("date", "precip_mm", "et0_mm"))).alias(
                "days"
            )
        )
    )
    monthly_step = struct(
        aggregate("days", zero, add_net_water).alias("net"),
        apply_daily_steps("days", zero).alias("low"),
        apply_daily_steps("days", capacity).alias("high"),
    )
    prior_months_window = (
        Window.partitionBy("location_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = months.withColumn(
        "steps", collect_list(monthly_step).over(prior_months_window)
    ).select(
        "location_id",
        "days",
        aggregate("steps", capacity, apply_monthly_step).alias("opening"),
    )
    daily_balances = opening_balances.select(
        "*", posexplode("days").alias("passed", "day")
    ).select(
        "location_id",
        "day.*",
        add_net_water(
            apply_daily_steps(F.slice("days", 1, col("passed")), col("opening")),
            col("day"),
        ).alias("water"),
    )
    return daily_balances.select(
        *LOCATION_DAY_KEY,
        "precip_mm",
        "et0_mm",
        F.round(clamp(col("water"), zero, capacity), 6).alias("storage_mm"),
        F.round(greatest(col("water") - capacity, zero), 6).alias("runoff_mm"),
    )

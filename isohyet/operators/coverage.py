"""Data volume, freshness and completeness metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lead,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from isohyet.functions.times import utc_date, utc_month
from isohyet.operators.summaries import aggregate_daily
from isohyet.schemas import LOCATION_DAY_KEY, OBSERVATION_KEY, BATCH_KEY

# 2^14 HyperLogLog buckets keep the standard error of distinct counts under 1%.
_SKETCH_BITS = 14


def _days_behind(as_of: date, timestamp_column: str) -> Column:
    return datediff(lit(as_of), utc_date(timestamp_column))


def quality_metrics(observations: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the fact table's row and location counts and its lag in days behind ``as_of``."""
    return observations.agg(
        count("*").alias("total_rows"),
        count_distinct("location_id").alias("locations_loaded"),
        F.max("timestamp").alias("latest_timestamp"),
    ).withColumn("days_behind", _days_behind(as_of, "latest_timestamp"))


def _count_locations_and_rows(df: DataFrame, day: Column) -> DataFrame:
    return df.groupBy(day.alias("day")).agg(
        count_distinct("location_id").alias("locations"), count("*").alias("total_rows")
    )


def daily_coverage(observations: DataFrame) -> DataFrame:
    """Count distinct locations and rows per UTC day."""
    return _count_locations_and_rows(observations, utc_date("timestamp"))


def layer_inventory(
    uploads: DataFrame, silver: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count locations and rows per layer and date. Bronze stores one document per location and date."""
    counts_by_layer = {
        "bronze": _count_locations_and_rows(
            uploads.select(*BATCH_KEY).distinct(), col("business_date")
        ),
        "silver": _count_locations_and_rows(silver, col("business_date")),
        "gold": daily_coverage(observations),
    }
    bronze, silver, gold = (
        counts.select(lit(layer), "*") for layer, counts in counts_by_layer.items()
    )
    return (
        bronze.union(silver)
        .union(gold)
        .toDF("layer", "business_date", "partitions", "stored_rows")
    )


def timestamp_coverage(observations: DataFrame) -> DataFrame:
    """Count locations per timestamp. A row count suffices, as the fact table is keyed by location and timestamp."""
    return observations.groupBy("timestamp").agg(
        count("*").alias("locations_per_timestamp")
    )


def first_timestamps(observations: DataFrame, limit: int = 3) -> DataFrame:
    """Return the location counts for the earliest timestamps."""
    return timestamp_coverage(observations).orderBy("timestamp").limit(limit)


def approx_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct locations and location-days per month, per year and overall.

    The fact table is scanned once to build monthly HLL sketches, which are merged for the yearly and overall estimates.
    """
    hashed_keys = {
        "approx_locations": xxhash64("location_id"),
        "approx_location_days": xxhash64("location_id", utc_date("timestamp")),
    }
    monthly_sketches = observations.groupBy(utc_month("timestamp").alias("month")).agg(
        count("*").alias("total_rows"),
        F.max("timestamp").alias("latest_timestamp"),
        *[
            hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in hashed_keys.items()
        ],
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.max("latest_timestamp").alias("latest_timestamp"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ],
        )
    )


def missing_value_profile(observations: DataFrame) -> DataFrame:
    """Count total, non-null and NaN rows per location, day and measure. NaN values also count as non-null."""
    measures = [
        name
        for name in observations.columns
        if name not in (*OBSERVATION_KEY, "ingested_at")
    ]
    counts = [
        struct(
            lit(name).alias("measure"),
            count("*").alias("total_rows"),
            count(name).alias("non_null_rows"),
            count_if(isnan(name)).alias("nan_rows"),
        )
        for name in measures
    ]
    by_location_day = observations.groupBy(
        "location_id", utc_date("timestamp").alias("date")
    )
    return by_location_day.agg(array(*counts).alias("counts")).select(
        *LOCATION_DAY_KEY, inline("counts")
    )


def location_freshness(
    catalog: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Report staleness, missing days and late-arriving rows for every configured location, even those with no data."""
    is_late = datediff(utc_date("ingested_at"), utc_date("timestamp")) > 1
    location_stats = (
        aggregate_daily(
            observations, last_record=F.max("timestamp"), late_rows=count_if(is_late)
        )
        .groupBy("location_id")
        .agg(
            F.max("last_record").alias("last_record"),
            count("*").alias("days_with_data"),
            (datediff(F.max("date"), F.min("date")) + 1 - count("*")).alias(
                "missing_days"
            ),
            F.sum("late_rows").alias("late_rows"),
        )
    )
    return catalog.join(location_stats, "location_id", "left").select(
        "location_id",
        "last_record",
        _days_behind(as_of, "last_record").alias("days_behind"),
        *[
            zeroifnull(name).alias(name)
            for name in ("days_with_data", "missing_days", "late_rows")
        ],
    )


def backfill_plan(
    catalog: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Return the minimal date ranges to backfill for each configured location, from its first day through yesterday.

    Locations with no data are backfilled for yesterday only.
    """
    loaded_days = aggregate_daily(observations, rows=count("*")).filter(
        col("date") < as_of
    )
    next_date = lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    gaps = catalog.join(loaded_days, "location_id", "left").select(
        "location_id",
        coalesce(date_add("date", 1), date_sub(lit(as_of), 1)).alias("first_date"),
        date_sub(coalesce(next_date, lit(as_of)), 1).alias("last_date"),
    )
    return gaps.withColumn("days", datediff("last_date", "first_date") + 1).filter(
        "days > 0"
    )

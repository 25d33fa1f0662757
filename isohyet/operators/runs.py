"""Gaps-and-islands helpers for finding runs of consecutive days or time series segments."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when


def aggregate_consecutive_days(
    days: DataFrame, min_days: int, **aggregates: Column
) -> DataFrame:
    """Aggregate each location's maximal runs of at least ``min_days`` consecutive dates.

    ``days`` has one row per location and date, so each window partition is bounded by the number of dates.
    """
    row_number = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    return (
        days.withColumn("run", unix_date("date") - row_number)
        .groupBy("location_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("consecutive_days"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .filter(col("consecutive_days") >= min_days)
        .drop("run")
    )


def assign_run_numbers(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a ``run`` number that increments at each row where ``continues_run`` is false or null."""
    flagged = df.withColumn("starts", when(continues_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("run", F.sum("starts").over(cumulative_window)).drop(
        "starts"
    )

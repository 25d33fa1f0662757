"""Outlier-resistant temperature baselines using iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, sqrt, try_divide

from isohyet.functions.numbers import nan_to_null
from isohyet.functions.times import utc_month
from isohyet.session import materialize

_LOCATION_MONTH_KEYS = ["location_id", "month"]

# Passes share one shuffle and one sort, so run several before filtering out the converged months.
_PASSES_PER_STEP = 4


def _clip_outliers(value_counts: DataFrame, n_sigma: float) -> DataFrame:
    """Run one clipping pass. Remaining rows include the statistics used and a flag for whether any row was dropped."""
    month_window = f"OVER (PARTITION BY {', '.join(_LOCATION_MONTH_KEYS)})"

    def is_outlier(column: str) -> str:
        return f"({column} - mean) * ({column} - mean) * (kept - 1) > {n_sigma**2} * squares"

    has_outliers = (
        f"lowest < highest AND ({is_outlier('lowest')} OR {is_outlier('highest')})"
    )
    return (
        value_counts.selectExpr(
            *_LOCATION_MONTH_KEYS,
            "value",
            "copies",
            "rounds",
            "readings",
            f"sum(copies) {month_window} AS kept",
            f"sum(copies * value) {month_window} / sum(copies) {month_window} AS mean",
            f"min(value) {month_window} AS lowest",
            f"max(value) {month_window} AS highest",
        )
        .selectExpr(
            "*",
            f"sum(copies * (value - mean) * (value - mean)) {month_window} AS squares",
        )
        .selectExpr(
            "* EXCEPT (rounds, readings)",
            f"{has_outliers} AS clipped",
            f"rounds + int({has_outliers}) AS rounds",
            "greatest(readings, kept) AS readings",
        )
        .filter(f"NOT (clipped AND {is_outlier('value')})")
    )


def sigma_clipped_baselines(observations: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return each location-month's mean and standard deviation after clipping outliers until convergence.

    Readings are pre-aggregated by value, so each pass processes only a month's distinct temperatures, regardless of
    reporting frequency. ``rounds`` is the number of passes that removed at least one reading.
    """
    if n_sigma < 1:
        raise ValueError("Clipping at less than one deviation could remove every value")
    value_counts = (
        observations.filter(nan_to_null("temperature_c").isNotNull())
        .groupBy(
            "location_id",
            utc_month("timestamp").alias("month"),
            col("temperature_c").alias("value"),
        )
        .agg(
            count("*").alias("copies"), lit(0).alias("rounds"), lit(0).alias("readings")
        )
    )
    converged = []
    while True:
        for _ in range(_PASSES_PER_STEP):
            value_counts = _clip_outliers(value_counts, n_sigma)
        # A converged month only needs one row to report its statistics.
        step_result = materialize(value_counts.filter("clipped OR value = lowest"))
        converged.append(step_result.filter("NOT clipped"))
        value_counts = step_result.filter("clipped")
        if value_counts.isEmpty():
            break
    return reduce(DataFrame.unionByName, converged).select(
        *_LOCATION_MONTH_KEYS,
        col("kept").alias("kept_readings"),
        (col("readings") - col("kept")).alias("removed_readings"),
        "rounds",
        col("mean").alias("mean_temp_c"),
        sqrt(try_divide("squares", col("kept") - 1)).alias("stddev_temp_c"),
    )

"""Time series operators over each location's readings.

Data can be heavily skewed by location, so windows over readings are partitioned by location-day. Day boundaries are
handled using a few rows per day, so that step is bounded by the number of dates. The partition count scales with the
number of readings, which keeps per-task memory bounded.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from isohyet.functions.numbers import nan_to_null
from isohyet.functions.times import (
    MICROS_PER_HOUR,
    hour_start,
    micros_between,
    utc_date,
)
from isohyet.operators.missing import without_nan
from isohyet.operators.runs import assign_run_numbers
from isohyet.schemas import LOCATION_DAY_KEY, OBSERVATION_KEY, BATCH_KEY
from isohyet.session import materialize, estimate_sort_partitions


def _select_with_date(observations: DataFrame, *measures: str) -> DataFrame:
    values = [nan_to_null(name).alias(name) for name in measures]
    return observations.select(
        *OBSERVATION_KEY, utc_date("timestamp").alias("date"), *values
    )


def _location_day_window() -> WindowSpec:
    return Window.partitionBy(*LOCATION_DAY_KEY).orderBy("timestamp")


def resample_hourly(observations: DataFrame) -> DataFrame:
    """Resample to one row per location and clock hour, using the most frequent weather code (the highest on a tie).

    Readings are pre-aggregated by weather code. Unlike ``mode``, this lets both steps use plain hash aggregation.
    """
    mean_columns = ["temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_kmh"]
    mergeable_aggregates = [
        F.sum("precipitation_mm").alias("precipitation_mm"),
        F.max("wind_gusts_kmh").alias("wind_gusts_kmh"),
    ]
    stats_by_code = (
        without_nan(observations)
        .groupBy(
            "location_id", hour_start("timestamp").alias("hour_start"), "weather_code"
        )
        .agg(
            count("*").alias("readings"),
            *[F.sum(name).alias(f"sum_{name}") for name in mean_columns],
            *[count(name).alias(f"count_{name}") for name in mean_columns],
            *mergeable_aggregates,
        )
    )
    mode_sort_key = col("readings") * 2**32 + col("weather_code")
    return stats_by_code.groupBy("location_id", "hour_start").agg(
        F.sum("readings").alias("readings"),
        *[
            try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(name)
            for name in mean_columns
        ],
        *mergeable_aggregates,
        max_by("weather_code", mode_sort_key).alias("weather_code"),
    )


def observation_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a location's consecutive observations."""
    day_window = _location_day_window()
    num_partitions = estimate_sort_partitions(observations)
    readings = _select_with_date(observations).repartition(
        num_partitions, *LOCATION_DAY_KEY
    )
    flagged = readings.withColumns(
        {
            "follows": coalesce(
                micros_between(lag("timestamp").over(day_window), "timestamp")
                <= MICROS_PER_HOUR,
                lit(False),
            ),
            "followed": coalesce(
                micros_between("timestamp", lead("timestamp").over(day_window))
                <= MICROS_PER_HOUR,
                lit(False),
            ),
        }
    )
    # Only the endpoints of a day's contiguous segments can border a gap, and a day has at most 24 segments.
    endpoints = flagged.filter("NOT (follows AND followed)").repartition(
        num_partitions, "location_id"
    )
    gap_micros = micros_between("gap_start", "timestamp")
    return (
        endpoints.withColumn(
            "gap_start",
            lag("timestamp").over(
                Window.partitionBy("location_id").orderBy("timestamp")
            ),
        )
        .filter(~col("follows") & (gap_micros > MICROS_PER_HOUR))
        .select(
            "location_id",
            "gap_start",
            col("timestamp").alias("gap_end"),
            (gap_micros / MICROS_PER_HOUR).alias("gap_hours"),
        )
    )


def stuck_readings(observations: DataFrame, min_hours: float = 6) -> DataFrame:
    """Find runs of constant temperature lasting at least ``min_hours`` with no gap longer than an hour."""

    def continues_run(window: WindowSpec, end_column: str, start_column: str) -> Column:
        same_value = lag("temperature_c").over(window) == col("temperature_c")
        return same_value & (
            micros_between(lag(end_column).over(window), start_column)
            <= MICROS_PER_HOUR
        )

    meets_min_duration = (
        micros_between("start_time", "end_time") >= min_hours * MICROS_PER_HOUR
    )
    day_window = _location_day_window()
    num_partitions = estimate_sort_partitions(observations)
    readings = (
        _select_with_date(observations, "temperature_c")
        .repartition(num_partitions, *LOCATION_DAY_KEY)
        .withColumn("closes_day", lead("timestamp").over(day_window).isNull())
    )
    segments = (
        assign_run_numbers(
            readings, day_window, continues_run(day_window, "timestamp", "timestamp")
        )
        .groupBy(*LOCATION_DAY_KEY, "run")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("readings"),
            F.max("temperature_c").alias("temperature_c"),
            F.max("closes_day").alias("closes_day"),
        )
        .withColumn("opens_day", col("run") == 1)
        .filter(col("opens_day") | col("closes_day") | meets_min_duration)
        .repartition(num_partitions, "location_id")
    )
    # A day's first segment always follows the last segment of the location's previous day with data.
    location_window = Window.partitionBy("location_id").orderBy("start_time")
    return (
        assign_run_numbers(
            segments,
            location_window,
            col("opens_day") & continues_run(location_window, "end_time", "start_time"),
        )
        .groupBy("location_id", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.max("temperature_c").alias("temperature_c"),
        )
        .filter(meets_min_duration & isnotnull("temperature_c"))
        .drop("run")
    )


def fill_missing_temperatures(
    observations: DataFrame, max_span_hours: float = 6
) -> DataFrame:
    """Return the previous and next measurement times and a linearly interpolated value for each missing temperature.

    The interpolated value is null unless those times are at most ``max_span_hours`` apart.
    """
    readings = _select_with_date(observations, "temperature_c")
    is_measured = isnotnull("temperature_c")
    measured_time = when(is_measured, col("timestamp"))

    def make_point(time: Column, value: Column) -> Column:
        return when(time.isNotNull(), struct(time.alias("time"), value.alias("value")))

    def preceding_non_null(
        column: Column, partition_keys: list[str], order_by: Column
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(preceding_window)

    daily_endpoints = readings.groupBy(*LOCATION_DAY_KEY).agg(
        make_point(F.min(measured_time), min_by("temperature_c", measured_time)).alias(
            "first"
        ),
        make_point(F.max(measured_time), max_by("temperature_c", measured_time)).alias(
            "last"
        ),
        bool_and(is_measured).alias("complete"),
    )
    daily_neighbors = daily_endpoints.select(
        *LOCATION_DAY_KEY,
        "complete",
        preceding_non_null(col("last"), ["location_id"], asc("date")).alias(
            "before_day"
        ),
        preceding_non_null(col("first"), ["location_id"], desc("date")).alias(
            "after_day"
        ),
    )
    measured_point = make_point(measured_time, col("temperature_c"))
    incomplete_day_readings = readings.join(
        materialize(daily_neighbors.filter("NOT complete")), LOCATION_DAY_KEY
    )
    with_neighbors = incomplete_day_readings.repartition(
        estimate_sort_partitions(observations), *LOCATION_DAY_KEY
    ).withColumns(
        {
            "previous": coalesce(
                preceding_non_null(measured_point, LOCATION_DAY_KEY, asc("timestamp")),
                "before_day",
            ),
            "next": coalesce(
                preceding_non_null(measured_point, LOCATION_DAY_KEY, desc("timestamp")),
                "after_day",
            ),
        }
    )
    span_micros = micros_between("previous.time", "next.time")
    weight = micros_between("previous.time", "timestamp") / span_micros
    interpolated = (
        col("previous.value") + (col("next.value") - col("previous.value")) * weight
    )
    return with_neighbors.filter(~is_measured).select(
        *OBSERVATION_KEY,
        col("previous.time").alias("previous_time"),
        col("next.time").alias("next_time"),
        when(span_micros <= max_span_hours * MICROS_PER_HOUR, interpolated).alias(
            "filled_temp_c"
        ),
    )


def number_batch_rows(silver: DataFrame) -> DataFrame:
    """Add ``batch_position``: the 1-based row number within each batch, ordered by timestamp with nulls last.

    A batch can span multiple days, so rows are numbered per day and offset by the row count of the earlier days.
    """
    partition_keys = [*BATCH_KEY, "day"]
    rows = silver.withColumn(
        "day", coalesce(unix_date(utc_date("timestamp")), lit(2**31 - 1))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*BATCH_KEY).orderBy("day")
    )
    offsets = (
        rows.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, (cumulative_count - col("count")).alias("offset"))
    )
    position = col("offset") + row_number().over(
        Window.partitionBy(*partition_keys).orderBy("timestamp")
    )
    key_columns = [*BATCH_KEY, "timestamp"]
    value_columns = [name for name in silver.columns if name not in key_columns]
    return rows.join(offsets, partition_keys).select(
        *key_columns, position.alias("batch_position"), *value_columns
    )

"""Next-day forecasts. A single model is trained for all locations on the days before a split date, and applied to the
days on or after that date.

An example is a location and date with values for both that day and the previous day. Its features describe the previous
day, mostly as deviations from the location's rolling mean, so locations with different climates can share a model.
"""

import logging
import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    log1p,
    struct,
    unix_date,
    when,
)

from isohyet.functions.times import hour_of_day
from isohyet.operators.missing import nullify_out_of_range
from isohyet.operators.summaries import aggregate_daily
from isohyet.schemas import LOCATION_DAY_KEY
from isohyet.session import materialize
from isohyet.thresholds import THRESHOLDS, Thresholds

logger = logging.getLogger(__name__)

_RIDGE_PENALTY = 0.01


def _trailing_days_window(days: int) -> WindowSpec:
    return (
        Window.partitionBy("location_id")
        .orderBy("day_number")
        .rangeBetween(1 - days, Window.currentRow)
    )


def _deviation_from_rolling_mean(value: Column, days: int = 30) -> Column:
    return value - avg(value).over(_trailing_days_window(days))


def _measure_from_hour(start_hour: int, measure: str) -> Column:
    return when(hour_of_day("timestamp") >= start_hour, col(measure))


def _train_test_split(
    daily: DataFrame, features: Mapping[str, Column], split: date
) -> tuple[DataFrame, DataFrame]:
    """Build train and test sets with the ``actual`` value, the ``previous`` day's value and that day's ``features``."""
    window = Window.partitionBy("location_id").orderBy("day_number")
    with_features = (
        daily.filter("value IS NOT NULL")
        .withColumn("day_number", unix_date("date"))
        .withColumns({**features, "next": lead(struct("date", "value")).over(window)})
    )
    imputed_features = [
        when(F.abs(name) < math.inf, col(name)).otherwise(0.0) for name in features
    ]
    examples = with_features.filter(datediff("next.date", "date") == 1).select(
        "location_id",
        "next.date",
        col("next.value").alias("actual"),
        col("value").alias("previous"),
        array(*imputed_features).alias("features"),
    )
    examples = materialize(examples).withColumn(
        "features", array_to_vector(col("features"))
    )
    return examples.filter(col("date") < split), examples.filter(col("date") >= split)


def temperature_forecast(observations: DataFrame, split: date) -> DataFrame:
    """Predict daily mean temperature using ridge regression on the day-over-day change."""
    daily = aggregate_daily(
        nullify_out_of_range(observations),
        value=avg("temperature_c"),
        late=avg(_measure_from_hour(20, "temperature_c")),
    )
    mean_temp = col("value")
    features = {
        **{
            f"above_last_{days}_days": _deviation_from_rolling_mean(mean_temp, days)
            for days in (3, 7, 30)
        },
        "late_warmth": _deviation_from_rolling_mean(col("late") - mean_temp),
    }
    training, test = _train_test_split(daily, features, split)
    if training.isEmpty():
        logger.warning(
            "No case lies before %s to learn from, so each day is predicted to be like the one before",
            split,
        )
        predicted_changes = test.withColumn("prediction", lit(0.0))
    else:
        labelled = training.withColumn("label", col("actual") - col("previous"))
        predicted_changes = (
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
            .fit(labelled)
            .transform(test)
        )
    return predicted_changes.select(
        *LOCATION_DAY_KEY,
        col("actual").alias("actual_temp_c"),
        col("previous").alias("previous_temp_c"),
        (col("previous") + col("prediction")).alias("predicted_temp_c"),
    )


def rain_forecast(
    observations: DataFrame, split: date, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Predict rain probability using logistic regression on the previous day's rain, pressure and cloud cover."""
    daily = aggregate_daily(
        nullify_out_of_range(observations),
        value=F.sum("precipitation_mm"),
        late_mm=F.sum(_measure_from_hour(18, "precipitation_mm")),
        pressure=avg("pressure_hpa"),
        late_pressure=avg(_measure_from_hour(18, "pressure_hpa")),
        cloud=avg(when(col("cloud_cover_pct").between(0, 100), col("cloud_cover_pct"))),
    )
    was_rainy = (col("value") >= thresholds.rainy_day_mm).cast("double")
    features = {
        "was_rainy": was_rainy,
        # Additive smoothing keeps a location's first few days from dominating the estimate.
        "rainy_share": (F.sum(was_rainy).over(_trailing_days_window(30)) + 1)
        / (count("*").over(_trailing_days_window(30)) + 4),
        "late_rain": log1p("late_mm"),
        "high_pressure": _deviation_from_rolling_mean(col("pressure")),
        "rising_pressure": col("late_pressure") - col("pressure"),
        "cloudiness": col("cloud") - 50,
    }
    training, test = _train_test_split(daily, features, split)
    is_rainy = col("actual") >= thresholds.rainy_day_mm
    labelled = training.withColumn("label", is_rainy.cast("double"))
    num_examples, rainy_share = labelled.agg(
        count("*"), coalesce(avg("label"), lit(0.5))
    ).first()
    if not num_examples or rainy_share in (0, 1):
        logger.warning(
            "Rainy or dry cases before %s are lacking, so every probability is %s",
            split,
            rainy_share,
        )
        probability = lit(rainy_share)
    else:
        test = (
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
            .fit(labelled)
            .transform(test)
        )
        probability = vector_to_array(col("probability"))[1]
    return test.select(
        *LOCATION_DAY_KEY,
        is_rainy.alias("is_rainy"),
        probability.alias("rain_probability"),
    )

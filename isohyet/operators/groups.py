"""K-means clustering of locations by climate."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    inline,
    lit,
    stddev_pop,
    struct,
)

from isohyet.operators.missing import nullify_out_of_range
from isohyet.operators.summaries import daily_weather
from isohyet.session import run_concurrently, materialize

logger = logging.getLogger(__name__)

FEATURES = ["avg_temp_c", "avg_humidity_pct", "avg_wind_kmh", "avg_daily_precip_mm"]

_CONCURRENT_STARTS = 3


def climate_profiles(observations: DataFrame) -> DataFrame:
    """Return the average daily weather of each location that has in-range values for all four features."""
    by_location = daily_weather(nullify_out_of_range(observations)).groupBy(
        "location_id"
    )
    return by_location.agg(
        avg("avg_temp_c").alias("avg_temp_c"),
        avg("avg_humidity_pct").alias("avg_humidity_pct"),
        avg("avg_wind_kmh").alias("avg_wind_kmh"),
        avg("total_precip_mm").alias("avg_daily_precip_mm"),
    ).dropna()


def _scaled_features(profiles: DataFrame) -> list[Column]:
    """Standardize the features to zero mean and unit variance, dropping constant features."""
    stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if stddev > 0
    ]


def _fit_best_model(
    points: DataFrame, groups: int, target_cost: float, max_starts: int
) -> KMeansModel:
    """Fit k-means with multiple seeds to avoid poor local optima, and return the best model.

    Restarts stop once a model has no empty clusters and meets ``target_cost``, or ``max_starts`` is reached.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=groups, seed=seed, maxIter=100, tol=1e-3, predictionCol="group_id"
        ).fit(points)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            groups - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    models = []
    while not models or (
        len(models) < max_starts and min(map(score_model, models)) > (0, target_cost)
    ):
        seeds = range(len(models), len(models) + _CONCURRENT_STARTS)
        models += run_concurrently(
            points.sparkSession, *[lambda seed=seed: fit(seed) for seed in seeds]
        )
    return min(models, key=score_model)


def _assign_to_nearest_centre(
    profiles: DataFrame, scaled_features: list[Column], centres: list[list[float]]
) -> DataFrame:
    """Add the ``group_id`` of the nearest cluster centre and the squared ``distance`` to it."""
    distances = [
        sum(
            (feature - float(value)) ** 2
            for feature, value in zip(scaled_features, centre, strict=True)
        )
        for centre in centres
    ]
    candidates = [
        struct(distance.alias("distance"), lit(group_id).alias("group_id"))
        for group_id, distance in enumerate(distances)
    ]
    return profiles.select("*", inline(array(array_min(array(*candidates)))))


def assign_non_empty_clusters(
    profiles: DataFrame,
    scaled_features: list[Column],
    centres: list[list[float]],
    groups: int,
) -> tuple[DataFrame, float]:
    """Assign profiles to ``groups`` non-empty clusters and return them with the within-cluster sum of squares.

    While any cluster is empty, the other centres move to their cluster means and the profile farthest from its centre
    becomes a new centre. Each iteration lowers the sum of squares, so the loop terminates.
    """
    while True:
        assigned = _assign_to_nearest_centre(profiles, scaled_features, centres)
        farthest_point = F.max(struct("distance", array(*scaled_features)))
        cluster_stats = sorted(
            assigned.groupBy("group_id")
            .agg(array(*map(avg, scaled_features)), farthest_point, F.sum("distance"))
            .collect()
        )
        _, means, farthest_points, cluster_costs = zip(*cluster_stats, strict=True)
        if len(cluster_stats) == groups:
            return assigned.drop("distance"), sum(cluster_costs)
        centres = [*means, max(farthest_points)[1]]


def cluster_climate_profiles(
    profiles: DataFrame,
    groups: int = 5,
    unexplained_share: float = 0.5,
    max_starts: int = 12,
) -> DataFrame:
    """Add a zero-based ``group_id`` by running k-means on the standardized features.

    Restarts stop once the within-cluster sum of squares is at most ``unexplained_share`` of the total sum of squares.
    A warning is logged if that target is not met. With at most ``groups`` distinct profiles, each gets its own cluster.
    """
    profiles = materialize(profiles)
    feature_array = array(*FEATURES)
    distinct_profiles = sorted(
        row[0] for row in profiles.select(feature_array).distinct().take(groups + 1)
    )
    if len(distinct_profiles) <= groups:
        position = array_position(
            lit(distinct_profiles).cast("array<array<double>>"), feature_array
        )
        return profiles.withColumn("group_id", (position - 1).cast("int"))
    scaled_features = _scaled_features(profiles)
    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    total_sum_of_squares = profiles.count() * len(scaled_features)
    model = _fit_best_model(
        points, groups, unexplained_share * total_sum_of_squares, max_starts
    )
    clustered, cost = assign_non_empty_clusters(
        profiles, scaled_features, model.clusterCenters(), groups
    )
    if cost > unexplained_share * total_sum_of_squares:
        logger.warning(
            "The best groups leave %.2f of the spread unexplained, not %s",
            cost / total_sum_of_squares,
            unexplained_share,
        )
    return clustered

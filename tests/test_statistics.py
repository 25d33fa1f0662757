"""Validate queries that have no reference SQL using brute force, error bounds or held-out days."""

import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from isohyet.functions.times import utc_date
from isohyet.operators import baselines, forecasts, groups
from isohyet.queries import climate, monitoring
from isohyet.sources.inputs import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    make_fact_df,
    make_df,
    make_reading,
    collect_rows,
)

QUERIES = [
    climate.approx_local_heat_days,
    climate.approx_percentiles,
    climate.climate_groups,
    climate.clipped_baselines,
    climate.diurnal_cycle_fit,
    climate.rain_forecast,
    climate.temperature_forecast,
    monitoring.approx_coverage,
]
RANGES = {
    "temperature_c": (-90, 60),
    "precipitation_mm": (0, 500),
    "humidity_pct": (0, 100),
    "wind_speed_kmh": (0, 400),
}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "awkward"])
def folder(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def fact(folder):
    pdf = pd.read_parquet(f"{folder}/hourly_observations.parquet")
    timestamps = pdf.timestamp.dt.tz_localize(None)
    return pdf.assign(
        timestamp=timestamps,
        date=timestamps.dt.date,
        month=timestamps.dt.to_period("M").dt.start_time.dt.date,
    )


@pytest.fixture(scope="module")
def plausible_days(fact):
    readings = fact.assign(
        **{
            name: fact[name].where(fact[name].between(*bounds))
            for name, bounds in RANGES.items()
        }
    )
    readings = readings.groupby(["location_id", "date"])
    daily_means = readings[["temperature_c", "humidity_pct", "wind_speed_kmh"]].mean()
    return daily_means.assign(
        precipitation_mm=readings.precipitation_mm.sum(min_count=1)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []


def clip(values):
    """Apply iterative 3-sigma clipping and return (retained count, removed count, passes, mean, stddev)."""
    inliers, passes = np.asarray(values), 0
    while (
        np.ptp(inliers) > 0
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers, passes = inliers[~is_outlier], passes + 1
    stddev = statistics.stdev(inliers.tolist()) if len(inliers) > 1 else None
    return (
        len(inliers),
        len(values) - len(inliers),
        passes,
        float(inliers.mean()),
        stddev,
    )


def test_clipped_baselines_match_reference_implementation(spark, folder, fact):
    monthly_temperatures = (
        fact.dropna(subset="temperature_c")
        .groupby(["location_id", "month"])
        .temperature_c
    )
    expected = [(*key, *clip(values)) for key, values in monthly_temperatures]
    assert_same_rows(collect_rows(climate.clipped_baselines(spark, folder)), expected)


def test_sigma_clipping_iterates_until_convergence(spark):
    series = {
        "ladder": [0.0, 1.0] * 20 + [5.0**power for power in range(1, 14)],
        "flat": [0.1] * 7,
        "single": [3.0],
    }
    rows = [
        make_reading(name, hour, temperature_c=x)
        for name in series
        for hour, x in enumerate([*series[name], NAN])
    ]
    result = collect_rows(
        baselines.sigma_clipped_baselines(make_fact_df(spark, rows)).drop("month")
    )
    assert_same_rows(result, [(name, *clip(values)) for name, values in series.items()])
    assert max(passes for _, _, _, passes, _, _ in result) == 13


def test_diurnal_fit_matches_least_squares(spark, folder, fact):
    expected = []
    for key, pdf in fact[fact.temperature_c.between(-90, 60)].groupby(
        ["location_id", "month"]
    ):
        if pdf.timestamp.dt.hour.nunique() >= 12:
            angle = (
                (pdf.timestamp - pdf.timestamp.dt.normalize())
                / pd.Timedelta(days=1)
                * 2
                * np.pi
            )
            design_matrix = np.column_stack(
                [np.ones(len(pdf)), np.cos(angle), np.sin(angle)]
            )
            a, b, c = np.linalg.lstsq(design_matrix, pdf.temperature_c)[0]
            rmse = np.sqrt(
                np.mean((design_matrix @ [a, b, c] - pdf.temperature_c) ** 2)
            )
            expected.append((*key, len(pdf), a, np.hypot(b, c), a - b, a - c, rmse))
    assert_same_rows(collect_rows(climate.diurnal_cycle_fit(spark, folder)), expected)


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_percentile_rank_error_is_within_half_a_percent(spark, folder, fact):
    measures = ["temperature_c", "wind_gusts_kmh", "pressure_hpa"]
    series = dict(
        list(
            fact.melt("location_id", measures)
            .dropna()
            .groupby(["location_id", "variable"])
            .value
        )
    )
    for location_id, measure, count, *estimates in collect_rows(
        climate.approx_percentiles(spark, folder)
    ):
        values = series.pop((location_id, measure))
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, [0.01, 0.5, 0.95, 0.99], strict=True):
            assert_is_quantile(estimate, values, quantile, 0.005)
    assert not series


def test_local_heat_day_counts_match_returned_threshold(spark, folder, fact):
    series = dict(
        list(
            fact.groupby(["location_id", "date"])
            .temperature_c.max()
            .dropna()
            .groupby("location_id")
        )
    )
    for (
        location_id,
        num_days,
        fixed_heat_days,
        threshold,
        local_heat_days,
    ) in collect_rows(climate.approx_local_heat_days(spark, folder)):
        highs = series.pop(location_id)
        assert (num_days, fixed_heat_days, local_heat_days) == (
            len(highs),
            (highs > 35).sum(),
            (highs > threshold).sum(),
        )
        assert_is_quantile(threshold, highs, 0.9, 0.01)
    assert not series


def test_coverage_estimates_stay_within_five_percent(spark, folder, fact):
    months = fact.month.astype(str)
    periods = (
        {"all": fact}
        | dict(list(fact.groupby(months.str[:7])))
        | dict(list(fact.groupby(months.str[:4])))
    )
    for period, row_count, latest_timestamp, *estimates in collect_rows(
        monitoring.approx_coverage(spark, folder)
    ):
        pdf = periods.pop(period)
        assert (row_count, latest_timestamp) == (len(pdf), pdf.timestamp.max())
        exact_counts = [
            pdf.location_id.nunique(),
            pdf.groupby(["location_id", "date"]).ngroups,
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not periods


def test_climate_clusters_are_compact_and_converged(spark, folder, plausible_days):
    profiles = plausible_days.groupby("location_id").mean().dropna()
    result = collect_rows(climate.climate_groups(spark, folder))
    assert_same_rows([row[:-1] for row in result], profiles.itertuples(name=None))
    points = ((profiles - profiles.mean()) / profiles.std()).to_numpy()
    labels = np.array([row[-1] for row in result])
    assert set(labels) == set(range(5))
    squared_distances = np.stack(
        [((points - points[labels == k].mean(0)) ** 2).sum(1) for k in range(5)], axis=1
    )
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize(("distinct", "expected_groups"), [(1, 1), (3, 3), (6, 5)])
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(
    spark, distinct, expected_groups
):
    temperatures = [0.0] * 40 + [float(value) for value in range(distinct)]
    rows = [
        dict.fromkeys(groups.FEATURES, 0.1) | {"avg_temp_c": value}
        for value in temperatures
    ]
    result_df = groups.cluster_climate_profiles(
        make_df(spark, dict.fromkeys(groups.FEATURES, "double"), rows)
    )
    assignments = set(collect_rows(result_df, "avg_temp_c", "group_id"))
    assert (len(assignments), {label for _, label in assignments}) == (
        distinct,
        set(range(expected_groups)),
    )


def split_train_test(values):
    """Return train and test samples as (location_id, date, value, previous day's value) tuples."""
    value_by_key = values.dropna().to_dict()
    lag_keys = {
        (location_id, day): (location_id, date.fromordinal(day.toordinal() - 1))
        for location_id, day in value_by_key
    }
    samples = [
        (*key, value, value_by_key[lag_keys[key]])
        for key, value in value_by_key.items()
        if lag_keys[key] in value_by_key
    ]
    return [
        [
            sample
            for sample in samples
            if (sample[1] >= climate.FORECAST_SPLIT) == is_test
        ]
        for is_test in (False, True)
    ]


def test_clustering_fills_empty_clusters_and_warns_on_high_unexplained_variance(
    spark, caplog
):
    profiles_df = make_df(
        spark,
        dict.fromkeys(groups.FEATURES, "double"),
        [dict.fromkeys(groups.FEATURES, n**2) for n in range(8)],
    )
    assigned_df, _ = groups.assign_non_empty_clusters(
        profiles_df, [col("avg_temp_c")], [[0.0], [0.0], [1e9]], 3
    )
    assert set(collect_rows(assigned_df, "group_id")) == {(0,), (1,), (2,)}
    groups.cluster_climate_profiles(
        profiles_df, groups=2, unexplained_share=0.01, max_starts=1
    )
    assert "unexplained" in caplog.text


def test_forecast_trains_on_few_samples_and_warns_without_training_data(
    spark, data_dirs, caplog
):
    assert any(
        row[-1] != row[-2]
        for row in collect_rows(
            climate.temperature_forecast(spark, data_dirs["sf0.001"])
        )
    )
    assert (
        len(
            set(
                collect_rows(
                    climate.rain_forecast(spark, data_dirs["sf0.001"]),
                    "rain_probability",
                )
            )
        )
        > 1
    )
    for forecast in (climate.temperature_forecast, climate.rain_forecast):
        caplog.clear()
        assert (
            forecast(spark, data_dirs["empty"]).isEmpty()
            and "2025-12-16" in caplog.text
        )


def test_temperature_forecast_beats_persistence_baseline(spark, folder, plausible_days):
    train, test = split_train_test(plausible_days.temperature_c)
    result = collect_rows(climate.temperature_forecast(spark, folder))
    assert_same_rows([row[:4] for row in result], test)
    actual, previous, predicted = np.array([row[2:] for row in result]).T
    assert np.isfinite(predicted).all()
    assert len(train) < 1000 or np.mean((predicted - actual) ** 2) < np.mean(
        (previous - actual) ** 2
    )


def test_rain_forecast_beats_base_rate(spark, folder, plausible_days):
    train, test = split_train_test(plausible_days.precipitation_mm)
    result = collect_rows(climate.rain_forecast(spark, folder))
    assert_same_rows(
        [row[:3] for row in result],
        [(location_id, day, total >= 1) for location_id, day, total, _ in test],
    )
    outcome, probability = np.array([row[2:] for row in result]).T
    base_rate = np.mean([total >= 1 for _, _, total, _ in train])
    assert ((probability >= 0) & (probability <= 1)).all()
    assert len(train) < 1000 or np.mean((probability - outcome) ** 2) <= 0.9 * np.mean(
        (base_rate - outcome) ** 2
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.temperature_forecast, forecasts.rain_forecast]
)
def test_forecast_does_not_leak_same_day_or_future_data(spark, data_dirs, forecast):
    split_date = climate.FORECAST_SPLIT
    original_df = read_table(spark, data_dirs["sf0.01"], "hourly_observations")
    offset = when(utc_date("timestamp") >= split_date, 0.5).otherwise(0.0)
    perturbed_df = original_df.withColumns(
        {
            name: col(name) + offset
            for name in [*RANGES, "pressure_hpa", "cloud_cover_pct"]
        }
    )
    expected_df, actual_df = (
        forecast(df, split_date).where(col("date") == split_date)
        for df in (original_df, perturbed_df)
    )
    assert expected_df.count() > 0
    assert_same_rows(
        *[
            collect_rows(df, "location_id", df.columns[-1])
            for df in (expected_df, actual_df)
        ]
    )

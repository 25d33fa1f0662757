"""Boundary value tests with hand-calculated expected results."""

import pytest

from isohyet.operators import extremes, locations, series, summaries, water
from isohyet.thresholds import Thresholds
from tests.support import (
    DAY,
    NAN,
    at,
    make_catalog_df,
    day,
    make_fact_df,
    location,
    make_reading,
    collect_rows,
)


def make_series_df(spark, measure, values_by_hour):
    return make_fact_df(
        spark,
        [
            make_reading("a", hour, **{measure: value})
            for hour, value in values_by_hour.items()
        ],
    )


def test_extreme_event_thresholds_are_exclusive(spark):
    boundary_values = {
        "precipitation_mm": 10,
        "wind_speed_kmh": 89,
        "wind_gusts_kmh": 117,
    }
    fact_df = make_fact_df(
        spark,
        [
            make_reading("a", hour, temperature_c=t, **boundary_values)
            for hour, t in enumerate([35, -10, NAN])
        ],
    )
    assert extremes.extreme_events(fact_df, make_catalog_df(spark, "a")).isEmpty()
    events_df = extremes.extreme_events(
        fact_df, make_catalog_df(spark, "a"), Thresholds(downpour_mm=9.5)
    )
    assert collect_rows(events_df, "is_heat_extreme", "is_heavy_rain") == [
        (False, True),
        (False, True),
        (None, True),
    ]


def test_daily_rainfall_thresholds_are_inclusive(spark):
    fact_df = make_series_df(
        spark, "precipitation_mm", {0: 1, 24: 20, 25: 30, 48: 0.75}
    )
    daily_df = summaries.daily_summary(fact_df, make_catalog_df(spark, "a"))
    assert collect_rows(extremes.heavy_rain_events(daily_df)) == [
        ("a", day(1), 50.0, 30.0)
    ]
    assert collect_rows(summaries.monthly_summary(daily_df), "rainy_days") == [(2,)]


def test_heatwave_ends_on_day_at_threshold_or_missing_day(spark):
    means_by_day = {0: 36, 1: 37, 2: 38, 3: 35, 4: 36, 5: 36, 7: 36}
    daily_df = summaries.daily_weather(
        make_series_df(
            spark, "temperature_c", {24 * d: t for d, t in means_by_day.items()}
        )
    )
    assert collect_rows(extremes.heatwave_periods(daily_df)) == [
        ("a", DAY, day(2), 3, 38.0, 37.0)
    ]


def test_monthly_summary_averages_days_and_location_stats_average_readings(spark):
    fact_df = make_series_df(
        spark, "temperature_c", dict.fromkeys(range(24), 10) | {24: 20}
    )
    catalog_df = make_catalog_df(spark, "a")
    daily_df = summaries.daily_summary(fact_df, catalog_df)
    assert collect_rows(daily_df, "date", "stddev_temp_c") == [
        (DAY, 0.0),
        (day(1), None),
    ]
    assert collect_rows(summaries.monthly_summary(daily_df), "avg_temp_c") == [(15.0,)]
    assert collect_rows(
        summaries.location_stats(fact_df, catalog_df), "mean_temp_c"
    ) == [(10.4,)]


def test_dst_start_day_has_23_hours(spark):
    fact_df = make_fact_df(
        spark, [make_reading("a", hour) for hour in range(14 * 24 - 1, 17 * 24 - 2)]
    )
    local_days_df = summaries.summarize_local_days(
        fact_df, make_catalog_df(spark, location("a", timezone="Europe/Vienna"))
    )
    assert collect_rows(local_days_df, "local_date", "hourly_records") == [
        (day(14), 24),
        (day(15), 23),
        (day(16), 24),
    ]


def test_observation_slice_includes_start_and_excludes_end(spark):
    fact_df = make_fact_df(
        spark,
        [make_reading(location_id, hour) for location_id in "ab" for hour in range(4)],
    )
    slice_df = locations.observation_slice(
        fact_df, make_catalog_df(spark, "a", "b"), at(1), at(3), "b"
    )
    assert collect_rows(slice_df, "location_id", "timestamp") == [
        ("b", at(1)),
        ("b", at(2)),
    ]


def test_one_hour_interval_is_not_a_gap_even_across_midnight(spark):
    fact_df = make_fact_df(
        spark,
        [
            make_reading("a", hour)
            for hour in (22.5, 23.5, 24.5, 25.75, 26, 26.5, 27.25, 100)
        ],
    )
    assert collect_rows(series.observation_gaps(fact_df), "gap_start", "gap_hours") == [
        (at(24.5), 1.25),
        (at(27.25), 72.75),
    ]


def test_stuck_readings_span_midnight_and_end_on_value_change(spark):
    overnight_values = dict.fromkeys(range(21, 28), 5)
    interrupted_values = dict.fromkeys(range(48, 72), 7) | {54.25: 8, 54.5: NAN}
    stuck_df = series.stuck_readings(
        make_series_df(spark, "temperature_c", overnight_values | interrupted_values)
    )
    assert collect_rows(stuck_df, "start_time", "end_time") == [
        (at(21), at(27)),
        (at(48), at(54)),
        (at(55), at(71)),
    ]


def test_interpolates_only_gaps_up_to_six_hours(spark):
    values_by_hour = {0: None, 21: 0, 23: NAN, 25: None, 27: 6, 60: None, 100: 9}
    assert collect_rows(
        series.fill_missing_temperatures(
            make_series_df(spark, "temperature_c", values_by_hour)
        ).drop("location_id")
    ) == [
        (at(0), None, at(21), None),
        (at(23), at(21), at(27), pytest.approx(2)),
        (at(25), at(21), at(27), pytest.approx(4)),
        (at(60), at(27), at(100), None),
    ]


def test_rolling_24h_window_excludes_start_and_spans_month_boundary(spark):
    april_start = 18 * 24
    fact_df = make_series_df(
        spark,
        "precipitation_mm",
        {
            april_start - 23: 9,
            april_start - 1: 30,
            april_start + 1: 20,
            april_start + 2: 0,
        },
    )
    peaks = collect_rows(
        water.rolling_rainfall_peaks(fact_df), "peak_end", "peak_24h_mm", "is_heavy"
    )
    assert peaks == [
        (at(april_start - 1), 39.0, False),
        (at(april_start + 1), 50.0, True),
    ]


def test_soil_water_storage_is_clamped_and_carries_across_months(spark):
    rain_and_et0_by_day = {
        0: (5, 1),
        1: (0, 130),
        2: (30, 0),
        40: (None, 10),
        80: (15, NAN),
        81: (100, 0),
    }
    fact_df = make_fact_df(
        spark,
        [
            make_reading("a", 24 * d, precipitation_mm=rain, et0_mm=et0)
            for d, (rain, et0) in rain_and_et0_by_day.items()
        ],
    )
    balances = [
        row[1:]
        for row in collect_rows(
            water.compute_soil_water_balance(fact_df), "date", "storage_mm", "runoff_mm"
        )
    ]
    assert balances == [(100, 4), (0, 0), (30, 0), (20, 0), (35, 0), (100, 35)]

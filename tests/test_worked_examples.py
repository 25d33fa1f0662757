"""End-to-end query tests on small boundary-value datasets with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from isohyet.queries import analytics, climate, documents, monitoring, readings, runs
from isohyet.variables import VARIABLE_NAMES
from tests.lakes import batch
from tests.support import (
    DAY,
    NAN,
    assert_same_rows,
    at,
    day,
    hourly,
    location,
    make_reading,
    collect_rows,
    upload,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def make_series(measure, values_by_hour, location_id="a"):
    return [
        make_reading(location_id, hour, **{measure: value})
        for hour, value in values_by_hour.items()
    ]


def make_reading_on_date(year, month, day_of_month, location_id="a", **measures):
    return {
        "location_id": location_id,
        "timestamp": datetime(year, month, day_of_month),
        **measures,
    }


def result(query, spark, folder, fact=(), **tables):
    return collect_rows(
        query(
            spark, write_tables(folder, {"hourly_observations": list(fact), **tables})
        )
    )


def test_city_rankings_use_rounded_values_skip_ranks_after_ties_and_leave_nulls_unranked(
    spark, tmp_path
):
    fact = [
        make_reading(loc_id, 0, temperature_c=temp)
        for loc_id, temp in zip("abcd", [20.004, 19.996, 19.994, NAN], strict=True)
    ]
    rows = result(
        analytics.city_rankings,
        spark,
        tmp_path,
        fact,
        locations=list(map(location, "abcd")),
    )
    assert [(row[4], *row[7:]) for row in rows] == [(20, 1, None, None)] * 2 + [
        (19.99, 3, None, None),
        (None,) * 4,
    ]


def test_extreme_episodes_span_midnight_and_gaps_up_to_one_hour(spark, tmp_path):
    fact = make_series(
        "temperature_c",
        {23.5: 36, 24: 20, 24.5: 38, 25.75: 37, 26: 35, 30: -11, 31: -12, 32: -10},
    )
    assert result(analytics.extreme_episodes, spark, tmp_path, fact) == [
        ("a", "cold", at(30), at(31), 2, -12),
        ("a", "heat", at(23.5), at(24.5), 2, 38),
        ("a", "heat", at(25.75), at(25.75), 1, 37),
    ]


def test_heatwave_conditions_count_individual_readings_and_use_earliest_peak(
    spark, tmp_path
):
    values = [
        (0, 35, 10),
        (1, 37, 20),
        (24, 42, 60),
        (25, 30, NAN),
        (48, 42, None),
        (49, NAN, None),
        (72, 35, 99),
    ]
    fact = [
        make_reading("a", hour, temperature_c=t, humidity_pct=humidity, et0_mm=0.5)
        for hour, t, humidity in values
    ]
    rows = result(analytics.heatwave_conditions, spark, tmp_path, fact)
    assert rows == [("a", DAY, day(2), 6, 3, 42, at(24), 42, 30, 3)]


def test_country_extremes_count_distinct_locations_and_keep_null_country_group(
    spark, tmp_path
):
    fact = make_series("temperature_c", {0: 36, 1: 37, 2: -11}) + make_series(
        "precipitation_mm", {0: 20, 1: 30}, "b"
    )
    fact += [
        make_reading(
            loc_id, 0, temperature_c=35, wind_speed_kmh=89, precipitation_mm=49.75
        )
        for loc_id in "cdez"
    ]
    locations = [*map(location, "abcd"), location("e", country=None)]
    expected = [("Testland", DAY, 4, 1, 1, 1, 0, 0.5), (None, DAY, 1, 0, 0, 0, 0, 0)]
    assert (
        result(analytics.country_extremes, spark, tmp_path, fact, locations=locations)
        == expected
    )


def test_nan_mode_changes_extreme_flag_only_for_measure_with_missing_values(
    spark, tmp_path
):
    values = [(0, 35, 25), (1, None, 25), (24, 35, NAN), (48, 40, 60)]
    fact = [
        make_reading("a", hour, temperature_c=temperature, precipitation_mm=mm)
        for hour, temperature, mm in values
    ]
    expected = [
        ("a", DAY, 1, 0, False, True, True, True),
        ("a", day(1), 0, 1, False, False, False, True),
    ]
    assert result(analytics.nan_mode_impact, spark, tmp_path, fact) == expected


def test_temperature_anomalies_require_ten_baseline_days_in_thirty_day_window(
    spark, tmp_path
):
    def make_history(loc_id, start_day):
        return make_series(
            "temperature_c",
            {24 * (start_day + n): 9 + 2 * (n % 2) for n in range(10)} | {0: 20},
            loc_id,
        )

    rows = result(
        climate.temperature_anomalies,
        spark,
        tmp_path,
        make_history("a", -30) + make_history("b", -31),
    )
    stddev = math.sqrt(10 / 9)
    assert_same_rows(rows, [("a", DAY, 20.0, 10, 10.0, stddev, 10 / stddev)])


def test_cumulative_degree_days_reset_each_year(spark, tmp_path):
    daily_means = {
        (2025, 11, 30): 8,
        (2025, 12, 1): 18,
        (2025, 12, 2): 20,
        (2025, 12, 3): 17,
        (2025, 12, 4): NAN,
        (2026, 1, 1): 15,
    }
    fact = [
        make_reading_on_date(*ymd, temperature_c=mean)
        for ymd, mean in daily_means.items()
    ]
    assert result(climate.degree_days, spark, tmp_path, fact) == [
        ("a", date(2025, 11, 1), 1, 10, 0, 10, 0),
        ("a", date(2025, 12, 1), 3, 1, 2, 11, 2),
        ("a", date(2026, 1, 1), 1, 3, 0, 3, 0),
    ]


def test_year_over_year_excludes_leap_day_from_current_and_prior_year(spark, tmp_path):
    daily_means = {
        (2023, 2, 28): 1,
        (2024, 2, 28): 2,
        (2024, 2, 29): 50,
        (2025, 2, 28): 3,
        (2025, 3, 1): 60,
    }
    fact = [
        make_reading_on_date(*ymd, temperature_c=mean, precipitation_mm=mean / 2)
        for ymd, mean in daily_means.items()
    ]
    expected = [
        ("a", date(2024, 2, 1), 1, 2, 1, 1, 0.5),
        ("a", date(2025, 2, 1), 1, 3, 2, 1.5, 1),
    ]
    assert result(climate.year_over_year, spark, tmp_path, fact) == expected


def test_wind_rose_sectors_include_lower_bound_and_wrap_at_north(spark, tmp_path):
    winds = [
        (348.75, 0),
        (360, 89),
        (11.25, 400),
        (348.5, 1),
        (361, 5),
        (0, 401),
        (NAN, 5),
    ]
    fact = [
        make_reading("a", hour, wind_direction_deg=angle, wind_speed_kmh=speed)
        for hour, (angle, speed) in enumerate(winds)
    ]
    expected = [
        ("a", 0, 2, 0.5, 44.5, 89, 0),
        ("a", 1, 1, 0.25, 400, 400, 1),
        ("a", 15, 1, 0.25, 1, 1, 0),
    ]
    assert result(climate.wind_rose, spark, tmp_path, fact) == expected


def test_dry_spell_ends_at_one_millimetre_or_missing_daily_precipitation(
    spark, tmp_path
):
    fact = make_series(
        "precipitation_mm",
        {24 * n: mm for n, mm in enumerate([0, 0.75, 0, 1, 0, 0, NAN, 0])},
    )
    assert result(climate.dry_spells, spark, tmp_path, fact) == [
        ("a", DAY, day(2), 3, 0.75, None)
    ]


def test_resample_hourly_breaks_mode_ties_by_highest_weather_code(spark, tmp_path):
    values = [
        (0, 10, 3),
        (0.25, NAN, 61),
        (0.5, 20, None),
        (0.75, None, None),
        (1, 5, None),
    ]
    fact = [
        make_reading(
            "a", hour, temperature_c=t, weather_code=code, precipitation_mm=0.25
        )
        for hour, t, code in values
    ]
    expected = [
        ("a", at(0), 4, 15, None, None, None, 1, None, 61),
        ("a", at(1), 1, 5, None, None, None, 0.25, None, None),
    ]
    assert result(monitoring.resample_hourly, spark, tmp_path, fact) == expected


def test_reconciliation_treats_nan_as_null_and_counts_missing_rows_only_within_range(
    spark, tmp_path
):
    fact = make_series("temperature_c", {0: 1, 1: NAN, 2: 1, 3: 0, 6: 1})
    rows = result(
        monitoring.silver_gold_reconciliation,
        spark,
        tmp_path,
        fact,
        silver_observations=batch("a", DAY, [1, 3, 4, 5, None]),
    )
    assert rows == [("a", DAY, 2, 1, 1, 1)]


def test_duplicate_timestamps_conflict_on_differing_values_except_null_vs_nan(
    spark, tmp_path
):
    values = [
        (0, "00:00", None),
        (1, "01:00+01:00", 5),
        (2, "02:00", NAN),
        (3, "02:00:00Z", None),
        (4, "03:00", 1),
        (4, "03:00", 1),
    ]
    partition = {"location_id": "a", "business_date": DAY}
    raw = [
        partition | {"pos": pos, "time": f"{DAY}T{time}", "temperature_2m": value}
        for pos, time, value in values
    ]
    expected = [
        ("a", DAY, at(0), 2, 0, None, 5, 5, True),
        ("a", DAY, at(2), 2, 2, None, None, None, False),
    ]
    assert (
        result(readings.duplicate_conflicts, spark, tmp_path, raw_readings=raw)
        == expected
    )


def test_schema_drift_is_case_sensitive_and_checks_only_latest_document(
    spark, tmp_path
):
    fields = {
        name.replace("cloud_cover", "Cloud_Cover"): []
        for name in ["time", *VARIABLE_NAMES]
    }
    uploads = [
        upload(1, "a", DAY, hourly()),
        upload(2, "a", DAY, fields),
        upload(3, "b", DAY, {}),
    ]
    expected = [
        ("a", DAY, "Cloud_Cover", "extra"),
        ("a", DAY, "cloud_cover", "missing"),
    ]
    assert (
        result(documents.schema_drift, spark, tmp_path, bronze_documents=uploads)
        == expected
    )


def test_rows_are_late_from_two_day_ingestion_lag_and_gaps_become_backfill_ranges(
    spark, tmp_path
):
    fact = [
        make_reading_on_date(2026, 1, 1, ingested_at=datetime(2026, 1, 2, 23, 59)),
        make_reading_on_date(2026, 1, 4, ingested_at=datetime(2026, 1, 6)),
        make_reading_on_date(2026, 1, 5),
    ]
    catalog = list(map(location, "ab"))
    expected = [("a", datetime(2026, 1, 5), 3, 3, 2, 1), ("b", None, None, 0, 0, 0)]
    assert (
        result(
            monitoring.location_freshness,
            spark,
            tmp_path,
            fact,
            location_catalog=catalog,
        )
        == expected
    )
    expected_gaps = [
        (
            loc_id,
            date(2026, 1, start_day),
            date(2026, 1, end_day),
            end_day - start_day + 1,
        )
        for loc_id, start_day, end_day in [("a", 2, 3), ("a", 6, 7), ("b", 7, 7)]
    ]
    assert (
        result(
            monitoring.backfill_plan, spark, tmp_path, fact, location_catalog=catalog
        )
        == expected_gaps
    )


def test_reuploaded_partitions_count_once_and_partitions_in_silver_are_not_pending(
    spark, tmp_path
):
    tied_upload = upload(9, "A", DAY, "") | {"uploaded_at": at(102)}
    uploads = [
        upload(1, "A", DAY, hourly()),
        upload(2, "A", DAY, ""),
        tied_upload,
        upload(3, "a", DAY, ""),
    ]
    tables = {
        "bronze_documents": uploads,
        "silver_observations": batch("a", DAY, [None]),
    }
    inventory = result(
        monitoring.layer_inventory,
        spark,
        tmp_path,
        make_series("temperature_c", {0: 1, 23.75: 1, 24: 1}),
        **tables,
    )
    assert inventory == [
        ("bronze", DAY, 2, 2),
        ("gold", DAY, 1, 2),
        ("gold", day(1), 1, 1),
        ("silver", DAY, 1, 1),
    ]
    assert result(runs.pending_partitions, spark, tmp_path, **tables) == [
        ("A", DAY, 9, at(101))
    ]


def test_run_stage_metrics_are_scoped_to_target_locations_per_run(spark, tmp_path):
    targets_by_run = {
        "all": None,
        "none": "",
        "good": " done,\tfresh,fresh,FRESH",
        "spoiled": "fresh,broken",
    }
    tables = {
        "run_requests": [
            {"run_id": run_id, "logical_time": at(24), "target_location_ids": ids}
            for run_id, ids in targets_by_run.items()
        ],
        "location_catalog": list(map(location, ["done", "fresh", "broken", "absent"])),
        "bronze_documents": [
            upload(1, "done", DAY, ""),
            upload(2, "fresh", DAY, hourly()),
            upload(3, "broken", DAY, ""),
        ],
        "silver_observations": batch("done", DAY, [0]),
    }
    assert result(runs.run_stage_metrics, spark, tmp_path, **tables) == [
        ("all", DAY, "bronze_incomplete", 4, 0, 0, 0, 0),
        ("good", DAY, "ready", 2, 1, 1, 24, 0),
        ("none", DAY, "ready", 0, 0, 0, 0, 0),
        ("spoiled", DAY, "silver_incomplete", 2, 0, 1, 24, 1),
    ]

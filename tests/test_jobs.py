"""End-to-end tests of the batch jobs on small data lakes, from archive ingestion to SQL queries."""

import pytest

from isohyet import schemas
from isohyet.errors import GateError
from isohyet.operators import coverage, extremes, summaries
from isohyet.plans import corrections, workflows
from isohyet.plans.collect import collect
from isohyet.plans.importing import import_tables
from isohyet.plans.load import load_batches
from isohyet.plans.prepare import prepare
from isohyet.plans.run import start_run
from isohyet.plans.serve import refresh_serve_layer
from isohyet.sources.inputs import read_table
from isohyet.sources.lake import Lake
from isohyet.sources.sql_catalog import register_gold
from tests.lakes import (
    NEXT_MORNING,
    make_archive,
    assert_same_gold,
    batch,
    findings,
    read_sql_rows,
)
from tests.support import (
    DAY,
    Stopped,
    assert_same_rows,
    at,
    make_catalog_df,
    day,
    make_fact_df,
    make_df,
    hourly,
    location,
    make_reading,
    collect_rows,
    fail_before_commit,
)

CITIES = ["alder", "birch", "cedar", "elm", "fir"]


@pytest.fixture(scope="module")
def varied_day(spark, tmp_path_factory):
    """Run one day for five cities: one lacks pressure, one reports half-hourly and one has an extra variable."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("varied")))
    responses = {(city, DAY): hourly() for city in CITIES}
    del responses["birch", DAY]["pressure_msl"]
    responses["cedar", DAY] = hourly(hours=[step / 2 for step in range(48)])
    responses["elm", DAY] = hourly(
        dew_point_2m=5.0, temperature_2m=[-90.0, 60.0, 60.1, None] + [20.0] * 20
    )
    run = start_run(
        lake, make_catalog_df(spark, *CITIES), logical_time=NEXT_MORNING, now=at(72)
    )
    return lake, workflows.run_all_stages(run, make_archive(spark, responses))


class TestOneDay:
    def test_all_layers_contain_all_cities(self, varied_day):
        lake, report = varied_day
        report.enforce()
        assert collect_rows(report.progress()) == [
            (DAY, "published", 5, 5, 5, 144, 5, 144)
        ]
        assert [
            table.read().count()
            for table in (lake.bronze, lake.silver, lake.observations)
        ] == [5, 144, 144]
        assert collect_rows(coverage.first_timestamps(lake.observations.read())) == [
            (at(0), 5),
            (at(0.5), 1),
            (at(1), 5),
        ]

    def test_missing_variable_is_null_and_half_hourly_readings_are_kept(
        self, varied_day
    ):
        daily_rows = read_sql_rows(
            varied_day[0],
            "mv_daily_summary",
            "location_id",
            "hourly_records",
            "avg_pressure_hpa",
        )
        assert daily_rows[:3] == [
            ("alder", 24, 1000.0),
            ("birch", 24, None),
            ("cedar", 48, 1000.0),
        ]

    def test_unknown_variable_is_stored_only_in_bronze(self, varied_day):
        lake, _ = varied_day
        assert collect_rows(
            lake.bronze.read().filter("body LIKE '%dew_point_2m%'"), "location_id"
        ) == [("elm",)]
        assert lake.silver.read().columns == list(schemas.silver())

    def test_out_of_range_value_is_reported_and_kept(self, varied_day):
        lake, _ = varied_day
        assert findings(lake.issues()) == [("elm", "out_of_range", "temperature_2m: 1")]
        assert ("elm", 60.1) in read_sql_rows(
            lake, "vw_location_stats", "location_id", "record_high_c"
        )

    def test_stage_counts_and_quality_metrics_are_recorded(self, varied_day):
        assert collect_rows(varied_day[0].stages().drop("started_at", "targets")) == [
            ("run_20260315T053000", "collect", 5, 5, None, None, None, None),
            ("run_20260315T053000", "prepare", 5, 144, None, None, None, None),
            ("run_20260315T053000", "publish", 5, 144, 144, 5, at(23.5), 3),
        ]


@pytest.mark.side_by_side
def test_backfill_matches_daily_runs_including_rerun(spark, tmp_path):
    catalog_df = make_catalog_df(spark, "alder", "birch")
    dates = [day(offset) for offset in (16, 17, 18)]
    # Each response overlaps the next day by two hours, and the dates span the March/April boundary.
    archive = make_archive(
        spark,
        {
            (city, date): hourly(
                date, range(26), temperature_2m=36.0 + date.day / 4, precipitation=2.5
            )
            for city in ("alder", "birch")
            for date in dates
        },
    )
    backfill_lake, daily_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("at_once", "one_by_one")
    )
    workflows.backfill(backfill_lake, catalog_df, archive, dates[0], dates[-1])
    for date in [*dates, dates[-1]]:
        workflows.daily_run(daily_lake, catalog_df, archive, at(30, date))
    assert_same_gold(backfill_lake, daily_lake)
    assert (
        daily_lake.bronze.read().count(),
        daily_lake.observations.read().count(),
    ) == (6, 2 * 74)
    assert read_sql_rows(daily_lake, "heatwave_periods", "consecutive_days") == [
        (4,),
        (4,),
    ]


@pytest.mark.side_by_side
def test_failed_completeness_check_blocks_date_and_reports_missing_locations(
    spark, lake
):
    responses = {
        ("alder", DAY): hourly(),
        ("alder", day(1)): hourly(day(1)),
        ("birch", day(1)): {},
    }
    report = workflows.backfill(
        lake,
        make_catalog_df(spark, "alder", "birch"),
        make_archive(spark, responses),
        DAY,
        day(1),
    )
    assert collect_rows(report.progress()) == [
        (DAY, "bronze_incomplete", 2, 1, 0, 0, 0, 0),
        (day(1), "silver_incomplete", 2, 2, 1, 24, 0, 0),
    ]
    assert all(table.version().number == 0 for table in lake.gold_tables.values())
    assert findings(lake.issues()) == [
        ("birch", "fetch_failed", "no recorded call"),
        ("birch", "missing_from_bronze", None),
        ("birch", "missing_from_silver", None),
        ("birch", "rejected_document", "empty"),
    ]
    with pytest.raises(
        GateError, match=r"bronze birch 2026-03-14; silver birch 2026-03-15 \(all"
    ):
        report.enforce()


@pytest.mark.side_by_side
def test_onboarding_new_location_leaves_existing_locations_unchanged(spark, lake):
    catalog_df = make_catalog_df(spark, "alder", "birch")
    archive = make_archive(
        spark,
        {
            ("alder", DAY): hourly(),
            ("birch", DAY): hourly(),
            ("birch", day(1)): hourly(day(1)),
        },
    )
    workflows.daily_run(
        lake, catalog_df, archive, NEXT_MORNING, targets=" alder, ,nowhere,alder"
    ).enforce()
    existing_rows = collect_rows(lake.observations.read())
    collect(start_run(lake, catalog_df, dates=[DAY, day(1)], targets="birch"), archive)
    assert workflows.onboard_new_locations(lake, catalog_df).published.total == (2, 48)
    assert (
        collect_rows(lake.observations.read().filter("location_id = 'alder'"))
        == existing_rows
    )
    assert read_sql_rows(
        lake, "mv_monthly_summary", "location_name", "hourly_records"
    ) == [("Alder", 24), ("Birch", 48)]


@pytest.mark.side_by_side
def test_correction_is_skipped_until_reprocessed(spark, lake):
    catalog_df = make_catalog_df(spark, "alder", "birch")
    original_responses = {("alder", DAY): hourly(), ("birch", DAY): hourly()}
    corrected_responses = {
        ("alder", DAY): hourly(temperature_2m=25.0),
        ("birch", DAY): hourly(weather_code=0.5),
    }
    workflows.daily_run(
        lake, catalog_df, make_archive(spark, original_responses), NEXT_MORNING
    )
    run = start_run(lake, catalog_df, logical_time=NEXT_MORNING)
    assert prepare(
        run, collect(run, make_archive(spark, corrected_responses)).gate
    ).total == (0, 0)

    correction_report, load_report = corrections.reprocess_corrections(run)
    assert (findings(correction_report.issues), load_report.total) == (
        [("birch", "rejected_document", "bad_code")],
        (1, 24),
    )
    assert read_sql_rows(lake, "mv_daily_summary", "location_id", "avg_temp_c") == [
        ("alder", 25.0),
        ("birch", 20.0),
    ]
    assert prepare(run, reprocess=True).total == (1, 24)


@pytest.mark.side_by_side
def test_resume_completes_run_interrupted_before_each_commit(spark, tmp_path):
    catalog_df = make_catalog_df(spark, "alder")
    archive = make_archive(spark, {("alder", DAY): hourly(precipitation=3.0)})
    baseline_lake, interrupted_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("unbroken", "stopped")
    )
    workflows.daily_run(baseline_lake, catalog_df, archive, NEXT_MORNING)
    collect(start_run(interrupted_lake, catalog_df, dates=[DAY]), archive)
    for table in (
        interrupted_lake.silver,
        interrupted_lake.observations,
        interrupted_lake.daily_summary,
        interrupted_lake.heavy_rain_events,
    ):
        with fail_before_commit(table), pytest.raises(Stopped):
            workflows.resume(start_run(interrupted_lake, catalog_df))
        assert table.read().isEmpty() and any(
            path.startswith(table.path) for path in interrupted_lake.unused_folders()
        )
    assert workflows.resume(start_run(interrupted_lake, catalog_df)).prepared.total == (
        0,
        0,
    )
    assert_same_gold(interrupted_lake, baseline_lake)


@pytest.mark.side_by_side
def test_batch_overwrites_its_time_range_and_later_business_date_takes_precedence(
    spark, lake
):
    existing_rows = [
        make_reading("alder", hour, temperature_c=0.0)
        for hour in (0, 1, 2, 4, 5, 30, 47, 60)
    ]
    import_tables(lake, hourly_observations=make_fact_df(spark, existing_rows))
    batch_rows = [
        *batch("alder", DAY, [1, 4], temperature_c=1.0),
        *batch("alder", day(1), [22, 24, 25, 27], temperature_c=2.0),
        *batch("alder", day(2), [0.5, 2], temperature_c=3.0),
        *batch("alder", day(3), [-70, None]),
        *batch("alder", day(4), [0, 0]),
        *batch("Alder", DAY, [0]),
    ]
    run = start_run(lake, make_catalog_df(spark, "alder"))
    for _ in range(2):
        report = load_batches(run, make_df(spark, schemas.silver(), batch_rows)).report(
            run, "load"
        )
        expected = {
            0: 0,
            1: 1,
            4: 1,
            5: 0,
            30: 0,
            46: 2,
            48: 2,
            48.5: 3,
            50: 3,
            51: 2,
            60: 0,
        }
        temperatures = collect_rows(
            lake.observations.read(), "timestamp", "temperature_c"
        )
        assert temperatures == [(at(hour), value) for hour, value in expected.items()]
    assert report.total == (3, 8)
    assert collect_rows(report.issues, "detail") == [
        ("null_timestamp",),
        ("repeated_timestamp",),
        ("unknown_location",),
    ]


@pytest.mark.side_by_side
def test_sql_views_match_dataframe_operators(spark, tmp_path, data_dirs):
    lake = Lake(spark, str(tmp_path), grain="year", database="gold_views")
    fact_df, locations_df = (
        read_table(spark, data_dirs["awkward"], name)
        for name in ("hourly_observations", "locations")
    )
    import_tables(lake, hourly_observations=fact_df, locations=locations_df)
    register_gold(lake)
    for operator in (extremes.extreme_events, summaries.location_stats):
        name = f"vw_{operator.__name__}"
        assert (
            spark.table(f"gold_views.{name}").drop("period", "bucket").dtypes
            == operator(fact_df, locations_df).dtypes
        )
        assert_same_rows(
            read_sql_rows(lake, name), collect_rows(operator(fact_df, locations_df))
        )
    with pytest.raises(ValueError, match="does not belong to this lake"):
        register_gold(Lake(spark, str(tmp_path / "other"), database="gold_views"))
    with pytest.raises(ValueError, match="needs empty tables"):
        import_tables(lake, locations=locations_df)

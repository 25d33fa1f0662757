"""Tests that incremental jobs process only affected data and are idempotent across reruns and restarts."""

import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from isohyet import schemas
from isohyet.operators import extremes, summaries
from isohyet.plans import corrections, serve, workflows
from isohyet.plans.collect import collect
from isohyet.plans.importing import import_tables
from isohyet.plans.load import load_batches
from isohyet.plans.run import start_run
from isohyet.queries import tables
from isohyet.sources.bronze import stored_uploads
from isohyet.sources.lake import BUCKETS, Lake
from isohyet.sources.sql_catalog import create_gold_session, register_gold
from isohyet.sources.table import Table, get_hash_slot
from isohyet.streaming.summaries import HeatwaveStream
from tests.lakes import (
    NEXT_MORNING,
    make_archive,
    assert_same_gold,
    batch,
    read_sql_rows,
)
from tests.support import (
    DAY,
    Stopped,
    assert_same_rows,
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

SITES = [f"site_{number}" for number in range(8)]


def versions(lake):
    return {
        name: table.version()
        for name, table in vars(lake).items()
        if isinstance(table, Table)
    }


def get_rewritten_partitions(before, after):
    """Return the partitions whose directory changed, for each date-partitioned table."""
    changed_partitions = {
        name: {
            key for key, _ in after[name].folders.items() ^ old_version.folders.items()
        }
        for name, old_version in before.items()
    }
    return {name: keys - {"all"} for name, keys in changed_partitions.items()}


def assert_matches_full_rebuild(lake, tmp_path):
    rebuilt_lake = Lake(lake.spark, str(tmp_path / "rebuilt"), grain="year", buckets=1)
    import_tables(
        rebuilt_lake,
        locations=lake.locations.read(),
        hourly_observations=lake.observations.read(),
    )
    serve.refresh_serve_layer(rebuilt_lake)
    for name, table in lake.gold_tables.items():
        ignored_columns = (
            serve.UPSERT_PRESERVED_COLUMNS if name in lake.derived_tables else ()
        )
        assert_same_rows(
            *[
                collect_rows(t.read().drop(*ignored_columns))
                for t in (table, rebuilt_lake.gold_tables[name])
            ]
        )


@pytest.mark.side_by_side
def test_batch_with_mistyped_year_affects_only_dates_with_rows(spark, lake):
    import_tables(
        lake,
        hourly_observations=make_fact_df(
            spark, [make_reading("a", hour) for hour in (-24, 24, 2400)]
        ),
    )
    future_offset = (DAY.replace(year=2926) - DAY).days
    load_result = load_batches(
        start_run(lake, make_catalog_df(spark, "a")),
        make_df(spark, schemas.silver(), batch("a", DAY, [0, 24 * future_offset])),
    )
    assert (
        load_result.change.extent.dates == [DAY, day(1), day(100), day(future_offset)]
        and load_result.change.days.count() == 4
    )
    assert (
        lake.observations.dates() == [day(-1), DAY, day(future_offset)]
        and lake.observations.count() == 3
    )


@pytest.mark.parametrize(
    "query", [tables.refresh_touched_days, tables.prune_heavy_rain_events]
)
def test_incremental_refresh_pushes_timestamp_filter_down_to_fact_scan(
    spark, data_dirs, settings, query
):
    settings({"spark.sql.maxMetadataStringLength": "100000"})
    with mock.patch.object(tables, "serve") as mock_serve:
        query(spark, data_dirs["sf0.001"])
    plan = (
        mock_serve.refresh_days.call_args.args[2]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (scan,) = [line for line in plan.splitlines() if "hourly_observations" in line]
    assert "LessThan(timestamp" in scan.partition("PushedFilters")[2]


@pytest.mark.side_by_side
@pytest.mark.parametrize("function", ["observations_between", "extreme_events_between"])
def test_sql_time_range_query_prunes_date_and_bucket_partitions(spark, lake, function):
    fact_df = make_fact_df(
        spark,
        [
            make_reading(site, hour, temperature_c=40.0)
            for site in SITES
            for hour in (-1, 0, 12, 23, 24)
        ],
    )
    import_tables(
        lake, locations=make_catalog_df(spark, *SITES), hourly_observations=fact_df
    )
    register_gold(lake)

    def count_rows(start, *location_id, readable):
        # Corrupt the files outside the readable partition so the query fails if it scans any of them.
        for file in Path(lake.observations.path).rglob("*.parquet"):
            if readable not in str(file):
                file.write_bytes(bytes(file.stat().st_size))
        sql_args = ", ".join(
            f"'{value}'" for value in (start, "2026-03-15 00:00:00Z", *location_id)
        )
        return (
            create_gold_session(lake)
            .sql(f"SELECT count(*) FROM {function}({sql_args})")
            .first()[0]
        )

    assert count_rows("2026-03-14 00:00:00Z", readable=f"period={DAY}") == 3 * len(
        SITES
    )
    assert (
        count_rows(
            "2026-03-14 12:00:00Z",
            "site_0",
            readable=f"period={DAY}/bucket={get_hash_slot('site_0') % BUCKETS}",
        )
        == 2
    )


@pytest.mark.side_by_side
def test_heatwave_stream_matches_full_rebuild_without_rewriting_unaffected_partitions(
    spark, lake
):
    stream = HeatwaveStream(lake)
    rng = random.Random(3)
    all_readings = [
        make_reading(site, 24 * offset, temperature_c=36.0)
        for site in SITES
        for offset in [-400, -399, -398, *range(-60, 40)]
    ]
    stream.apply_batch(make_fact_df(spark, all_readings), 0)
    unaffected_files = set(stream.heatwaves.read([day(-400)]).inputFiles())
    for batch_id, (offset, temperature) in enumerate(
        [(0, 0.0), (-30, 0.0), (0, 90.0), (40, 36.0), (-60, 0.0)], start=1
    ):
        late_readings = [
            make_reading(site, 24 * offset + batch_id, temperature_c=temperature)
            for site in rng.sample(SITES, 2)
        ]
        stream.apply_batch(make_fact_df(spark, late_readings), batch_id)
        all_readings += late_readings
        assert collect_rows(stream.heatwaves.read()) == collect_rows(
            extremes.heatwave_periods(
                summaries.compute_daily_means(make_fact_df(spark, all_readings))
            )
        )
    assert set(stream.heatwaves.read([day(-400)]).inputFiles()) == unaffected_files


@pytest.mark.side_by_side
@pytest.mark.parametrize("stopping", ["bronze", "bronze_index"])
def test_bronze_index_recovers_from_failed_commit_and_validation_skips_bronze_scan(
    spark, lake, stopping
):
    catalog_df = make_catalog_df(spark, "a")
    archive = make_archive(spark, {("a", day(offset)): hourly() for offset in range(2)})
    collect(start_run(lake, catalog_df, dates=[DAY]), archive)
    with fail_before_commit(getattr(lake, stopping)), pytest.raises(Stopped):
        collect(start_run(lake, catalog_df, dates=[day(1)]), archive)
    assert collect_rows(stored_uploads(lake)) == collect_rows(
        lake.bronze.read().drop("body")
    )
    with mock.patch.object(lake.bronze, "read", side_effect=AssertionError):
        assert (
            start_run(lake, catalog_df).verify("bronze", None).ready
            == lake.bronze.dates()
        )


@pytest.mark.side_by_side
def test_interrupted_fetch_keeps_completed_batches(spark, lake):
    archive = replace(
        make_archive(
            spark, {(site, day(n)): hourly() for site in SITES for n in range(2)}
        ),
        pairs_per_wave=4,
    )
    run = start_run(lake, make_catalog_df(spark, *SITES), dates=[DAY, day(1)])
    fetch_calls = []

    def fail_after_three_fetches(*args):
        fetch_calls.append(args)
        if len(fetch_calls) > 3:
            raise Stopped
        return archive.fetch(*args)

    with pytest.raises(Stopped):
        collect(run, mock.Mock(pairs_per_wave=4, fetch=fail_after_three_fetches))
    assert lake.bronze.read().count() == 12
    report = collect(run, archive, only_missing=True)
    assert (report.total.batches, report.gate.ready) == (4, run.dates)
    assert set(collect_rows(lake.bronze.read(), "uploads")) == {(1,)}


@pytest.mark.side_by_side
def test_onboarding_interrupted_before_each_commit_matches_uninterrupted_run(
    spark, tmp_path
):
    catalog_df = make_catalog_df(spark, "new")
    archive = make_archive(spark, {("new", DAY): hourly(precipitation=3.0)})
    baseline_lake, interrupted_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("unbroken", "stopped")
    )
    for lake in (baseline_lake, interrupted_lake):
        collect(start_run(lake, catalog_df, dates=[DAY]), archive)
    workflows.onboard_new_locations(baseline_lake, catalog_df)
    for name in (
        "onboarding",
        "silver",
        "locations",
        "observations",
        "daily_summary",
        "heavy_rain_events",
        "onboarding",
    ):
        with fail_before_commit(getattr(interrupted_lake, name)), pytest.raises(
            Stopped
        ):
            workflows.onboard_new_locations(interrupted_lake, catalog_df)
    assert workflows.onboard_new_locations(
        interrupted_lake, catalog_df
    ).published.total == (1, 24)
    assert_same_gold(interrupted_lake, baseline_lake)
    final_versions = versions(interrupted_lake)
    assert (
        workflows.onboard_new_locations(interrupted_lake, catalog_df).run.target_count
        == 0
        and versions(interrupted_lake) == final_versions
    )


@pytest.mark.side_by_side
def test_correction_is_applied_exactly_once_after_interruption(spark, lake):
    catalog_df = make_catalog_df(spark, "a")
    workflows.daily_run(
        lake, catalog_df, make_archive(spark, {("a", DAY): hourly()}), NEXT_MORNING
    )
    run = start_run(lake, catalog_df, logical_time=NEXT_MORNING)
    for temperature in (25.0, 26.0):
        collect(
            run, make_archive(spark, {("a", DAY): hourly(temperature_2m=temperature)})
        )
        with fail_before_commit(lake.observations), pytest.raises(Stopped):
            corrections.reprocess_corrections(run)
        assert corrections.reprocess_corrections(run)[1].total == (1, 24)
        assert read_sql_rows(lake, "mv_daily_summary", "avg_temp_c") == [(temperature,)]
    final_versions = versions(lake)
    assert [report.total for report in corrections.reprocess_corrections(run)] == [
        (0, 0)
    ] * 2
    assert versions(lake) == final_versions

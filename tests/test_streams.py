"""Verify that streaming jobs produce the same final result regardless of input order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from isohyet import schemas
from isohyet.queries import streams_sql
from isohyet.sources.inputs import read_table, stream_files
from isohyet.streaming.alerts import AlertStream
from isohyet.streaming.ingest import IngestStream
from isohyet.streaming.readiness import ReadinessStream
from isohyet.streaming.summaries import DailySummaryStream, HeatwaveStream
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
    make_reading,
    collect_rows,
    run_sql,
    fail_before_commit,
    upload,
)

pytestmark = pytest.mark.side_by_side


def replay(job, data_dir, table_name, failing_table):
    """Stream a table's rows in random order as three files, restarting the job per file and failing once on the second."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    landing_dir = Path(job.lake.root).with_name("landing")
    landing_dir.mkdir()
    stream_df = stream_files(job.lake.spark, str(landing_dir), job.input_schema)
    for part in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]),
            landing_dir / f"{part}.parquet",
        )
        if part == 1:
            with fail_before_commit(failing_table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()


def assert_matches_sql(result_df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert_same_rows(
        collect_rows(result_df, *expected.column_names), collect_rows(expected)
    )


def test_daily_summary(lake, data_dirs):
    job = DailySummaryStream(lake)
    data_dir = data_dirs["awkward"]
    replay(job, data_dir, "hourly_observations", job.days)
    assert_matches_sql(job.days.read(), data_dir, streams_sql.STREAM_DAILY_SUMMARY)


def test_heatwave_batch_replay_is_idempotent_after_daily_sums_are_committed(
    lake, data_dirs
):
    job = HeatwaveStream(lake)
    data_dir = data_dirs["awkward"]
    replay(job, data_dir, "hourly_observations", job.heatwaves)
    assert_matches_sql(job.heatwaves.read(), data_dir, streams_sql.STREAM_HEATWAVES)
    assert_matches_sql(job.days.read(), data_dir, streams_sql.STREAM_DAILY_SUMMARY)


def test_alerts(spark, lake, data_dirs):
    data_dir = data_dirs["awkward"]
    job = AlertStream(lake, read_table(spark, data_dir, "location_catalog"))
    replay(job, data_dir, "raw_readings", job.alerts)
    assert_matches_sql(job.alerts.read(), data_dir, streams_sql.STREAM_EXTREME_ALERTS)


def test_readiness_announces_each_complete_date_once(spark, lake, data_dirs):
    data_dir = data_dirs["awkward"]
    job = ReadinessStream(lake, read_table(spark, data_dir, "location_catalog"))
    replay(job, data_dir, "bronze_documents", job.announcements)
    assert_matches_sql(job.dates.read(), data_dir, streams_sql.STREAM_DATE_READINESS)
    ready_dates = collect_rows(job.dates.read().filter("ready"), "business_date")
    assert (
        ready_dates
        and collect_rows(job.announcements.read(), "business_date") == ready_dates
    )


def test_ingest(spark, lake, data_dirs):
    data_dir = data_dirs["awkward"]
    job = IngestStream(lake, read_table(spark, data_dir, "location_catalog"))
    replay(job, data_dir, "bronze_documents", job.winners)
    assert_matches_sql(
        job.observations_with_lineage(), data_dir, streams_sql.INCREMENTAL_INGEST
    )
    assert lake.observations.read().count() == job.observations_with_lineage().count()
    assert collect_rows(lake.locations.read()) == collect_rows(job.catalog)


def test_late_readings_create_then_retract_heatwave(spark, lake):
    job = HeatwaveStream(lake)
    batches = [{0: 36.0, 1: 36.0, 3: 36.0}, {2: 40.0}, {1.5: 34.0}]
    snapshots = []
    for batch_id, temps_by_day in enumerate(batches):
        job.apply_batch(
            make_fact_df(
                spark,
                [
                    make_reading("a", 24 * d, temperature_c=t)
                    for d, t in temps_by_day.items()
                ],
            ),
            batch_id,
        )
        snapshots.append(collect_rows(job.heatwaves.read()))
    assert snapshots == [[], [("a", DAY, day(3), 4, 40.0, 37.0)], []]


def test_ingest_defers_incomplete_dates_and_restores_rows_overwritten_by_superseded_upload(
    spark, lake
):
    job = IngestStream(lake, make_catalog_df(spark, "a", "b"))

    def ingest_batch(batch_id, *uploads):
        job.apply_batch(make_df(spark, schemas.UPLOADS, uploads), batch_id)
        return collect_rows(
            lake.observations.read().filter("location_id = 'a'"),
            "timestamp",
            "temperature_c",
        )

    cross_day_upload = upload(1, "a", DAY, hourly(DAY, [23, 25], temperature_2m=1))
    # The truncated document is synthetic test data.
    assert (
        ingest_batch(
            0,
            cross_day_upload,
            upload(2, "b", DAY, '{"response"'),
            upload(3, "c", DAY, hourly()),
        )
        == []
    )
    assert collect_rows(lake.issues(), "detail") == [
        ("upload 2: unparsable",),
        ("upload 3: unknown_location",),
    ]

    location_b_uploads = [
        upload(4, "b", DAY, hourly()),
        upload(5, "b", day(1), hourly(day(1))),
    ]
    overlapping_upload = upload(
        7, "a", day(1), hourly(day(1), [0, 2], temperature_2m=2)
    )
    assert ingest_batch(1, overlapping_upload, *location_b_uploads) == [
        (at(23), 1),
        (at(24), 2),
        (at(26), 2),
    ]

    narrower_upload = upload(8, "a", day(1), hourly(day(1), [3], temperature_2m=3))
    stale_upload = upload(6, "a", day(1), hourly(day(1), temperature_2m=9))
    with fail_before_commit(job.winners), pytest.raises(Stopped):
        ingest_batch(2, narrower_upload, narrower_upload, stale_upload)
    assert ingest_batch(2, narrower_upload, narrower_upload, stale_upload) == [
        (at(23), 1),
        (at(25), 1),
        (at(27), 3),
    ]
    summary_df = spark.table(f"{lake.database}.mv_daily_summary").filter(
        "location_id = 'a'"
    )
    assert collect_rows(summary_df, "date", "avg_temp_c") == [(DAY, 1.0), (day(1), 2.0)]

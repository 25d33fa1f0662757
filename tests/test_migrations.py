"""Tests for importing legacy data, adding a variable, migrating NaN to null and reporting rejected records."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from isohyet import schemas
from isohyet.plans import migrations
from isohyet.plans.collect import collect
from isohyet.plans.importing import import_silver_files, import_tables
from isohyet.plans.run import start_run
from isohyet.plans.serve import refresh_serve_layer
from isohyet.queries import documents, readings
from tests.lakes import findings, read_sql_rows
from tests.support import (
    DAY,
    NAN,
    Stopped,
    at,
    make_catalog_df,
    day,
    make_fact_df,
    hourly,
    make_reading,
    collect_rows,
    fail_before_commit,
    upload,
    write_tables,
)


@pytest.mark.side_by_side
def test_interrupted_nan_to_null_migration_can_be_retried_and_removes_false_events(
    spark, lake
):
    nan_rows = [
        make_reading(
            "a", 24 * offset, temperature_c=NAN, precipitation_mm=NAN, ingested_at=at(9)
        )
        for offset in range(3)
    ]
    legacy_lake = lake.reopened(missing="stored")
    import_tables(
        legacy_lake,
        locations=make_catalog_df(spark, "a"),
        hourly_observations=make_fact_df(spark, [*nan_rows, make_reading("a", 72)]),
    )
    refresh_serve_layer(legacy_lake)
    assert [
        table.read().count()
        for table in (legacy_lake.heatwave_periods, legacy_lake.heavy_rain_events)
    ] == [1, 3]
    clean_files = legacy_lake.observations.read([day(3)]).inputFiles()

    legacy_lake.reopened = lambda **_: lake
    for table in (lake.observations, lake.heatwave_periods):
        with fail_before_commit(table), pytest.raises(Stopped):
            migrations.migrate_nan_to_null(legacy_lake)
    assert collect_rows(migrations.migrate_nan_to_null(legacy_lake)[1]) == [
        ("a", 4, 0, 0)
    ]
    assert [
        read_sql_rows(lake, name)
        for name in ("heatwave_periods", "heavy_rain_events", "vw_extreme_events")
    ] == [[]] * 3
    assert read_sql_rows(
        lake, "hourly_observations", "temperature_c", "ingested_at"
    ) == [(None, at(9))] * 3 + [(None, None)]
    assert lake.observations.read([day(3)]).inputFiles() == clean_files


@pytest.mark.side_by_side
def test_silver_files_with_mixed_types_are_imported_with_one_schema(
    spark, lake, tmp_path
):
    def make_timestamps(unit, tz=None):
        return pa.array([at(25)], pa.timestamp(unit, tz))

    columns_by_file = {
        "location=a/2026/20260314": {
            "timestamp": make_timestamps("ns", "UTC"),
            "humidity_pct": [50],
            "weather_code": [3.0],
        },
        "location=A/2026/20260314": {
            "timestamp": make_timestamps("us"),
            "humidity_pct": [50.5],
            "weather_code": [61],
        },
        "location=a/2026/20260315": {
            "timestamp": make_timestamps("us", "UTC"),
            "humidity_pct": [NAN],
            "unknown": ["x"],
        },
        "location=A/2026/20260315": {"timestamp": make_timestamps("us")[:0]},
    }
    for name, columns in columns_by_file.items():
        (tmp_path / "old" / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "old" / f"{name}.parquet")
    catalog_df = make_catalog_df(spark, "a", "A")
    source_dir = str(tmp_path / "old")

    assert import_silver_files(
        start_run(lake, catalog_df, dates=[DAY], targets="a"), source_dir
    ).total == (1, 1)
    report = import_silver_files(start_run(lake, catalog_df), source_dir)
    assert (report.gate.ready, findings(report.issues)) == (
        [DAY],
        [("A", "missing_from_silver", None)],
    )
    assert collect_rows(
        lake.silver.read(),
        *schemas.BATCH_KEY,
        "timestamp",
        "humidity_pct",
        "weather_code",
    ) == [
        ("A", DAY, at(25), 50.5, 61),
        ("a", DAY, at(25), 50.0, 3),
        ("a", day(1), at(25), None, None),
    ]


@pytest.mark.side_by_side
def test_bronze_json_file_scan_matches_table_scan(spark, data_dirs, tmp_path):
    for location_id, date, body in collect_rows(
        documents.bronze_json_sink(spark, data_dirs["sf0.01"]),
        *schemas.BATCH_KEY,
        "body",
    ):
        file = Path(tmp_path, f"location={location_id}", f"{date:%Y/%Y%m%d}.json")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body.encode())
    scan_dfs = [
        documents.bronze_json_scan(spark, data_dirs["sf0.01"], json_dir)
        for json_dir in (None, str(tmp_path))
    ]
    table_rows, file_rows = (
        collect_rows(df.drop("upload_id", "uploads")) for df in scan_dfs
    )
    assert file_rows == table_rows


@pytest.mark.parametrize(
    "query", [documents.flatten_payload, readings.standardize_observations]
)
def test_query_reports_all_rejected_batches(spark, tmp_path, caplog, query):
    sites = [f"site_{index:02d}" for index in range(45)]
    uploads = [
        upload(upload_id, site, DAY, hourly(rain=[1.0]))
        for upload_id, site in enumerate(sites)
    ]
    invalid_code_row = {
        "business_date": DAY,
        "pos": 0,
        "time": "2026-03-14T00:00",
        "weather_code": 0.5,
    }
    raw_rows = [invalid_code_row | {"location_id": site} for site in sites]
    assert query(
        spark,
        write_tables(tmp_path, {"bronze_documents": uploads, "raw_readings": raw_rows}),
    ).isEmpty()
    (record,) = [record for record in caplog.records if hasattr(record, "report")]
    assert record.report.path in record.getMessage()
    assert collect_rows(spark.read.parquet(record.report.path), *schemas.BATCH_KEY) == [
        (site, DAY) for site in sites
    ]

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from isohyet import cli, schemas
from isohyet.plans.importing import import_tables
from isohyet.sources.database import Database
from tests.support import (
    DAY,
    at,
    make_catalog_df,
    make_fact_df,
    hourly,
    location,
    make_reading,
    collect_rows,
    upload,
)


@pytest.fixture
def command(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture
def lake_options(spark, tmp_path):
    (tmp_path / "catalog.json").write_text(
        "\n".join(json.dumps(location(name)) for name in ("alder", "birch"))
    )
    yield ["--lake", tmp_path / "lake"], ["--catalog", tmp_path / "catalog.json"]
    spark.catalog.setCurrentDatabase("default")


def test_run_from_recorded_calls_reports_status_per_date(
    spark, command, data_dirs, tmp_path, caplog
):
    data_dir = data_dirs["awkward"]
    catalog_path = f"{data_dir}/location_catalog.parquet"
    calls_path = f"{data_dir}/archive_responses.parquet"
    source_args = ["--catalog", catalog_path, "--recorded-calls", calls_path]
    scope_args = [
        "--dates",
        "2026-02-01",
        "2026-02-02",
        "--targets",
        "east",
        "--output",
        tmp_path / "progress",
    ]
    assert command("run", "--lake", tmp_path / "lake", *source_args, *scope_args) == 1
    progress_df = spark.read.parquet(str(tmp_path / "progress"))
    assert [
        status for _, status in collect_rows(progress_df, "business_date", "status")
    ] == ["published", "bronze_incomplete"]
    assert "bronze east 2026-02-02" in caplog.text


def test_imported_files_are_prepared_published_and_queried(
    spark, command, lake_options, tmp_path
):
    lake_args, catalog_args = lake_options
    document_path = tmp_path / "old/location=alder/2026/20260314.json"
    document_path.parent.mkdir(parents=True)
    document_path.write_text(upload(1, "alder", DAY, hourly())["body"])
    scope_args = [*lake_args, *catalog_args, "--logical-time", "2026-03-15T05:30"]

    assert command("adopt", *lake_args, "--documents", tmp_path / "old") == 0
    assert command("prepare", *scope_args) == 1
    assert [
        command(stage, *scope_args, "--targets", "alder")
        for stage in ("prepare", "publish")
    ] == [0, 0]
    statement = "SELECT location_id, total_hours, (SELECT max(issue) FROM issues) AS issue FROM vw_location_stats"
    assert command("sql", *lake_args, statement, "--output", tmp_path / "answer") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("alder", 24, "missing_from_bronze")
    ]


def test_stream_ingests_json_lines_and_reports_malformed_records(
    command, lake_options, lake, tmp_path
):
    (tmp_path / "landing").mkdir()
    valid_upload = upload(1, "alder", DAY, hourly()) | {
        "uploaded_at": "2026-03-15T05:30:00Z"
    }
    # Two synthetic malformed records: one truncated and one with a null date.
    lines = [
        json.dumps(valid_upload, default=str),
        '{"upload_id":',
        json.dumps(valid_upload | {"business_date": None}),
    ]
    (tmp_path / "landing/uploads.json").write_text("\n".join(lines))
    assert (
        command(
            "stream", "ingest", *lake_options[0], *lake_options[1], tmp_path / "landing"
        )
        == 0
    )
    assert collect_rows(lake.silver.read().groupBy(*schemas.BATCH_KEY).count()) == [
        ("alder", DAY, 24)
    ]
    assert lake.issues().filter("detail LIKE '%unlabelled'").count() == 2


def test_gold_round_trips_through_jdbc_into_new_lake(
    spark, command, lake, tmp_path, capsys
):
    fact_df = make_fact_df(
        spark, [make_reading("alder", hour, temperature_c=20.0) for hour in range(30)]
    )
    import_tables(
        lake, locations=make_catalog_df(spark, "alder"), hourly_observations=fact_df
    )
    url = f"jdbc:derby:{tmp_path}/database;create=true"
    target_root = os.path.relpath(tmp_path / "copy")
    assert command("export", "--lake", lake.root, url) == 0
    assert command("adopt", "--lake", target_root, "--jdbc-url", url) == 0
    assert [
        command("refresh", "--lake", target_root, "--database", "moved")
        for _ in range(2)
    ] == [0, 0]
    assert collect_rows(
        spark.table("moved.hourly_observations").drop("period", "bucket")
    ) == collect_rows(fact_df)
    assert collect_rows(spark.table("moved.mv_daily_summary"), "hourly_records") == [
        (6,),
        (24,),
    ]
    two_hour_range = ["2026-03-14T23:00", "2026-03-15T03:00+02:00"]
    assert (
        command(
            "slice",
            "--lake",
            target_root,
            *two_hour_range,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out")), "timestamp") == [
        (at(23),),
        (at(24),),
    ]
    assert command("unused", "--lake", target_root) == 0
    assert "mv_daily_summary/data/00000001-" in capsys.readouterr().out


def test_imported_silver_is_published_and_exported_with_new_variable(
    spark, command, lake_options, tmp_path
):
    (lake_args, catalog_args), url = (
        lake_options,
        f"jdbc:derby:{tmp_path}/database;create=true",
    )
    silver_path = tmp_path / "old/location=alder/2026/20260314.parquet"
    date_args = ["--dates", DAY, DAY]
    silver_path.parent.mkdir(parents=True)
    pq.write_table(pa.table({"timestamp": [at(1)], "humidity_pct": [50]}), silver_path)
    scope_args = [*lake_args, *catalog_args, *date_args, "--targets", "alder"]
    new_variable_args = [*lake_args, "--with-variable", "dew_point_2m"]

    assert command("adopt-silver", *scope_args, tmp_path / "old") == 0
    assert (
        command("publish", *scope_args, "--jdbc-url", url),
        command("republish", *scope_args),
    ) == (0, 0)
    assert (
        command("promote", *lake_args, "dew_point_2m"),
        command("migrate-nan", *new_variable_args),
    ) == (0, 0)
    assert command("export", *new_variable_args, url, *date_args) == 0
    exported_df = Database(url).read_observations(spark)
    assert collect_rows(exported_df, "timestamp", "humidity_pct", "dew_point_c") == [
        (at(1), 50.0, None)
    ]


def test_reports_unknown_target_and_reversed_date_range(
    command, lake_options, caplog, capsys
):
    options = [*lake_options[0], *lake_options[1]]
    assert command("prepare", *options, "--targets", "aldr") == 0
    assert "No catalog location is a target" in caplog.text
    with pytest.raises(SystemExit):
        command("prepare", *options, "--dates", "2026-03-15", "2026-03-14")
    assert "FIRST is after LAST" in capsys.readouterr().err


def test_runs_query_by_name(command, data_dirs, capsys):
    assert command("query", "quality_metrics", "--data", data_dirs["sf0.001"]) == 0
    assert "locations_loaded" in capsys.readouterr().out

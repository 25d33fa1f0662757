"""Tests for query plan properties that affect performance at scale."""

import re
from datetime import timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from isohyet import session
from isohyet.operators import documents, locations, series, water
from isohyet.queries import (
    analytics,
    climate,
    climate_sql,
    monitoring,
    monitoring_sql,
    stages,
    stages_sql,
)
from isohyet.sources.inputs import read_table, read_tables
from tests.support import (
    assert_same_rows,
    at,
    make_fact_df,
    make_reading,
    collect_rows,
    run_sql,
)


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_prunes_unused_columns(spark, data_dirs, plan):
    plan_text = plan(analytics.heavy_rain_events(spark, data_dirs["sf0.01"]))
    assert (
        "ReadSchema: struct<location_id:string,timestamp:timestamp,precipitation_mm:double>"
        in plan_text
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (analytics.extreme_events, "GreaterThan(temperature_c,35.0)"),
        (analytics.observation_slice, "LessThan(timestamp"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dirs, plan, query, pushed):
    assert pushed in plan(query(spark, data_dirs["sf0.01"]))


def test_bronze_to_silver_parses_json_once_without_shuffle(spark, data_dirs, plan):
    validated_df = documents.validate_documents(
        read_table(spark, data_dirs["sf0.01"], "bronze_documents")
    )
    plan_text = plan(
        documents.silver_rows(validated_df.filter(documents.is_silver_eligible()))
    )
    assert (
        plan_text.count("parseJson") == 1
        and "Exchange" not in plan_text
        and "Python" not in plan_text
    )


def test_partial_aggregation_precedes_shuffle_when_broadcast_is_disabled(
    spark, data_dirs, plan, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_text = plan(analytics.daily_summary(spark, data_dirs["sf0.01"]))
    scan_stage = plan_text[: plan_text.index("hourly_observations")].rpartition(
        "Exchange"
    )[2]
    assert "partial_avg" in scan_stage and "Broadcast" not in plan_text


@pytest.mark.parametrize(
    "operator",
    [series.observation_gaps, series.stuck_readings, water.rolling_rainfall_peaks],
)
def test_readings_are_partitioned_by_location_and_date(
    spark, data_dirs, plan, operator
):
    plan_text = plan(
        operator(read_table(spark, data_dirs["sf0.01"], "hourly_observations"))
    )
    assert re.match(
        r" hashpartitioning\(location_id#\d+, date#",
        plan_text.rpartition("Exchange")[2],
    )


@pytest.mark.parametrize(
    "operator",
    [series.observation_gaps, series.stuck_readings, series.fill_missing_temperatures],
)
def test_sort_parallelism_scales_with_row_count(spark, plan, monkeypatch, operator):
    num_tasks = spark.sparkContext.defaultParallelism + 9
    hours = [step + step // 50 for step in range(10 * num_tasks)]
    fact_df = make_fact_df(
        spark,
        [
            make_reading("a", hour, temperature_c=hour // 30 if hour % 17 else None)
            for hour in hours
        ],
    )
    expected = collect_rows(operator(fact_df))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    repartitioned_df = operator(fact_df)
    assert re.search(
        rf"hashpartitioning\(location_id#\d+, date#\d+, {num_tasks}\)",
        plan(repartitioned_df),
    )
    assert expected and collect_rows(repartitioned_df) == expected


def test_uses_salted_join_when_dimension_exceeds_broadcast_limit(
    spark, data_dirs, plan, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df, dimension_df = read_tables(
        spark, data_dirs["awkward"], "hourly_observations", "locations"
    )
    salted_df = locations.join_skewed(fact_df, dimension_df, broadcast_bytes=10)
    assert "Broadcast" not in (plan_text := plan(salted_df)) and "salt" in plan_text
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(locations.join_skewed(fact_df, dimension_df)),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            stages.resume_stopped_runs, stages_sql.RESUME_STOPPED_RUNS, id="resume"
        ),
        pytest.param(
            monitoring.fill_missing_temperatures,
            monitoring_sql.FILL_MISSING_TEMPERATURES,
            id="fill",
        ),
        pytest.param(
            climate.regional_heat_events, climate_sql.REGIONAL_HEAT_EVENTS, id="events"
        ),
    ],
)
def test_results_are_independent_of_spark_config(
    spark, data_dirs, settings, query, statement
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(
        collect_rows(query(spark, data_dirs["awkward"])),
        collect_rows(run_sql(data_dirs["awkward"], statement)),
    )


def test_aqe_splits_skewed_partition_when_dimension_is_not_broadcast(spark, settings):
    aqe_config = {
        "advisoryPartitionSizeInBytes": "64k",
        "skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    settings(
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_config.items()}
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = spark.range(90_000, numPartitions=6).selectExpr(
        "string(if(id % 3 = 0, 0, id % 997)) AS location_id", "rand(1) AS x"
    )
    joined_df = locations.with_location(
        fact_df,
        spark.range(997).selectExpr("string(id) AS location_id", "'Name' AS name"),
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_rolling_totals_of_per_second_readings_run_in_linear_time(spark):
    start_epoch = int((at(0) - at(0).replace(1970, 1, 1)).total_seconds())
    readings_df = spark.range(start_epoch, start_epoch + 3 * 86400).select(
        lit("mast").alias("location_id"),
        timestamp_seconds("id").alias("timestamp"),
        lit(0.25).alias("precipitation_mm"),
    )
    peaks = collect_rows(
        water.rolling_rainfall_peaks(readings_df), "peak_24h_mm", "peak_end"
    )
    assert peaks == [(86400 * 0.25, at(24) - timedelta(seconds=1))]


def test_rolling_totals_sort_parallelism_scales_with_row_count(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    readings = [
        make_reading(str(site), hour, precipitation_mm=1.5)
        for site in range(num_tasks)
        for hour in range(20, 30)
    ]
    peaks_df = water.rolling_rainfall_peaks(make_fact_df(spark, readings))
    assert re.search(
        rf"hashpartitioning\(location_id#\d+, date#\d+, {num_tasks}\)", plan(peaks_df)
    )
    assert (
        collect_rows(peaks_df, "peak_24h_mm", "peak_end")
        == [(15.0, at(29))] * num_tasks
    )


def test_materialize_writes_to_shared_folder(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        session.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cleanup_deletes_only_temporary_results(spark):
    retained_df = session.materialize(spark.range(3))
    with session.short_lived_results(spark) as materialize:
        files = [
            Path(urlsplit(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)

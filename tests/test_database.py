"""Tests for the JDBC export and daily load, using an in-process embedded Derby database."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from isohyet.errors import GateError
from isohyet.operators.missing import without_nan
from isohyet.sources.database import Database
from isohyet.sources.inputs import read_tables
from tests.lakes import findings
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    make_catalog_df,
    day,
    make_fact_df,
    location,
    make_reading,
    collect_rows,
)


@pytest.fixture
def database(tmp_path):
    return Database(f"jdbc:derby:{tmp_path}/database;create=true", connections=3)


def temperatures(spark, database):
    return collect_rows(database.read_observations(spark), "timestamp", "temperature_c")


def readings(spark, temperature, hours):
    return make_fact_df(
        spark, [make_reading("a", hour, temperature_c=temperature) for hour in hours]
    )


def test_export_is_idempotent_and_copies_only_known_locations(
    spark, data_dirs, database
):
    locations_df, fact_df = read_tables(
        spark, data_dirs["awkward"], "locations", "hourly_observations"
    )
    for _ in range(2):
        database.export(locations_df, fact_df)
    assert collect_rows(database.read_locations(spark)) == collect_rows(locations_df)
    expected_df = without_nan(fact_df).join(locations_df, "location_id", "left_semi")
    assert_same_rows(
        *[
            collect_rows(df.drop("ingested_at"))
            for df in (database.read_observations(spark), expected_df)
        ]
    )


def test_daily_export_overwrites_only_its_date_and_failed_export_rolls_back(
    spark, database
):
    database.export(make_catalog_df(spark, "a"), readings(spark, 1.0, [23, 24, 47, 48]))
    database.export(
        make_catalog_df(spark, "a"), readings(spark, 2.0, [0, 30]), dates=[day(1)]
    )
    expected = [(at(23), 1.0), (at(30), 2.0), (at(48), 1.0)]
    assert temperatures(spark, database) == expected
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.export(
            make_catalog_df(spark, location("a", name="Renamed")),
            readings(spark, 3.0, [5, 5]),
        )
    assert (
        temperatures(spark, database),
        collect_rows(database.read_locations(spark), "name"),
    ) == (expected, [("A",)])


def test_export_in_non_utc_time_zone_preserves_timestamps_or_raises(spark, database):
    jvm_time_zone = spark._jvm.java.util.TimeZone
    dst_day_start_hour = 24 * (date(2026, 3, 8) - DAY).days
    original_zone = jvm_time_zone.getDefault()
    hours_around_dst = [dst_day_start_hour + 0.5 * step + 1e-6 for step in range(20)]
    try:
        jvm_time_zone.setDefault(jvm_time_zone.getTimeZone("Asia/Kathmandu"))
        database.export(
            make_catalog_df(spark, "a"), readings(spark, 1.0, hours_around_dst)
        )
        jvm_time_zone.setDefault(jvm_time_zone.getTimeZone("America/New_York"))
        database.export(
            make_catalog_df(spark, "a"), readings(spark, 1.0, [0, 23]), dates=[DAY]
        )
        # The embedded database uses the JVM's default time zone, so it cannot store timestamps in that zone's DST gap.
        with pytest.raises(GateError, match="run it in UTC"):
            database.export(
                make_catalog_df(spark, "a"), readings(spark, 2.0, hours_around_dst)
            )
        assert temperatures(spark, database) == [
            (at(hour), 1.0) for hour in [*hours_around_dst, 0, 23]
        ]
    finally:
        jvm_time_zone.setDefault(original_zone)


@pytest.mark.parametrize("faulty_writes", [1, 100])
def test_export_detects_duplicate_rows_from_task_retries(
    spark, database, monkeypatch, faulty_writes
):
    original_jdbc = DataFrameWriter.jdbc
    written_tables = []

    def write_with_duplicates(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        written_tables.append(table)
        if len(written_tables) <= faulty_writes:
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    source_dfs = make_catalog_df(spark, "a"), make_fact_df(
        spark, [make_reading("a", 0)]
    )
    if faulty_writes == 1:
        database.export(*source_dfs)
        assert (
            database.read_locations(spark).count(),
            database.read_observations(spark).count(),
        ) == (1, 1)
    else:
        with pytest.raises(GateError):
            database.export(*source_dfs)

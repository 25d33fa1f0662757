from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from isohyet.errors import WriteConflictError
from isohyet.sources.table import Table, unused_folders
from tests.support import DAY, at, day, make_df, collect_rows

SCHEMA = {"key": "string", "date": "date", "value": "int"}


def rows(spark, *records):
    return make_df(
        spark, SCHEMA, [dict(zip(SCHEMA, row, strict=True)) for row in records]
    )


@pytest.fixture(params=["day", "month"])
def table(spark, tmp_path, request):
    seeded_table = Table(
        spark, str(tmp_path), SCHEMA, ["key", "date"], "date", request.param
    )
    seeded_table.overwrite(
        rows(spark, ("a", DAY, 1), ("b", DAY, 2), ("a", day(1), 3), ("a", day(40), 4))
    )
    return seeded_table


def test_reading_unwritten_table_returns_no_rows_and_creates_no_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA, ["key"], "date")
    assert (table.read().dtypes, table.read([DAY]).count()) == (list(SCHEMA.items()), 0)
    assert not (tmp_path / "new").exists()


def test_read_prunes_partitions_by_date(table):
    assert collect_rows(table.read([DAY]), "value") == [(1,), (2,)]
    assert collect_rows(table.read([day(5)], span="month"), "value") == [
        (1,),
        (2,),
        (3,),
    ]
    assert len(table.read([day(40)]).inputFiles()) == 1


def test_replace_preserves_other_keys_and_does_not_rewrite_other_partitions(
    spark, table
):
    original_files = table.read([day(40)]).inputFiles()
    updates_df = rows(spark, ("a", DAY, 10))
    table.replace([DAY], updates_df.select("key", "date"), updates_df)
    assert collect_rows(table.read(), "value") == [(2,), (3,), (4,), (10,)]
    assert table.read([day(40)]).inputFiles() == original_files


def test_emptied_partition_is_dropped_and_files_are_listed_as_unused_but_not_deleted(
    table,
):
    snapshot_df = table.read()
    table.rewrite([day(40)], lambda df: df.filter("false"))
    assert (table.read().count(), snapshot_df.count()) == (3, 4)
    replaced_dir, empty_write_dir = map(Path, unused_folders(table.folder))
    assert pq.read_table(next(replaced_dir.glob("*.parquet")), partitioning=None)[
        "value"
    ].to_pylist() == [4]
    assert empty_write_dir.name.startswith("00000002-") and not list(
        empty_write_dir.rglob("*.parquet")
    )


def test_failed_write_leaves_table_unchanged(table):
    original_rows = collect_rows(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(
            None,
            lambda df: df.filter(assert_true(col("value") < 4, "stopped").isNull()),
        )
    assert collect_rows(table.read()) == original_rows


@pytest.mark.parametrize(("dates", "stray_date"), [([DAY], day(40)), (None, None)])
def test_rewrite_rejects_rows_outside_target_partitions(
    spark, table, dates, stray_date
):
    with pytest.raises(ValueError, match="Rows for"):
        table.rewrite(dates, lambda df: df.union(rows(spark, ("x", stray_date, 0))))
    assert table.version().number == 1


def test_concurrent_commit_raises_write_conflict(spark, table):
    def commit_concurrent_write(df):
        Table(spark, table.path, SCHEMA, ["key"], "date").overwrite(
            rows(spark, ("other", DAY, 0))
        )
        return df

    with pytest.raises(WriteConflictError):
        table.rewrite([DAY], commit_concurrent_write)
    assert collect_rows(table.read()) == [("other", DAY, 0)]


def test_existing_table_preserves_partition_granularity(spark, table):
    reopened_table = Table(spark, table.path, SCHEMA, ["key"], "date", "year")
    reopened_table.rewrite([DAY], lambda df: df)
    assert reopened_table.version().folders.keys() == table.version(1).folders.keys()


def test_schema_evolution_allows_adding_but_not_dropping_columns(spark, table):
    evolved_table = Table(
        spark, table.path, SCHEMA | {"extra": "double"}, ["key"], "date"
    )
    evolved_table.rewrite([day(40)], lambda df: df.withColumn("extra", lit(0.5)))
    assert collect_rows(evolved_table.read(), "value", "extra") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0.5),
    ]
    with pytest.raises(ValueError, match="extra"):
        table.rewrite([day(40)], lambda df: df)


def test_silver_files_are_sorted_by_batch_and_timestamp_with_nulls_last(spark, lake):
    lake = lake.reopened(buckets=1)
    expected = [("a", at(0)), ("a", at(30)), ("a", None), ("b", at(1))]
    reversed_rows = [
        {"location_id": key, "business_date": DAY, "timestamp": time}
        for key, time in expected[::-1]
    ]
    lake.silver.overwrite(make_df(spark, lake.silver.schema, reversed_rows))
    (file,) = Path(lake.silver.path).glob("data/*/period=2026-03-14/bucket=0/*.parquet")
    arrow_table = pq.read_table(file, partitioning=None)
    assert [
        collect_rows(arrow_table.slice(index, 1), "location_id", "timestamp")[0]
        for index in range(4)
    ] == expected

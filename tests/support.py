"""Test data builders and assertion helpers. All locations and readings in the tests are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isohyet import schemas
from isohyet.sources.inputs import INPUT_TABLES
from isohyet.sources.table import Table

NAN = float("nan")
DAY = date(2026, 3, 14)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(hours: float, base_date: date = DAY) -> datetime:
    """Return the naive UTC datetime ``hours`` after midnight on ``base_date``, comparable with ``collect_rows`` output."""
    return datetime(base_date.year, base_date.month, base_date.day) + timedelta(
        hours=hours
    )


def location(
    location_id: str, latitude: float = 10.0, longitude: float = 20.0, **attributes
) -> dict:
    defaults = {
        "location_id": location_id,
        "name": location_id.title(),
        "timezone": "UTC",
        "country": "Testland",
    }
    return (
        defaults
        | {"latitude": latitude, "longitude": longitude, "elevation": 5.0}
        | attributes
    )


def make_reading(location_id: str, hours: float, **measures) -> dict:
    return {"location_id": location_id, "timestamp": at(hours), **measures}


def hourly(
    business_date: date = DAY, hours: Iterable[float] = range(24), **series
) -> dict:
    """Build the parallel hourly arrays of a response. A scalar value is repeated for every timestamp."""
    times = [at(hour, business_date).isoformat(timespec="minutes") for hour in hours]
    series = {"temperature_2m": 20.0, "pressure_msl": 1000.0} | series
    arrays = {
        name: values if isinstance(values, list) else [values] * len(times)
        for name, values in series.items()
    }
    return {"time": times} | arrays


def upload(
    upload_id: int, location_id: str, business_date: date, content: dict | str
) -> dict:
    """Build an upload record from hourly arrays or a raw body. Higher ids get later ``uploaded_at`` timestamps."""
    body = (
        content
        if isinstance(content, str)
        else json.dumps({"response": {"hourly": content}})
    )
    batch_key = {"location_id": location_id, "business_date": business_date}
    return {
        "upload_id": upload_id,
        **batch_key,
        "uploaded_at": at(100 + upload_id),
        "body": body,
    }


def make_arrow_table(schema: schemas.Schema, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_fact_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.observations(), rows)


def make_catalog_df(spark: SparkSession, *locations: str | dict) -> DataFrame:
    return make_df(
        spark,
        schemas.LOCATIONS,
        [location(row) if isinstance(row, str) else row for row in locations],
    )


def write_tables(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``directory`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


class Stopped(Exception):
    """Simulates a process crash."""


def fail_before_commit(table: Table):
    """Return a context in which table writes fail after writing data files but before committing the version."""
    return mock.patch.object(table, "_commit", side_effect=Stopped)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting timestamps to naive UTC."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if getattr(value, "tzinfo", None)
            else value
        )

    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(to_naive_utc, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values, strict=True), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value)
        for value in row
        if value is None or not isinstance(value, float)
    ]
    return non_float_key, [
        round(value, 6) if value == value else math.inf
        for value in row
        if isinstance(value, float)
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal in any order, tolerating floating-point error from summation order."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"\n{actual_row} instead of\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match. A vectorised version of ``assert_same_rows`` for full tables."""
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        np.testing.assert_array_equal(
            actual_col.is_null(),
            expected_col.is_null(),
            err_msg=f"nulls of {field.name}",
        )
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        matches = actual_col == expected_col
        if field.type == pa.float64():
            matches |= (
                np.abs(actual_col - expected_col)
                <= 1e-9 * np.maximum(np.abs(expected_col), 1)
            ) | (np.isnan(actual_col) & np.isnan(expected_col))
        assert (
            matches.all()
        ), f"{field.name}: {actual_col[~matches][:5]} instead of {expected_col[~matches][:5]}"

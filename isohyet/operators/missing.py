"""Null and NaN handling for missing measure values."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from isohyet.variables import MEASURE_RANGES

MissingValueMode = Literal["null", "nan", "stored"]

_MISSING_SQL_TEMPLATES = {
    "null": "nanvl(`{}`, NULL)",
    "nan": "coalesce(`{}`, double('NaN'))",
    "stored": "`{}`",
}


def normalize_missing_sql(column: str, missing: MissingValueMode) -> str:
    """Return a SQL expression that converts a double column's missing values to the given representation."""
    if missing not in _MISSING_SQL_TEMPLATES:
        raise ValueError(f"missing must be 'null' or 'nan', not {missing!r}")
    return _MISSING_SQL_TEMPLATES[missing].format(column)


def normalize_missing(rows: DataFrame, missing: MissingValueMode) -> DataFrame:
    """Normalize the representation of missing values in all double columns.

    With 'null', aggregations ignore missing values. With 'nan', a single missing value makes the daily mean or total
    NaN, which exceeds every upper threshold. 'stored' leaves nulls and NaNs unchanged. Use 'nan' and 'stored' only to
    reproduce results from systems that store NaN.
    """
    return rows.selectExpr(
        *[
            (
                f"{normalize_missing_sql(name, missing)} AS `{name}`"
                if sql_type == "double"
                else f"`{name}`"
            )
            for name, sql_type in rows.dtypes
        ]
    )


def without_nan(rows: DataFrame) -> DataFrame:
    return normalize_missing(rows, "null")


def nullify_out_of_range(observations: DataFrame) -> DataFrame:
    """Replace values outside their measure's valid range with null."""
    return observations.withColumns(
        {
            name: when(col(name).between(*bounds), col(name))
            for name, bounds in MEASURE_RANGES.items()
        }
    )

"""Readers for stores with one file per location and business date: ``location=<id>/<yyyy>/<yyyymmdd>.<extension>``.

These stores have too many files for Spark's built-in listing, which also skips empty files, so the location folders
are listed and read on the executors. The batch key is derived from the file path, regardless of the file's content.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isohyet import schemas
from isohyet.functions.keys import key_date, extract_location_id
from isohyet.functions.numbers import whole_number
from isohyet.functions.times import date_in
from isohyet.schemas import BATCH_KEY
from isohyet.session import configure_session
from isohyet.sources import task_files
from isohyet.sources.files import Folder
from isohyet.variables import VARIABLES, Variable


def _list_pair_files(
    spark: SparkSession,
    uri: str,
    extension: str,
    dates: Sequence[date] | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """List the ``path``, ``modified`` time and batch key of the matching files without opening them."""
    seed_df = configure_session(spark).range(1, numPartitions=1)
    folders_df = seed_df.mapInArrow(
        partial(task_files.find_folders, uri, "location="), "path string"
    )
    repartitioned_df = folders_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files_df = repartitioned_df.mapInArrow(
        partial(task_files.list_files, uri), "path string, modified timestamp"
    )
    files_df = files_df.withColumns(
        {
            "location_id": extract_location_id(col("path")),
            "business_date": key_date(col("path")),
        }
    )
    date_filter = (
        isnotnull("business_date") if dates is None else date_in("business_date", dates)
    )
    files_df = files_df.where(col("path").endswith(f".{extension}") & date_filter)
    return (
        files_df
        if targets is None
        else files_df.join(targets, "location_id", "left_semi")
    )


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON documents as uploads. A zero-byte file yields a document with an empty body."""
    uri = Folder(spark, path).uri
    files_df = _list_pair_files(spark, uri, "json")
    output_schema = schemas.to_ddl(dict(files_df.dtypes) | {"content": "binary"})
    return files_df.mapInArrow(
        partial(task_files.add_content, uri), output_schema
    ).select(
        shiftrightunsigned(xxhash64("path", "modified"), 1).alias("upload_id"),
        *BATCH_KEY,
        col("modified").alias("uploaded_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def read_silver_folder(
    spark: SparkSession,
    path: str,
    dates: Sequence[date] | None = None,
    targets: DataFrame | None = None,
    variables: Sequence[Variable] = VARIABLES,
) -> DataFrame:
    """Read a folder of Parquet batches into the Silver schema, optionally filtered by date and location.

    A measure may be an integer in one file, a double in another and missing from a third. Empty files yield no rows.
    """
    schema = schemas.silver(variables)
    int_columns = [name for name, sql_type in schema.items() if sql_type == "int"]
    widened_schema = StructType.fromDDL(
        schemas.to_ddl(schema | dict.fromkeys(int_columns, "double"))
    )
    uri = Folder(spark, path).uri
    files_df = _list_pair_files(spark, uri, "parquet", dates, targets).select(
        *BATCH_KEY, "path"
    )
    df = files_df.mapInArrow(
        partial(task_files.read_parquet, uri, to_arrow_schema(widened_schema)),
        widened_schema,
    )
    return df.withColumns({name: whole_number(col(name)) for name in int_columns})

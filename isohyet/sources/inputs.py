"""Batch and streaming readers for external input data. All reads use an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from isohyet import schemas
from isohyet.schemas import Schema
from isohyet.session import configure_session

INPUT_TABLES = {
    "location_catalog": schemas.LOCATIONS,
    "locations": schemas.LOCATIONS,
    "run_requests": schemas.RUN_REQUESTS,
    "archive_responses": schemas.ARCHIVE_CALLS,
    "bronze_documents": schemas.UPLOADS,
    "raw_readings": schemas.RAW_READINGS,
    "silver_observations": schemas.silver(),
    "hourly_observations": schemas.observations(),
}

# Maximum total size of the input files in a micro-batch. Remaining files are deferred to the next one.
MAX_BATCH_BYTES = 256 * 2**30

_CATALOG_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return (
        configure_session(spark)
        .read.schema(schemas.to_ddl(INPUT_TABLES[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream files from a landing folder. Each file is read once, so a correction needs a new file name."""
    reader = (
        configure_session(spark)
        .readStream.schema(schemas.to_ddl(schema))
        .option("maxBytesPerTrigger", max_batch_bytes)
    )
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    return reader.option("maxFileAge", "36500d").load(path, file_format)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream. Uses a glob because Spark's file source rejects a plain single-file path."""
    return stream_files(
        spark,
        f"{data_dir}/{{{name}.parquet}}",
        INPUT_TABLES[name],
        "parquet",
        max_batch_bytes,
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the location catalog from CSV with a header, JSON Lines or, for any other extension, Parquet."""
    extension = path.rstrip("/").rpartition(".")[2]
    file_format = extension if extension in _CATALOG_OPTIONS else "parquet"
    return spark.read.load(
        path,
        file_format,
        schemas.to_ddl(schemas.LOCATIONS),
        **_CATALOG_OPTIONS[file_format],
    )

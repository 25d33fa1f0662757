"""Queries over run requests: target dates and locations, missing partitions and dry-run metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isohyet.functions import keys, times
from isohyet.operators import partitions
from isohyet.operators.constraints import enforce_location_constraints
from isohyet.schemas import BATCH_KEY
from isohyet.sources.inputs import read_catalog, read_table, read_tables


def _read_requests_and_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "run_requests", "location_catalog")


def _read_bronze_and_silver(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "bronze_documents", "silver_observations")


def location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the location catalog, validating that IDs are unique and required attributes are present."""
    return enforce_location_constraints(
        read_catalog(spark, f"{data_dir}/location_catalog.parquet")
    )


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run request's business date from its logical time."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return requests_df.select(
        "run_id",
        "logical_time",
        times.business_date("logical_time").alias("business_date"),
    )


def target_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog locations targeted by each run request, in order."""
    return partitions.resolve_target_locations(
        *_read_requests_and_catalog(spark, data_dir)
    )


def expected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze and Silver object keys that each requested run must produce."""
    return partitions.get_expected_partitions(
        *_read_requests_and_catalog(spark, data_dir)
    )


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze document's object key and the Silver key derived from it."""
    batch_keys_df = (
        read_table(spark, data_dir, "bronze_documents").select(*BATCH_KEY).distinct()
    )
    bronze_key_col = col("bronze_key")
    return batch_keys_df.withColumn(
        "bronze_key", keys.bronze_key(*map(col, BATCH_KEY))
    ).withColumn(
        "silver_key",
        keys.silver_key(
            keys.extract_location_id(bronze_key_col), keys.key_date(bronze_key_col)
        ),
    )


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected partitions missing from Bronze or Silver for each run request."""
    bronze_df, silver_df = _read_bronze_and_silver(spark, data_dir)
    return partitions.find_missing_partitions(
        *_read_requests_and_catalog(spark, data_dir),
        {"bronze": bronze_df, "silver": silver_df},
    )


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze partitions that have not yet been processed into Silver."""
    return partitions.find_pending_partitions(*_read_bronze_and_silver(spark, data_dir))


def run_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stage at which each requested run would stop and its skipped, prepared and rejected counts."""
    return partitions.dry_run(
        *_read_requests_and_catalog(spark, data_dir),
        *_read_bronze_and_silver(spark, data_dir),
    )

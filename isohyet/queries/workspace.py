"""Scratch lakes for running queries. They use the standard lake layout regardless of input size."""

from pyspark.sql import SparkSession

from isohyet.plans.importing import import_tables
from isohyet.session import new_scratch_path
from isohyet.sources.inputs import read_table
from isohyet.sources.lake import Lake


def create_lake_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lake:
    """Create a scratch lake populated with the given input tables."""
    lake = create_empty_lake(spark)
    import_tables(
        lake, **{name: read_table(spark, data_dir, name) for name in table_names}
    )
    return lake


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))

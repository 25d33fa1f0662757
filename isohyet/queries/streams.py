"""Queries that run a streaming job over an entire input table, in micro-batches of ``max_batch_bytes``."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.queries.workspace import create_empty_lake
from isohyet.schemas import OBSERVATION_KEY
from isohyet.sources.inputs import MAX_BATCH_BYTES, read_table, stream_table
from isohyet.streaming.alerts import AlertStream
from isohyet.streaming.ingest import IngestStream
from isohyet.streaming.readiness import ReadinessStream
from isohyet.streaming.summaries import DailySummaryStream, HeatwaveStream
from isohyet.variables import MEASURE_NAMES


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_catalog")


def incremental_ingest(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream uploads into Silver and Gold. Return the fact table with each row's source upload ID."""
    job = IngestStream(create_empty_lake(spark), _catalog(spark, data_dir))
    job.start(
        stream_table(spark, data_dir, "bronze_documents", max_batch_bytes)
    ).awaitTermination()
    return job.observations_with_lineage().select(
        *OBSERVATION_KEY, "business_date", "upload_id", *MEASURE_NAMES
    )


def stream_date_readiness(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Check streamed uploads against the catalog. Return whether and when each business date became complete."""
    job = ReadinessStream(create_empty_lake(spark), _catalog(spark, data_dir))
    job.start(
        stream_table(spark, data_dir, "bronze_documents", max_batch_bytes)
    ).awaitTermination()
    return job.dates.read()


def stream_extreme_alerts(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Detect extreme weather in a stream of unvalidated readings. Return one alert per location, day and event type."""
    job = AlertStream(create_empty_lake(spark), _catalog(spark, data_dir))
    job.start(
        stream_table(spark, data_dir, "raw_readings", max_batch_bytes)
    ).awaitTermination()
    return job.alerts.read()


def stream_daily_summary(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Aggregate streamed observations into a daily summary table and return it."""
    job = DailySummaryStream(create_empty_lake(spark))
    job.start(
        stream_table(spark, data_dir, "hourly_observations", max_batch_bytes)
    ).awaitTermination()
    return job.days.read().drop("temp_sum")


def stream_heatwaves(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Detect and store heatwaves from streamed observations. Return those still valid after the last micro-batch."""
    job = HeatwaveStream(create_empty_lake(spark))
    job.start(
        stream_table(spark, data_dir, "hourly_observations", max_batch_bytes)
    ).awaitTermination()
    return job.heatwaves.read()

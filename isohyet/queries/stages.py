"""Queries that run the collect, prepare and publish stages, alone or in sequence, against recorded API responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from isohyet.functions.times import date_in, instant, parse_utc_timestamp, utc_date
from isohyet.operators.documents import parse_envelopes
from isohyet.operators.locations import with_location
from isohyet.operators.missing import without_nan
from isohyet.operators.partitions import collect_distinct_dates
from isohyet.operators.summaries import compute_control_totals, aggregate_daily
from isohyet.plans import corrections, workflows
from isohyet.plans.collect import collect
from isohyet.plans.prepare import prepare
from isohyet.plans.publish import publish
from isohyet.plans.run import Run, StageReport, get_business_date, start_run
from isohyet.queries.workspace import create_lake_with_tables
from isohyet.schemas import LOCATION_DAY_KEY, BATCH_KEY
from isohyet.sources.archive import RecordedArchive
from isohyet.sources.inputs import read_table
from isohyet.sources.table import Table

_STAGED = ("bronze_documents", "silver_observations")
_GOLD = ("locations", "hourly_observations")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_catalog")


def _archive(spark: SparkSession, data_dir: str) -> RecordedArchive:
    return RecordedArchive(read_table(spark, data_dir, "archive_responses"))


def _start_run_for_stored_dates(
    spark: SparkSession, data_dir: str, *tables: str
) -> Run:
    return start_run(
        create_lake_with_tables(spark, data_dir, *tables), _catalog(spark, data_dir)
    )


def _start_run_for_recorded_dates(
    spark: SparkSession, data_dir: str, *tables: str
) -> Run:
    dates = collect_distinct_dates(_archive(spark, data_dir).calls)
    return start_run(
        create_lake_with_tables(spark, data_dir, *tables),
        _catalog(spark, data_dir),
        dates=dates,
        run_id="replay",
    )


def _read_stage_output(table: Table, report: StageReport) -> DataFrame:
    output_df = table.read(report.tallies).join(
        report.delivered, BATCH_KEY, "left_semi"
    )
    return output_df.withColumn(
        "date_ready", date_in("business_date", report.gate.ready)
    )


def collect_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded dates into Bronze. Return the new envelopes and whether their date is now complete."""
    run = _start_run_for_recorded_dates(spark, data_dir, "bronze_documents")
    report = collect(run, _archive(spark, data_dir))
    return parse_envelopes(_read_stage_output(run.lake.bronze, report)).select(
        *BATCH_KEY,
        "location_name",
        "latitude",
        "longitude",
        "dataset",
        "run_id",
        parse_utc_timestamp(col("fetched_at")).alias("fetched_at"),
        "readings",
        "date_ready",
    )


def prepare_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all complete Bronze dates. Return the new Silver rows and whether their date is now complete."""
    run = _start_run_for_stored_dates(spark, data_dir, *_STAGED)
    return _read_stage_output(run.lake.silver, prepare(run))


def publish_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all complete Silver dates. Return the main metrics from the refreshed daily summary."""
    run = _start_run_for_stored_dates(spark, data_dir, "silver_observations", *_GOLD)
    publish(run)
    return run.lake.daily_summary.read().select(
        *LOCATION_DAY_KEY,
        "location_name",
        "country",
        "avg_temp_c",
        "min_temp_c",
        "max_temp_c",
        "total_precip_mm",
        "max_wind_kmh",
        "hourly_records",
        "valid_temp_records",
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    logical_time: datetime = datetime(2026, 2, 1, 5, 30, tzinfo=UTC),
) -> DataFrame:
    """Run all stages for the day before ``logical_time``. Return each location's time range and that day's metrics."""
    lake = create_lake_with_tables(spark, data_dir, *_GOLD)
    workflows.daily_run(
        lake, _catalog(spark, data_dir), _archive(spark, data_dir), logical_time
    )
    is_business_date = utc_date("timestamp") == get_business_date(logical_time)
    daily_metrics = {
        "day_rows": count_if(is_business_date),
        "day_avg_temp_f": avg(when(is_business_date, col("temperature_f"))),
        "day_precip_mm": F.sum(when(is_business_date, col("precipitation_mm"))),
    }
    totals_df = with_location(
        compute_control_totals(lake.observations.read(), **daily_metrics),
        lake.locations.read(),
    )
    return totals_df.select(
        "location_id",
        "location_name",
        "first_record",
        "last_record",
        "total_hours",
        *daily_metrics,
    )


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all recorded dates through every stage in a single run. Return the progress of each date."""
    run = _start_run_for_recorded_dates(spark, data_dir, *_GOLD)
    return workflows.run_all_stages(run, _archive(spark, data_dir)).progress()


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending Bronze and Silver batches into Gold. Return daily aggregates with this run's loaded row counts."""
    run = _start_run_for_stored_dates(spark, data_dir, *_STAGED, *_GOLD)
    workflows.resume(run)
    return aggregate_daily(
        run.lake.observations.read(),
        hourly_records=count("*"),
        loaded_records=count_if(col("ingested_at") == instant(run.started_at)),
        avg_temp_c=avg("temperature_c"),
        total_precip_mm=F.sum("precipitation_mm"),
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold from Bronze alone. Return the batch and row counts recorded by each stage."""
    run = _start_run_for_stored_dates(spark, data_dir, "bronze_documents")
    workflows.resume(run)
    return run.lake.stages().select("stage", "targets", "batches", "rows")


def onboard_new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored history of catalog locations missing from Gold. Return their attributes and control totals."""
    lake = create_lake_with_tables(spark, data_dir, *_STAGED, *_GOLD)
    loaded_df = workflows.onboard_new_locations(
        lake, _catalog(spark, data_dir)
    ).published.delivered
    onboarded_df = lake.locations.read().join(loaded_df, "location_id", "left_semi")
    return onboarded_df.join(
        compute_control_totals(lake.observations.read()), "location_id"
    ).select(
        "location_id",
        "name",
        "country",
        "timezone",
        "first_record",
        "last_record",
        "total_hours",
        "avg_temp_c",
        "total_precip_mm",
    )


def reprocess_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess re-uploaded documents into Silver and Gold. Return Silver with the reprocessed batches flagged."""
    run = _start_run_for_stored_dates(spark, data_dir, *_STAGED, *_GOLD)
    correction_report, _ = corrections.reprocess_corrections(run)
    reprocessed_df = correction_report.delivered.withColumn("reprocessed", lit(True))
    return (
        without_nan(run.lake.silver.read())
        .join(reprocessed_df, BATCH_KEY, "left")
        .fillna({"reprocessed": False})
    )

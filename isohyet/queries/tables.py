"""Queries that write, maintain and export tables: Silver, the Gold dimension and fact, and the derived tables."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, when, zeroifnull

from isohyet import schemas
from isohyet.functions.times import timestamp_in_dates
from isohyet.operators import extremes, merge, summaries
from isohyet.operators.constraints import enforce_location_constraints
from isohyet.operators.missing import without_nan
from isohyet.operators.series import number_batch_rows
from isohyet.plans import publish, serve
from isohyet.plans.importing import import_tables
from isohyet.plans.load import load_batches, upsert_location_dimension
from isohyet.plans.prepare import overwrite_silver_batches
from isohyet.plans.run import start_run
from isohyet.queries.workspace import create_empty_lake, create_lake_with_tables
from isohyet.schemas import LOCATION_DAY_KEY, BATCH_KEY
from isohyet.session import run_concurrently, materialize
from isohyet.sources.database import Database, get_session_database
from isohyet.sources.inputs import read_table, read_tables
from isohyet.sources.sql_catalog import describe_gold, range_coverage, register_gold
from isohyet.sources.table import Extent, Table

LOADED_AT = datetime(2026, 1, 13, 6, tzinfo=UTC)


class _CorrectionResult(NamedTuple):
    """The fact table before and after loading pending Silver batches, and the time ranges of the accepted batches."""

    before: DataFrame
    after: DataFrame
    silver: DataFrame
    ranges: DataFrame

    def after_on(self, extent: Extent) -> DataFrame:
        """Filter the post-load fact table to the extent's dates. The predicate is pushed down to the scan."""
        return self.after.filter(timestamp_in_dates("timestamp", extent.dates))


def _compute_correction(spark: SparkSession, data_dir: str) -> _CorrectionResult:
    fact_df, silver_df, catalog_df = read_tables(
        spark,
        data_dir,
        "hourly_observations",
        "silver_observations",
        "location_catalog",
    )
    ranges_df = merge.with_covered_days_from_observations(
        materialize(merge.accepted(merge.validate_batches(silver_df, catalog_df))),
        fact_df,
    )
    return _CorrectionResult(
        fact_df,
        merge.replace_time_ranges(fact_df, silver_df, ranges_df, LOADED_AT),
        silver_df,
        ranges_df,
    )


def _store_then_upsert(
    table: Table, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Overwrite the table with ``before_df``, then upsert ``after_df``. Return its rows with their upsert ``state``."""
    _, updates_df = run_concurrently(
        table.spark, lambda: table.overwrite(before_df), lambda: materialize(after_df)
    )
    states_df = merge.upsert(table.read(), updates_df, table.keys).select(
        *table.keys, "state"
    )
    serve.upsert_rows(table, updates_df)
    return table.read().join(states_df, table.keys).select(*table.schema, "state")


def silver_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver as Parquet, partitioned by business date and sorted by time, and read it all back."""
    lake = create_empty_lake(spark)
    overwrite_silver_batches(lake, read_table(spark, data_dir, "silver_observations"))
    return lake.silver.read()


def silver_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Silver batches for locations in the catalog."""
    catalog_df = read_table(spark, data_dir, "location_catalog")
    return silver_parquet_sink(spark, data_dir).join(
        catalog_df, "location_id", "left_semi"
    )


def silver_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Silver batches for locations in the catalog, with rows numbered within each batch."""
    return number_batch_rows(silver_parquet_scan(spark, data_dir))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each pending batch in storage order: by timestamp, nulls last."""
    return number_batch_rows(
        read_table(spark, data_dir, "silver_observations").select(
            *BATCH_KEY, "timestamp"
        )
    )


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog into the location dimension. Return the dimension with each row's merge action."""
    catalog_df = enforce_location_constraints(
        read_table(spark, data_dir, "location_catalog")
    )
    lake = create_lake_with_tables(spark, data_dir, "locations")
    actions_df = upsert_location_dimension(lake, catalog_df).select(
        "location_id", "action"
    )
    return lake.locations.read().join(actions_df, "location_id")


def replace_time_range(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Load all pending Silver batches into the fact table, even for incomplete dates. Return the full table."""
    silver_df, catalog_df = read_tables(
        spark, data_dir, "silver_observations", "location_catalog"
    )
    run = start_run(
        create_lake_with_tables(spark, data_dir, "hourly_observations"),
        catalog_df,
        now=loaded_at,
    )
    run.finish("load", load_batches(run, silver_df).report(run, "load"))
    return without_nan(run.lake.observations.read())


def refresh_serve_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two summaries and the four derived tables. Return the row count of each."""
    lake = create_lake_with_tables(spark, data_dir, "locations", "hourly_observations")
    serve.refresh_serve_layer(lake)
    return serve.build_serve_layer_report(lake)


def refresh_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily summary for only the days a load affects. Return those days with old and new record counts."""
    correction = _compute_correction(spark, data_dir)
    summary_table = create_empty_lake(spark).table(
        "gold/daily_weather",
        schemas.DAILY_WEATHER,
        LOCATION_DAY_KEY,
        "date",
        small=True,
    )
    _, affected_days_df = run_concurrently(
        spark,
        lambda: summary_table.overwrite(summaries.daily_weather(correction.before)),
        lambda: materialize(
            merge.get_affected_days(
                merge.filter_to_covered_days(correction.before, correction.ranges),
                correction.silver,
                correction.ranges,
            )
        ),
    )
    extent = Extent.of(affected_days_df, "date")
    previous_df = summary_table.read(extent).select(
        *LOCATION_DAY_KEY, col("hourly_records").alias("previous_records")
    )
    serve.refresh_days(
        summary_table,
        summaries.daily_weather,
        correction.after_on(extent),
        affected_days_df,
        extent,
    )
    count_columns = ["previous_records", "hourly_records"]
    return (
        affected_days_df.join(previous_df, LOCATION_DAY_KEY, "left")
        .join(summary_table.read(extent), LOCATION_DAY_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *LOCATION_DAY_KEY,
            *count_columns,
            "avg_temp_c",
            "min_temp_c",
            "max_temp_c",
            "total_precip_mm"
        )
    )


def upsert_heatwave_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert heatwaves from the corrected fact table. Periods that no longer qualify are retained and marked stale."""
    correction = _compute_correction(spark, data_dir)
    before_df, after_df = (
        extremes.heatwave_periods(summaries.daily_weather(fact_df))
        for fact_df in (correction.before, correction.after)
    )
    return _store_then_upsert(
        create_empty_lake(spark).heatwave_periods, before_df, after_df
    )


def _build_before_after_summaries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the daily summary before and after the load, which also upserts locations with accepted batches."""
    correction = _compute_correction(spark, data_dir)
    locations_df, catalog_df = read_tables(
        spark, data_dir, "locations", "location_catalog"
    )
    upserted_df = merge.upsert_locations(
        locations_df, catalog_df.join(correction.ranges, "location_id", "left_semi")
    )
    return summaries.daily_summary(
        correction.before, locations_df
    ), summaries.daily_summary(correction.after, upserted_df)


def upsert_city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yearly profiles from the corrected fact table, updating measures but preserving existing names."""
    before_df, after_df = map(
        summaries.city_comparison, _build_before_after_summaries(spark, data_dir)
    )
    return _store_then_upsert(
        create_empty_lake(spark).city_comparison, before_df, after_df
    )


def upsert_climate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly volatility from the corrected fact table, updating measures but preserving existing names."""
    before_df, after_df = map(
        summaries.climate_volatility, _build_before_after_summaries(spark, data_dir)
    )
    return _store_then_upsert(
        create_empty_lake(spark).climate_volatility, before_df, after_df
    )


def prune_heavy_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync stored heavy-rain events with the corrected fact table. Return the inserted, kept and deleted events."""

    def detect_events(observations_df: DataFrame) -> DataFrame:
        return extremes.heavy_rain_events(summaries.daily_weather(observations_df))

    correction = _compute_correction(spark, data_dir)
    table = create_empty_lake(spark).heavy_rain_events
    covered_days_df = merge.explode_covered_days(correction.ranges).select(
        *LOCATION_DAY_KEY
    )
    _, extent = run_concurrently(
        spark,
        lambda: table.overwrite(detect_events(correction.before)),
        lambda: Extent.of(covered_days_df, "date"),
    )
    previous_df = table.read().select(
        *LOCATION_DAY_KEY, col("total_precip_mm").alias("old_total_mm")
    )
    serve.refresh_days(
        table, detect_events, correction.after_on(extent), covered_days_df, extent
    )
    action = (
        when(isnull("old_total_mm"), "inserted")
        .when(isnull("total_precip_mm"), "deleted")
        .otherwise("kept")
    )
    return previous_df.join(table.read(), LOCATION_DAY_KEY, "full").select(
        *LOCATION_DAY_KEY,
        action.alias("action"),
        "old_total_mm",
        "total_precip_mm",
        "max_hourly_mm"
    )


def gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register Gold in the SQL catalog, load its dimension and fact, and re-register it. Return the object metadata."""
    lake = create_empty_lake(spark)
    register_gold(lake)
    import_tables(
        lake,
        **{
            name: read_table(spark, data_dir, name)
            for name in ("locations", "hourly_observations")
        }
    )
    register_gold(lake)
    return describe_gold(lake)


def time_range_sql(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 12, 29, 12, tzinfo=UTC),
    end: datetime = datetime(2026, 1, 3, tzinfo=UTC),
    location_id: str | None = None,
) -> DataFrame:
    """Load Gold and query daily coverage of observations and extreme events in SQL, scanning only the days in range."""
    lake = create_lake_with_tables(spark, data_dir, "locations", "hourly_observations")
    register_gold(lake)
    return range_coverage(lake, start, end, location_id)


def publish_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export Gold to a database and publish complete Silver dates to it. Return daily aggregates of its contents."""
    database = database or get_session_database(spark)
    database.export(*read_tables(spark, data_dir, "locations", "hourly_observations"))
    run = start_run(
        create_lake_with_tables(spark, data_dir, "silver_observations"),
        read_table(spark, data_dir, "location_catalog"),
    )
    publish.publish_to_database(run, database)
    daily_df = summaries.aggregate_daily(
        database.read_observations(spark),
        hourly_records=count("*"),
        loaded_records=count("ingested_at"),
        first_record=F.min("timestamp"),
        last_record=F.max("timestamp"),
        avg_temp_c=avg("temperature_c"),
        total_precip_mm=F.sum("precipitation_mm"),
    )
    return daily_df.join(database.read_locations(spark), "location_id").select(
        *LOCATION_DAY_KEY, "name", "country", *daily_df.columns[2:]
    )


def export_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the dimension and fact tables to a database. Read them back and return control totals per location."""
    database = database or get_session_database(spark)
    database.export(*read_tables(spark, data_dir, "locations", "hourly_observations"))
    totals_df = summaries.compute_control_totals(database.read_observations(spark))
    return (
        database.read_locations(spark)
        .join(totals_df, "location_id", "left")
        .select(
            "location_id",
            "name",
            zeroifnull("total_hours").alias("row_count"),
            zeroifnull("valid_temp_records").alias("valid_temp_records"),
            "first_record",
            "last_record",
            "avg_temp_c",
            "total_precip_mm",
        )
    )

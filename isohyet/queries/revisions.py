"""Jobs that revise a populated lake: batch republishing, schema evolution and NaN-to-null migration."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from isohyet.functions.times import instant, utc_date
from isohyet.operators.documents import is_silver_eligible, silver_rows
from isohyet.operators.extremes import extreme_events
from isohyet.operators.merge import drop_superseded_rows
from isohyet.operators.missing import without_nan
from isohyet.plans import corrections, migrations
from isohyet.plans.publish import publish
from isohyet.plans.run import Run, start_run
from isohyet.plans.serve import refresh_serve_layer
from isohyet.queries.tables import LOADED_AT
from isohyet.queries.workspace import create_lake_with_tables
from isohyet.schemas import LOCATION_DAY_KEY, OBSERVATION_KEY, BATCH_KEY
from isohyet.session import materialize
from isohyet.sources.inputs import read_table
from isohyet.sources.lake import Lake
from isohyet.variables import DEW_POINT, MEASURE_NAMES, Variable

_GOLD = ("locations", "hourly_observations")


def _republish_batches(
    run: Run, date_alias: str, batch_keys_df: DataFrame | None = None
) -> DataFrame:
    """Republish batches and return each written row's key, with its batch's business date as ``date_alias``."""
    load_result, _ = corrections.republish(run, batch_keys_df)
    return drop_superseded_rows(run.lake.silver.read(), load_result.ranges).select(
        *OBSERVATION_KEY, col("business_date").alias(date_alias)
    )


def corrected_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver into Gold, then a day later reload batches that were corrected or extend past their business date.

    Returns the full fact table, with the business date of each row's source batch after the first and second loads.
    """
    lake = create_lake_with_tables(
        spark, data_dir, "bronze_documents", "silver_observations", *_GOLD
    )
    catalog_df = read_table(spark, data_dir, "location_catalog")
    first_load_df = _republish_batches(
        start_run(lake, catalog_df, now=LOADED_AT), "previous_business_date"
    )

    run = start_run(lake, catalog_df, now=LOADED_AT + timedelta(days=1))
    corrected_df = corrections.apply_silver_corrections(
        run, corrections.find_pending_corrections(run)
    ).delivered
    overlapping_df = (
        lake.silver.read()
        .filter(utc_date("timestamp") > col("business_date"))
        .select(*BATCH_KEY)
    )
    second_load_df = _republish_batches(
        run, "business_date", materialize(corrected_df.union(overlapping_df).distinct())
    )

    fact_df = without_nan(lake.observations.read())
    # Each load sets ingested_at on every row it writes, so rows from other loads can skip the lineage joins.
    is_republished = coalesce(
        col("ingested_at").isin(instant(LOADED_AT), instant(run.started_at)), lit(False)
    )
    republished_df = (
        fact_df.filter(is_republished)
        .join(first_load_df, OBSERVATION_KEY, "left")
        .join(second_load_df, OBSERVATION_KEY, "left")
    )
    fact_df = republished_df.unionByName(
        fact_df.filter(~is_republished), allowMissingColumns=True
    )
    source_date_col = coalesce("business_date", "previous_business_date").alias(
        "business_date"
    )
    return fact_df.select(
        *OBSERVATION_KEY,
        source_date_col,
        "previous_business_date",
        *MEASURE_NAMES,
        "ingested_at",
    )


def promote_new_variable(
    spark: SparkSession, data_dir: str, variable: Variable = DEW_POINT
) -> DataFrame:
    """Backfill a new variable into Silver from the Bronze documents.

    Returns the readings from all documents, with the new measures and whether Silver ``accepted`` them.
    """
    lake, validated_df, _ = migrations.promote_variable(
        create_lake_with_tables(spark, data_dir, "bronze_documents"), variable
    )
    rejected_df = silver_rows(
        validated_df.filter(~is_silver_eligible()), lake.variables
    ).withColumn("accepted", lit(False))
    readings_df = (
        lake.silver.read().withColumn("accepted", lit(True)).unionByName(rejected_df)
    )
    return readings_df.select(
        *BATCH_KEY,
        "timestamp",
        "temperature_c",
        *[measure.name for measure in variable.measures],
        "accepted",
    )


def extend_gold_schema(
    spark: SparkSession, data_dir: str, variable: Variable = DEW_POINT
) -> DataFrame:
    """Add a variable to populated Gold tables, publish its batches and return its statistics for old and new days."""
    lake = create_lake_with_tables(spark, data_dir, "bronze_documents", *_GOLD)
    refresh_serve_layer(lake)
    evolved_lake = migrations.promote_variable(lake, variable).lake
    migrations.evolve_gold_schema(evolved_lake)
    publish(start_run(evolved_lake, read_table(spark, data_dir, "location_catalog")))
    statistic_cols = [
        F.round(s.name, 6).alias(s.name) if s.aggregate is avg else s.name
        for s in variable.daily_statistics
    ]
    return evolved_lake.daily_summary.read().select(
        *LOCATION_DAY_KEY, "hourly_records", *statistic_cols, "avg_temp_c"
    )


def _count_events(lake: Lake, suffix: str) -> list[DataFrame]:
    """Return the lake's current event counts per location, as one DataFrame per event type."""
    event_sources = {
        "heatwaves": (
            lake.heatwave_periods.read(),
            [F.sum("consecutive_days").alias(f"heatwave_days_{suffix}")],
        ),
        "heavy_rain": (lake.heavy_rain_events.read(), []),
        "extremes": (
            extreme_events(
                lake.observations.read(),
                lake.locations.read(),
                lake.thresholds,
                lake.missing,
            ),
            [],
        ),
    }
    return [
        events_df.groupBy("location_id").agg(
            count("*").alias(f"{event_type}_{suffix}"), *extra_aggs
        )
        for event_type, (events_df, extra_aggs) in event_sources.items()
    ]


def migrate_nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold with NaN values, migrate them to null and return repair and event counts per location."""
    legacy_lake = create_lake_with_tables(spark, data_dir, *_GOLD).reopened(
        missing="stored"
    )
    refresh_serve_layer(legacy_lake)
    counts_before = _count_events(legacy_lake, "before")
    lake, repairs_df = migrations.migrate_nan_to_null(legacy_lake)
    counts_df = reduce(
        lambda acc, df: acc.join(df, "location_id", "left"),
        counts_before + _count_events(lake, "after"),
        repairs_df,
    )
    metrics = ("heatwaves", "heavy_rain", "extremes", "heatwave_days")
    return counts_df.fillna(0).select(
        *repairs_df.columns,
        *[f"{metric}_{suffix}" for metric in metrics for suffix in ("before", "after")],
    )

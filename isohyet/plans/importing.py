"""Bootstrap a lake from existing data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from isohyet.plans.prepare import overwrite_silver_batches
from isohyet.plans.run import Run, StageReport, collect_counts_by_date
from isohyet.schemas import BATCH_KEY
from isohyet.session import run_concurrently, materialize
from isohyet.sources.bronze import fill_bronze
from isohyet.sources.lake import Lake
from isohyet.sources.pair_files import read_silver_folder


def import_tables(
    lake: Lake,
    *,
    bronze_documents: DataFrame | None = None,
    silver_observations: DataFrame | None = None,
    locations: DataFrame | None = None,
    hourly_observations: DataFrame | None = None,
) -> None:
    """Load the given DataFrames into empty tables as is.

    Bronze is deduplicated to the latest upload per batch key. ``ingested_at`` is optional for hourly observations.
    """
    if (
        hourly_observations is not None
        and "ingested_at" not in hourly_observations.columns
    ):
        hourly_observations = hourly_observations.withColumn("ingested_at", lit(None))
    inputs_by_table = {
        lake.bronze: bronze_documents,
        lake.silver: silver_observations,
        lake.locations: locations,
        lake.observations: hourly_observations,
    }
    provided_inputs = {
        table: df for table, df in inputs_by_table.items() if df is not None
    }
    if non_empty_paths := [
        table.path for table in provided_inputs if table.version().folders
    ]:
        raise ValueError(
            f"An import needs empty tables, but these hold data: {', '.join(non_empty_paths)}"
        )
    writers = {table: table.overwrite for table in provided_inputs} | {
        lake.bronze: partial(fill_bronze, lake)
    }
    run_concurrently(
        lake.spark,
        *[partial(writers[table], df) for table, df in provided_inputs.items()],
    )


def import_silver_files(run: Run, source_dir: str) -> StageReport:
    """Import a directory of per-batch Parquet files into Silver, and verify the run's dates. The source is unchanged.

    Each file overwrites the batch with the same key, so the import is idempotent. A run over the whole catalog also
    imports files for locations outside its targets.
    """
    lake = run.lake
    observations = materialize(
        read_silver_folder(
            lake.spark,
            source_dir,
            run.dates,
            None if run.whole_catalog else run.targets,
            lake.variables,
        )
    )
    batches = observations.groupBy(*BATCH_KEY).count()
    _, counts_by_date = run_concurrently(
        lake.spark,
        lambda: overwrite_silver_batches(lake, observations),
        lambda: collect_counts_by_date(batches, "count"),
    )
    silver_check = run.verify("silver", run.dates)
    issues = run.record_issues("adopt", silver_check.issues())
    return run.finish(
        "adopt",
        StageReport(batches.select(*BATCH_KEY), counts_by_date, issues, [silver_check]),
    )

"""Schema and data migrations for a populated lake: adding a variable and replacing NaN with null."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from isohyet.operators.documents import (
    validate_documents,
    is_silver_eligible,
    silver_rows,
)
from isohyet.operators.missing import without_nan
from isohyet.operators.summaries import aggregate_daily
from isohyet.plans.load import get_gold_versions
from isohyet.plans.prepare import build_rejection_issues
from isohyet.plans.run import record_issues
from isohyet.plans.serve import refresh_serve_layer
from isohyet.schemas import BATCH_KEY
from isohyet.session import materialize, repartition_if_small
from isohyet.sources.lake import Lake
from isohyet.sources.sql_catalog import register_gold
from isohyet.sources.table import Extent
from isohyet.variables import Variable, get_daily_statistics


class PromotionResult(NamedTuple):
    """The ``lake`` with the new variable, per-document validation results (``assessed``), and rejection ``issues``."""

    lake: Lake
    assessed: DataFrame
    issues: DataFrame


def promote_variable(lake: Lake, variable: Variable) -> PromotionResult:
    """Backfill Silver with a variable that so far exists only in Bronze.

    Each accepted document's batch is rebuilt. A rejected document is reported and changes nothing, so it cannot be
    mistaken for prepared or reach Gold. All other batches read as null in the new columns.
    """
    evolved_lake = lake.reopened(
        variables=[
            *(
                existing
                for existing in lake.variables
                if existing.name != variable.name
            ),
            variable,
        ]
    )
    validation_results = materialize(
        validate_documents(
            repartition_if_small(evolved_lake.bronze.read().select(*BATCH_KEY, "body")),
            evolved_lake.variables,
        )
    )
    accepted = validation_results.filter(is_silver_eligible())
    evolved_lake.silver.replace(
        Extent.of(accepted),
        accepted.select(*BATCH_KEY),
        silver_rows(accepted, evolved_lake.variables),
    )
    issues = record_issues(
        lake,
        f"promote_{variable.name}",
        datetime.now(UTC),
        "promote",
        build_rejection_issues(validation_results),
    )
    return PromotionResult(evolved_lake, validation_results, issues)


def evolve_gold_schema(lake: Lake) -> None:
    """Add any missing columns for the lake's configured variables to the fact table and daily summary.

    No observations are read or written: existing files read as null in the new columns. Existing summary rows are
    backfilled with each statistic's default for a day without readings. Up-to-date tables stay up to date, so the next
    load refreshes them incrementally as usual.
    """
    summary = lake.daily_summary
    summary_version = lake.daily_summary.version()
    new_columns = {
        stat.name: lit(stat.without_values)
        for stat in get_daily_statistics(lake.variables)
        if stat.name not in summary_version.columns
    }
    if new_columns:
        summary.rewrite(
            None,
            lambda existing: existing.withColumns(new_columns),
            **summary_version.notes,
        )
    base_versions = get_gold_versions(lake)
    lake.observations.annotate()
    for table in (lake.summaries | lake.derived_tables).values():
        if base_versions.items() <= (metadata := table.version().notes).items():
            table.annotate(**metadata | get_gold_versions(lake))
    register_gold(lake)


def migrate_nan_to_null(lake: Lake) -> tuple[Lake, DataFrame]:
    """Replace every NaN in the fact table with null, and rebuild derived datasets to remove events caused by NaN.

    Only partitions containing NaN are rewritten, in one atomic commit, so the job is safe to interrupt and rerun.
    Returns the lake in null mode, and each location's ``total_rows``, ``repaired_rows`` and ``repaired_values``.
    """
    lake = lake.reopened(missing="null")
    fact = lake.observations
    nan_count = expr(
        " + ".join(
            f"int(isnan(`{name}`))"
            for name, sql_type in fact.schema.items()
            if sql_type == "double"
        )
    )
    aggregates = {
        "total_rows": count("*"),
        "repaired_rows": count_if(nan_count > 0),
        "repaired_values": F.sum(nan_count),
    }
    daily_counts = materialize(aggregate_daily(fact.read(), "stored", **aggregates))
    if (extent := Extent.of(daily_counts.filter("repaired_rows > 0"), "date")).dates:
        fact.rewrite(extent, without_nan)
    refresh_serve_layer(lake, prune=True)
    register_gold(lake)
    return lake, daily_counts.groupBy("location_id").agg(
        *[F.sum(name).alias(name) for name in aggregates]
    )

"""Load the Gold dimension and fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isohyet.operators import merge
from isohyet.plans.run import (
    Run,
    StageReport,
    BatchCounts,
    build_issues,
    collect_counts_by_date,
)
from isohyet.schemas import LOCATION_DAY_KEY, BATCH_KEY
from isohyet.session import run_concurrently, materialize
from isohyet.sources.lake import Lake
from isohyet.sources.table import Extent

_CHANGED_ROWS_PREDICATE = "action IN ('inserted', 'updated')"


def get_gold_versions(lake: Lake) -> dict[str, int]:
    return {
        "fact": lake.observations.version().number,
        "locations": lake.locations.version().number,
    }


@dataclass(frozen=True)
class FactChange:
    """Changes to Gold relative to the table versions in ``since``: the fact table's affected location ``days``, which
    lie within ``extent``, and the dimension's ``altered`` locations."""

    since: Mapping[str, int]
    days: DataFrame
    extent: Extent
    altered: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """A load's validated ``batches``, the time ranges and per-date counts of accepted ones, and the Gold changes."""

    batches: DataFrame
    ranges: DataFrame
    tallies: Mapping[date, BatchCounts]
    change: FactChange

    def report(self, run: Run, stage: str, *other_issues: DataFrame) -> StageReport:
        """Record the rejected batches with their reasons, and return the stage report."""
        issues = run.record_issues(stage, rejected_batches(self.batches), *other_issues)
        return StageReport(self.ranges.select(*BATCH_KEY), self.tallies, issues)


def rejected_batches(batches: DataFrame) -> DataFrame:
    return build_issues(
        batches.filter("rejection IS NOT NULL"), lit("rejected_batch"), col("rejection")
    )


def upsert_location_dimension(lake: Lake, locations: DataFrame) -> DataFrame:
    """Upsert validated catalog rows into the dimension, and return all its rows with their ``action``.

    No new table version is written if nothing changed.
    """
    merged = merge.upsert_locations(lake.locations.read(), locations)
    if not merged.filter(_CHANGED_ROWS_PREDICATE).isEmpty():
        lake.locations.overwrite(merged)
    return merged


def begin_fact_change(run: Run, ranges: DataFrame) -> FactChange:
    """Upsert the locations for the time ranges about to be overwritten, and return the pending change.

    The dimension is written before the fact table, so an interruption in between leaves no orphaned observations.
    """
    lake = run.lake
    base_versions = get_gold_versions(lake)
    affected_days = merge.explode_covered_days(ranges).select(*LOCATION_DAY_KEY)
    extent, dimension = run_concurrently(
        lake.spark,
        lambda: Extent.of(affected_days, "date"),
        lambda: upsert_location_dimension(
            lake, run.targets.join(ranges, "location_id", "left_semi")
        ),
    )
    return FactChange(
        base_versions,
        affected_days,
        extent,
        dimension.filter(_CHANGED_ROWS_PREDICATE).select("location_id"),
    )


def load_batches(run: Run, silver: DataFrame) -> LoadResult:
    """Overwrite each Silver batch's time range in the fact table, rejecting key violations and non-target locations.

    The fact table is updated atomically. Only the loaded locations' buckets are read and written, for the dates the
    ranges cover. For a large fact table, rows for other location-days in those buckets are copied without a shuffle.
    """
    lake = run.lake
    batches = materialize(merge.validate_batches(silver, run.targets))
    accepted = merge.accepted(batches)
    counts_by_date, ranges = run_concurrently(
        lake.spark,
        lambda: collect_counts_by_date(accepted, "rows"),
        lambda: merge.with_covered_days(accepted, lake.observations.dates()),
    )
    change = begin_fact_change(run, ranges)
    if counts_by_date:
        lake.observations.rewrite(
            change.extent,
            lambda existing: merge.replace_time_ranges(
                existing, silver, ranges, run.started_at, lake.missing
            ),
            lambda existing: merge.split_by_day_bitmap(existing, change.days),
        )
    return LoadResult(batches, ranges, counts_by_date, change)

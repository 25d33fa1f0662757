"""State and helpers shared by the stages of a run: targets, dates, completeness checks and stage reports."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from isohyet.findings import raise_on_findings
from isohyet.functions.times import as_utc, instant
from isohyet.operators.constraints import enforce_location_constraints
from isohyet.operators.locations import flag_known_locations
from isohyet.operators.partitions import cross_join_dates
from isohyet.schemas import LOCATIONS, BATCH_KEY
from isohyet.session import run_concurrently
from isohyet.sources.bronze import stored_uploads
from isohyet.sources.lake import Lake

logger = logging.getLogger(__name__)

# Comma-separated location ids, a DataFrame with location_id, or None for the whole catalog.
Targets = str | DataFrame | None


class BatchCounts(NamedTuple):
    batches: int = 0
    rows: int = 0


def collect_counts_by_date(
    batches: DataFrame, row_count_col: Column | str
) -> dict[date, BatchCounts]:
    daily_counts = (
        batches.groupBy("business_date").agg(count("*"), F.sum(row_count_col)).collect()
    )
    return {day: BatchCounts(*counts) for day, *counts in sorted(daily_counts)}


def build_issues(
    batches: DataFrame, issue: Column, detail: Column | None = None
) -> DataFrame:
    detail = lit(None) if detail is None else detail
    return batches.select(
        *BATCH_KEY, issue.alias("issue"), detail.cast("string").alias("detail")
    )


def record_issues(
    lake: Lake, run_id: str, started_at: datetime, stage: str, *issues: DataFrame
) -> DataFrame:
    audit_columns = {
        "run_id": lit(run_id),
        "started_at": instant(started_at),
        "stage": lit(stage),
    }
    return lake.record_issues(
        reduce(DataFrame.unionByName, issues).withColumns(audit_columns)
    )


@dataclass(frozen=True)
class DateCompleteness:
    """Result of a layer's completeness check: dates with every target, incomplete dates and missing batch keys."""

    layer: str
    ready: Sequence[date]
    blocked: Sequence[date]
    missing: DataFrame

    def issues(self) -> DataFrame:
        return build_issues(self.missing, lit(f"missing_from_{self.layer}"))

    def enforce(self) -> None:
        if self.blocked:
            raise_on_findings(f"{self.layer.capitalize()} lacks", self.missing)


@dataclass(frozen=True)
class StageReport:
    """Result of a stage: its output batches (``delivered``), counts by date (``tallies``) and recorded issues."""

    delivered: DataFrame
    tallies: Mapping[date, BatchCounts]
    issues: DataFrame
    gates: Sequence[DateCompleteness] = ()
    quality: Mapping[str, Any] = field(default_factory=dict)

    @property
    def total(self) -> BatchCounts:
        return BatchCounts(*map(sum, zip(*self.tallies.values(), strict=True)))

    @property
    def gate(self) -> DateCompleteness:
        """The stage's final completeness check, whose ready dates proceed to the next stage."""
        return self.gates[-1]

    def enforce(self) -> None:
        """Raise a GateError listing the missing batches if any date is blocked."""
        for gate in self.gates:
            gate.enforce()


@dataclass(frozen=True)
class Run:
    """Run context: the lake, target locations and business dates. If ``dates`` is None, stages process all dates."""

    lake: Lake
    targets: DataFrame
    target_count: int
    whole_catalog: bool
    dates: Sequence[date] | None
    run_id: str
    started_at: datetime

    def of_targets(self, df: DataFrame) -> DataFrame:
        return df.join(self.targets, "location_id", "left_semi")

    def verify(
        self, layer: Literal["bronze", "silver"], dates: Sequence[date] | None
    ) -> DateCompleteness:
        """Check a layer's completeness by counting targets per date. Only incomplete dates are searched for gaps."""
        read_layer = (
            partial(stored_uploads, self.lake)
            if layer == "bronze"
            else self.lake.silver.read
        )
        batch_keys = flag_known_locations(
            read_layer(dates).select(*BATCH_KEY).distinct(), self.targets
        )
        counts_by_date = dict(
            batch_keys.groupBy("business_date").agg(count_if("known")).collect()
        )
        checked = sorted(counts_by_date if dates is None else dates)
        ready = [
            day for day in checked if counts_by_date.get(day, 0) == self.target_count
        ]
        blocked = [
            day for day in checked if counts_by_date.get(day, 0) < self.target_count
        ]
        if blocked:
            logger.warning(
                "%s: %s is incomplete for %d of %d dates",
                self.run_id,
                layer,
                len(blocked),
                len(checked),
            )
        expected = cross_join_dates(self.targets.select("location_id"), blocked)
        missing = expected.join(
            read_layer(blocked).select(*BATCH_KEY).distinct(), BATCH_KEY, "left_anti"
        )
        return DateCompleteness(layer, ready, blocked, missing)

    def record_issues(self, stage: str, *issues: DataFrame) -> DataFrame:
        return record_issues(self.lake, self.run_id, self.started_at, stage, *issues)

    def finish(self, stage: str, report: StageReport) -> StageReport:
        metrics = {
            "targets": self.target_count,
            **report.total._asdict(),
            **report.quality,
        }
        logger.info(
            "%s: finished %s with %s",
            self.run_id,
            stage,
            ", ".join(f"{k}={v}" for k, v in metrics.items()),
        )
        self.lake.record_stage(
            {
                "run_id": self.run_id,
                "started_at": self.started_at,
                "stage": stage,
                **metrics,
            }
        )
        return report


def get_business_date(logical_time: datetime) -> date:
    return as_utc(logical_time).date() - timedelta(days=1)


def date_range(first: date, last: date) -> list[date]:
    if last < first:
        raise ValueError(f"The range ends on {last}, before it starts on {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def select_targets(catalog: DataFrame, targets: Targets) -> DataFrame:
    """Filter the catalog to the target locations, ignoring blank and unknown ids."""
    if isinstance(targets, str):
        return catalog.filter(
            col("location_id").isin(
                sorted({item.strip() for item in targets.split(",")} - {""})
            )
        )
    return (
        catalog
        if targets is None
        else catalog.join(targets, "location_id", "left_semi")
    )


def start_run(
    lake: Lake,
    catalog: DataFrame,
    *,
    logical_time: datetime | None = None,
    dates: Iterable[date] | None = None,
    targets: Targets = None,
    run_id: str | None = None,
    now: datetime | None = None,
) -> Run:
    """Validate the targets and create a run for the day before ``logical_time``, the given ``dates``, or all dates."""
    if logical_time is not None and dates is not None:
        raise ValueError("Give a logical time or dates, not both")
    if logical_time is not None:
        dates = [get_business_date(logical_time)]
    started_at = as_utc(now or datetime.now(UTC))
    locations = select_targets(catalog.select(*LOCATIONS), targets)
    _, target_count = run_concurrently(
        lake.spark, lambda: enforce_location_constraints(locations), locations.count
    )
    if not target_count:
        logger.warning("No catalog location is a target, so the run has nothing to do")
    return Run(
        lake=lake,
        targets=locations,
        target_count=target_count,
        whole_catalog=targets is None,
        dates=None if dates is None else sorted(set(dates)),
        run_id=run_id or f"run_{as_utc(logical_time or started_at):%Y%m%dT%H%M%S}",
        started_at=started_at,
    )

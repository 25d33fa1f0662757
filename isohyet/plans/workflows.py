"""End-to-end workflows: daily runs, backfills, resuming interrupted runs and onboarding new locations.

Each stage runs once over all dates. A date that fails a completeness check is blocked while the others proceed.
"""

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from isohyet.findings import raise_on_findings
from isohyet.functions.times import date_in
from isohyet.plans.collect import collect
from isohyet.plans.prepare import prepare
from isohyet.plans.publish import publish
from isohyet.plans.run import (
    Run,
    StageReport,
    BatchCounts,
    Targets,
    date_range,
    start_run,
)
from isohyet.schemas import BATCH_KEY, PROGRESS, to_ddl
from isohyet.session import create_empty_df
from isohyet.sources.archive import Archive
from isohyet.sources.lake import Lake


@dataclass(frozen=True)
class RunReport:
    """Stage reports for a run. A report is None if its stage was not part of the run or no date reached it."""

    run: Run
    collected: StageReport | None = None
    prepared: StageReport | None = None
    published: StageReport | None = None

    def missing(self) -> DataFrame:
        """Return the batch keys that block dates from being published, with the layer each is missing from."""
        stages = [
            stage for stage in (self.collected, self.prepared, self.published) if stage
        ]
        missing_dfs = [
            gate.missing.select(lit(gate.layer).alias("layer"), *BATCH_KEY)
            for s in stages
            for gate in s.gates
        ]
        published_dates = self.published.gate.ready if self.published else []
        return (
            reduce(DataFrame.union, missing_dfs)
            .filter(~date_in("business_date", published_dates))
            .distinct()
        )

    def enforce(self) -> None:
        """Raise a GateError listing the missing batches if any date is blocked."""
        raise_on_findings(
            f"Run {self.run.run_id} is held back by missing pairs", self.missing()
        )

    def progress(self) -> DataFrame:
        """Return the status and per-stage counts for each date. The run must have started with the collect stage."""

        def get_counts(stage: StageReport | None, day: date) -> BatchCounts:
            return stage.tallies.get(day, BatchCounts()) if stage else BatchCounts()

        def get_status(day: date) -> str:
            if day in self.collected.gate.blocked:
                return "bronze_incomplete"
            return (
                "silver_incomplete"
                if day in self.prepared.gate.blocked
                else "published"
            )

        def build_row(day: date) -> dict:
            counts = [
                get_counts(self.collected, day).batches,
                *get_counts(self.prepared, day),
                *get_counts(self.published, day),
            ]
            return dict(
                zip(
                    PROGRESS,
                    [day, get_status(day), self.run.target_count, *counts],
                    strict=True,
                )
            )

        spark = self.run.lake.spark
        if not self.run.dates:
            return create_empty_df(spark, PROGRESS)
        return spark.createDataFrame(
            pa.Table.from_pylist([build_row(day) for day in self.run.dates]),
            to_ddl(PROGRESS),
        )


def run_all_stages(run: Run, archive: Archive) -> RunReport:
    """Run collect, prepare and publish. The result in Gold matches processing each date in ascending order."""
    collected = collect(run, archive)
    if not collected.gate.ready:
        return RunReport(run, collected)
    prepared = prepare(run, collected.gate)
    if not prepared.gate.ready:
        return RunReport(run, collected, prepared)
    return RunReport(run, collected, prepared, publish(run, prepared.gate))


def daily_run(
    lake: Lake,
    catalog: DataFrame,
    archive: Archive,
    logical_time: datetime,
    targets: Targets = None,
) -> RunReport:
    """Run the archive-to-Gold pipeline for the day before ``logical_time``."""
    return run_all_stages(
        start_run(lake, catalog, logical_time=logical_time, targets=targets), archive
    )


def backfill(
    lake: Lake,
    catalog: DataFrame,
    archive: Archive,
    first: date,
    last: date,
    targets: Targets = None,
) -> RunReport:
    """Run the archive-to-Gold pipeline for the business dates from ``first`` to ``last``, inclusive."""
    return run_all_stages(
        start_run(lake, catalog, dates=date_range(first, last), targets=targets),
        archive,
    )


def resume(run: Run) -> RunReport:
    """Process pending Bronze and Silver batches into Gold, based only on the stored layers.

    Interrupted writes are never committed, so batches already in Silver are complete and are not prepared again.
    Reloading a batch that is already in Gold changes only its load time.
    """
    prepared = prepare(run)
    return RunReport(run, prepared=prepared, published=publish(run))


def onboard_new_locations(lake: Lake, catalog: DataFrame) -> RunReport:
    """Prepare and publish the stored history of catalog locations that are not yet in Gold.

    Only these locations are targeted, so others cannot block a date and are not modified. Their ids are saved to the
    onboarding table before any other write and cleared after the last one, so they remain targets after an interrupted
    run even if they are already in Gold.
    """
    new_locations = catalog.select("location_id").join(
        lake.locations.read(), "location_id", "left_anti"
    )
    if not new_locations.isEmpty():
        lake.onboarding.overwrite(
            new_locations.union(lake.onboarding.read()).distinct()
        )
    report = resume(start_run(lake, catalog, targets=lake.onboarding.read()))
    if report.run.target_count:
        lake.onboarding.overwrite(create_empty_df(lake.spark, lake.onboarding.schema))
    return report

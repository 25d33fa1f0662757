"""Propagate corrected documents and batches to Gold for dates that are already published."""

from pyspark.sql import DataFrame

from isohyet.plans.load import LoadResult, load_batches
from isohyet.plans.prepare import prepare_documents
from isohyet.plans.run import Run, StageReport
from isohyet.plans.serve import refresh_serve_layer
from isohyet.schemas import BATCH_KEY
from isohyet.session import materialize, repartition_if_small
from isohyet.sources.bronze import stored_uploads
from isohyet.sources.sql_catalog import register_gold
from isohyet.sources.table import Extent


def find_pending_corrections(run: Run) -> DataFrame:
    """Return current uploads that replaced an earlier one, have a Silver batch, and are not yet reprocessed."""
    lake = run.lake
    processed = lake.reprocessed.read(run.dates)
    reuploads = (
        stored_uploads(lake, run.dates)
        .filter("uploads > 1")
        .join(processed, processed.columns, "left_anti")
    )
    pending = reuploads.join(
        lake.silver.read(run.dates).select(*BATCH_KEY).distinct(),
        BATCH_KEY,
        "left_semi",
    )
    return materialize(pending if run.whole_catalog else run.of_targets(pending))


def apply_silver_corrections(run: Run, pending: DataFrame) -> StageReport:
    """Rebuild the pending Silver batches from Bronze. If a document is rejected, its existing batch is kept."""
    documents = repartition_if_small(run.lake.bronze.read(Extent.of(pending))).join(
        pending, BATCH_KEY, "left_semi"
    )
    return run.finish("reprocess", prepare_documents(run, "reprocess", documents))


def republish(
    run: Run, batch_keys: DataFrame | None = None
) -> tuple[LoadResult, StageReport]:
    """Reload Silver batches into Gold for ``batch_keys``, or by default the run's dates, without a completeness check.

    Last write wins: a batch overwrites its whole time range, including rows published for a later date. Rows outside
    that range are kept, even those from an earlier version of the same batch. The run's start time is the load time.
    """
    lake = run.lake
    silver = lake.silver.read(
        run.dates if batch_keys is None else Extent.of(batch_keys)
    )
    silver = (
        silver
        if batch_keys is None
        else silver.join(batch_keys, BATCH_KEY, "left_semi")
    )
    load_result = load_batches(
        run, silver if run.whole_catalog else run.of_targets(silver)
    )
    refresh_serve_layer(lake, load_result.change)
    register_gold(lake)
    return load_result, run.finish("reload", load_result.report(run, "reload"))


def reprocess_corrections(run: Run) -> tuple[StageReport, StageReport]:
    """Propagate re-ingested documents to Silver and Gold, and return a report for each stage.

    A normal run skips these documents as already prepared. Uploads are marked as reprocessed only at the very end, so
    an interrupted job retries them and rerunning a completed job is a no-op.
    """
    pending = find_pending_corrections(run)
    silver_report = apply_silver_corrections(run, pending)
    _, gold_report = republish(run, silver_report.delivered)
    if (extent := Extent.of(pending)).dates:
        run.lake.reprocessed.replace(extent, pending.select(*BATCH_KEY), pending)
    return silver_report, gold_report

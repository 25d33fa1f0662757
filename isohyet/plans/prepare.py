"""Prepare stage: transform verified Bronze documents into Silver and verify completeness."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from isohyet.operators.documents import (
    validate_documents,
    kept_readings,
    is_silver_eligible,
    silver_rows,
)
from isohyet.operators.missing import without_nan
from isohyet.operators.partitions import filter_unprepared_documents
from isohyet.operators.readings import count_range_violations
from isohyet.plans.run import (
    DateCompleteness,
    Run,
    StageReport,
    build_issues,
    collect_counts_by_date,
)
from isohyet.schemas import BATCH_KEY
from isohyet.session import run_concurrently, materialize, repartition_if_small
from isohyet.sources.lake import Lake
from isohyet.sources.table import Extent


def overwrite_silver_batches(lake: Lake, df: DataFrame) -> None:
    """Write rows to Silver, overwriting batches with matching keys and leaving all others unchanged."""
    lake.silver.replace(
        Extent.of(df), df.select(*BATCH_KEY).distinct(), without_nan(df)
    )


def build_rejection_issues(validation_results: DataFrame) -> DataFrame:
    return build_issues(
        validation_results.filter(~is_silver_eligible()),
        lit("rejected_document"),
        col("verdict"),
    )


def prepare_documents(run: Run, stage: str, documents: DataFrame) -> StageReport:
    """Write each accepted document as a Silver batch. Report rejections, and warn about out-of-range values."""
    variables = run.lake.variables
    # Parsing is expensive, so materialize it once and reuse it for the rows, the counts and the report.
    validation_results = materialize(
        validate_documents(documents.select(*BATCH_KEY, "body"), variables)
    )
    accepted = validation_results.filter(is_silver_eligible())

    def write_silver() -> None:
        if (extent := Extent.of(accepted)).dates:
            run.lake.silver.replace(
                extent, accepted.select(*BATCH_KEY), silver_rows(accepted, variables)
            )

    range_violations = count_range_violations(
        kept_readings(accepted, variables), variables
    )
    warnings = build_issues(
        range_violations, lit("out_of_range"), concat_ws(": ", "variable", "violations")
    )
    _, counts_by_date, issues = run_concurrently(
        run.lake.spark,
        write_silver,
        lambda: collect_counts_by_date(accepted, "kept_rows"),
        lambda: run.record_issues(
            stage, build_rejection_issues(validation_results), warnings
        ),
    )
    return StageReport(accepted.select(*BATCH_KEY), counts_by_date, issues)


def prepare(
    run: Run, upstream_check: DateCompleteness | None = None, *, reprocess: bool = False
) -> StageReport:
    """Transform the targets' documents into Silver for every date that is complete in Bronze, and verify Silver.

    Batches already in Silver are skipped unless ``reprocess`` is set. ``upstream_check`` is the completeness result of
    a collect stage that has just finished; if omitted, Bronze is verified first.
    """
    lake = run.lake
    bronze_check = upstream_check or run.verify("bronze", run.dates)
    documents = run.of_targets(
        repartition_if_small(lake.bronze.read(bronze_check.ready))
    )
    if not reprocess:
        documents = filter_unprepared_documents(
            documents, lake.silver.read(bronze_check.ready)
        )
    report = prepare_documents(run, "prepare", documents)
    checks = [bronze_check, run.verify("silver", bronze_check.ready)]
    issues = report.issues
    if completeness_issues := [
        check.issues()
        for check in checks
        if check.blocked and check is not upstream_check
    ]:
        issues = issues.union(run.record_issues("prepare", *completeness_issues))
    return run.finish("prepare", replace(report, issues=issues, gates=checks))

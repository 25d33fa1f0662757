"""Collect stage: ingest archive responses into Bronze and verify completeness."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isohyet.operators.documents import wrap_responses
from isohyet.operators.partitions import cross_join_dates
from isohyet.plans.run import Run, StageReport, build_issues, collect_counts_by_date
from isohyet.schemas import BATCH_KEY, to_ddl
from isohyet.session import run_concurrently, new_scratch_path
from isohyet.sources.archive import FETCH_OUTCOME_SCHEMA, Archive
from isohyet.sources.bronze import upsert_documents, stored_uploads
from isohyet.sources.table import Extent, bucket_sql


def _iter_fetch_chunks(
    run: Run, chunk_size: int | None, only_missing: bool
) -> Iterator[DataFrame]:
    """Yield batch keys in chunks of about ``chunk_size``: several dates for all targets, or one date for one bucket."""
    num_targets = max(run.target_count, 1)
    num_dates = max(len(run.dates), 1)
    chunk_size = chunk_size or num_targets * num_dates
    dates_per_chunk = max(chunk_size // num_targets, 1)
    num_buckets = 2 ** max(math.ceil(math.log2(num_targets / chunk_size)), 0)
    for start in range(0, num_dates, dates_per_chunk):
        dates = run.dates[start : start + dates_per_chunk]
        for bucket in range(num_buckets):
            batch_keys = cross_join_dates(
                run.targets.filter(f"{bucket_sql(num_buckets)} = {bucket}"), dates
            )
            yield (
                batch_keys.join(stored_uploads(run.lake, dates), BATCH_KEY, "left_anti")
                if only_missing
                else batch_keys
            )


def collect(run: Run, archive: Archive, *, only_missing: bool = False) -> StageReport:
    """Fetch every target and date, store the responses with their lineage, and verify Bronze.

    A failed fetch is reported with its last error and leaves any existing document for its batch key in place. Each
    chunk is written before the next is fetched, so ``only_missing`` resumes an interrupted run where it left off.
    """
    if run.dates is None:
        raise ValueError("Collecting needs a logical time or dates")
    if run.dates and run.target_count:
        archive.check_available()
    lake = run.lake
    staging_path = new_scratch_path(run.lake.spark, "fetches")

    def read_outcomes(path: str) -> DataFrame:
        return lake.spark.read.schema(to_ddl(FETCH_OUTCOME_SCHEMA)).parquet(
            path, recursiveFileLookup=True
        )

    for chunk_index, batch_keys in enumerate(
        _iter_fetch_chunks(run, archive.pairs_per_wave, only_missing)
    ):
        # Write immediately so that downstream actions cannot recompute the fetch and call the archive again.
        archive.fetch(
            batch_keys, [variable.name for variable in lake.variables]
        ).write.parquet(f"{staging_path}/{chunk_index}")
        responses = read_outcomes(f"{staging_path}/{chunk_index}").filter(
            "error IS NULL"
        )
        if (extent := Extent.of(responses)).dates:
            upsert_documents(
                lake,
                wrap_responses(responses.join(run.targets, "location_id"), run.run_id),
                extent,
            )

    outcomes = read_outcomes(staging_path)
    fetched_keys = outcomes.filter("error IS NULL").select(*BATCH_KEY)
    counts_by_date, bronze_check = run_concurrently(
        lake.spark,
        lambda: collect_counts_by_date(fetched_keys, lit(1)),
        lambda: run.verify("bronze", run.dates),
    )
    failures = build_issues(
        outcomes.filter("error IS NOT NULL"), lit("fetch_failed"), col("error")
    )
    issues = run.record_issues("collect", failures, bronze_check.issues())
    return run.finish(
        "collect", StageReport(fetched_keys, counts_by_date, issues, [bronze_check])
    )

"""The Bronze documents table and its index, which lists stored documents without reading their bodies.

Each write records the same random token in the version metadata of both tables. If an interrupted write leaves them
with different tokens, the index is rebuilt for the dates covered by each table's latest write.
"""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from isohyet.operators.documents import current_documents
from isohyet.schemas import BATCH_KEY
from isohyet.session import run_concurrently
from isohyet.sources.lake import Lake
from isohyet.sources.table import Extent, Table, PartitionFilter


def stored_uploads(lake: Lake, where: PartitionFilter = None) -> DataFrame:
    """Read the Bronze index (document metadata without bodies), repairing it first if it is out of sync."""
    bronze_version = lake.bronze.version()
    index_version = lake.bronze_index.version()
    if bronze_version.notes != index_version.notes or (
        bronze_version.number and not index_version.number
    ):
        date_lists = [
            version.notes.get("dates")
            for version in (bronze_version, index_version)
            if version.number
        ]
        needs_full_rebuild = None in date_lists or not index_version.number
        dates = (
            None
            if needs_full_rebuild
            else [date.fromisoformat(day) for days in date_lists for day in days]
        )
        lake.bronze_index.rewrite(
            dates,
            lambda _: lake.bronze.read(dates, index_version.grain),
            **bronze_version.notes
        )
    return lake.bronze_index.read(where)


def _rewrite_bronze_and_index(
    lake: Lake, extent: Extent, transform: Callable[[Table, DataFrame], DataFrame]
) -> None:
    metadata = {
        "token": uuid.uuid4().hex,
        "dates": extent.dates and list(map(str, extent.dates)),
    }

    def make_rewrite_step(table: Table) -> Callable[[], None]:
        return lambda: table.rewrite(
            extent, lambda existing_df: transform(table, existing_df), **metadata
        )

    run_concurrently(
        lake.spark, make_rewrite_step(lake.bronze), make_rewrite_step(lake.bronze_index)
    )


def fill_bronze(lake: Lake, uploads: DataFrame) -> None:
    """Overwrite Bronze with the latest upload for each (location, date) pair."""

    def get_latest_documents(table: Table, _: DataFrame) -> DataFrame:
        return current_documents(
            uploads.select(*[name for name in table.schema if name != "uploads"])
        )

    _rewrite_bronze_and_index(lake, Extent(), get_latest_documents)


def upsert_documents(lake: Lake, uploads: DataFrame, extent: Extent) -> None:
    """Upsert documents into Bronze by (location, date). ``uploads`` must be unique on that key."""
    previous_counts_df = stored_uploads(lake, extent).select(*BATCH_KEY, "uploads")
    updates_df = uploads.join(previous_counts_df, BATCH_KEY, "left").withColumn(
        "uploads", zeroifnull("uploads") + 1
    )

    def merge_uploads(table: Table, existing_df: DataFrame) -> DataFrame:
        return existing_df.join(uploads, BATCH_KEY, "left_anti").unionByName(
            updates_df.select(*table.schema)
        )

    _rewrite_bronze_and_index(lake, extent, merge_uploads)

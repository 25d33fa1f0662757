"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from isohyet.schemas import Schema
from isohyet.session import Materialize, short_lived_results
from isohyet.sources.lake import Lake
from isohyet.sources.table import Extent, Table


class StreamJob(ABC):
    """A job that updates tables from micro-batches. Its checkpoint is stored with them; neither is valid alone."""

    name: str
    input_schema: Schema

    def __init__(self, lake: Lake):
        self.lake = lake

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Trigger every ``interval`` if given, or process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._narrow(stream_df)
            .writeStream.foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.lake.root}/streams/{self.name}/checkpoint"
        ).start()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(self.lake.spark) as materialize:
            self._update(batch_df, batch_id, materialize)

    def _table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        dated_by: str | None = None,
    ) -> Table:
        return self.lake.table(
            f"streams/{self.name}/{name}", schema, keys, dated_by, small=True
        )

    def _narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs. Spark cannot prune the source from inside a micro-batch."""
        return stream_df

    @abstractmethod
    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        """Apply a micro-batch. Must be idempotent, since Spark replays an interrupted batch on restart."""


def merge_batch_aggregates(
    table: Table, batch_agg_df: DataFrame, merge_exprs: Sequence[Column], batch_id: int
) -> Extent:
    """Merge a micro-batch's aggregates into the stored aggregates by key, and return the affected extent.

    The batch ID is committed atomically with the data, so a batch replayed after a failure is applied exactly once.
    """
    extent = Extent.of(batch_agg_df, table.dated_by)
    last_batch_id = table.version().notes.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise ValueError(
            f"{table.path} is ahead of the stream's offsets, which must have been lost or replaced"
        )
    if extent.dates and batch_id > last_batch_id:
        table.rewrite(
            extent,
            lambda existing_df: existing_df.unionByName(batch_agg_df)
            .groupBy(*table.keys)
            .agg(*merge_exprs),
            batch_id=batch_id,
        )
    return extent

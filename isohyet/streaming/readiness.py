"""Track upload arrivals and detect when a business date is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from isohyet.functions.times import date_in
from isohyet.schemas import BATCH_KEY, UPLOADS
from isohyet.session import Materialize
from isohyet.sources.lake import Lake
from isohyet.streaming.job import StreamJob, merge_batch_aggregates

ARRIVALS_SCHEMA = {
    "location_id": "string",
    "business_date": "date",
    "uploaded_at": "timestamp",
}
READINESS_SCHEMA = {
    "business_date": "date",
    "expected": "bigint",
    "arrived": "bigint",
    "ready": "boolean",
    "ready_at": "timestamp",
}
ANNOUNCEMENTS_SCHEMA = {"business_date": "date", "batch_id": "bigint"}


class ReadinessStream(StreamJob):
    """Maintains the readiness status of each business date in the ``dates`` table.

    ``announcements`` gets one row per date, written by the micro-batch that completes it, to trigger the next stage.
    """

    name = "readiness"
    input_schema = UPLOADS

    def __init__(self, lake: Lake, catalog: DataFrame):
        super().__init__(lake)
        self.catalog = catalog
        self.arrivals = self._table(
            "arrivals", ARRIVALS_SCHEMA, BATCH_KEY, "business_date"
        )
        self.dates = self._table("dates", READINESS_SCHEMA, ["business_date"])
        self.announcements = self._table(
            "announcements", ANNOUNCEMENTS_SCHEMA, ["business_date"]
        )

    def _narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ARRIVALS_SCHEMA).dropna()

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        min_uploaded_at = F.min("uploaded_at").alias("uploaded_at")
        arrivals_df = (
            batch_df.groupBy(*BATCH_KEY)
            .agg(min_uploaded_at)
            .join(self.catalog, "location_id", "left_semi")
        )
        dates = merge_batch_aggregates(
            self.arrivals, materialize(arrivals_df), [min_uploaded_at], batch_id
        ).dates
        if not dates:
            return
        expected_count = self.catalog.count()
        is_ready = count("*") == expected_count
        by_date = (
            self.arrivals.read(dates)
            .join(self.catalog, "location_id", "left_semi")
            .groupBy("business_date")
        )
        updates_df = by_date.agg(
            lit(expected_count).alias("expected"),
            count("*").alias("arrived"),
            is_ready.alias("ready"),
            when(is_ready, F.max("uploaded_at")).alias("ready_at"),
        )
        self.dates.rewrite(
            None,
            lambda df: df.filter(~date_in("business_date", dates)).unionByName(
                updates_df
            ),
        )
        ready_df = (
            self.dates.read()
            .filter("ready")
            .select("business_date", lit(batch_id).alias("batch_id"))
        )
        self.announcements.rewrite(
            None,
            lambda df: df.unionByName(ready_df.join(df, "business_date", "left_anti")),
        )

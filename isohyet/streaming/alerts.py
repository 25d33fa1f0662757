"""Extreme-weather alerts from a stream of unvalidated readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.times import utc_date
from isohyet.operators.extremes import extreme_readings, peak
from isohyet.operators.locations import with_location
from isohyet.operators.readings import parse_readings, to_silver
from isohyet.schemas import LOCATION_DAY_KEY, RAW_READINGS
from isohyet.session import Materialize
from isohyet.sources.lake import Lake
from isohyet.streaming.job import StreamJob, merge_batch_aggregates

ALERTS_SCHEMA = {
    "location_id": "string",
    "date": "date",
    "kind": "string",
    "location_name": "string",
    "first_time": "timestamp",
    "peak_value": "double",
}


class AlertStream(StreamJob):
    """Maintains the ``alerts`` table, with one row per catalog location, UTC date and kind of extreme weather.

    An alert stores only the earliest timestamp and the peak value, so repeated readings need no deduplication.
    """

    name = "alerts"
    input_schema = RAW_READINGS

    def __init__(self, lake: Lake, catalog: DataFrame):
        super().__init__(lake)
        self.catalog = catalog
        self.alerts = self._table(
            "alerts", ALERTS_SCHEMA, [*LOCATION_DAY_KEY, "kind"], "date"
        )

    def _narrow(self, stream_df: DataFrame) -> DataFrame:
        return extreme_readings(
            to_silver(parse_readings(stream_df)), self.lake.thresholds
        )

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        alerts_df = (
            batch_df.filter("timestamp IS NOT NULL")
            .groupBy("location_id", utc_date("timestamp").alias("date"), "kind")
            .agg(
                F.min("timestamp").alias("first_time"),
                peak("value").alias("peak_value"),
            )
        )
        merge_exprs = [
            F.max("location_name").alias("location_name"),
            F.min("first_time").alias("first_time"),
            peak("peak_value").alias("peak_value"),
        ]
        enriched_df = with_location(
            alerts_df, self.catalog.select("location_id", "name")
        )
        merge_batch_aggregates(
            self.alerts, materialize(enriched_df), merge_exprs, batch_id
        )

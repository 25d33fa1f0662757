"""Incrementally update daily summaries and heatwaves from a stream of observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, date_add, date_sub, exists, try_divide

from isohyet import schemas
from isohyet.functions.times import date_array
from isohyet.operators.summaries import aggregate_daily
from isohyet.plans.serve import find_affected_heatwaves
from isohyet.schemas import HEATWAVE_PERIODS, LOCATION_DAY_KEY, OBSERVATION_KEY
from isohyet.session import Materialize
from isohyet.sources.lake import Lake
from isohyet.sources.table import Extent
from isohyet.streaming.job import StreamJob, merge_batch_aggregates

RUNNING_SUMMARY_SCHEMA = {
    "location_id": "string",
    "date": "date",
    "hourly_records": "bigint",
    "valid_temp_records": "bigint",
    "avg_temp_c": "double",
    "min_temp_c": "double",
    "max_temp_c": "double",
    "total_precip_mm": "double",
    "max_gusts_kmh": "double",
    "temp_sum": "double",
}


class DailySummaryStream(StreamJob):
    """Maintains ``days``, with one row per location and UTC date. Late rows are merged into their day's aggregates."""

    name = "daily_summary"
    input_schema = schemas.observations()

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.days = self._table(
            "days", RUNNING_SUMMARY_SCHEMA, LOCATION_DAY_KEY, "date"
        )

    def _narrow(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=OBSERVATION_KEY)
        return valid_df.select(
            *OBSERVATION_KEY, "temperature_c", "precipitation_mm", "wind_gusts_kmh"
        )

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        self._add_to_days(batch_df, batch_id, materialize)

    def _add_to_days(
        self, observations_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> Extent:
        partial_aggs_df = materialize(
            aggregate_daily(
                observations_df,
                hourly_records=count("*"),
                valid_temp_records=count("temperature_c"),
                avg_temp_c=avg("temperature_c"),
                min_temp_c=F.min("temperature_c"),
                max_temp_c=F.max("temperature_c"),
                total_precip_mm=F.sum("precipitation_mm"),
                max_gusts_kmh=F.max("wind_gusts_kmh"),
                temp_sum=F.sum("temperature_c"),
            )
        )
        additive_columns = [
            "hourly_records",
            "valid_temp_records",
            "total_precip_mm",
            "temp_sum",
        ]
        merge_exprs = [
            *[F.sum(name).alias(name) for name in additive_columns],
            try_divide(F.sum("temp_sum"), F.sum("valid_temp_records")).alias(
                "avg_temp_c"
            ),
            F.min("min_temp_c").alias("min_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
            F.max("max_gusts_kmh").alias("max_gusts_kmh"),
        ]
        return merge_batch_aggregates(self.days, partial_aggs_df, merge_exprs, batch_id)


class HeatwaveStream(DailySummaryStream):
    """Maintains the ``heatwaves`` table.

    A late reading can extend, merge, split or invalidate heatwaves of any length. Heatwaves that contain or are
    adjacent to a date in the micro-batch are therefore recomputed from the surrounding daily summaries and replaced.
    """

    name = "heatwaves"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.heatwaves = self._table(
            "heatwaves", HEATWAVE_PERIODS, ["location_id", "start_date"], "start_date"
        )

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        changed_extent = self.heatwaves.whole_buckets(
            self._add_to_days(batch_df, batch_id, materialize)
        )
        if not changed_extent.dates:
            return
        updates_df, rewrite_extent = find_affected_heatwaves(
            self.days, changed_extent, self.lake.thresholds
        )
        day_before = date_sub("start_date", 1)
        day_after = date_add("end_date", 1)
        is_outdated = exists(
            date_array(changed_extent.dates),
            lambda day: day.between(day_before, day_after),
        )
        self.heatwaves.rewrite(
            rewrite_extent, lambda df: df.filter(~is_outdated).unionByName(updates_df)
        )

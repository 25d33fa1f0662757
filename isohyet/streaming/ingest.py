"""Ingest a stream of Bronze uploads into Silver and Gold."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    element_at,
    explode,
    format_string,
    greatest,
    isnull,
    lit,
    transform,
    when,
)

from isohyet.functions.times import date_in, utc_date
from isohyet.operators import merge
from isohyet.operators.documents import (
    validate_documents,
    current_documents,
    silver_rows,
)
from isohyet.operators.locations import flag_known_locations
from isohyet.operators.partitions import collect_distinct_dates
from isohyet.plans.load import begin_fact_change
from isohyet.plans.run import Run, build_issues, start_run
from isohyet.plans.serve import refresh_serve_layer
from isohyet.schemas import LOCATION_DAY_KEY, BATCH_KEY, UPLOADS
from isohyet.session import Materialize, run_concurrently, repartition_if_small
from isohyet.sources.lake import Lake
from isohyet.sources.sql_catalog import register_gold
from isohyet.sources.table import Extent
from isohyet.streaming.job import StreamJob

LATEST_UPLOADS_SCHEMA = {
    "location_id": "string",
    "business_date": "date",
    "upload_id": "bigint",
    "uploaded_at": "timestamp",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "own_days": "array<date>",
    "published": "boolean",
}

_UPLOAD_KEYS = [*BATCH_KEY, "upload_id"]


class IngestStream(StreamJob):
    """Keeps Silver and Gold in sync with the latest valid upload for each catalog location and business date.

    A date is published to Gold once every location has a valid upload. Gold depends only on the set of uploads, not on
    their order or batching: when an upload is superseded, the old and new time ranges are rebuilt from Silver, which
    also restores any of the previous day's rows that the old upload had overridden.

    The latest uploads table, ``winners``, is written last, so a micro-batch replayed after a failure finds the same
    work to do, and every step is idempotent. The table's metadata records the date range covered by each business
    date's latest uploads, so a micro-batch reads only those that can overlap it.
    """

    name = "ingest"
    input_schema = UPLOADS

    def __init__(self, lake: Lake, catalog: DataFrame):
        super().__init__(lake)
        self.catalog = catalog
        self.winners = self._table(
            "winners", LATEST_UPLOADS_SCHEMA, BATCH_KEY, "business_date"
        )

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        lake = self.lake
        run, validated_df = run_concurrently(
            lake.spark,
            lambda: start_run(lake, self.catalog, run_id=f"{self.name}_{batch_id}"),
            lambda: materialize(self._assess(batch_df)),
        )
        valid_df = validated_df.filter("verdict = 'ok'")
        reason = format_string("upload %d: %s", "upload_id", "verdict")
        issues_df = build_issues(
            validated_df.filter("verdict != 'ok'"), lit("rejected_document"), reason
        )
        extent, _ = run_concurrently(
            lake.spark,
            lambda: Extent.of(valid_df),
            lambda: run.record_issues(self.name, issues_df),
        )
        if not (dates := extent.dates):
            return
        previous_df = self.winners.read(dates)
        latest_df = self._elect(run, previous_df, valid_df, materialize)
        new_uploads_df = (
            valid_df.join(latest_df, _UPLOAD_KEYS, "left_semi")
            .join(previous_df, _UPLOAD_KEYS, "left_anti")
            .dropDuplicates(BATCH_KEY)
        )
        date_ranges = latest_df.groupBy("business_date").agg(
            utc_date(F.min("first_time")), utc_date(F.max("last_time"))
        )
        _, date_ranges = run_concurrently(
            lake.spark,
            lambda: lake.silver.replace(
                extent,
                new_uploads_df.select(*BATCH_KEY),
                silver_rows(new_uploads_df, lake.variables),
            ),
            date_ranges.collect,
        )
        self._update_gold(
            run,
            dates,
            previous_df.filter("published"),
            latest_df.filter("published"),
            materialize,
        )
        coverage = self._reach() | {
            str(day): [str(first), str(last)] for day, first, last in date_ranges
        }
        self.winners.replace(
            dates, latest_df.select(*BATCH_KEY), latest_df, reach=coverage
        )

    def _reach(self) -> dict[str, list[str]]:
        return self.winners.version().notes.get("reach", {})

    def observations_with_lineage(self) -> DataFrame:
        """Return the fact table with each row's source ``business_date`` and ``upload_id``."""
        ranges_df = merge.with_covered_days(
            self.winners.read().filter("published"), self.lake.observations.dates()
        )
        joined_df = merge.join_time_ranges(
            self.lake.observations.read(), ranges_df, "inner"
        )
        return merge.drop_superseded_rows(
            joined_df.select("row.*", "range.business_date", "range.upload_id"),
            ranges_df,
        )

    def _assess(self, uploads_df: DataFrame) -> DataFrame:
        validated_df = flag_known_locations(
            validate_documents(repartition_if_small(uploads_df), self.lake.variables),
            self.catalog,
        )
        is_missing_metadata = greatest(
            *[isnull(name) for name in (*_UPLOAD_KEYS, "uploaded_at")]
        )
        verdict = when(is_missing_metadata, "unlabelled").when(
            ~col("known"), "unknown_location"
        )
        return validated_df.withColumn("verdict", verdict.otherwise(col("verdict")))

    def _elect(
        self,
        run: Run,
        previous_df: DataFrame,
        valid_df: DataFrame,
        materialize: Materialize,
    ) -> DataFrame:
        """Select the latest uploads for the micro-batch's dates. A date stays published even if the catalog grows."""
        candidates_df = valid_df.select(
            *_UPLOAD_KEYS,
            "uploaded_at",
            element_at("kept.timestamp", 1).alias("first_time"),
            element_at("kept.timestamp", -1).alias("last_time"),
            array_distinct(transform("kept.timestamp", lambda ts: utc_date(ts))).alias(
                "own_days"
            ),
        )
        latest_df = materialize(
            current_documents(
                previous_df.drop("published").unionByName(candidates_df)
            ).drop("uploads")
        )
        complete_df = (
            run.of_targets(latest_df)
            .groupBy("business_date")
            .count()
            .filter(col("count") == run.target_count)
        )
        published_dates = collect_distinct_dates(
            complete_df.drop("count").union(
                previous_df.filter("published").select("business_date")
            )
        )
        return latest_df.withColumn(
            "published", date_in("business_date", published_dates)
        )

    def _update_gold(
        self,
        run: Run,
        dates: Sequence[date],
        previous_df: DataFrame,
        latest_df: DataFrame,
        materialize: Materialize,
    ) -> None:
        """Rebuild the time ranges of uploads that were added to or removed from the published set."""
        lake = self.lake
        stale_df = materialize(
            previous_df.join(latest_df, _UPLOAD_KEYS, "left_anti").union(
                latest_df.join(previous_df, _UPLOAD_KEYS, "left_anti")
            )
        )
        first_date, last_date = stale_df.agg(
            utc_date(F.min("first_time")), utc_date(F.max("last_time"))
        ).first()
        if first_date is None:
            return
        overlapping_dates = {
            date.fromisoformat(day)
            for day, date_range in self._reach().items()
            if date_range[0] <= str(last_date) and str(first_date) <= date_range[1]
        }
        published_df = (
            self.winners.read(overlapping_dates - set(dates))
            .filter("published")
            .unionByName(latest_df)
        )
        known_dates = [
            *lake.observations.dates(),
            *collect_distinct_dates(published_df, explode("own_days")),
        ]
        stale_df, published_df = (
            merge.with_covered_days(ranges_df, known_dates)
            for ranges_df in (stale_df, published_df)
        )
        overlapping_df = merge.explode_covered_days(published_df).join(
            merge.explode_covered_days(stale_df), LOCATION_DAY_KEY, "left_semi"
        )
        change, ranges_df = run_concurrently(
            lake.spark,
            lambda: begin_fact_change(run, stale_df),
            lambda: materialize(
                published_df.join(overlapping_df, BATCH_KEY, "left_semi")
            ),
        )
        current_df = merge.drop_superseded_rows(
            lake.silver.read(Extent.of(ranges_df)), ranges_df
        )
        rebuilt_df = merge.to_observations(
            merge.join_time_ranges(current_df, stale_df, "left_semi"),
            run.started_at,
            lake.missing,
        )
        lake.observations.rewrite(
            change.extent,
            lambda existing_df: merge.join_time_ranges(
                existing_df, stale_df, "left_anti"
            ).unionByName(rebuilt_df),
        )
        refresh_serve_layer(lake, change)
        register_gold(lake)

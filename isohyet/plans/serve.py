"""Keep the Gold summaries and derived tables in sync with the fact table."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_set, count, lit, zeroifnull

from isohyet.functions.times import as_utc, date_in
from isohyet.operators import extremes, summaries
from isohyet.operators.locations import observation_slice, with_location
from isohyet.operators.merge import upsert
from isohyet.operators.runs import aggregate_consecutive_days
from isohyet.plans.load import FactChange, get_gold_versions
from isohyet.schemas import LOCATION_DAY_KEY
from isohyet.session import run_concurrently, materialize
from isohyet.sources.lake import Lake
from isohyet.sources.table import Extent, Table, PartitionFilter, get_hash_slot
from isohyet.thresholds import Thresholds

# Upserts into derived tables keep the originally inserted values of these columns.
UPSERT_PRESERVED_COLUMNS = ("location_name", "country")


def upsert_rows(
    table: Table, updates: DataFrame, partition_filter: PartitionFilter = None
) -> None:
    """Insert rows with new keys and update the measures of existing rows. No rows are deleted."""
    table.rewrite(
        partition_filter,
        lambda existing: upsert(
            existing, updates, table.keys, UPSERT_PRESERVED_COLUMNS
        ),
    )


def refresh_days(
    summary: Table,
    summarize: Callable[[DataFrame], DataFrame],
    observations: DataFrame,
    day_keys: DataFrame,
    partition_filter: PartitionFilter,
) -> None:
    """Recompute the summary for the given location-days, deleting those that no longer have observations.

    ``observations`` should already be filtered to the dates in ``day_keys``. Locations are filtered after the
    aggregation to avoid shuffling the observations for the join.
    """
    summary.replace(
        partition_filter,
        day_keys,
        summarize(observations).join(day_keys, LOCATION_DAY_KEY, "left_semi"),
    )


def _expand_dates(dates: Sequence[date], margin: int) -> set[date]:
    return {
        day + timedelta(days=offset)
        for day in dates
        for offset in range(-margin, margin + 1)
    }


def find_affected_heatwaves(
    daily: Table, changed: Extent, thresholds: Thresholds
) -> tuple[DataFrame, Extent]:
    """Return the heatwaves that include or adjoin a changed date, and an extent covering their old and new start dates.

    A changed day can merge or split hot-day streaks of any length, so the margin read around the changed dates doubles
    until no affected streak reaches the window boundary.
    """
    is_affected = bool_or(date_in("date", sorted(_expand_dates(changed.dates, 1))))
    margin = 8
    while True:
        extent = Extent(sorted(_expand_dates(changed.dates, margin)), changed.slots)
        days = daily.read(extent)
        boundary_dates = sorted(
            set(extent.dates) - _expand_dates(changed.dates, margin - 1)
        )
        streaks = aggregate_consecutive_days(
            extremes.hot_days(days, thresholds),
            1,
            near=is_affected,
            cut=bool_or(date_in("date", boundary_dates)),
        )
        is_truncated, start_dates = (
            streaks.filter("near")
            .agg(bool_or("cut"), collect_set("start_date"))
            .first()
        )
        if not is_truncated:
            heatwaves = (
                extremes.heatwave_periods(days, thresholds, near=is_affected)
                .filter("near")
                .drop("near")
            )
            return heatwaves, Extent(
                sorted({*start_dates, *_expand_dates(changed.dates, 1)}), changed.slots
            )
        margin *= 2


def _build_daily_summary(lake: Lake, observations: DataFrame) -> DataFrame:
    return summaries.daily_summary(
        observations, lake.locations.read(), lake.missing, lake.variables
    )


def _refresh_changed_locations(lake: Lake, changed_ids: DataFrame) -> Extent:
    """Sync all daily summary rows of new and renamed locations with the dimension, and return the affected extent."""
    summary = lake.daily_summary
    fact = lake.observations
    buckets = fact.whole_buckets(Extent(None, Extent.of(changed_ids, lit(None)).slots))
    existing = summary.read(buckets)
    if existing.agg(zeroifnull(F.sum("hourly_records"))).first()[0] == fact.count(
        buckets.slots
    ):
        measures = existing.join(changed_ids, "location_id").drop(
            "location_name", "country", "latitude", "longitude"
        )
        updates = with_location(measures, lake.locations.read())
    else:
        # The summary excludes observations of locations missing from the dimension. Some may have been added since.
        updates = materialize(
            _build_daily_summary(lake, fact.read(buckets)).join(
                changed_ids, "location_id"
            )
        )
    extent = Extent.of(updates, "date")
    summary.replace(extent, changed_ids, updates)
    return extent


def _refresh_daily_summary(lake: Lake, change: FactChange | None) -> list[Extent]:
    """Refresh the daily summary incrementally, or fully if ``change`` is None, and return the refreshed extents."""
    if change is None:
        lake.daily_summary.overwrite(
            _build_daily_summary(lake, lake.observations.read())
        )
        return [Extent()]
    extents = []
    if change.extent.dates:
        observations = lake.observations.read(change.extent)
        refresh_days(
            lake.daily_summary,
            partial(_build_daily_summary, lake),
            observations,
            change.days,
            change.extent,
        )
        extents.append(change.extent)
    if change.since["locations"] != lake.locations.version().number:
        extents.append(_refresh_changed_locations(lake, change.altered))
    return extents


def refresh_serve_layer(
    lake: Lake, change: FactChange | None = None, *, prune: bool = False
) -> None:
    """Refresh the daily summary, then the monthly summary and the four derived tables built from it.

    Each table's metadata records the rules and the fact and dimension versions it was built from. If ``change`` is the
    only change since then, only the affected buckets are recomputed, for the affected days, months and years.
    Otherwise, for example after an interrupted run, the table is fully refreshed.

    Derived tables are upserted, so events invalidated by a correction remain. Set ``prune`` to rebuild these tables.
    """
    rules = {"rules": f"{lake.thresholds}, missing={lake.missing}"}
    daily = lake.daily_summary
    metadata = get_gold_versions(lake) | rules

    def can_refresh_incrementally(table: Table) -> bool:
        version = table.version()
        return (
            bool(change)
            and version.notes == change.since | rules
            and list(version.columns) == list(table.schema)
        )

    def refresh_table(
        table: Table, transform: Callable[[DataFrame, Thresholds], DataFrame]
    ) -> None:
        for extent in map(
            table.whole_buckets,
            (
                refreshed_extents
                if can_refresh_incrementally(table) and not prune
                else [Extent()]
            ),
        ):
            if table is lake.heatwave_periods and extent.dates is not None:
                updates, extent = find_affected_heatwaves(
                    daily, extent, lake.thresholds
                )
            else:
                updates = transform(
                    daily.read(extent, span=table.version().grain), lake.thresholds
                )
            if prune or table is lake.monthly_summary:
                table.rewrite(extent, lambda _, updates=updates: updates)
            else:
                upsert_rows(table, updates, extent)
        table.annotate(**metadata)

    refreshed_extents = _refresh_daily_summary(
        lake, change if can_refresh_incrementally(daily) else None
    )
    daily.annotate(**metadata)
    run_concurrently(
        lake.spark,
        lambda: refresh_table(lake.monthly_summary, summaries.monthly_summary),
        lambda: refresh_table(lake.heatwave_periods, extremes.heatwave_periods),
        lambda: refresh_table(lake.heavy_rain_events, extremes.heavy_rain_events),
        lambda: refresh_table(lake.climate_volatility, summaries.climate_volatility),
        lambda: refresh_table(lake.city_comparison, summaries.city_comparison),
    )


def read_slice(
    lake: Lake, start: datetime, end: datetime, location_id: str | None = None
) -> DataFrame:
    """Read the enriched observations in ``[start, end)``, pruning partitions by date and location."""
    dates = [
        day
        for day in lake.observations.dates()
        if as_utc(start).date() <= day <= as_utc(end).date()
    ]
    observations = lake.observations.read(
        Extent(dates, None if location_id is None else [get_hash_slot(location_id)])
    )
    return observation_slice(
        observations, lake.locations.read(), start, end, location_id
    )


def build_serve_layer_report(lake: Lake) -> DataFrame:
    """Return the refresh order, update strategy and current row count of the six serve layer datasets."""
    counts = [
        table.read().agg(
            lit(name).alias("dataset"),
            lit(position).alias("position"),
            lit("refreshed" if name in lake.summaries else "upserted").alias("status"),
            count("*").alias("row_count"),
        )
        for position, (name, table) in enumerate(
            (lake.summaries | lake.derived_tables).items(), start=1
        )
    ]
    return reduce(DataFrame.union, counts)

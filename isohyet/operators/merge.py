"""Join-based upserts and time-range replacement. These compute a table's new contents; the jobs write them."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from isohyet.functions.times import date_array, instant, timestamp_in_dates, utc_date
from isohyet.operators.locations import flag_known_locations
from isohyet.operators.missing import MissingValueMode, normalize_missing, without_nan
from isohyet.operators.partitions import collect_distinct_dates
from isohyet.schemas import LOCATION_DAY_KEY, OBSERVATION_KEY, BATCH_KEY
from isohyet.session import materialize

# Size, in 64-bit words, of the location-day bitmap used by ``split_by_day_bitmap``.
_BITMAP_WORDS = 2**18


def _full_outer_join_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, packing the other columns into ``old`` and ``new`` structs (null for an absent row)."""
    values = struct(*[name for name in stored.columns if name not in keys])
    return stored.select(*keys, values.alias("old")).join(
        incoming.select(*keys, values.alias("new")), list(keys), "full"
    )


def _merged_columns(
    stored: DataFrame, keys: Sequence[str], preserved_columns: Sequence[str] = ()
) -> list[Column]:
    def merge_column(name: str) -> Column:
        return (
            coalesce("old", "new")
            if name in preserved_columns
            else coalesce("new", "old")
        )[name].alias(name)

    return [
        col(name) if name in keys else merge_column(name) for name in stored.columns
    ]


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert incoming rows into the stored rows by key. No rows are deleted.

    ``state`` is 'inserted', 'matched' or 'stale' (only in ``stored``). Matched rows are overwritten with the incoming
    values, including nulls, except in ``preserved_columns``.
    """
    state = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "stale")
        .otherwise("matched")
    )
    return _full_outer_join_by_key(stored, incoming, keys).select(
        *_merged_columns(stored, keys, preserved_columns), state.alias("state")
    )


def upsert_locations(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert catalog rows into the dimension. ``action`` is 'inserted', 'updated', 'unchanged' or 'kept' (retired)."""
    keys = ["location_id"]
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return _full_outer_join_by_key(stored, catalog, keys).select(
        *_merged_columns(stored, keys), action.alias("action")
    )


def batch_ranges(silver: DataFrame) -> DataFrame:
    """Return the time range, row counts and distinct UTC dates (``own_days``) of each Silver batch."""
    return silver.groupBy(*BATCH_KEY).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        count("*").alias("rows"),
        count("timestamp").alias("timed_rows"),
        count_distinct("timestamp").alias("instants"),
        collect_set(utc_date("timestamp")).alias("own_days"),
    )


def validate_batches(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each batch's time range, row count and the Gold validation rule it violates, if any (``rejection``)."""
    rejection = (
        when(~col("known"), "unknown_location")
        .when(col("timed_rows") < col("rows"), "null_timestamp")
        .when(col("instants") < col("rows"), "repeated_timestamp")
    )
    batches = flag_known_locations(batch_ranges(silver), catalog)
    return batches.select(
        *BATCH_KEY,
        "first_time",
        "last_time",
        "own_days",
        "rows",
        rejection.alias("rejection")
    )


def accepted(batches: DataFrame) -> DataFrame:
    return batches.filter("rejection IS NULL")


def with_covered_days(ranges: DataFrame, stored_dates: Iterable[date]) -> DataFrame:
    """Add ``days``: the dates within each time range that have rows in the fact table or in any batch.

    Dates without rows are excluded, so a mistyped year does not expand into centuries of dates.
    """
    candidate_dates = date_array(
        sorted({*stored_dates, *collect_distinct_dates(ranges, explode("own_days"))})
    )
    start_date = utc_date("first_time")
    end_date = utc_date("last_time")
    dates_in_range = F.filter(
        candidate_dates, lambda day: day.between(start_date, end_date)
    )
    return ranges.withColumn(
        "days",
        when(datediff(end_date, start_date) <= 1, col("own_days")).otherwise(
            dates_in_range
        ),
    )


def with_covered_days_from_observations(
    ranges: DataFrame, observations: DataFrame
) -> DataFrame:
    """Apply ``with_covered_days`` for an unpartitioned fact table, scanning the ranges' overall time span for dates."""
    start_micros, end_micros = ranges.agg(
        unix_micros(F.min("first_time")), unix_micros(F.max("last_time"))
    ).first()
    rows_in_span = observations.filter(
        col("timestamp").between(
            *[timestamp_micros(lit(bound)) for bound in (start_micros, end_micros)]
        )
    )
    return with_covered_days(
        ranges, collect_distinct_dates(rows_in_span, utc_date("timestamp"))
    )


def explode_covered_days(ranges: DataFrame) -> DataFrame:
    """Explode ``days`` to one row per range and ``date``. Requires ``with_covered_days``, as do the joins below."""
    return ranges.withColumn("date", explode("days")).drop("days", "own_days")


def filter_to_covered_days(observations: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter observations to the dates covered by the ranges, so the scan can skip unrelated files."""
    return observations.filter(
        timestamp_in_dates(
            "timestamp", collect_distinct_dates(explode_covered_days(ranges), "date")
        )
    )


def split_by_day_bitmap(
    observations: DataFrame, days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split observations into possible matches and definite non-matches for ``days``, without shuffling them.

    Location-days are hashed into a fixed-size bitmap, which bounds the broadcast size. As with a Bloom filter, hash
    collisions only add false positives to the first DataFrame.
    """

    def word_index(day: Column) -> Column:
        return pmod(shiftright(xxhash64("location_id", day), 6), lit(_BITMAP_WORDS))

    def bit_mask(day: Column) -> Column:
        bit_offset = pmod(xxhash64("location_id", day), lit(64)).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)

    target_date = col("date")
    observation_date = utc_date("timestamp")
    bitmap = days.groupBy(word_index(target_date).alias("word")).agg(
        bit_or(bit_mask(target_date)).alias("bits")
    )
    joined = observations.join(
        broadcast(bitmap), word_index(observation_date) == col("word"), "left"
    )
    is_set = zeroifnull("bits").bitwiseAND(bit_mask(observation_date)) != 0
    return joined.filter(is_set).drop("word", "bits"), joined.filter(~is_set).drop(
        "word", "bits"
    )


def join_time_ranges(
    rows: DataFrame, ranges: DataFrame, how: str, *conditions: Column
) -> DataFrame:
    """Join rows (aliased ``row``) to the time ranges (aliased ``range``) that contain them, by location.

    Including the date in the join key reduces skew from large locations and compares each row only with that day's ranges.
    """
    range_conditions = [
        col("row.location_id") == col("range.location_id"),
        utc_date("row.timestamp") == col("range.date"),
        col("row.timestamp").between(col("range.first_time"), col("range.last_time")),
    ]
    return rows.alias("row").join(
        explode_covered_days(ranges).alias("range"),
        [*range_conditions, *conditions],
        how,
    )


def drop_superseded_rows(silver: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the rows of the batches in ``ranges``, excluding those covered by a batch with a later business date."""
    # Use datediff because a date equality would become a join key and prevent the two joins from sharing a shuffle.
    days_later = datediff("range.business_date", "row.business_date")
    batch_rows = join_time_ranges(silver, ranges, "left_semi", days_later == 0)
    return join_time_ranges(batch_rows, ranges, "left_anti", days_later > 0)


def to_observations(
    silver: DataFrame, loaded_at: datetime, missing: MissingValueMode = "null"
) -> DataFrame:
    return (
        normalize_missing(silver, missing)
        .drop("business_date")
        .withColumn("ingested_at", instant(loaded_at))
    )


def replace_time_ranges(
    observations: DataFrame,
    silver: DataFrame,
    ranges: DataFrame,
    loaded_at: datetime,
    missing: MissingValueMode = "null",
) -> DataFrame:
    """Return the fact table after each batch in ``ranges`` overwrites its location's rows within its time range.

    Equivalent to loading the batches sequentially in business date order: a stored row is kept if no range covers it,
    and an incoming row is kept if no later batch's range covers it.
    """
    incoming = to_observations(drop_superseded_rows(silver, ranges), loaded_at, missing)
    return join_time_ranges(observations, ranges, "left_anti").unionByName(
        incoming, allowMissingColumns=True
    )


def get_affected_days(
    observations: DataFrame, silver: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return the location-days on which ``replace_time_ranges`` deletes or inserts rows."""
    deleted_keys = join_time_ranges(observations, ranges, "left_semi").select(
        *OBSERVATION_KEY
    )
    incoming_keys = silver.join(ranges, BATCH_KEY, "left_semi").select(*OBSERVATION_KEY)
    return (
        deleted_keys.union(incoming_keys)
        .withColumn("date", utc_date("timestamp"))
        .select(*LOCATION_DAY_KEY)
        .distinct()
    )


def reconcile(silver: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the Gold rows each Silver batch would insert, leave unchanged, update and delete if loaded on its own."""
    incoming = without_nan(silver).filter("timestamp IS NOT NULL")
    ranges = materialize(
        batch_ranges(incoming).select(*BATCH_KEY, "first_time", "last_time", "own_days")
    )
    ranges = with_covered_days_from_observations(ranges, observations)
    stored = without_nan(filter_to_covered_days(observations, ranges))
    stored_in_range = join_time_ranges(stored, ranges, "inner").select(
        "row.*", "range.business_date"
    )
    return (
        _full_outer_join_by_key(
            stored_in_range.select(*incoming.columns),
            incoming,
            [*BATCH_KEY, "timestamp"],
        )
        .groupBy(*BATCH_KEY)
        .agg(
            count_if(isnull("old")).alias("new_rows"),
            count_if(col("old") == col("new")).alias("same_rows"),
            count_if(col("old") != col("new")).alias("changed_rows"),
            count_if(isnull("new")).alias("lost_rows"),
        )
    )

"""Timestamp and UTC calendar helpers, computed from epoch microseconds to be independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from isohyet.functions.numbers import floor_div

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Match the archive's usual timestamp format, and any ISO 8601 date-time in extended or basic format.
_SIMPLE_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?\z"
_ISO_TIMESTAMP_PATTERN = r"\A\s*(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?\s*\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date-time as a timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast is not sufficient: it accepts year-only and time-only strings, and rejects an offset without seconds.
    """

    def extract_group(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )

    date_time = concat_ws(
        ":",
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4"),
        extract_group(5, "00"),
        extract_group(6, "00"),
    )
    normalised = concat(
        date_time, lit("."), extract_group(7, "0"), extract_group(8, "Z")
    )
    padded = concat(rpad(text, 19, ":00"), lit("Z"))
    return (
        when(text.rlike(_SIMPLE_TIMESTAMP_PATTERN), padded)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalised)
        .try_cast("timestamp")
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant(dt: datetime) -> Column:
    return lit(as_utc(dt))


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates)


def date_array(dates: Iterable[date]) -> Column:
    return expr(f"array({_date_literals(dates)})").cast("array<date>")


def date_in(column: str, dates: Iterable[date]) -> Column:
    """Build the equivalent of ``isin`` with a single JVM call, regardless of the number of dates."""
    literals = _date_literals(dates)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def get_consecutive_date_ranges(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive dates into sorted, inclusive (start, end) ranges."""
    days, one_day = set(dates), timedelta(days=1)
    start_dates, end_dates = (
        sorted(day for day in days if day + step not in days)
        for step in (-one_day, one_day)
    )
    return list(zip(start_dates, end_dates, strict=True))


def timestamp_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of the UTC dates, using range filters for Parquet predicate pushdown."""

    def build_predicate(ranges: list[tuple[date, date]]) -> Column:
        if len(ranges) > 1:
            return build_predicate(ranges[: len(ranges) // 2]) | build_predicate(
                ranges[len(ranges) // 2 :]
            )
        start, end = (datetime.combine(day, time.min) for day in ranges[0])
        return (col(column) >= instant(start)) & (
            col(column) < instant(end + timedelta(days=1))
        )

    return (
        build_predicate(ranges)
        if (ranges := get_consecutive_date_ranges(dates))
        else lit(False)
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(
        floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC time of day in fractional hours."""
    return pmod(unix_micros(timestamp), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def business_date(logical_time: Column | str) -> Column:
    """Return the date a run processes: the last full UTC day before its logical time."""
    return date_sub(utc_date(logical_time), 1)


@cache
def _zone_names() -> str:
    return ",".join(sorted(available_timezones()))


def zone_or_utc(name: Column) -> Column:
    """Return ``name`` if it exactly matches an IANA time zone supported by Spark, otherwise 'UTC'."""
    is_iana = array_contains(split(lit(_zone_names()), ","), name)
    is_supported = (
        concat(lit("2000-01-01 00:00:00 "), name).try_cast("timestamp").isNotNull()
    )
    return when(is_iana & is_supported, name).otherwise("UTC")


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    return utc_date(from_utc_timestamp(timestamp, time_zone))

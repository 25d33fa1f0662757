"""A versioned table, partitioned by date and location bucket, with atomic partition replacement.

Plain Parquet and JSON have no transactions, so an interrupted overwrite loses data. Writes are therefore copy-on-write:
Spark writes the changed partitions to a new folder, and a small version file then maps every partition to its folder.
A change is not visible until that file exists, and DataFrames read from earlier versions stay valid.
"""

import json
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    expr,
    lit,
    make_date,
    trunc,
)

from isohyet.errors import WriteConflictError
from isohyet.functions.times import date_in, utc_date
from isohyet.schemas import Schema, to_ddl
from isohyet.session import ROWS_PER_TASK, configure_session, create_empty_df
from isohyet.sources.files import Folder

Grain = Literal["day", "month", "year"]
GRAINS = ("day", "month", "year")

# A partition key is the first day of the period, followed by "/<bucket>" if the table is bucketed. A table without
# a date column has a single partition, WHOLE.
PERIOD = "period"
BUCKET = "bucket"
WHOLE = "all"

# Number of hash slots for location IDs. Slots map to buckets modulo the bucket count, which must divide this number.
SLOTS = 1024

_OPTIONS = {
    "parquet": {},
    "json": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxStringLen": str(2**31 - 1),
    },
}


def truncate_date(day: date, grain: Grain) -> date:
    return {
        "day": day,
        "month": day.replace(day=1),
        "year": day.replace(month=1, day=1),
    }[grain]


def bucket_sql(buckets: int, location_id: str = "location_id") -> str:
    return f"CAST(crc32({location_id}) % {buckets} AS int)"


def get_hash_slot(location_id: str) -> int:
    return zlib.crc32(location_id.encode()) % SLOTS


@dataclass(frozen=True)
class Extent:
    """A table-independent row filter on dates and location hash slots. None leaves that dimension unfiltered."""

    dates: Sequence[date] | None = None
    slots: Sequence[int] | None = None

    @classmethod
    def of(cls, rows: DataFrame, day: Column | str = "business_date") -> "Extent":
        """Return the smallest extent covering ``rows``. Its size is bounded by dates and ``SLOTS``, not row count."""
        return cls(
            *map(
                sorted,
                rows.agg(
                    collect_set(day), collect_set(expr(bucket_sql(SLOTS)))
                ).first(),
            )
        )


# Plain dates select all locations on those dates, and None selects the whole table.
PartitionFilter = Extent | Iterable[date] | None


def _to_extent(partition_filter: PartitionFilter) -> Extent:
    return (
        partition_filter
        if isinstance(partition_filter, Extent)
        else Extent(None if partition_filter is None else list(partition_filter))
    )


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table, and ``notes`` holds the writer's commit metadata."""

    number: int = 0
    grain: Grain | None = None
    buckets: int | None = None
    columns: Sequence[str] = ()
    folders: Mapping[str, str] = field(default_factory=dict)
    row_counts: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def meeting(
        self, extent: Extent, partitions: Iterable[str], span: Grain = "day"
    ) -> list[str]:
        """Return the partitions that overlap the extent, with each of its dates expanded to the enclosing ``span``."""
        coarser_grain = max(span, self.grain, key=GRAINS.index)
        periods = {truncate_date(day, coarser_grain) for day in extent.dates or ()}
        buckets = {slot % (self.buckets or 1) for slot in extent.slots or ()}

        def overlaps(period: str, bucket: str | None = None) -> bool:
            matches_date = (
                extent.dates is None
                or truncate_date(date.fromisoformat(period), coarser_grain) in periods
            )
            return matches_date and (
                extent.slots is None or bucket is None or int(bucket) in buckets
            )

        return [
            partition for partition in partitions if overlaps(*partition.split("/"))
        ]


class Table:
    """A table with a fixed schema, partitioned by the date in ``dated_by`` and sorted by ``keys`` within each file.

    ``grain`` and ``buckets`` set a new table's partition granularity and location buckets per period; an existing table
    keeps its layout. A ``counted`` table records per-partition row counts. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        dated_by: str | None = None,
        grain: Grain = "day",
        buckets: int | None = None,
        *,
        file_format: Literal["parquet", "json"] = "parquet",
        counted: bool = False,
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
        if buckets is not None and (buckets < 1 or SLOTS % buckets):
            raise ValueError(
                f"buckets must be a power of two up to {SLOTS}, not {buckets!r}"
            )
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.dated_by = dated_by
        self.file_format = file_format
        self._counted = counted
        self._empty = Version(grain=grain, buckets=buckets)
        self.folder = Folder(spark, path)
        self._last_seen = self._empty

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        if number is not None:
            return _read_version(self.folder, number) if number else self._empty
        current = self._last_seen
        number = current.number or _latest_version_number(self.folder)
        while self.folder.exists(_version_path(number + 1)):
            number += 1
        if number != current.number:
            current = self._last_seen = self.version(number)
        return current

    def partition_columns(self, version: Version) -> Schema:
        return ({PERIOD: "date"} if self.dated_by else {}) | (
            {BUCKET: "int"} if version.buckets else {}
        )

    def dates(self) -> list[date]:
        """Return every date in the non-empty periods, in order, without opening data files."""
        version, days = self.version(), []
        for start in sorted(
            {
                date.fromisoformat(partition.partition("/")[0])
                for partition in version.folders
            }
        ):
            day = start
            while truncate_date(day, version.grain) == start:
                days.append(day)
                day += timedelta(days=1)
        return days

    def count(self, slots: Sequence[int] | None = None) -> int:
        """Count the rows in all buckets, or in those containing ``slots``. A ``counted`` table reads only metadata."""
        version = self.version()
        partitions = version.meeting(Extent(None, slots), version.folders)
        to_scan = [
            version.folders[partition]
            for partition in partitions
            if partition not in version.row_counts
        ]
        recorded_count = sum(
            version.row_counts.get(partition, 0) for partition in partitions
        )
        return recorded_count + (self._scan(to_scan).count() if to_scan else 0)

    def whole_buckets(self, extent: Extent) -> Extent:
        """Expand the extent to include every slot in the buckets that it overlaps in this table."""
        num_buckets = self.version().buckets
        if extent.slots is None or not num_buckets:
            return Extent(extent.dates)
        buckets = {slot % num_buckets for slot in extent.slots}
        slots = [slot for slot in range(SLOTS) if slot % num_buckets in buckets]
        return Extent(extent.dates, None if len(slots) == SLOTS else slots)

    def read(
        self, partition_filter: PartitionFilter = None, span: Grain = "day"
    ) -> DataFrame:
        """Read all rows, or those matching the filter with its dates expanded to a full day, month or year (``span``).

        The folders of pruned partitions are never listed.
        """
        version = self.version()
        extent = _to_extent(partition_filter)
        df = self._scan(
            version.folders[partition]
            for partition in version.meeting(extent, version.folders, span)
        )
        if extent.slots is not None:
            df = df.filter(
                f"{bucket_sql(SLOTS)} IN ({', '.join(map(str, [-1, *extent.slots]))})"
            )
        if extent.dates is None or GRAINS.index(span) >= GRAINS.index(version.grain):
            return df
        periods = sorted({truncate_date(day, span) for day in extent.dates})
        return (
            df.withColumn(PERIOD, self._period(span))
            .filter(date_in(PERIOD, periods))
            .drop(PERIOD)
        )

    def overwrite(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        base = self._version_to_change()
        self._commit(base, self._write(rows, base), metadata)

    def rewrite(
        self,
        partition_filter: PartitionFilter,
        transform: Callable[[DataFrame], DataFrame],
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
        **metadata: Any,
    ) -> None:
        """Rewrite the partitions that overlap the filter by applying ``transform`` to all their rows.

        ``split`` separates the rows that the transform may affect from those it would leave unchanged. A large rewrite
        of a ``counted`` table copies the unchanged rows to separate files without a shuffle. A small rewrite shuffles
        all rows, which keeps each partition in a single file.
        """
        base = self._version_to_change()
        extent = _to_extent(partition_filter)
        replaced = set(base.meeting(extent, base.folders))
        written = {}
        if (
            split
            and sum(base.row_counts.get(partition, 0) for partition in replaced)
            > ROWS_PER_TASK
        ):
            affected_df, unchanged_df = split(self._scan_to_sort(base, replaced))
            written = self._write(transform(affected_df), base, unchanged_df)
        elif extent.dates is None or extent.dates:
            written = self._write(
                transform(
                    self._scan(
                        base.folders[partition] for partition in sorted(replaced)
                    )
                ),
                base,
            )
        if out_of_scope := written.keys() - base.meeting(extent, written):
            raise ValueError(
                f"Rows for {self.path} lie outside the partitions being rewritten: {sorted(out_of_scope)}"
            )
        retained = {
            partition: folder
            for partition, folder in base.folders.items()
            if partition not in replaced
        }
        self._commit(base, retained | written, metadata)

    def replace(
        self,
        partition_filter: PartitionFilter,
        scope: DataFrame,
        rows: DataFrame,
        **metadata: Any,
    ) -> None:
        """Delete the existing rows that match a row of ``scope`` on all its columns, and insert ``rows``.

        Columns missing from ``rows`` are filled with null.
        """

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(scope, scope.columns, "left_anti").unionByName(
                rows, allowMissingColumns=True
            )

        self.rewrite(partition_filter, delete_and_insert, **metadata)

    def annotate(self, **metadata: Any) -> None:
        """Commit new metadata and the columns that the table was opened with, without rewriting any data."""
        base = self._version_to_change()
        if (base.notes, list(base.columns)) != (metadata, list(self.schema)):
            self._commit(base, base.folders, metadata)

    def _version_to_change(self) -> Version:
        base = self.version()
        if missing_columns := [
            name for name in base.columns if name not in self.schema
        ]:
            raise ValueError(
                f"{self.path} was opened without its columns {missing_columns}, which a write would lose"
            )
        return base

    def _period(self, grain: Grain) -> Column:
        column = col(self.dated_by)
        sql_type = self.schema[self.dated_by]
        if sql_type == "timestamp":
            column = utc_date(column)
        elif sql_type == "int":
            column = make_date(column, lit(1), lit(1))
        return column if grain == "day" else trunc(column, grain)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            paths, self.file_format, to_ddl(self.schema), **_OPTIONS[self.file_format]
        )

    def _scan_to_sort(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        """Scan partitions with each task limited to about ``ROWS_PER_TASK`` rows or one file, at any compression ratio.

        Spark spreads every scan over all cores, so similarly sized partitions are grouped at that many rows per core.
        """
        rows_per_group = ROWS_PER_TASK * self.spark.sparkContext.defaultParallelism
        groups, cumulative_rows = defaultdict(list), 0
        for row_count, partition in sorted(
            (version.row_counts.get(partition, 0), partition)
            for partition in partitions
        ):
            groups[cumulative_rows // rows_per_group].append(version.folders[partition])
            cumulative_rows += row_count
        return reduce(DataFrame.union, map(self._scan, groups.values()))

    def _as_stored(self, rows: DataFrame, base: Version) -> DataFrame:
        rows = rows.selectExpr(
            *[
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.schema.items()
            ]
        )
        if self.dated_by:
            rows = rows.withColumn(PERIOD, self._period(base.grain))
        if base.buckets:
            rows = rows.withColumn(BUCKET, expr(bucket_sql(base.buckets)))
        return rows

    def _write(
        self, rows: DataFrame, base: Version, unchanged_df: DataFrame | None = None
    ) -> dict[str, str]:
        folder = f"data/{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        partition_columns = list(self.partition_columns(base))
        # Rebalancing splits a large partition over many tasks, and keeps a small one in one file.
        rows = self._as_stored(rows, base).hint("rebalance", *partition_columns)
        if unchanged_df is not None:
            rows = rows.union(self._as_stored(unchanged_df, base))
        sorted_df = rows.sortWithinPartitions(
            *partition_columns, *map(asc_nulls_last, self.keys)
        )
        writer = sorted_df.write.format(self.file_format).options(
            **_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_columns).save(f"{self.path}/{folder}")
        written = (
            _list_written_partitions(self.folder, folder)
            if self.dated_by
            else {WHOLE: folder}
        )
        if any("__HIVE_DEFAULT_PARTITION__" in partition for partition in written):
            raise ValueError(
                f"Rows for {self.path} have no {self.dated_by} or no location"
            )
        return written

    def _row_counts(self, base: Version, folders: Mapping[str, str]) -> dict[str, int]:
        """Return per-partition row counts, reusing recorded counts and reading file footers for new partitions."""
        counts = {
            name: count
            for name, count in base.row_counts.items()
            if folders.get(name) == base.folders[name]
        }
        columns = self.partition_columns(base)
        for write_dir in {
            path.partition(f"/{PERIOD}=")[0]
            for path in set(folders.values()) - set(base.folders.values())
        }:
            df = self.spark.read.load(
                f"{self.path}/{write_dir}",
                self.file_format,
                to_ddl(self.schema | columns),
            )
            counts |= {
                "/".join(map(str, key)): count
                for *key, count in df.groupBy(*columns).count().collect()
            }
        return counts

    def _commit(
        self, base: Version, folders: Mapping[str, str], metadata: Mapping[str, Any]
    ) -> None:
        counts = self._row_counts(base, folders) if self._counted else {}
        folders = dict(sorted(folders.items()))
        version = Version(
            base.number + 1,
            base.grain,
            base.buckets,
            list(self.schema),
            folders,
            counts,
            metadata,
        )
        if not self.folder.create_text(
            _version_path(version.number), json.dumps(asdict(version), indent=1)
        ):
            raise WriteConflictError(f"{self.path} was changed by another writer")


def unused_folders(table_dir: Folder) -> list[str]:
    """List the orphaned data folders left by replaced partitions and interrupted writes."""
    number = _latest_version_number(table_dir)
    referenced = (
        set(_read_version(table_dir, number).folders.values()) if number else set()
    )
    write_dirs = [f"data/{name}" for name in table_dir.names("data")]
    written = {
        folder
        for write_dir in write_dirs
        for folder in _list_written_partitions(table_dir, write_dir).values()
        or [write_dir]
    }
    return [f"{table_dir.path}/{folder}" for folder in sorted(written - referenced)]


def _list_written_partitions(table_dir: Folder, write_dir: str) -> dict[str, str]:
    paths = table_dir.matching(
        write_dir, f"{PERIOD}=*/{BUCKET}=*"
    ) or table_dir.matching(write_dir, f"{PERIOD}=*")
    return {
        path.removeprefix(f"{PERIOD}=").replace(f"{BUCKET}=", ""): f"{write_dir}/{path}"
        for path in paths
    }


def _version_path(number: int) -> str:
    return f"versions/{number:08d}.json"


def _latest_version_number(table_dir: Folder) -> int:
    return max(
        (int(name.removesuffix(".json")) for name in table_dir.names("versions")),
        default=0,
    )


def _read_version(table_dir: Folder, number: int) -> Version:
    return Version(**json.loads(table_dir.read_text(_version_path(number))))

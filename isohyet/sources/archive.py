"""Weather archive sources: the live service and a replay of recorded calls. Both use the same retry policy."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, get, isnull, lit, row_number, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isohyet.errors import ArchiveUnavailable
from isohyet.functions.json import parse_object
from isohyet.functions.times import date_in
from isohyet.operators.partitions import collect_distinct_dates
from isohyet.schemas import BATCH_KEY, to_ddl
from isohyet.sources import archive_client
from isohyet.sources.archive_client import (
    NO_RESPONSE,
    NOT_AN_OBJECT,
    RETRY_RULE,
    ArchiveClient,
    RetryRule,
)
from isohyet.variables import VARIABLE_NAMES

# Pickle the client module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(archive_client)

# The final attempt of a fetch. ``error`` is null if it succeeded.
FETCH_OUTCOME_SCHEMA = {
    "location_id": "string",
    "business_date": "date",
    "attempts": "int",
    "backoff_seconds": "int",
    "http_status": "int",
    "fetched_at": "timestamp",
    "error": "string",
    "body": "string",
}

NO_RECORDED_CALL_ERROR = "no recorded call"

# Responses are much larger than requests, so tasks yield them in small batches.
_RESPONSES_PER_BATCH = 100


class Archive(Protocol):
    # Number of (location, date) pairs to fetch before storing their responses. None fetches all pairs at once.
    pairs_per_wave: int | None

    def check_available(self) -> None:
        """Raise ``ArchiveUnavailable`` if the archive cannot serve requests."""

    def fetch(self, requests_df: DataFrame, variables: Sequence[str]) -> DataFrame:
        """Return one ``FETCH_OUTCOME_SCHEMA`` row per request (location_id, business_date, latitude, longitude)."""


@dataclass(frozen=True)
class LiveArchive:
    """Archive source that calls the HTTP service from the executors.

    ``connections`` tasks run concurrently, each sending one request at a time, so the load on the service does not
    grow with cluster size. Requests are read-only, so a lost task is safe to retry and repeats at most its own
    partition of the current ``pairs_per_wave`` requests.
    """

    client: ArchiveClient
    connections: int = 3
    pairs_per_wave: int = 2_000

    def check_available(self) -> None:
        if error := self.client.probe():
            raise ArchiveUnavailable(f"The archive is not available: {error}")

    def fetch(
        self, requests_df: DataFrame, variables: Sequence[str] = VARIABLE_NAMES
    ) -> DataFrame:
        client = self.client
        partitioned_df = requests_df.select(
            *BATCH_KEY, "latitude", "longitude"
        ).repartition(self.connections, *BATCH_KEY)
        return fetch_on_executors(partitioned_df, lambda _: client, variables)


def fetch_on_executors(
    requests_df: DataFrame,
    get_client: Callable[[dict], ArchiveClient],
    variables: Sequence[str] = VARIABLE_NAMES,
) -> DataFrame:
    """Fetch each request on the executors using ``get_client(row)``, returning a ``FETCH_OUTCOME_SCHEMA`` row for it."""
    schema = StructType.fromDDL(to_ddl(FETCH_OUTCOME_SCHEMA))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                outcomes = [
                    row
                    | get_client(row).fetch_day(
                        row["latitude"],
                        row["longitude"],
                        row["business_date"],
                        variables,
                    )
                    for row in batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(outcomes, arrow_schema)

    return requests_df.mapInArrow(fetch_partition, schema)


def replay_calls(
    calls_df: DataFrame, retry_policy: RetryRule = RETRY_RULE
) -> DataFrame:
    """Apply the retry policy to recorded calls and return the final attempt for each (location, date) pair."""
    batch_window = Window.partitionBy(*BATCH_KEY)
    status = col("http_status")
    attempts = col("attempts")
    error = (
        when(status.isNull(), NO_RESPONSE)
        .when(status >= 400, concat(lit("HTTP "), status))
        .when(parse_object(col("body")).isNull(), NOT_AN_OBJECT)
    )
    first_success_else_last = batch_window.orderBy(
        when(isnull("error"), attempts).asc_nulls_last(), attempts.desc()
    )
    delays = retry_policy.waits()
    cumulative_backoff = lit(
        [sum(delays[:num_attempts]) for num_attempts in range(len(delays) + 1)]
    )
    return (
        calls_df.withColumn(
            "attempts",
            row_number().over(batch_window.orderBy("requested_at", "response_id")),
        )
        .where(attempts <= retry_policy.attempts)
        .withColumn("error", error)
        .withColumn("choice", row_number().over(first_success_else_last))
        .where("choice = 1")
        .withColumns(
            {
                "succeeded": isnull("error"),
                "backoff_seconds": get(cumulative_backoff, attempts),
            }
        )
        .withColumnRenamed("requested_at", "fetched_at")
        .drop("choice")
    )


@dataclass(frozen=True)
class RecordedArchive:
    """Archive source that replays a table of recorded calls, to rebuild a lake without calling the service again."""

    calls: DataFrame
    rule: RetryRule = RETRY_RULE
    pairs_per_wave: int | None = None

    def check_available(self) -> None:
        if self.calls.isEmpty():
            raise ArchiveUnavailable("The recording holds no calls")

    def fetch(
        self, requests_df: DataFrame, variables: Sequence[str] = VARIABLE_NAMES
    ) -> DataFrame:
        keys_df = requests_df.select(*BATCH_KEY)
        filtered_calls_df = self.calls.where(
            date_in("business_date", collect_distinct_dates(keys_df))
        )
        outcomes_df = keys_df.join(
            replay_calls(filtered_calls_df, self.rule), BATCH_KEY, "left"
        )
        error = when(isnull("attempts"), NO_RECORDED_CALL_ERROR).otherwise(col("error"))
        return (
            outcomes_df.withColumn("error", error)
            .fillna(0, ["attempts", "backoff_seconds"])
            .select(*FETCH_OUTCOME_SCHEMA)
        )

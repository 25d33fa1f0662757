"""Helpers for populating and inspecting small test lakes."""

import json

from isohyet import schemas
from isohyet.sources.archive import RecordedArchive
from tests.support import assert_same_rows, at, make_df, collect_rows

NEXT_MORNING = at(24 + 5.5)


def make_archive(spark, responses):
    """Build a stub archive that returns the given hourly arrays for each (location, date) on the first attempt."""
    calls = [
        dict(zip(schemas.BATCH_KEY, batch_key, strict=True))
        | {"response_id": i, "requested_at": at(30, batch_key[1])}
        | {"http_status": 200, "body": json.dumps({"hourly": arrays})}
        for i, (batch_key, arrays) in enumerate(responses.items())
    ]
    return RecordedArchive(make_df(spark, schemas.ARCHIVE_CALLS, calls))


def batch(location_id, business_date, hours, **measures):
    batch_key = {"location_id": location_id, "business_date": business_date}
    return [
        batch_key
        | {"timestamp": None if hour is None else at(hour, business_date)}
        | measures
        for hour in hours
    ]


def read_sql_rows(lake, table_name, *columns):
    return collect_rows(
        lake.spark.table(f"{lake.database}.{table_name}").drop("period", "bucket"),
        *columns,
    )


def findings(issues_df):
    return collect_rows(issues_df, "location_id", "issue", "detail")


def assert_same_gold(lake, other_lake):
    for name, table in lake.gold_tables.items():
        assert_same_rows(
            *[
                collect_rows(t.read().drop("ingested_at"))
                for t in (table, other_lake.gold_tables[name])
            ]
        )

"""Register the Gold layer in Spark's catalog so that it can be queried by name in SQL.

The tables are external. Their partitions point at the folders of the current version, and the catalog never owns or
removes any data.

A filter on ``timestamp`` alone cannot prune partitions, so the table functions in ``RANGE_FUNCTIONS`` also filter on
``period`` and ``bucket``. Spark resolves table functions only in the current database (see ``create_gold_session``)::

    SELECT count(*) FROM observations_between('2026-03-14 00:00:00Z', '2026-03-15 00:00:00Z', 'bergen')
"""

import operator
import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.numbers import round_decimal_sql
from isohyet.functions.times import MICROS_PER_DAY, as_utc
from isohyet.operators.extremes import EVENT_MEASURES, extremes
from isohyet.operators.missing import normalize_missing_sql
from isohyet.schemas import to_ddl
from isohyet.session import run_concurrently, create_empty_df
from isohyet.sources.lake import Lake
from isohyet.sources.table import BUCKET, PERIOD, WHOLE, Table, Version, bucket_sql

# Maps the fact table and the extreme events view to the table function that returns their rows for a half-open time
# range. The optional third argument is a location ID.
RANGE_FUNCTIONS = {
    "hourly_observations": "observations_between",
    "vw_extreme_events": "extreme_events_between",
}

_LAKE_PROPERTY = "isohyet.lake"
_VERSION_PROPERTY = "isohyet.version"


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _quote_identifier(*parts: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def _view_definitions(lake: Lake) -> dict[str, str]:
    """Return the ``extreme_events`` and ``location_stats`` operators as SQL, since a catalog stores only SQL text."""
    locations_table = _quote_identifier(lake.database, "locations")
    measures = ", ".join(
        f"{normalize_missing_sql(name, lake.missing)} AS {name}"
        for name in EVENT_MEASURES
    )
    partition_columns = ", ".join(
        lake.observations.partition_columns(lake.observations.version())
    )
    fact_table = _quote_identifier(lake.database, "hourly_observations")
    readings_sql = f"(SELECT location_id, timestamp, {measures}, {partition_columns} FROM {fact_table})"
    sql_operators = {operator.gt: ">", operator.lt: "<"}
    predicates = {
        rule.flag: f"{rule.measure} {sql_operators[rule.beyond]} {rule.limit}"
        for rule in extremes(lake.thresholds)
    }
    return {
        "vw_extreme_events": f"""
            SELECT location_id, name AS location_name, country, timestamp, {", ".join(EVENT_MEASURES)},
                   {", ".join(f"{predicate} AS {flag}" for flag, predicate in predicates.items())}, {partition_columns}
            FROM {readings_sql} JOIN {locations_table} USING (location_id)
            WHERE {" OR ".join(predicates.values())}""",
        "vw_location_stats": f"""
            SELECT location_id, name AS location_name, country, latitude, longitude, elevation,
                   stats.* EXCEPT (location_id)
            FROM (
                SELECT location_id,
                       min(timestamp) AS first_record, max(timestamp) AS last_record, count(*) AS total_hours,
                       {round_decimal_sql("avg(temperature_c)", 2)} AS mean_temp_c,
                       {round_decimal_sql("stddev_samp(temperature_c)", 2)} AS stddev_temp_c,
                       {round_decimal_sql("min(temperature_c)", 2)} AS record_low_c,
                       {round_decimal_sql("max(temperature_c)", 2)} AS record_high_c,
                       {round_decimal_sql("sum(precipitation_mm)", 1)} AS total_precip_mm,
                       {round_decimal_sql("max(wind_gusts_kmh)", 1)} AS record_gust_kmh
                FROM {readings_sql} GROUP BY location_id
            ) AS stats JOIN {locations_table} USING (location_id)""",
    }


def _utc_date_sql(micros: str) -> str:
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY} AS int))"


def _range_function_sql(lake: Lake, source: str) -> str:
    version = lake.observations.version()
    first_date = _utc_date_sql("unix_micros(start_time)")
    last_date = _utc_date_sql("unix_micros(end_time) - 1")
    first_date = (
        first_date
        if version.grain == "day"
        else f"trunc({first_date}, '{version.grain}')"
    )
    bucket_filter = (
        f"{BUCKET} = {bucket_sql(version.buckets, 'only_location')}"
        if version.buckets
        else "true"
    )
    return f"""{_quote_identifier(lake.database, RANGE_FUNCTIONS[source])}(
            start_time timestamp, end_time timestamp, only_location string DEFAULT NULL
        ) RETURNS TABLE RETURN
        SELECT * EXCEPT ({", ".join(lake.observations.partition_columns(version))}) FROM {_quote_identifier(lake.database, source)}
        WHERE timestamp >= start_time AND timestamp < end_time AND {PERIOD} >= {first_date} AND {PERIOD} <= {last_date}
          AND (only_location IS NULL OR (location_id = only_location AND {bucket_filter}))"""


def _build_alter_clauses(
    spark: SparkSession, name: str, table: Table, registered: Version, current: Version
) -> list[str]:
    """Build the ALTER TABLE clauses that sync a catalog table to the current version. Safe to rerun after a failure."""

    def partition_clause(key: str) -> str:
        values = map(
            "{} = '{}'".format, table.partition_columns(current), key.split("/")
        )
        return "" if key == WHOLE else f"PARTITION ({', '.join(values)})"

    def location_clause(key: str) -> str:
        return "LOCATION " + _quote_literal(f"{uri}/{current.folders[key]}")

    catalog_partitions, uri = {WHOLE}, table.folder.uri
    if table.dated_by:
        catalog_partitions = {
            re.sub(r"\w+=", "", row[0])
            for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
    moved = {
        key
        for key, folder in current.folders.items()
        if folder != registered.folders.get(key)
    }
    clauses = [
        f"{partition_clause(key)} SET {location_clause(key)}"
        for key in moved & catalog_partitions
    ]
    if added := current.folders.keys() - catalog_partitions:
        clauses.append(
            "ADD "
            + " ".join(
                f"{partition_clause(key)} {location_clause(key)}" for key in added
            )
        )
    if removed := catalog_partitions - current.folders.keys():
        clauses.append("DROP " + ", ".join(map(partition_clause, removed)))
    existing_columns = spark.table(name).columns
    if new_columns := {
        column: sql_type
        for column, sql_type in table.schema.items()
        if column not in existing_columns
    }:
        clauses.append(f"ADD COLUMNS ({to_ddl(new_columns)})")
    return clauses


def _register_table(lake: Lake, name: str, table: Table) -> None:
    spark = lake.spark
    partitioning = (
        f"PARTITIONED BY ({to_ddl(table.partition_columns(table.version()))})"
        if table.dated_by
        else ""
    )
    # A table points at an empty folder until it has rows.
    table.folder.make("empty")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.schema)}) USING parquet {partitioning}
            LOCATION {_quote_literal(table.folder.uri + "/empty")}
            TBLPROPERTIES ('{_LAKE_PROPERTY}' = '{lake.id}', '{_VERSION_PROPERTY}' = '0')"""
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if properties.get(_LAKE_PROPERTY) != lake.id:
        raise ValueError(f"{name} exists already and does not belong to this lake")
    registered = table.version(int(properties[_VERSION_PROPERTY]))
    current = table.version()
    if registered.number != current.number:
        for clause in _build_alter_clauses(spark, name, table, registered, current):
            spark.sql(f"ALTER TABLE {name} {clause}")
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{current.number}')"
        )
        spark.catalog.refreshTable(name)


def register_gold(lake: Lake) -> None:
    """Create the database, tables, views and functions, and point each table at its current version."""
    spark = lake.spark
    database_location = _quote_literal(lake.folder.uri + "/database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(lake.database)} LOCATION {database_location}"
    )
    tables = lake.gold_tables.items()
    run_concurrently(
        spark,
        *[
            partial(
                _register_table, lake, _quote_identifier(lake.database, name), table
            )
            for name, table in tables
        ],
    )
    for name, query in _view_definitions(lake).items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(lake.database, name)} AS {query}"
        )
    for source in RANGE_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE FUNCTION {_range_function_sql(lake, source)}")


def create_gold_session(lake: Lake) -> SparkSession:
    """Create a separate session with the lake's database as its current database."""
    session = lake.spark.newSession()
    session.catalog.setCurrentDatabase(lake.database)
    return session


def range_coverage(
    lake: Lake, start: datetime, end: datetime, location_id: str | None = None
) -> DataFrame:
    """Return coverage of the fact table and extreme events view per UTC day in ``[start, end)``, using only SQL."""
    union_sql = " UNION ALL ".join(
        f"""SELECT '{source}' AS object_name, {_utc_date_sql("unix_micros(timestamp)")} AS day, location_id,
                   count(*) AS total_rows, min(timestamp) AS first_time,
                   count(nanvl(pressure_hpa, NULL)) AS pressure_rows
            FROM {function}(:start, :end, :location_id) GROUP BY 1, 2, 3"""
        for source, function in RANGE_FUNCTIONS.items()
    )
    query = f"""
        SELECT object_name, day, sum(total_rows) AS total_rows, sum(locations) AS locations,
               min(first_time) AS first_timestamp, min_by(locations, first_time) AS locations_at_first,
               sum(pressure_rows) AS pressure_rows
        FROM (
            SELECT object_name, day, first_time, count(*) AS locations, sum(total_rows) AS total_rows,
                   sum(pressure_rows) AS pressure_rows
            FROM ({union_sql}) GROUP BY ALL
        ) GROUP BY ALL"""
    coverage_df = create_gold_session(lake).sql(
        query, {"start": as_utc(start), "end": as_utc(end), "location_id": location_id}
    )
    # The union rebinds the resolved query to the caller's session.
    return create_empty_df(lake.spark, dict(coverage_df.dtypes)).union(coverage_df)


def describe_gold(lake: Lake) -> DataFrame:
    """Return the kind, column count and row count of each catalog object. Partition columns are not counted."""
    kinds = {
        name: "summary" if name in lake.summaries else "table"
        for name in lake.gold_tables
    }
    queries = []
    for name, kind in (kinds | dict.fromkeys(_view_definitions(lake), "view")).items():
        qualified_name = _quote_identifier(lake.database, name)
        column_count = sum(
            column not in (PERIOD, BUCKET)
            for column in lake.spark.table(qualified_name).columns
        )
        queries.append(
            f"SELECT '{name}', '{kind}', {column_count}, count(*) FROM {qualified_name}"
        )
    return lake.spark.sql(" UNION ALL ".join(queries)).toDF(
        "object_name", "kind", "column_count", "row_count"
    )

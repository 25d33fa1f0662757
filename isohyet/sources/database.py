"""Export Gold to a relational database for reporting tools.

Executors insert into staging tables. Database transactions then copy the rows into the target tables, so readers see
either the old rows or the new ones, and a failure rolls back to the old. Timestamp columns hold UTC and are transferred
as strings, because JDBC would otherwise shift them by the local time zone of the machine that handles them.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import pairwise
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from isohyet import schemas
from isohyet.errors import GateError
from isohyet.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    as_utc,
    get_consecutive_date_ranges,
    timestamp_in_dates,
)
from isohyet.operators.missing import without_nan
from isohyet.schemas import (
    OBSERVATION_KEY,
    BATCH_KEY,
    REQUIRED_LOCATION_COLUMNS,
    Schema,
)
from isohyet.session import is_local, new_scratch_path
from isohyet.variables import VARIABLES, Variable

logger = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.isohyet.export.url"
LOCATIONS_TABLE = "locations"
OBSERVATIONS_TABLE = "hourly_observations"

_MAX_LOAD_ATTEMPTS = 3

# Executes a prepared statement, binding its parameters as strings.
Execute = Callable[..., None]


def _names(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in columns)


def _to_utc_string(name: str) -> Column:
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"timestampadd(MICROSECOND, unix_micros(`{name}`), {epoch})").cast(
        "string"
    )


def _minute_of_day_sql(name: str) -> str:
    """Return SQL for the minute of day of a stored timestamp, using portable JDBC escape syntax."""
    return f'CAST({{fn HOUR("{name}")}} * 60 + {{fn MINUTE("{name}")}} AS BIGINT)'


def _upsert_locations_sql(staging_table: str) -> str:
    updates = ", ".join(
        f'"{name}" = fresh."{name}"'
        for name in schemas.LOCATIONS
        if name != "location_id"
    )
    return f"""MERGE INTO {LOCATIONS_TABLE} stored USING {staging_table} fresh ON stored."location_id" = fresh."location_id"
        WHEN MATCHED THEN UPDATE SET {updates}
        WHEN NOT MATCHED THEN INSERT ({_names(schemas.LOCATIONS)}) VALUES ({_names(schemas.LOCATIONS, "fresh.")})"""


@dataclass(frozen=True)
class Database:
    """A JDBC database. It must be reachable from all executors and support standard SQL ``MERGE``.

    :param properties: additional JDBC options, such as user and password.
    :param connections: number of tasks that read or write concurrently.
    :param id_type: SQL type of ``location_id``. Other string columns use the database's unbounded text type.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 500
    id_type: str = "VARCHAR(4000)"

    def export(
        self,
        locations_df: DataFrame,
        observations_df: DataFrame,
        variables: Sequence[Variable] = VARIABLES,
        dates: Sequence[date] | None = None,
    ) -> None:
        """Upsert the locations and replace the observations for the given UTC dates in a single transaction.

        Other dates are unchanged. If ``dates`` is None, both tables are fully overwritten.
        """
        spark = locations_df.sparkSession
        columns = self._create_tables(locations_df.sparkSession, variables)
        matched_df = observations_df.select(*columns).join(
            locations_df, "location_id", "left_semi"
        )
        matched_df = (
            matched_df
            if dates is None
            else matched_df.filter(timestamp_in_dates("timestamp", dates))
        )
        with (
            self._staged(
                locations_df.select(*schemas.LOCATIONS), ["location_id"]
            ) as staged_locations,
            self._staged(matched_df) as staged_observations,
            self._transaction(spark) as execute,
        ):
            if dates is None:
                execute(f"DELETE FROM {OBSERVATIONS_TABLE}")
                execute(
                    f'DELETE FROM {LOCATIONS_TABLE} WHERE "location_id" NOT IN (SELECT "location_id" FROM {staged_locations})'
                )
            for start_date, end_date in get_consecutive_date_ranges(dates or []):
                bounds = [
                    f"{day} 00:00:00"
                    for day in (start_date, end_date + timedelta(days=1))
                ]
                execute(
                    f'DELETE FROM {OBSERVATIONS_TABLE} WHERE "timestamp" >= ? AND "timestamp" < ?',
                    *bounds,
                )
            execute(_upsert_locations_sql(staged_locations))
            execute(
                f"INSERT INTO {OBSERVATIONS_TABLE} ({_names(columns)}) SELECT {_names(columns)} FROM {staged_observations}"
            )

    def load_batches(
        self,
        locations_df: DataFrame,
        silver_df: DataFrame,
        ranges_df: DataFrame,
        loaded_at: datetime,
        variables: Sequence[Variable] = VARIABLES,
    ) -> None:
        """Upsert the locations and replace the observations for each batch's location and time range in ``ranges_df``.

        Business dates are loaded in ascending order, one transaction each. All other observations are unchanged.
        """
        spark = silver_df.sparkSession
        columns = self._create_tables(silver_df.sparkSession, variables)
        daily_bounds = ranges_df.groupBy("business_date").agg(
            F.min("first_time").alias("first"), F.max("last_time").alias("last")
        )
        daily_bounds = sorted(
            daily_bounds.select(
                "business_date", _to_utc_string("first"), _to_utc_string("last")
            ).collect()
        )
        batches_df = silver_df.join(ranges_df, BATCH_KEY, "left_semi").select(
            "business_date", *columns
        )
        with (
            self._staged(
                locations_df.select(*schemas.LOCATIONS), ["location_id"]
            ) as staged_locations,
            self._staged(
                ranges_df.select(*BATCH_KEY, "first_time", "last_time"), BATCH_KEY
            ) as staged_ranges,
            self._staged(batches_df, ["business_date"]) as staged_observations,
        ):
            delete_sql = f"""DELETE FROM {OBSERVATIONS_TABLE} WHERE "timestamp" BETWEEN ? AND ? AND EXISTS (
                SELECT 1 FROM {staged_ranges} batch
                WHERE batch."business_date" = ? AND batch."location_id" = {OBSERVATIONS_TABLE}."location_id"
                  AND {OBSERVATIONS_TABLE}."timestamp" BETWEEN batch."first_time" AND batch."last_time")"""
            insert_sql = f"""INSERT INTO {OBSERVATIONS_TABLE} ({_names(columns)}, "ingested_at")
                SELECT {_names(columns)}, CAST(? AS TIMESTAMP) FROM {staged_observations} WHERE "business_date" = ?"""
            with self._transaction(spark) as execute:
                execute(_upsert_locations_sql(staged_locations))
            for business_date, first_time, last_time in daily_bounds:
                with self._transaction(spark) as execute:
                    execute(delete_sql, first_time, last_time, business_date)
                    execute(
                        insert_sql,
                        as_utc(loaded_at).replace(tzinfo=None),
                        business_date,
                    )

    def read_locations(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, LOCATIONS_TABLE)

    def read_observations(self, spark: SparkSession) -> DataFrame:
        """Read the observations table in parallel, partitioned by date range."""
        bounds_sql = ", ".join(
            f'CAST({agg}("timestamp") AS VARCHAR(32)) AS {agg}_time'
            for agg in ("min", "max")
        )
        bounds = [
            date.fromisoformat(text[:10])
            for text in self._aggregate(spark, OBSERVATIONS_TABLE, bounds_sql)
            if text
        ]
        split_dates = {
            bounds[0] + (bounds[1] - bounds[0]) * i // self.connections
            for i in range(1, self.connections)
            if bounds
        }
        cutoff_filters = [
            "1 = 0",
            *[f""""timestamp" < '{day} 00:00:00'""" for day in sorted(split_dates)],
            "1 = 1",
        ]
        predicates = [
            f"NOT ({lower}) AND {upper}" for lower, upper in pairwise(cutoff_filters)
        ]

        # Some databases format timestamps in the machine's time zone, which shifts times that fall in a DST gap.
        helper_columns, timestamp_columns = {}, {}
        for name in ("timestamp", "ingested_at"):
            text, minute = f"{name}_text", f"{name}_minute"
            helper_columns |= {
                text: f'CAST("{name}" AS VARCHAR(32))',
                minute: _minute_of_day_sql(name),
            }
            utc_sql = f"left({text}, 11) || ({minute} DIV 60) || ':' || ({minute} % 60) || substr({text}, 17) || 'Z'"
            timestamp_columns[name] = expr(utc_sql).cast("timestamp")
        select_list = ", ".join(
            f'{expression} AS "{alias}"' for alias, expression in helper_columns.items()
        )
        df = self._read(
            spark,
            f"(SELECT o.*, {select_list} FROM {OBSERVATIONS_TABLE} o) o",
            predicates,
        )
        return df.withColumns(timestamp_columns).drop(*helper_columns)

    def _create_tables(
        self, spark: SparkSession, variables: Sequence[Variable]
    ) -> list[str]:
        """Create missing tables and measure columns. Return the fact table's columns, excluding ``ingested_at``."""
        fact_schema = schemas.observations(variables)
        existing_columns = self._stored_columns(spark, OBSERVATIONS_TABLE)
        statements = []
        if not self._stored_columns(spark, LOCATIONS_TABLE):
            columns = self._definitions(
                spark, schemas.LOCATIONS, REQUIRED_LOCATION_COLUMNS
            )
            statements.append(
                f'CREATE TABLE {LOCATIONS_TABLE} ({columns}, PRIMARY KEY ("location_id"))'
            )
        if existing_columns:
            new_columns = [
                self._definitions(spark, {name: fact_schema[name]})
                for name in fact_schema
                if name not in existing_columns
            ]
            statements += [
                f"ALTER TABLE {OBSERVATIONS_TABLE} ADD {column}"
                for column in new_columns
            ]
        else:
            constraints = f'PRIMARY KEY ({_names(OBSERVATION_KEY)}), FOREIGN KEY ("location_id") REFERENCES {LOCATIONS_TABLE}'
            statements.append(
                f"CREATE TABLE {OBSERVATIONS_TABLE} ({self._definitions(spark, fact_schema, OBSERVATION_KEY)}, {constraints})"
            )
            statements.append(
                f'CREATE INDEX {OBSERVATIONS_TABLE}_by_time ON {OBSERVATIONS_TABLE} ("timestamp")'
            )
        self._run(spark, *statements)
        return [name for name in fact_schema if name != "ingested_at"]

    def _definitions(
        self, spark: SparkSession, schema: Schema, required: Sequence[str] = ()
    ) -> str:
        sql = spark._jvm.org.apache.spark.sql
        jdbc_type = sql.jdbc.JdbcDialects.get(self.url).getJDBCType(
            sql.types.DataTypes.StringType
        )
        text_type = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else "TEXT"
        )
        type_mapping = {"string": text_type, "double": "DOUBLE PRECISION"}

        def build_column_ddl(name: str) -> str:
            sql_type = (
                self.id_type
                if name == "location_id"
                else type_mapping.get(schema[name], schema[name])
            )
            return (
                f'"{name}" {sql_type} NOT NULL'
                if name in required
                else f'"{name}" {sql_type}'
            )

        return ", ".join(map(build_column_ddl, schema))

    @contextmanager
    def _staged(
        self, df: DataFrame, index_columns: Sequence[str] = ()
    ) -> Iterator[str]:
        """Load a DataFrame into a new staging table, yield the table name, and drop the table on exit."""
        spark = df.sparkSession
        table = f"staging_{uuid.uuid4().hex[:16]}"
        self._run(
            spark, f"CREATE TABLE {table} ({self._definitions(spark, dict(df.dtypes))})"
        )
        try:
            self._fill(table, df)
            if index_columns:
                self._run(
                    spark,
                    f"CREATE INDEX {table}_index ON {table} ({_names(index_columns)})",
                )
            yield table
        finally:
            self._run(spark, f"DROP TABLE {table}")

    def _fill(self, table: str, df: DataFrame) -> None:
        """Insert a DataFrame, then verify the row count and a minute-of-day checksum for each timestamp column.

        Each task writes in one transaction, so a failed task leaves no rows. However, if an executor is lost just after
        committing, Spark retries the task and inserts duplicates. The table is then cleared and reloaded.
        """
        spark = df.sparkSession
        timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        source_checksums = [
            f"sum(pmod(unix_micros(`{name}`), {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR // 60})"
            for name in timestamp_columns
        ]
        expected = df.selectExpr("count(*)", *source_checksums).first()
        target_checksums = [
            f'SUM({_minute_of_day_sql(name)}) AS "{name}"' for name in timestamp_columns
        ]
        keys = [name for name in OBSERVATION_KEY if name in df.columns]
        output_df = without_nan(df).withColumns(
            {name: _to_utc_string(name) for name in timestamp_columns}
        )
        writer = output_df.repartition(self.connections, *keys).write.option(
            "batchsize", self.batch_rows
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, "append", self._options())
            actual = self._aggregate(
                spark, table, ", ".join(["COUNT(*) AS arrived", *target_checksums])
            )
            if actual == expected:
                return
            if actual[0] == expected[0]:
                raise GateError(
                    "The database has moved times that its own time zone skips; run it in UTC"
                )
            logger.warning(
                "%s holds %d rows instead of %d", table, actual[0], expected[0]
            )
            self._run(spark, f"DELETE FROM {table}")
        raise GateError(f"{table} does not hold the rows that were sent")

    def _options(self) -> dict[str, str]:
        # PostgreSQL needs "stringtype" to accept strings for timestamp columns. Other databases ignore it.
        return {"stringtype": "unspecified", "fetchsize": "10000", **self.properties}

    def _connect(self, spark: SparkSession):
        sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(self._options())
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, LOCATIONS_TABLE, properties
        )
        return closing(
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Execute]:
        def execute(statement: str, *parameters: object) -> None:
            with closing(connection.prepareStatement(statement)) as prepared:
                for index, value in enumerate(parameters, start=1):
                    prepared.setString(index, str(value))
                prepared.execute()

        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            finally:
                connection.rollback()

    def _run(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as execute:
            for statement in statements:
                execute(statement)

    def _stored_columns(self, spark: SparkSession, table: str) -> list[str]:
        with self._connect(spark) as connection:
            metadata = connection.getMetaData()
            column_names = []
            table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            with closing(
                metadata.getColumns(None, connection.getSchema(), table_name, None)
            ) as result_set:
                while result_set.next():
                    column_names.append(result_set.getString("COLUMN_NAME"))
            return column_names

    def _aggregate(self, spark: SparkSession, table: str, aggregates: str) -> tuple:
        return self._read(spark, f"(SELECT {aggregates} FROM {table}) totals").first()

    def _read(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._options()
        )


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.isohyet.export.url``.

    If that is unset, local mode falls back to a new embedded Derby database that is visible only to its own process.
    """
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return Database(url)
    if not is_local(spark):
        raise ValueError(
            f"Set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    database_dir = urlsplit(new_scratch_path(spark, "database")).path
    return Database(f"jdbc:derby:{database_dir};create=true")

"""Table definitions for a data lake stored under a single root folder."""

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from isohyet import schemas
from isohyet.operators.missing import MissingValueMode
from isohyet.schemas import OBSERVATION_KEY, BATCH_KEY, Schema
from isohyet.session import configure_session, create_empty_df
from isohyet.sources.files import Folder
from isohyet.sources.table import Grain, Table, unused_folders
from isohyet.thresholds import THRESHOLDS, Thresholds
from isohyet.variables import VARIABLES, Variable

GRAIN: Grain = "day"
BUCKETS = 2


class Lake:
    """Bronze, Silver and Gold tables, plus job reports. Opening a lake writes nothing; missing tables read as empty.

    :param grain: partition granularity for the documents and observations of a new lake.
    :param buckets: number of location buckets per partition in a new lake. Must be a power of two. A load rewrites
        every bucket it touches, so each bucket should hold no more than a few gigabytes per day.
    :param variables: the variables to fetch and load into Silver and Gold.
    :param missing: how Gold stores and aggregates missing measures.
    :param database: the SQL database in which Gold is registered. The default name is derived from the root path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        grain: Grain = GRAIN,
        buckets: int = BUCKETS,
        variables: Sequence[Variable] = VARIABLES,
        thresholds: Thresholds = THRESHOLDS,
        missing: MissingValueMode = "null",
        database: str | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.grain = grain
        self.buckets = buckets
        self.variables = variables
        self.thresholds = thresholds
        self.missing = missing
        self.folder = Folder(spark, root)
        self.id = hashlib.sha256(self.folder.uri.encode()).hexdigest()[:12]
        self.database = database or f"gold_{self.id}"
        self._reports = Folder(spark, f"{self.root}/reports")

        table = self.table
        self.bronze = table(
            "bronze", schemas.BRONZE, BATCH_KEY, "business_date", file_format="json"
        )
        self.silver = table(
            "silver",
            schemas.silver(variables),
            [*BATCH_KEY, "timestamp"],
            "business_date",
        )
        self.bronze_index = table(
            "control/bronze_index",
            schemas.BRONZE_INDEX,
            BATCH_KEY,
            "business_date",
            small=True,
        )
        self.reprocessed = table(
            "control/reprocessed",
            schemas.BRONZE_INDEX,
            BATCH_KEY,
            "business_date",
            small=True,
        )
        self.onboarding = table(
            "control/onboarding", {"location_id": "string"}, ["location_id"]
        )
        self.locations = table("gold/locations", schemas.LOCATIONS, ["location_id"])
        self.observations = table(
            "gold/hourly_observations",
            schemas.observations(variables),
            OBSERVATION_KEY,
            "timestamp",
            counted=True,
        )
        self.daily_summary = self._derived(
            "mv_daily_summary", schemas.daily_summary(variables), "date"
        )
        self.monthly_summary = self._derived(
            "mv_monthly_summary", schemas.MONTHLY_SUMMARY, "month"
        )
        self.heatwave_periods = self._derived(
            "heatwave_periods", schemas.HEATWAVE_PERIODS, "start_date"
        )
        self.heavy_rain_events = self._derived(
            "heavy_rain_events", schemas.HEAVY_RAIN_EVENTS, "date"
        )
        self.climate_volatility = self._derived(
            "climate_volatility", schemas.CLIMATE_VOLATILITY, "month"
        )
        self.city_comparison = self._derived(
            "city_comparison", schemas.CITY_COMPARISON, "year"
        )

    def reopened(self, **overrides: Any) -> "Lake":
        """Return a new ``Lake`` for the same root with the given settings overridden."""
        setting_names = (
            "grain",
            "buckets",
            "variables",
            "thresholds",
            "missing",
            "database",
        )
        return Lake(
            self.spark,
            self.root,
            **{name: getattr(self, name) for name in setting_names} | overrides,
        )

    def table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        date_column: str | None = None,
        small: bool = False,
        **options: Any,
    ) -> Table:
        """Return a table in this lake.

        A ``small`` table has at most one row per location and day, so it uses a coarser partition grain.
        """
        coarser_grain = (
            "month" if self.grain == "day" and date_column != "year" else "year"
        )
        layout = (
            (coarser_grain if small else self.grain, self.buckets)
            if date_column
            else ()
        )
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            keys,
            date_column,
            *layout,
            **options,
        )

    def _derived(self, name: str, schema: Schema, period_column: str) -> Table:
        return self.table(
            f"gold/{name}",
            schema,
            ["location_id", period_column],
            period_column,
            small=True,
        )

    @property
    def summaries(self) -> dict[str, Table]:
        """The Gold summary tables, keyed by SQL name. They always match a full rebuild from the fact table."""
        return _index_by_name(self.daily_summary, self.monthly_summary)

    @property
    def derived_tables(self) -> dict[str, Table]:
        """The Gold tables maintained by upsert, keyed by SQL name."""
        return _index_by_name(
            self.heatwave_periods,
            self.heavy_rain_events,
            self.climate_volatility,
            self.city_comparison,
        )

    @property
    def gold_tables(self) -> dict[str, Table]:
        return (
            _index_by_name(self.locations, self.observations)
            | self.summaries
            | self.derived_tables
        )

    def unused_folders(self) -> list[str]:
        """List the folders that no table needs any more. They are safe to delete while no job or query is running."""
        list_dir = self.folder.names
        parents = [
            "control",
            "gold",
            *[f"streams/{job}" for job in list_dir("streams")],
        ]
        tables = [
            "bronze",
            "silver",
            *[f"{parent}/{name}" for parent in parents for name in list_dir(parent)],
        ]
        return [
            path
            for table in tables
            for path in unused_folders(Folder(self.spark, f"{self.root}/{table}"))
        ]

    def record_issues(self, issues_df: DataFrame) -> DataFrame:
        """Append a stage's issues to the reports and return a DataFrame backed by the written files."""
        path = f"{self._reports.path}/issues/{uuid.uuid4().hex}"
        issues_df.select(*schemas.ISSUES).hint("rebalance").write.parquet(path)
        return self.spark.read.schema(schemas.to_ddl(schemas.ISSUES)).parquet(path)

    def issues(self) -> DataFrame:
        """Return the data quality issues from all runs: missing, rejected or implausible data."""
        if not self._reports.names("issues"):
            return create_empty_df(self.spark, schemas.ISSUES)
        reader = self.spark.read.schema(schemas.to_ddl(schemas.ISSUES))
        return reader.parquet(f"{self._reports.path}/issues", recursiveFileLookup=True)

    def record_stage(self, metrics: Mapping[str, Any]) -> None:
        self._reports.create_text(
            f"stages/{uuid.uuid4().hex}.json", json.dumps(metrics, default=str)
        )

    def stages(self) -> DataFrame:
        """Return one row of metrics per completed stage across all runs."""
        if not self._reports.names("stages"):
            return create_empty_df(self.spark, schemas.STAGES)
        return self.spark.read.schema(schemas.to_ddl(schemas.STAGES)).json(
            f"{self._reports.path}/stages"
        )


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.path.rpartition("/")[2]: table for table in tables}

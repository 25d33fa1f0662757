"""The command line: one subcommand per job, for a scheduler or a person to call.

The exit status is 1 if the archive is unavailable or a gate held a date back; the log then names what is missing.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from isohyet.errors import ArchiveUnavailable, GateError
from isohyet.plans import corrections, migrations, workflows
from isohyet.plans.collect import collect
from isohyet.plans.importing import import_silver_files, import_tables
from isohyet.plans.prepare import prepare
from isohyet.plans.publish import publish, publish_to_database
from isohyet.plans.run import Run, date_range, start_run
from isohyet.plans.serve import (
    read_slice,
    refresh_serve_layer,
    build_serve_layer_report,
)
from isohyet.queries import (
    analytics,
    climate,
    documents,
    monitoring,
    readings,
    revisions,
    runs,
    stages,
    streams,
    tables,
)
from isohyet.session import local_session_builder, session_builder
from isohyet.sources import inputs
from isohyet.sources.archive import Archive, LiveArchive, RecordedArchive
from isohyet.sources.archive_client import ArchiveClient, RetryRule
from isohyet.sources.database import Database
from isohyet.sources.lake import BUCKETS, GRAIN, Lake
from isohyet.sources.pair_files import read_document_folder
from isohyet.sources.sql_catalog import register_gold
from isohyet.sources.table import GRAINS
from isohyet.streaming.alerts import AlertStream
from isohyet.streaming.ingest import IngestStream
from isohyet.streaming.readiness import ReadinessStream
from isohyet.streaming.summaries import DailySummaryStream, HeatwaveStream
from isohyet.variables import OPTIONAL_VARIABLES, VARIABLES

logger = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        analytics,
        climate,
        documents,
        monitoring,
        readings,
        revisions,
        runs,
        stages,
        streams,
        tables,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    IngestStream.name: IngestStream,
    ReadinessStream.name: ReadinessStream,
    AlertStream.name: AlertStream,
    DailySummaryStream.name: lambda lake, _: DailySummaryStream(lake),
    HeatwaveStream.name: lambda lake, _: HeatwaveStream(lake),
}

_MAX_DISPLAY_ROWS = 50


class Commands:
    """Each public method is a subcommand, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def run(self) -> None:
        """Collect, prepare and publish: yesterday, the day before a logical time, or a range of dates."""
        report = workflows.run_all_stages(self._run(), self._archive())
        self._deliver(report.progress())
        report.enforce()

    def collect(self) -> None:
        """Fetch from the archive into Bronze."""
        collect(
            self._run(), self._archive(), only_missing=self.options.only_missing
        ).enforce()

    def prepare(self) -> None:
        """Validate and convert Bronze into Silver."""
        prepare(self._run(), reprocess=self.options.again).enforce()

    def publish(self) -> None:
        """Load Silver into Gold and refresh the summaries, or load it into a database."""
        run, url = self._run(), self.options.jdbc_url
        (publish_to_database(run, Database(url)) if url else publish(run)).enforce()

    def republish(self) -> None:
        """Load the stored batches of some dates again, complete or not, over whatever later dates had put there."""
        corrections.republish(self._run())

    def resume(self) -> None:
        """Finish what Bronze and Silver owe to Gold, for all stored dates unless some are given."""
        workflows.resume(self._run(all_dates=True)).enforce()

    def reprocess(self) -> None:
        """Carry documents that were collected again into Silver and Gold, for all dates unless some are given."""
        corrections.reprocess_corrections(self._run(all_dates=True))

    def onboard(self) -> None:
        """Publish the stored history of the catalog locations that Gold does not know yet."""
        workflows.onboard_new_locations(self._lake(), self._catalog())

    def stream(self) -> None:
        """Run a streaming job over the files that land in a folder."""
        options = self.options
        job = STREAMS[options.job](self._lake(), self._catalog())
        landed = inputs.stream_files(
            self.spark,
            options.landing,
            job.input_schema,
            options.format,
            options.batch_bytes,
        )
        job.start(landed, options.interval).awaitTermination()

    def adopt(self) -> None:
        """Start a lake from existing data: Bronze from one JSON file per pair, or Gold from a database."""
        if self.options.documents:
            found = {
                "bronze_documents": read_document_folder(
                    self.spark, self.options.documents
                )
            }
        else:
            database = Database(self.options.jdbc_url)
            found = {
                "locations": database.read_locations(self.spark),
                "hourly_observations": database.read_observations(self.spark),
            }
        import_tables(self._lake(), **found)

    def adopt_silver(self) -> None:
        """Take one Parquet file per pair into Silver, for all dates unless some are given."""
        import_silver_files(self._run(all_dates=True), self.options.folder).enforce()

    def promote(self) -> None:
        """Add a variable to Silver from the stored documents, and to Gold. Later commands then need --with-variable."""
        promotion = migrations.promote_variable(
            self._lake(), OPTIONAL_VARIABLES[self.options.variable]
        )
        migrations.evolve_gold_schema(promotion.lake)

    def migrate_nan(self) -> None:
        """Replace NaN by null in the fact, and withdraw the events that it had caused."""
        self._deliver(migrations.migrate_nan_to_null(self._lake())[1])

    def refresh(self) -> None:
        """Rebuild the summaries and upsert the derived tables."""
        lake = self._lake()
        refresh_serve_layer(lake, prune=self.options.prune)
        register_gold(lake)
        self._deliver(build_serve_layer_report(lake))

    def export(self) -> None:
        """Copy the Gold dimension and fact to a database, for all dates unless some are given."""
        lake = self._lake()
        dates = self.options.dates and date_range(*self.options.dates)
        Database(self.options.jdbc_url).export(
            lake.locations.read(), lake.observations.read(dates), lake.variables, dates
        )

    def sql(self) -> None:
        """Query Gold by name. The views issues and stages hold the reports of past runs."""
        lake = self._lake()
        register_gold(lake)
        self.spark.catalog.setCurrentDatabase(lake.database)
        lake.issues().createOrReplaceTempView("issues")
        lake.stages().createOrReplaceTempView("stages")
        self._deliver(self.spark.sql(self.options.statement))

    def slice(self) -> None:
        """Extract the observations of a time range, with the attributes of their locations."""
        self._deliver(
            read_slice(
                self._lake(),
                self.options.start,
                self.options.end,
                self.options.location,
            )
        )

    def unused(self) -> None:
        """List the folders that no table needs any more. Nothing is removed."""
        for folder in self._lake().unused_folders():
            print(folder)

    def query(self) -> None:
        """Run a ready-made query over a folder of input tables."""
        self._deliver(QUERIES[self.options.name](self.spark, self.options.data))

    def _lake(self) -> Lake:
        options = self.options
        variables = [
            *VARIABLES,
            *[OPTIONAL_VARIABLES[name] for name in options.with_variable],
        ]
        settings = {
            name: getattr(options, name)
            for name in ("grain", "buckets", "missing", "database")
        }
        return Lake(self.spark, options.lake, variables=variables, **settings)

    def _catalog(self) -> DataFrame:
        return inputs.read_catalog(self.spark, self.options.catalog)

    def _run(self, all_dates: bool = False) -> Run:
        options = self.options
        dates = options.dates and date_range(*options.dates)
        logical_time = options.logical_time or (
            None if dates or all_dates else datetime.now(UTC)
        )
        scope = {
            "logical_time": logical_time,
            "dates": dates,
            "targets": options.targets,
        }
        return start_run(self._lake(), self._catalog(), run_id=options.run_id, **scope)

    def _archive(self) -> Archive:
        options = self.options
        rule = RetryRule(
            options.attempts, options.first_wait, options.timeout, options.pause
        )
        if options.archive_url:
            return LiveArchive(
                ArchiveClient(options.archive_url, rule), options.connections
            )
        return RecordedArchive(self.spark.read.parquet(options.recorded_calls), rule)

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    lake, catalog, scope, archive, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--grain", choices=GRAINS, default=GRAIN, help="partition length of a new lake"
    )
    lake.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="location buckets of a new lake, a power of two",
    )
    lake.add_argument("--database", help="SQL database in which Gold appears")
    lake.add_argument(
        "--missing",
        choices=["null", "nan"],
        default="null",
        help="how Gold holds missing values",
    )
    lake.add_argument(
        "--with-variable", action="append", choices=OPTIONAL_VARIABLES, default=[]
    )
    catalog.add_argument(
        "--catalog", required=True, help="the locations, as .csv, .json or Parquet"
    )
    when = scope.add_mutually_exclusive_group()
    when.add_argument(
        "--logical-time",
        type=datetime.fromisoformat,
        help="work on the UTC day before this time",
    )
    when.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    scope.add_argument(
        "--targets", help="comma-separated location ids; by default the whole catalog"
    )
    scope.add_argument("--run-id")
    source = archive.add_mutually_exclusive_group(required=True)
    source.add_argument("--archive-url", help="address of the archive's HTTP service")
    source.add_argument(
        "--recorded-calls", help="Parquet table of recorded calls, to use instead"
    )
    archive.add_argument(
        "--connections",
        type=int,
        default=LiveArchive.connections,
        help="requests at a time",
    )
    archive.add_argument(
        "--attempts", type=int, default=RetryRule.attempts, help="per location and date"
    )
    archive.add_argument(
        "--first-wait",
        type=int,
        default=RetryRule.first_wait_seconds,
        help="seconds; then doubled",
    )
    archive.add_argument(
        "--timeout",
        type=float,
        default=RetryRule.timeout_seconds,
        help="seconds per request",
    )
    archive.add_argument(
        "--pause",
        type=float,
        default=RetryRule.pause_after_success_seconds,
        help="after a success",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result, as Parquet; otherwise its start is shown",
    )

    parser = argparse.ArgumentParser(prog="isohyet", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine alone, with settings for so many cores",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), parents=parents, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    staged = (lake, catalog, scope)
    add(Commands.run, *staged, archive, output)
    fetch = add(Commands.collect, *staged, archive)
    fetch.add_argument(
        "--only-missing",
        action="store_true",
        help="skip the pairs that Bronze has, as after a stop",
    )
    add(Commands.prepare, *staged).add_argument(
        "--again", action="store_true", help="also redo prepared pairs"
    )
    add(Commands.publish, *staged).add_argument(
        "--jdbc-url", help="publish into this database instead of the lake"
    )
    add(Commands.republish, *staged)
    add(Commands.resume, *staged)
    add(Commands.reprocess, *staged)
    add(Commands.onboard, lake, catalog)
    stream = add(Commands.stream, lake, catalog)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("landing", help="folder in which the files land")
    stream.add_argument("--format", choices=["json", "parquet"], default="json")
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=inputs.MAX_BATCH_BYTES,
        help="most input per micro-batch",
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when the present files are done",
    )
    origin = add(Commands.adopt, lake).add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--documents", help="folder of location=<id>/<yyyy>/<yyyymmdd>.json files"
    )
    origin.add_argument(
        "--jdbc-url", help="database with the tables locations and hourly_observations"
    )
    add(Commands.adopt_silver, *staged).add_argument(
        "folder", help="of location=<id>/<yyyy>/<yyyymmdd>.parquet files"
    )
    add(Commands.migrate_nan, lake, output)
    add(Commands.promote, lake).add_argument("variable", choices=OPTIONAL_VARIABLES)
    add(Commands.refresh, lake, output).add_argument(
        "--prune", action="store_true", help="drop outdated events"
    )
    export = add(Commands.export, lake)
    export.add_argument("jdbc_url")
    export.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    add(Commands.sql, lake, output).add_argument("statement")
    extract = add(Commands.slice, lake, output)
    extract.add_argument(
        "start",
        type=datetime.fromisoformat,
        help="included; UTC unless it has an offset",
    )
    extract.add_argument("end", type=datetime.fromisoformat, help="excluded")
    extract.add_argument("--location", help="only this location id")
    add(Commands.unused, lake)
    query = add(Commands.query, output)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if (dates := getattr(options, "dates", None)) and dates != sorted(dates):
        parser.error("--dates: FIRST is after LAST")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("isohyet").setLevel(logging.INFO)
    builder = (
        local_session_builder(cores=options.cores)
        if options.cores
        else session_builder()
    )
    try:
        options.command(Commands(spark or builder.getOrCreate(), options))
    except (GateError, ArchiveUnavailable) as refusal:
        logger.error("%s", refusal)
        return 1
    return 0

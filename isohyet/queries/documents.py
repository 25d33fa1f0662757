"""Queries over archive API calls and Bronze documents."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.findings import warn_on_findings
from isohyet.operators import documents
from isohyet.queries.workspace import create_lake_with_tables
from isohyet.schemas import BATCH_KEY
from isohyet.session import materialize, repartition_if_small
from isohyet.sources.archive import replay_calls
from isohyet.sources.inputs import read_table, read_tables
from isohyet.sources.pair_files import read_document_folder


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_documents")


def archive_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and total backoff time of each recorded fetch under the retry policy."""
    outcomes = replay_calls(read_table(spark, data_dir, "archive_responses"))
    return outcomes.select(
        *BATCH_KEY,
        "succeeded",
        "attempts",
        "response_id",
        "http_status",
        "backoff_seconds",
    )


def bronze_envelope(
    spark: SparkSession, data_dir: str, run_id: str = "replay"
) -> DataFrame:
    """Build the Bronze JSON envelope for each successful fetch of a catalog location."""
    calls, catalog = read_tables(
        spark, data_dir, "archive_responses", "location_catalog"
    )
    successful_fetches = (
        replay_calls(calls).filter("succeeded").join(catalog, "location_id")
    )
    return documents.wrap_responses(successful_fetches, run_id).drop("upload_id")


def bronze_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads as Bronze JSON, keeping the latest per batch key, and read the documents back."""
    return create_lake_with_tables(spark, data_dir, "bronze_documents").bronze.read()


def bronze_json_scan(
    spark: SparkSession, data_dir: str, document_folder: str | None = None
) -> DataFrame:
    """Return each document's envelope metadata and whether it matches the document's storage path.

    If ``document_folder`` is set, read from that directory (one file per batch key) instead of the input table.
    """
    if document_folder:
        stored_documents = documents.current_documents(
            read_document_folder(spark, document_folder)
        )
    else:
        stored_documents = bronze_json_sink(spark, data_dir)
    return documents.parse_envelopes(stored_documents).select(
        *BATCH_KEY,
        "upload_id",
        "uploads",
        "parsed",
        "envelope_location_id",
        "location_name",
        "envelope_date",
        "source",
        "run_id",
        "fetched_at",
        "api_elevation",
        "matches_path",
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest documents to one row per reading. Warn on mismatched array lengths or a missing time array."""
    series = materialize(
        documents.parse_series(
            documents.get_latest_uploads(
                repartition_if_small(_read_uploads(spark, data_dir))
            )
        )
    )
    warn_on_findings(
        "Documents that cannot be flattened",
        series.filter("fault IN ('ragged', 'no_time')").select(*BATCH_KEY, "fault"),
    )
    return documents.flatten_series(series)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload and report whether it would reach Gold or which rule rejects it."""
    validation_results = documents.validate_documents(
        repartition_if_small(_read_uploads(spark, data_dir))
    )
    return validation_results.select(
        "upload_id", *BATCH_KEY, "verdict", "raw_rows", "kept_rows"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected variables in the latest documents."""
    return documents.detect_schema_drift(
        documents.current_documents(_read_uploads(spark, data_dir))
    )


def payload_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each upload to distinguish revised responses from duplicates."""
    return documents.fingerprint_uploads(
        repartition_if_small(_read_uploads(spark, data_dir))
    )

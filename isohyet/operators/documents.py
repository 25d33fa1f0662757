"""Bronze documents: latest-version selection, parsing and validation for promotion to Silver.

Each document is a single row, so validation rules are array expressions on that row. Parsing the JSON and validating,
deduplicating and converting the readings requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    max_by,
    posexplode,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from isohyet.functions import json
from isohyet.functions.numbers import is_fractional
from isohyet.functions.times import parse_utc_timestamp
from isohyet.operators.readings import MAX_NULL_RATIO, to_silver
from isohyet.schemas import LOCATIONS, BATCH_KEY
from isohyet.session import materialize
from isohyet.variables import VARIABLES, Variable

DATASET = "climate_hourly_weather"
SOURCE = "weather-archive"

_HOURLY_PATH = "$.response.hourly"
_CHECKED_SERIES = ("temperature_2m", "weather_code")
_ENVELOPE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    With ``withColumn``, the optimizer would inline their expressions into every filter and array lambda that uses them.
    """
    return rows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def _with_envelope(documents: DataFrame) -> DataFrame:
    return _with_columns_evaluated_once(
        documents, envelope=json.parse_object(col("body"))
    )


def _with_array_lengths(documents: DataFrame) -> DataFrame:
    return _with_columns_evaluated_once(
        _with_envelope(documents),
        lengths=json.get_array_lengths(col("envelope"), _HOURLY_PATH),
    )


def _with_shape_validation(
    documents: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    series_names = dict.fromkeys(
        [*_CHECKED_SERIES, *(variable.name for variable in variables)]
    )
    typed_arrays = json.parse_number_arrays(
        col("body"), _HOURLY_PATH.split(".")[1:], list(series_names)
    )
    return _with_columns_evaluated_once(
        _with_array_lengths(documents), fault=_shape_error(), typed=typed_arrays
    )


def _extract_series(name: str) -> Column:
    elementwise_fallback = json.get_number_array(
        col("envelope"), f"{_HOURLY_PATH}['{name}']"
    )
    return coalesce(col("typed")[name], elementwise_fallback)


def _extract_timestamps() -> Column:
    return transform(
        try_variant_get("envelope", f"{_HOURLY_PATH}.time", "array<string>"),
        parse_utc_timestamp,
    )


def _shape_error() -> Column:
    """Return the reason a document cannot be parsed as a table of readings, or null if its shape is valid."""
    lengths = map_values("lengths")
    return (
        when(col("envelope").isNull(), "unparsable")
        .when(
            lengths.isNull() | forall(lengths, lambda length: length.eqNullSafe(0)),
            "empty",
        )
        .when(
            exists(lengths, isnull) | (array_min(lengths) != array_max(lengths)),
            "ragged",
        )
        .when(~map_contains_key("lengths", "time"), "no_time")
    )


def wrap_responses(
    responses: DataFrame, run_id: str, source: str = SOURCE
) -> DataFrame:
    """Build an upload from each response by wrapping it in an envelope with location, date and run metadata.

    ``responses`` has the location attributes, business_date, fetched_at and body. The archive's response is embedded
    verbatim so that currently unregistered variables can be promoted later.
    """
    location = struct(
        *[
            col(name).alias("id" if name == "location_id" else name)
            for name in LOCATIONS
        ]
    )
    lineage = struct(
        lit(run_id).alias("run_id"),
        lit(DATASET).alias("dataset"),
        *BATCH_KEY,
        "fetched_at",
    )
    header = struct(
        location.alias("location"),
        "business_date",
        lit(source).alias("source"),
        lineage.alias("_ingest_metadata"),
    )
    header_fields = substr(to_json(header, _ENVELOPE_JSON_OPTIONS), lit(2))
    return responses.select(
        shiftrightunsigned(xxhash64(lineage), 1).alias("upload_id"),
        *BATCH_KEY,
        col("fetched_at").alias("uploaded_at"),
        concat(lit('{"response":'), "body", lit(","), header_fields).alias("body"),
    )


def current_documents(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each batch key, with the key's total upload count in ``uploads``.

    Using an aggregation drops superseded uploads within each input partition before the shuffle.
    """
    latest = max_by(
        struct(*uploads.drop(*BATCH_KEY).columns), struct("uploaded_at", "upload_id")
    )
    latest_per_key = uploads.groupBy(*BATCH_KEY).agg(
        latest.alias("latest"), count("*").alias("uploads")
    )
    return latest_per_key.select(
        *[name if name in BATCH_KEY else f"latest.{name}" for name in uploads.columns],
        "uploads",
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each batch key. Upload ids must be unique.

    Only the keys are shuffled to find the few superseded uploads.
    """
    keys = uploads.select("upload_id", *BATCH_KEY, "uploaded_at")
    superseded = keys.join(current_documents(keys), "upload_id", "left_anti").select(
        "upload_id"
    )
    return uploads.join(materialize(superseded), "upload_id", "left_anti")


def parse_envelopes(documents: DataFrame) -> DataFrame:
    """Replace the body with its envelope metadata and flag whether that metadata matches the storage path."""
    envelope = col("envelope")
    with_metadata = _with_columns_evaluated_once(
        _with_envelope(documents),
        parsed=envelope.isNotNull(),
        envelope_location_id=json.get_string(envelope, "$.location.id"),
        location_name=json.get_string(envelope, "$.location.name"),
        envelope_date=json.get_string(envelope, "$.business_date"),
    )
    same_location = col("envelope_location_id").eqNullSafe(col("location_id"))
    same_date = col("envelope_date").eqNullSafe(col("business_date").cast("string"))
    return with_metadata.withColumns(
        {
            "latitude": json.get_number(envelope, "$.location.latitude"),
            "longitude": json.get_number(envelope, "$.location.longitude"),
            "source": json.get_string(envelope, "$.source"),
            "dataset": json.get_string(envelope, "$._ingest_metadata.dataset"),
            "run_id": json.get_string(envelope, "$._ingest_metadata.run_id"),
            "fetched_at": json.get_string(envelope, "$._ingest_metadata.fetched_at"),
            "api_elevation": json.get_number(envelope, "$.response.elevation"),
            "readings": try_element_at(
                json.get_array_lengths(envelope, _HOURLY_PATH), lit("time")
            ),
            "matches_path": same_location & same_date,
        }
    ).drop("body", "envelope")


def parse_series(
    documents: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """Parse each document into typed parallel arrays without validating values. ``fault`` holds any shape error."""
    return _with_shape_validation(documents, variables).select(
        *BATCH_KEY,
        "fault",
        _extract_timestamps().alias("time"),
        *[
            _extract_series(variable.name).alias(variable.name)
            for variable in variables
        ],
        json.get_number(col("envelope"), "$.response.elevation").alias("api_elevation"),
    )


def _values_at_pos(variables: Sequence[Variable]) -> list[Column]:
    return [
        get(variable.name, col("pos")).alias(variable.name) for variable in variables
    ]


def flatten_series(
    series: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """Explode ``parse_series`` output to one row per array position, keeping duplicate and out-of-order timestamps."""
    exploded = series.filter("fault IS NULL").select(
        "*", posexplode("time").alias("pos", "instant")
    )
    return exploded.select(
        *BATCH_KEY,
        col("pos").cast("bigint"),
        col("instant").alias("time"),
        *_values_at_pos(variables),
        "api_elevation",
    )


def validate_documents(
    documents: DataFrame,
    variables: Sequence[Variable] = VARIABLES,
    max_null_ratio: float = MAX_NULL_RATIO,
) -> DataFrame:
    """Validate each document, replacing its body with a ``verdict`` and the arrays that ``kept_readings`` explodes.

    The verdict is the first of these that applies:

    - 'unparsable', 'empty', 'ragged', 'no_time': the document cannot be parsed as a table of readings;
    - 'null_gate': too many of the deduplicated readings have a null temperature;
    - 'bad_code': a deduplicated reading has a non-integer weather code;
    - 'bad_time': a timestamp cannot be parsed, which is allowed in Silver but not in Gold;
    - 'ok'.

    ``kept`` lists the first position of each distinct timestamp, in time order. Unparsable timestamps are treated as
    duplicates of each other.
    """
    shape_checked = _with_shape_validation(documents, variables)
    indexed_times = transform(
        _extract_timestamps(),
        lambda time, pos: struct(time.alias("timestamp"), pos.alias("pos")),
    )
    checked_series = {name: _extract_series(name) for name in _CHECKED_SERIES}
    with_sorted_times = _with_columns_evaluated_once(
        shape_checked,
        by_time=when(isnull("fault"), sort_array(indexed_times)),
        **checked_series,
    )

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return (index == 0) | ~entry["timestamp"].eqNullSafe(
            get("by_time", index - 1)["timestamp"]
        )

    null_temp_count = array_size(
        F.filter("kept", lambda entry: get("temperature_2m", entry["pos"]).isNull())
    )
    verdict = (
        when(isnotnull("fault"), col("fault"))
        .when(null_temp_count > array_size("kept") * max_null_ratio, "null_gate")
        .when(
            exists(
                "kept", lambda entry: is_fractional(get("weather_code", entry["pos"]))
            ),
            "bad_code",
        )
        .when(get("kept", 0)["timestamp"].isNull(), "bad_time")
        .otherwise("ok")
    )
    return _with_columns_evaluated_once(
        with_sorted_times, kept=F.filter("by_time", is_first_occurrence)
    ).select(
        *[name for name in documents.columns if name != "body"],
        verdict.alias("verdict"),
        array_size("by_time").cast("bigint").alias("raw_rows"),
        array_size("kept").cast("bigint").alias("kept_rows"),
        "kept",
        *checked_series,
        *[
            _extract_series(variable.name).alias(variable.name)
            for variable in variables
            if variable.name not in checked_series
        ],
    )


def is_silver_eligible() -> Column:
    return col("verdict").isin("ok", "bad_time")


def kept_readings(
    validated: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """Explode validated documents to one row per deduplicated reading, keeping the source variable names."""
    return validated.select("*", inline("kept")).select(
        *BATCH_KEY, "timestamp", *_values_at_pos(variables)
    )


def silver_rows(
    validated: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    return to_silver(kept_readings(validated, variables), variables)


def detect_schema_drift(
    documents: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """Report registered variables that a document lacks ('missing') and fields that Silver drops ('extra')."""
    expected_fields = lit([variable.name for variable in variables])
    actual_fields = map_keys("lengths")

    def tag_drift(names: Column, drift_type: str) -> Column:
        return transform(
            names,
            lambda name: struct(name.alias("variable"), lit(drift_type).alias("drift")),
        )

    missing = tag_drift(array_except(expected_fields, actual_fields), "missing")
    extra = tag_drift(
        array_except(array_remove(actual_fields, "time"), expected_fields), "extra"
    )
    return (
        _with_array_lengths(documents)
        .filter(size(actual_fields) > 0)
        .select(*BATCH_KEY, inline(concat(missing, extra)))
    )


def fingerprint_uploads(uploads: DataFrame) -> DataFrame:
    """Hash each upload's raw body and canonical response.

    ``first_upload_id`` is the lowest upload id with the same batch key and response fingerprint.
    """
    response = json.get_canonical_object(json.parse_object(col("body")), "$.response")
    digests = materialize(
        uploads.select(
            "upload_id",
            *BATCH_KEY,
            sha2("body", 256).alias("body_sha256"),
            sha2(response, 256).alias("fingerprint"),
        )
    )
    content_key = [*BATCH_KEY, "fingerprint"]
    first_uploads = materialize(
        digests.groupBy(*content_key).agg(F.min("upload_id").alias("first_upload_id"))
    )
    return digests.join(first_uploads, content_key, "left").select(
        *digests.columns, "first_upload_id"
    )

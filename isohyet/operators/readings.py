"""Validation and conversion of readings that arrive as rows. A location and business date make one payload."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from isohyet.findings import raise_on_findings
from isohyet.functions.numbers import is_fractional, nan_to_null
from isohyet.functions.times import parse_utc_timestamp
from isohyet.schemas import BATCH_KEY
from isohyet.session import materialize
from isohyet.variables import VARIABLES, Variable

REQUIRED_COLUMNS = ("time", "location_id")
MAX_NULL_RATIO = 0.5

_READING_DEDUP_KEY = [*BATCH_KEY, "timestamp"]


class StandardizationResult(NamedTuple):
    rows: DataFrame
    rejected_payloads: DataFrame


def require_columns(
    readings: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Fail before any job runs if a required column is absent."""
    if absent := [name for name in required if name not in readings.columns]:
        raise ValueError(f"The readings lack required columns: {', '.join(absent)}")
    return readings


def conform_schema(
    readings: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """Make every variable a double column with null for missing values, adding absent ones. Other columns stay."""
    present = set(readings.columns)
    values = {
        v.name: col(v.name) if v.name in present else lit(None) for v in variables
    }
    return readings.withColumns(
        {name: nan_to_null(value.try_cast("double")) for name, value in values.items()}
    )


def parse_readings(
    readings: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """Conformed readings with ``time``, which may be text or an instant already, as ``timestamp``."""
    is_text = dict(require_columns(readings).dtypes)["time"] == "string"
    timestamp = parse_utc_timestamp(col("time")) if is_text else col("time")
    return (
        conform_schema(readings, variables)
        .withColumn("timestamp", timestamp)
        .drop("time")
    )


def deduplicate_readings(parsed: DataFrame) -> DataFrame:
    """The lowest position of each instant in a payload, once. Null times count as one instant.

    Rows with the same position are copies. As an aggregation, this drops an input partition's repeats before the
    shuffle, so a flood of them never meets in one task.
    """
    firsts = [
        min_by(name, "pos").alias(name)
        for name in parsed.columns
        if name not in _READING_DEDUP_KEY
    ]
    return parsed.groupBy(*_READING_DEDUP_KEY).agg(*firsts).select(*parsed.columns)


def compute_null_ratios(
    kept: DataFrame, max_null_ratio: float = MAX_NULL_RATIO
) -> DataFrame:
    """The share of each payload's readings that lack a temperature, and whether that is acceptable."""
    counts = kept.groupBy(*BATCH_KEY).agg(
        count("*").alias("kept_rows"),
        count_if(isnull("temperature_2m")).alias("missing_temps"),
    )
    ratio = col("missing_temps") / col("kept_rows")
    return counts.withColumns({"null_ratio": ratio, "passed": ratio <= max_null_ratio})


def enforce_null_ratio(kept: DataFrame, max_null_ratio: float = MAX_NULL_RATIO) -> None:
    """Stop a run, naming the payloads, if any lacks too many temperatures."""
    raise_on_findings(
        "Too many missing temperatures",
        compute_null_ratios(kept, max_null_ratio)
        .filter("NOT passed")
        .select(*BATCH_KEY),
    )


def count_range_violations(
    kept: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """The number of implausible values per payload and variable. They are warnings; the values stay."""
    violated = [
        when(~col(v.name).between(*v.valid_range), v.name)
        for v in variables
        if v.valid_range
    ]
    return (
        kept.filter(coalesce(*violated).isNotNull())
        .select(*BATCH_KEY, explode(array(*violated)).alias("variable"))
        .filter("variable IS NOT NULL")
        .groupBy(*BATCH_KEY, "variable")
        .agg(count("*").alias("violations"))
    )


def to_silver(kept: DataFrame, variables: Sequence[Variable] = VARIABLES) -> DataFrame:
    """Rename and convert the variables to the Silver schema."""
    return kept.select(
        *_READING_DEDUP_KEY,
        *[measure.of(col(v.name)) for v in variables for measure in v.measures],
    )


def standardize(
    readings: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> StandardizationResult:
    """Deduplicate and convert readings. A payload that keeps a fractional weather code is rejected whole."""
    parsed = parse_readings(readings, variables)
    has_bad_code = is_fractional(col("weather_code"))
    # Few payloads hold such a code at all. Only their times are parsed twice, to see whether the code is kept.
    suspects = readings.join(
        materialize(parsed.filter(has_bad_code).select(*BATCH_KEY).distinct()),
        BATCH_KEY,
        "left_semi",
    )
    rejected = materialize(
        deduplicate_readings(parse_readings(suspects, variables))
        .filter(has_bad_code)
        .select(*BATCH_KEY)
        .distinct()
    )
    return StandardizationResult(
        to_silver(
            deduplicate_readings(parsed).join(rejected, BATCH_KEY, "left_anti"),
            variables,
        ),
        rejected,
    )


def find_duplicate_conflicts(
    parsed: DataFrame, variables: Sequence[Variable] = VARIABLES
) -> DataFrame:
    """The instants that a payload holds at several positions, and whether the copies disagree."""
    repeated = (
        parsed.groupBy(*_READING_DEDUP_KEY)
        .agg((F.min("pos") < F.max("pos")).alias("repeated"))
        .filter("repeated")
    )
    names = [variable.name for variable in variables]
    values = struct(*names)
    return (
        parsed.select(*_READING_DEDUP_KEY, "pos", *names)
        .distinct()
        .join(materialize(repeated), _READING_DEDUP_KEY, "left_semi")
        .groupBy(*_READING_DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("pos").alias("kept_pos"),
            min_by("temperature_2m", "pos").alias("kept_temp_c"),
            F.min("temperature_2m").alias("min_temp_c"),
            F.max("temperature_2m").alias("max_temp_c"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
    )

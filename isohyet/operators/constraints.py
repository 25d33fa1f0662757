"""Gold primary key, not-null and foreign key constraints. Parquet enforces none, so they are checked before writing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    when,
)

from isohyet.findings import raise_on_findings
from isohyet.operators.locations import flag_known_locations
from isohyet.schemas import OBSERVATION_KEY, BATCH_KEY, REQUIRED_LOCATION_COLUMNS


def location_violations(locations: DataFrame) -> DataFrame:
    """Return locations with a duplicate ID ('primary_key') or a null in a required column ('not_null')."""
    is_incomplete = greatest(*[isnull(name) for name in REQUIRED_LOCATION_COLUMNS])
    violated_rules = array(
        when(count("*") > 1, "primary_key"), when(bool_or(is_incomplete), "not_null")
    )
    violations = locations.groupBy("location_id").agg(
        array_compact(violated_rules).alias("rules")
    )
    return violations.select("location_id", explode("rules").alias("rule"))


def enforce_location_constraints(locations: DataFrame) -> DataFrame:
    raise_on_findings("Invalid locations", location_violations(locations))
    return locations


def constraint_violations(silver: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Count the rows per batch that would violate each constraint if all Silver rows were inserted into Gold."""
    timestamp_counts = silver.groupBy(*BATCH_KEY, "timestamp").count()
    is_duplicate = F.sum("count").over(Window.partitionBy(*OBSERVATION_KEY)) > 1
    batch_counts = (
        timestamp_counts.withColumn("repeated", is_duplicate & isnotnull("timestamp"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum(when(isnull("timestamp"), col("count"))).alias("not_null"),
            F.sum(when(col("repeated"), col("count"))).alias("primary_key"),
            F.sum("count").alias("rows"),
        )
    )
    return (
        flag_known_locations(
            batch_counts, known_locations.select("location_id").distinct()
        )
        .withColumn("foreign_key", when(~col("known"), col("rows")))
        .unpivot(
            BATCH_KEY,
            ["not_null", "primary_key", "foreign_key"],
            "rule",
            "violating_rows",
        )
        .filter("violating_rows > 0")
    )


def enforce_constraints(silver: DataFrame, known_locations: DataFrame) -> None:
    """Raise an error listing the affected batches if any row violates a constraint."""
    raise_on_findings(
        "The rows break Gold's constraints",
        constraint_violations(silver, known_locations),
    )

"""Resolve the (location, business date) partitions a run must produce and check which ones exist."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
)

from isohyet.findings import raise_on_findings
from isohyet.functions.keys import bronze_key, silver_key
from isohyet.functions.times import business_date, date_array, date_in
from isohyet.operators.documents import (
    validate_documents,
    current_documents,
    is_silver_eligible,
)
from isohyet.schemas import BATCH_KEY
from isohyet.session import materialize

_TRIM_PATTERN = r"\A[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+\z"


def collect_distinct_dates(
    df: DataFrame, date_column: Column | str = "business_date"
) -> list[date]:
    """Collect the distinct non-null dates, sorted. The result size is bounded by the date range, not the row count."""
    return sorted(
        row[0]
        for row in df.select(date_column).distinct().collect()
        if row[0] is not None
    )


def cross_join_dates(locations: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return one row per location and business date."""
    return locations.withColumn("business_date", explode(date_array(dates)))


def _with_business_date(runs: DataFrame) -> DataFrame:
    return runs.withColumn("business_date", business_date("logical_time"))


def _filter_full_catalog_runs(runs: DataFrame) -> DataFrame:
    return (
        _with_business_date(runs)
        .filter("target_location_ids IS NULL")
        .select("run_id", "business_date")
    )


def _explode_target_ids(runs: DataFrame) -> DataFrame:
    items = _with_business_date(runs).select(
        "*", posexplode(split("target_location_ids", ",")).alias("item", "text")
    )
    location_id = regexp_replace("text", _TRIM_PATTERN, "").alias("location_id")
    return items.select("run_id", "item", location_id, "business_date").filter(
        "location_id != ''"
    )


def _get_distinct_listed_targets(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        _explode_target_ids(runs)
        .drop("item")
        .distinct()
        .join(catalog, "location_id", "left_semi")
    )


def _index_catalog(catalog: DataFrame) -> tuple[DataFrame, int]:
    """Return catalog IDs with their sorted ``position`` and Spark partition ID (``slice``), plus the partition count.

    IDs are range-partitioned and numbered within each partition; only partition sizes are collected to the driver.
    """
    partitioned_ids = catalog.select("location_id").repartitionByRange("location_id")
    tagged_ids = materialize(partitioned_ids.withColumn("slice", spark_partition_id()))
    partition_sizes = dict(tagged_ids.groupBy("slice").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    row_number = F.row_number().over(Window.partitionBy("slice").orderBy("location_id"))
    return tagged_ids.withColumn(
        "position", (get(lit(offsets), "slice") + row_number).cast("int")
    ), len(offsets)


def resolve_target_locations(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each run's target locations, numbered in the order of its comma-separated list.

    IDs are trimmed, blank and unknown IDs are dropped, and duplicates are kept. A run without a list targets the
    full catalog in ID order.
    """
    list_order_window = Window.partitionBy("run_id").orderBy("item")
    known_targets = _explode_target_ids(runs).join(catalog, "location_id", "left_semi")
    listed_targets = known_targets.withColumn(
        "position", F.row_number().over(list_order_window)
    )
    indexed_catalog, num_partitions = _index_catalog(catalog)
    partition_ids = explode(sequence(lit(0), lit(num_partitions - 1)))
    catalog_targets = indexed_catalog.join(
        _filter_full_catalog_runs(runs).withColumn("slice", partition_ids), "slice"
    )
    columns = ["run_id", "position", *BATCH_KEY]
    return listed_targets.select(columns).union(catalog_targets.select(columns))


def get_expected_partitions(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each run's targets with the Bronze and Silver keys it must produce."""
    batch_key_columns = [col(name) for name in BATCH_KEY]
    keys = {
        "bronze_key": bronze_key(*batch_key_columns),
        "silver_key": silver_key(*batch_key_columns),
    }
    return resolve_target_locations(runs, catalog).withColumns(keys)


def find_missing_partitions(
    runs: DataFrame, catalog: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the expected partitions missing from each layer, per run. Checks existence only, not content.

    Full-catalog runs share one check per date rather than repeating it for each run.
    """
    layer_partitions = [
        df.select(*BATCH_KEY, lit(layer).alias("layer")).distinct()
        for layer, df in layers.items()
    ]
    existing = materialize(reduce(DataFrame.union, layer_partitions))

    def find_missing(expected: DataFrame) -> DataFrame:
        return expected.withColumn("layer", explode(lit(list(layers)))).join(
            existing, existing.columns, "left_anti"
        )

    catalog_runs = _filter_full_catalog_runs(runs)
    missing_catalog_targets = find_missing(
        cross_join_dates(
            catalog.select("location_id"), collect_distinct_dates(catalog_runs)
        )
    ).join(catalog_runs, "business_date")
    missing_listed_targets = find_missing(_get_distinct_listed_targets(runs, catalog))
    return missing_listed_targets.unionByName(missing_catalog_targets).select(
        "run_id", "layer", *BATCH_KEY
    )


def require_complete_partitions(
    run_id: str, runs: DataFrame, catalog: DataFrame, layers: Mapping[str, DataFrame]
) -> None:
    """Raise an error listing the missing partitions if any layer is incomplete for the given run."""
    missing = find_missing_partitions(
        runs.filter(col("run_id") == run_id), catalog, layers
    )
    raise_on_findings(f"Run {run_id} lacks", missing.drop("run_id"))


def filter_unprepared_documents(documents: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the documents whose partition has no Silver rows."""
    return documents.join(silver.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_anti")


def find_pending_partitions(uploads: DataFrame, silver: DataFrame) -> DataFrame:
    """Return Bronze partitions that have no Silver rows, with their latest upload ID and earliest upload time."""
    bronze_partitions = uploads.groupBy(*BATCH_KEY).agg(
        F.max(struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"),
        F.min("uploaded_at").alias("waiting_since"),
    )
    return filter_unprepared_documents(bronze_partitions, silver)


def dry_run(
    runs: DataFrame, catalog: DataFrame, uploads: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report where each run would stop and how much it would skip, prepare and reject, without modifying any data.

    Each document is validated once, even if several runs request it. Full-catalog runs share per-date aggregates.
    """
    requested = uploads.filter(
        date_in("business_date", collect_distinct_dates(_with_business_date(runs)))
    )
    skipped = (
        requested.select(*BATCH_KEY)
        .distinct()
        .join(silver.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_semi")
    )
    validated = validate_documents(
        filter_unprepared_documents(current_documents(requested), silver)
    )
    eligibility = validated.select(
        *BATCH_KEY, is_silver_eligible().alias("accepted"), "kept_rows"
    )
    stored = eligibility.unionByName(skipped, allowMissingColumns=True).withColumn(
        "stored", lit(True)
    )
    outcomes = materialize(stored).join(catalog, "location_id", "left_semi")

    counts = {
        "skipped_batches": F.count("stored") - F.count("accepted"),
        "prepared_batches": count_if("accepted"),
        "prepared_rows": F.sum(when(col("accepted"), col("kept_rows"))),
        "rejected_batches": count_if(~col("accepted")),
    }
    aggregates = [
        F.count("stored").alias("stored"),
        *[count.alias(name) for name, count in counts.items()],
    ]
    listed_totals = (
        _get_distinct_listed_targets(runs, catalog)
        .join(outcomes, BATCH_KEY, "left")
        .groupBy("run_id")
        .agg(F.count("*").alias("targets"), *aggregates)
    )
    catalog_totals = (
        _filter_full_catalog_runs(runs)
        .join(
            outcomes.groupBy("business_date").agg(*aggregates), "business_date", "left"
        )
        .withColumn("targets", catalog.agg(F.count("*")).scalar())
        .drop("business_date")
    )
    totals = (
        _with_business_date(runs)
        .join(listed_totals.unionByName(catalog_totals), "run_id", "left")
        .fillna(0)
    )
    is_bronze_incomplete = col("stored") < col("targets")
    status = when(is_bronze_incomplete, "bronze_incomplete").when(
        col("rejected_batches") > 0, "silver_incomplete"
    )
    return totals.select(
        "run_id",
        "business_date",
        status.otherwise("ready").alias("status"),
        "targets",
        *[
            when(is_bronze_incomplete, 0).otherwise(col(name)).alias(name)
            for name in counts
        ],
    )

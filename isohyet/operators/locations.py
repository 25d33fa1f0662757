"""Joins to the location dimension.

The dimension grows with the data, so it is never broadcast without a size check. Spark broadcasts it while it is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise uses a shuffle join and splits skewed partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    unix_date,
)

from isohyet.functions.times import instant, utc_date
from isohyet.operators.missing import without_nan

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 16

_ATTRIBUTES = (
    "location_name",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "elevation",
)


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Join the location attributes as leading columns. Rows with unknown locations are dropped."""
    attributes = locations.withColumnRenamed("name", "location_name")
    attribute_cols = [name for name in _ATTRIBUTES if name in attributes.columns]
    input_cols = [name for name in df.columns if name != "location_id"]
    return df.join(attributes, "location_id").select(
        "location_id", *attribute_cols, *input_cols
    )


def flag_known_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a ``known`` flag for whether each row's location is in ``locations``, which must have unique ids."""
    known_locations = locations.select("location_id", lit(True).alias("known"))
    return df.join(known_locations, "location_id", "left").fillna({"known": False})


def join_skewed(
    observations: DataFrame,
    attributes: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join per-location attributes to observations ahead of an aggregation by location.

    Spark would reuse a plain join's partitioning for the aggregation, leaving each hot key in a single task. The
    attributes are broadcast if their estimated size is at most ``broadcast_bytes``. Otherwise the join key is salted by
    day, which spreads each location over several partitions and lets Spark split those further.
    """
    estimated_bytes = (
        attributes.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= broadcast_bytes:
        return observations.join(broadcast(attributes), "location_id")
    salted = observations.withColumn(
        "salt", pmod(unix_date(utc_date("timestamp")), lit(NUM_SALT_BUCKETS))
    )
    replicated_attributes = attributes.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_attributes, ["location_id", "salt"]).drop("salt")


def enrich_observations(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Prepare observations for analysts: add location attributes, replace NaN with null and drop ``ingested_at``."""
    return with_location(without_nan(observations).drop("ingested_at"), locations)


def observation_slice(
    observations: DataFrame,
    locations: DataFrame,
    start: datetime,
    end: datetime,
    location_id: str | None = None,
) -> DataFrame:
    """Return enriched observations from ``start`` (inclusive) to ``end`` (exclusive), optionally for one location."""
    predicate = (col("timestamp") >= instant(start)) & (col("timestamp") < instant(end))
    if location_id is not None:
        predicate &= col("location_id") == location_id
    return enrich_observations(observations.filter(predicate), locations)

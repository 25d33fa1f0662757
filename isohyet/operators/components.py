"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from isohyet.session import materialize, short_lived_results


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours. Edges are salted to avoid skew from high-degree nodes."""
    n_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", pmod(xxhash64("other"), n_salts))
    partial_mins = salted.groupBy("node", "salt").agg(F.min("other").alias("least"))
    min_node = least("node", F.min("least").over(Window.partitionBy("node")))
    return salted.join(partial_mins.withColumn("least", min_node), ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .select("other", "least")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select("node", lit(True).alias("is_greater")).union(
        edges.select("other", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_greater") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node of its ``component``, which has no row itself.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
    iteration roughly halves the length of every path, and no component has to be collected into a single partition.
    """
    endpoint_columns = edges.columns
    edges = materialize(
        edges.select(greatest(*endpoint_columns), least(*endpoint_columns))
        .toDF("node", "other")
        .filter("node > other")
    )
    if not _is_star_forest(edges):
        with short_lived_results(edges.sparkSession) as materialize_temp:
            while not _is_star_forest(
                edges := materialize_temp(_small_star(_large_star(edges)))
            ):
                continue
            edges = materialize(edges)
    return edges.withColumnRenamed("other", "component")

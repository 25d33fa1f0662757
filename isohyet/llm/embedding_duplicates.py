"""Detect near-duplicate vectors using one HNSW graph per shard, verified by cosine similarity.

Identical vectors are deduplicated into one node. Each label's nodes are hash-partitioned into shards of bounded size,
whose graphs are built once and materialized. Each pair of shards within a label, including self-pairs, is processed in
one task that queries one shard's graph with the other's vectors. Tasks return a link count and a local union-find root
per node, never the links themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from isohyet.llm.arrays import list_array, sizes_to_offsets
from isohyet.llm.hnsw import MAX_NEIGHBOURS, HnswGraph, dot_products
from isohyet.llm.joins import prepare_lookup_table
from isohyet.llm.union_find import find_components, union_pairs
from isohyet.session import materialize

_INITIAL_BEAM_WIDTH = 32
_AUDIT_QUERIES = 128
_NEAR_MISS_MARGIN = 0.02


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Each task doubles its beam width until recall against brute-force search reaches ``target_recall``. A shard holds
    about ``shard_values`` scalar values, which bounds task memory regardless of the vector dimension.
    """

    threshold: float = 0.98
    target_recall: float = 0.99
    shard_values: int = 2**21


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_graph(rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and return its rows with their adjacency lists in ``links``, bottom layer first."""
    rows = rows.sort_by("draw")
    layers = HnswGraph(_unit_vectors(rows)).layers
    offsets = sizes_to_offsets(
        sum((np.arange(len(rows)) < len(links)) * links.shape[1] for links in layers)
    )
    flat_links = np.empty(offsets[-1], np.int32)
    layer_offset = 0
    for links in layers:
        flat_links[
            offsets[: len(links), None] + layer_offset + np.arange(links.shape[1])
        ] = links
        layer_offset += links.shape[1]
    return rows.append_column("place", pa.array(np.arange(len(rows)))).append_column(
        "links", list_array(flat_links, offsets)
    )


def _load_graph_layers(rows: pa.Table) -> list[np.ndarray]:
    links = rows["links"].combine_chunks()
    flat_links = links.flatten().to_numpy()
    sizes = links.value_lengths().to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]
    ends = range(2 * MAX_NEIGHBOURS, sizes[0] + 1, MAX_NEIGHBOURS)
    return [
        flat_links[starts[sizes >= end, None] + np.arange(start, end)]
        for start, end in zip([0, *ends], ends)
    ]


class Shard:
    def __init__(self, rows: pa.Table, config: SearchConfig):
        self.vectors = _unit_vectors(rows)
        self._search = config
        self._graph = HnswGraph(self.vectors, _load_graph_layers(rows))

    def links(
        self,
        queries: np.ndarray,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[tuple]:
        """Yield query and node indices of matches verified in double precision. Near misses are only traversed."""
        threshold = self._search.threshold
        for query_ids, nodes in self._graph.within(
            queries, threshold - _NEAR_MISS_MARGIN, beam_width, query_nodes
        ):
            is_match = (
                dot_products(queries, query_ids, self.vectors, nodes) >= threshold
            )
            yield query_ids[is_match], nodes[is_match]

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        """Rotate sampled shard vectors to just within the threshold, so recall can be measured on any data."""
        sources = self.vectors[rng.integers(len(self.vectors), size=_AUDIT_QUERIES)]
        orthogonal = rng.standard_normal(sources.shape)
        orthogonal -= sources * (orthogonal * sources).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.99 * np.arccos(self._search.threshold)
        return np.cos(angle) * sources + np.sin(angle) * orthogonal

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Return the smallest beam width that meets the recall target on sampled queries and probes, and its recall.

        Both micro- and macro-averaged recall must meet the target, so one dense cluster cannot hide false negatives.
        """
        rng = np.random.default_rng(len(queries))
        sample = np.vstack(
            [queries[rng.permutation(len(queries))[:_AUDIT_QUERIES]], self._probes(rng)]
        )
        true_counts = np.array(
            [
                np.count_nonzero(self.vectors @ query >= self._search.threshold)
                for query in sample
            ]
        )
        sample, true_counts, beam_width = (
            sample[true_counts > 0],
            true_counts[true_counts > 0],
            _INITIAL_BEAM_WIDTH,
        )
        while len(sample):
            found_counts = np.zeros(len(sample))
            for query_ids, _ in self.links(sample, beam_width):
                np.add.at(found_counts, query_ids, 1)
            recall = min(
                found_counts.sum() / true_counts.sum(),
                (found_counts / true_counts).mean(),
            )
            if recall >= self._search.target_recall or beam_width >= len(self.vectors):
                return beam_width, recall
            beam_width *= 2
        return beam_width, 1.0


def _search_shard_pair(key: tuple, rows: pa.Table, config: SearchConfig) -> pa.Table:
    """Query the lower-numbered shard's graph with the higher-numbered shard's vectors."""
    _, index_shard, query_shard = (value.as_py() for value in key)
    rows = rows.sort_by([("shard", "ascending"), ("place", "ascending")])
    n_indexed = np.count_nonzero(rows["shard"].to_numpy() == index_shard)
    query_offset = 0 if index_shard == query_shard else n_indexed
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    beam_width = 0
    recall = 1.0
    if n_indexed and query_offset < len(rows):
        shard = Shard(rows[:n_indexed], config)
        queries, query_nodes = (
            (shard.vectors, np.arange(n_indexed))
            if index_shard == query_shard
            else (_unit_vectors(rows[n_indexed:]), None)
        )
        beam_width, recall = shard.audited_beam(queries)
        for query_ids, match_ids in shard.links(queries, beam_width, query_nodes):
            dedup_mask = query_offset + query_ids > match_ids
            query_ids = query_offset + query_ids[dedup_mask]
            match_ids = match_ids[dedup_mask]
            np.add.at(n_links, query_ids, copies[match_ids])
            np.add.at(n_links, match_ids, copies[query_ids])
            union_pairs(roots, query_ids, match_ids)
    audit_columns = {
        "beam": np.full(len(rows), beam_width),
        "recall": np.full(len(rows), recall),
    }
    return pa.table(
        {"node": nodes, "root": nodes[roots], "n_links": n_links} | audit_columns
    ).filter(n_links > 0)


def _search_shards(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Search each shard pair, returning its linked nodes' ``n_links`` and ``root``, and its ``beam`` and ``recall``."""
    with_length = nodes.withColumn("length", size("vector"))
    spaces = with_length.groupBy("label", "length").agg(
        ceil(F.sum("length") / config.shard_values).alias("shards")
    )
    spaces = prepare_lookup_table(
        spaces.withColumn("space", monotonically_increasing_id())
    )
    shard = pmod("key.first", "shards").alias("shard")
    sort_key = col("key.second").alias("draw")
    sharded = with_length.join(spaces, ["label", "length"]).select(
        "space", "shards", shard, sort_key, "node", "copies", "vector"
    )
    graph_schema = ", ".join(
        [*map(" ".join, sharded.dtypes), "place long", "links array<int>"]
    )
    graphs = materialize(
        _group_without_coalescing(sharded, "space", "shard").applyInArrow(
            build_graph, graph_schema
        )
    )

    replicated = graphs.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    index_links = when(col("shard") <= col("other"), col("links"))
    replicated = replicated.withColumns(
        {
            "low": least("shard", "other"),
            "high": greatest("shard", "other"),
            "links": index_links,
        }
    )
    shard_pairs = _group_without_coalescing(replicated, "space", "low", "high")
    result_schema = "node long, root long, n_links long, beam long, recall double"
    return materialize(
        shard_pairs.applyInArrow(
            lambda key, rows: _search_shard_pair(key, rows, config), result_schema
        )
    )


def _group_without_coalescing(rows: DataFrame, *keys: str):
    """Group rows without AQE partition coalescing, since these groups are compute-heavy relative to their size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _is_valid_embedding(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)


def embedding_duplicate_groups(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    The input must have ``vec_id``, ``embedding`` and ``label``. Only vectors with the same label and dimension are
    compared. A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. A connected component's id is its minimum ``vec_id``, and rows with that id are kept. Every row
    counts as a vector, including duplicate rows and rows with a null id. ``audited_recall`` is the minimum recall
    measured in the tasks that found the row's links.
    """
    vector = col("embedding")
    key = struct(
        xxhash64("label", vector).alias("first"),
        xxhash64(size(vector), vector, "label").alias("second"),
    )
    keyed = embeddings.select(
        "vec_id",
        "label",
        vector.alias("vector"),
        when(_is_valid_embedding(vector), key).alias("key"),
    )
    exact_groups = keyed.filter("key IS NOT NULL").groupBy("key", "label", "vector")
    nodes = exact_groups.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    matches = _search_shards(nodes, config)
    node_stats = matches.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("recall").alias("audited_recall")
    )
    assignments = nodes.drop("label", "vector").join(
        find_components(matches.select("node", "root")), "node", "left"
    )
    assignments = assignments.withColumn("component", coalesce("component", "node"))
    min_ids = prepare_lookup_table(
        assignments.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    node_results = assignments.join(node_stats, "node", "left").join(
        min_ids, "component"
    )
    component_id = coalesce("least_id", "vec_id")
    return (
        keyed.select("vec_id", "key")
        .join(node_results, "key", "left")
        .select(
            "vec_id",
            (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
            "audited_recall",
        )
    )

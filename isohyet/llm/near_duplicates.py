"""Near-duplicate text detection using SuperMinHash LSH, exact Jaccard verification and union-find clustering.

Exact duplicates are first collapsed into one node. Instead of enumerating every pair in a bucket, candidates are
resolved in three steps, each of which skips nodes that are already connected:

1. Compare each node with one hub, which connects a large cluster of near-duplicates at linear cost.
2. Split buckets that still contain several components into tiles of bounded size. In each tile, use parity bitmaps to
   prune pairs that are provably below the threshold, then verify a spanning forest of the remaining pairs.
3. If any edge of that forest fails verification, also verify the few pairs that could still merge two components.

The connected components are therefore those of all similar pairs that share a bucket, regardless of bucket size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from isohyet.llm import superminhash
from isohyet.llm.arrays import list_array
from isohyet.llm.joins import join_by_document, prepare_lookup_table
from isohyet.llm.texts import digest, map_texts, clean_text
from isohyet.llm.union_find import find_components, union_pairs
from isohyet.session import materialize

_MAX_BITMAP_WORDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket; it falls steeply for more
    similar pairs. ``block_rows`` bounds the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_rows: int = 512

    def is_reached(self, intersection_size, union_size):
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def buckets(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.hash_shingles(texts, self.shingle_words)
        n_bands = superminhash.required_band_count(self.threshold, self.miss_rate)
        keys = superminhash.band_keys(
            superminhash.compute_signatures(
                shingles, offsets, n_bands * superminhash.BAND_ROWS
            )
        )
        columns = [
            pa.array(np.diff(offsets)),
            list_array(keys.ravel(), n_bands * np.arange(len(offsets))),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])

    def bitmaps(self, texts: pa.Array) -> pa.Array:
        return superminhash.parity_bitmaps(
            *superminhash.hash_shingles(texts, self.shingle_words)
        )

    def links(self, left: bytes, right: bytes) -> bool:
        left_shingles, right_shingles = (
            superminhash.shingle_set(text, self.shingle_words) for text in (left, right)
        )
        intersection_size = len(left_shingles & right_shingles)
        return self.is_reached(
            intersection_size,
            len(left_shingles) + len(right_shingles) - intersection_size,
        )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Check the exact Jaccard similarity of each ``node`` and ``partner`` pair against the threshold.

    ``partner`` can be a hot key, so it is joined last, when its skew is visible.
    """

    def compare_texts(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                config.links(a.as_py(), b.as_py())
                for a, b in zip(left_texts, right_texts)
            ],
            pa.bool_(),
        )

    node_texts = texts.select("node", col("text").cast("binary"))
    text_pairs = pairs.join(node_texts, "node").join(
        node_texts.toDF("partner", "partner_text"), "partner"
    )
    is_similar = arrow_udf(compare_texts, "boolean")("text", "partner_text")
    return materialize(text_pairs.select("node", "partner", is_similar.alias("linked")))


def _generate_hub_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each node with the node in its buckets that has the highest centrality (sum of shared bucket sizes)."""
    hub_candidates = members.join(
        texts.select("node", struct("centrality", "node").alias("hub")), "node"
    )
    hubs = materialize(hub_candidates.groupBy("bucket").agg(F.max("hub").alias("hub")))
    hub_pairs = (
        members.join(hubs, "bucket")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("partner"))
    )
    return hub_pairs.filter("node != partner")


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Hash-partition each multi-component bucket into blocks, and replicate each node to every tile of its block.

    A tile is a pair of blocks. In a large bucket, the largest component gets dedicated blocks, which do not need to be
    compared with each other.
    """
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(struct("count", "component")).alias("main")
    )
    n_main_rows = when(col("size") > block_rows, col("main.count")).otherwise(0)
    layout = bucket_stats.filter("size > main.count").select(
        "bucket",
        when(n_main_rows > 0, col("main.component")).alias("main"),
        ceil((col("size") - n_main_rows) / block_rows).alias("mixed_blocks"),
        ceil(n_main_rows / block_rows).alias("main_blocks"),
    )
    in_main = col("component") == col("main")
    node_hash = xxhash64("node")
    n_mixed_blocks = col("mixed_blocks")
    block = when(in_main, n_mixed_blocks + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, n_mixed_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(in_main, n_mixed_blocks).otherwise(n_mixed_blocks + col("main_blocks"))
        - 1,
    )
    tiles = labelled.join(materialize(layout), "bucket")
    tiles = tiles.select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        explode(other_blocks).alias("other"),
    )
    return tiles.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )


def _filter_pairs_by_bitmap(
    sizes: np.ndarray,
    bitmaps: list[bytes],
    candidate_mask: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune the pairs in ``candidate_mask`` by size and bitmap, and sort the rest by descending similarity bound."""
    words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitmap) for bitmap in words])
    size_mask = config.is_reached(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    left, right = np.nonzero(candidate_mask & size_mask)
    hamming_dist = np.zeros(len(left), np.int64)
    common_width = np.minimum(widths[left], widths[right])
    for width in np.unique(common_width).tolist():
        pairs = np.flatnonzero(common_width == width)
        row_mask = np.zeros(len(words), bool)
        row_mask[left[pairs]] = row_mask[right[pairs]] = True
        folded = np.stack(
            [
                np.bitwise_xor.reduce(words[row].reshape(-1, width))
                for row in np.flatnonzero(row_mask)
            ]
        )
        folded_idx = np.cumsum(row_mask) - 1
        for batch in np.array_split(
            pairs, len(pairs) * width // _MAX_BITMAP_WORDS_PER_BATCH + 1
        ):
            hamming_dist[batch] = np.bitwise_count(
                folded[folded_idx[left[batch]]] ^ folded[folded_idx[right[batch]]]
            ).sum(axis=1)
    twice_intersection = sizes[left] + sizes[right] - hamming_dist
    twice_union = sizes[left] + sizes[right] + hamming_dist
    candidates = np.flatnonzero(config.is_reached(twice_intersection, twice_union))
    order = candidates[
        np.argsort(
            -twice_intersection[candidates] / twice_union[candidates], kind="stable"
        )
    ]
    return left[order], right[order]


def _spanning_forest(
    components: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a spanning forest as an edge mask, repeatedly taking each component's first outgoing edge (Boruvka)."""
    component_ids, inverse = np.unique(components, return_inverse=True)
    edges = inverse[np.column_stack([left, right])]
    roots = np.arange(len(component_ids))
    selected = np.zeros(len(left), bool)
    while len(
        crossing_edges := np.flatnonzero(roots[edges[:, 0]] != roots[edges[:, 1]])
    ):
        first_edges = crossing_edges[
            np.unique(roots[edges[crossing_edges]], return_index=True)[1] // 2
        ]
        selected[first_edges] = True
        union_pairs(roots, *edges[first_edges].T)
    return selected


def _generate_tile_pairs(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig, forest_only: bool
) -> DataFrame:
    """Return the distinct candidate pairs that share a tile and belong to different components."""

    def find_candidate_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (_, low, high), tile in groupby(rows, key=lambda row: row[:3]):
            *columns, bitmaps = list(zip(*tile))[3:]
            nodes, blocks, components, sizes = map(np.array, columns)
            order_key = nodes if low == high else blocks
            candidate_mask = np.less.outer(order_key, order_key) & np.not_equal.outer(
                components, components
            )
            left, right = _filter_pairs_by_bitmap(
                sizes, bitmaps, candidate_mask, config
            )
            if len(left):
                selected = (
                    _spanning_forest(components, left, right)
                    if forest_only
                    else slice(None)
                )
                yield pa.record_batch(
                    [nodes[left[selected]], nodes[right[selected]]], names=["a", "b"]
                )

    sort_cols = ["bucket", "low", "high", "node"]
    tile_rows = tiles.join(texts, "node").select(
        *sort_cols, "block", "component", "n_shingles", "bitmap"
    )
    pairs = (
        tile_rows.repartition(*sort_cols[:3])
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(find_candidate_pairs, "a long, b long")
    )
    return pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("partner")
    ).distinct()


def _find_text_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = materialize(node_buckets.join(shared_buckets, "bucket"))
    candidates = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = prepare_lookup_table(
        candidates.join(nodes.select("node", "digest", "n_shingles"), "node")
    )
    texts = docs.select(digest().alias("digest"), clean_text().alias("text")).join(
        candidates, "digest"
    )
    texts = materialize(
        texts.dropDuplicates(["node"]).withColumn(
            "bitmap", map_texts("text", config.bitmaps, "binary")
        )
    )

    members = members.drop("count")
    edges = (
        _verify_candidate_pairs(_generate_hub_pairs(members, texts), texts, config)
        .filter("linked")
        .drop("linked")
    )
    components = find_components(edges)
    for forest_only in (True, False):
        pairs = _generate_tile_pairs(
            _build_unresolved_tiles(members, components, config.block_rows),
            texts,
            config,
            forest_only,
        )
        checked_pairs = _verify_candidate_pairs(pairs, texts, config)
        n_confirmed, n_rejected = checked_pairs.agg(
            count_if("linked"), count_if(~col("linked"))
        ).first()
        if n_confirmed:
            components = find_components(
                components.union(checked_pairs.filter("linked").drop("linked"))
            )
        if not n_rejected:
            break
    return components


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A component's id is its smallest ``doc_id``, and that document is kept. A text that is null or has no words has no
    shingles and forms its own component. Rows with a null id are linked as usual but sort last. Rows that share an id
    are distinguished by their text, and identical rows get identical results.
    """
    sketch = map_texts(
        "text", config.buckets, "n_shingles long, buckets array<long>"
    ).alias("sketch")
    sketches = materialize(
        docs.select("doc_id", digest().alias("digest"), sketch).select(
            "doc_id", "digest", "sketch.*"
        )
    )
    grouped_by_text = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "buckets"
    )
    nodes = materialize(
        grouped_by_text.agg(F.min(_dedup_sort_key()).alias("first")).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    components = _find_text_components(docs, nodes, config)
    labelled = nodes.join(components, "node", "left").select(
        "digest", "first", coalesce("component", "node").alias("group")
    )
    representatives = materialize(
        labelled.groupBy("group").agg(F.min("first").alias("keeper"))
    )
    representative = coalesce("keeper", _dedup_sort_key())
    result_cols = [
        representative["doc_id"].alias("component_id"),
        (representative == _dedup_sort_key()).alias("kept"),
    ]
    return sketches.join(
        labelled.join(representatives, "group"), "digest", "left"
    ).select("doc_id", "digest", "n_shingles", *result_cols)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's representative row unchanged, and only once even if that row is duplicated."""
    doc_counts = (
        near_duplicate_groups(docs, config).groupBy("doc_id", "digest", "kept").count()
    )
    duplicates = prepare_lookup_table(
        doc_counts.filter("NOT kept OR count > 1").drop("count")
    )
    flagged_docs = join_by_document(docs, duplicates)
    deduplicated = flagged_docs.filter("kept IS NULL")
    if not duplicates.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter("kept").dropDuplicates(["doc_id", "digest"])
        )
    return deduplicated.select("row.*")

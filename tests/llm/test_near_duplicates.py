"""Near-duplicate detection tests for texts and vectors, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from isohyet.llm import superminhash
from isohyet.llm.arrays import splitmix64, sizes_to_offsets
from isohyet.llm.embedding_duplicates import (
    SearchConfig,
    Shard,
    build_graph,
    embedding_duplicate_groups,
)
from isohyet.llm.hnsw import HnswGraph
from isohyet.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus_df,
    reference_connected_components,
    words,
)
from tests.support import NAN, collect_rows


def reference_superminhash(elements, length):
    """Compute a SuperMinHash signature one element at a time, without early stopping."""
    signature = [length << 32] * length
    for state in elements.reshape(-1, 1):
        slots = list(range(length))
        for rank in range(length):
            state = splitmix64(state)
            swap_index = rank + ((int(state[0]) >> 32) * (length - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | int(state[0]) % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 7, 40, 300)
    ]
    signatures = superminhash.compute_signatures(
        np.concatenate(sets), sizes_to_offsets(list(map(len, sets))), 20
    )
    assert signatures.tolist() == [
        reference_superminhash(elements, 20) for elements in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(
        2**64, size=(1500, 60), dtype=np.uint64
    )
    offsets = 45 * np.arange(1501)
    left, right = (
        superminhash.compute_signatures(part.ravel(), offsets, 100)
        for part in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 100


def test_hashed_shingle_counts_match_unhashed_counts():
    texts = [
        "",
        " \t\n",
        "A",
        "a b c d",
        "a b c d e",
        "É é\xa0x\x1cy",
        "a " * 30,
        "a\vb\fc\rd e f A B C D E",
    ]
    sizes = np.diff(superminhash.hash_shingles(pa.array(texts), 5)[1]).tolist()
    assert (
        sizes
        == [len(superminhash.shingle_set(text.encode(), 5)) for text in texts]
        == [0, 0, 1, 1, 1, 1, 1, 6]
    )


def generate_overlapping_texts():
    """Generate a large cluster near the threshold, an edit chain with dissimilar ends, and texts sharing a passage."""
    rng = random.Random(4)

    def replace_random_words(original, n_edits):
        edited = list(original)
        for position in rng.sample(range(len(edited)), n_edits):
            edited[position] = words(rng, 1)[0]
        return edited

    original = words(rng, 150)
    passage = words(rng, 60)
    chain = [words(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 1))
    texts = [
        replace_random_words(original, rng.randint(1, 4)) for _ in range(250)
    ] + chain
    texts += [passage + words(rng, rng.randint(3, 12)) for _ in range(120)] + [
        chain[3]
    ] * 200
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.side_by_side
@pytest.mark.parametrize(("percent", "block_rows"), [(85, 512), (85, 16), (80, 16)])
def test_text_components_match_brute_force(spark, percent, block_rows):
    texts = generate_overlapping_texts()
    shingles = [
        {
            tuple(text.split()[start : start + 5])
            for start in range(len(text.split()) - 4)
        }
        for text in texts
    ]
    pairs = combinations(enumerate(shingles), 2)
    expected = reference_connected_components(
        range(len(texts)),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if 100 * len(a & b) >= percent * len(a | b)
        ],
    )
    groups_df = near_duplicate_groups(
        make_corpus_df(spark, texts),
        SimilarityConfig(percent / 100, block_rows=block_rows),
    )
    assert collect_rows(groups_df, "doc_id", "n_shingles", "component_id") == [
        (n, len(shingles[n]), expected[n]) for n in expected
    ]
    assert 50 < len(set(expected.values())) < 350


@pytest.mark.side_by_side
def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(24)]
    texts = [
        tokens,
        tokens[:21],
        [f"x{token}" for token in tokens],
        [f"x{token}" for token in tokens[:20]],
    ]
    groups_df = near_duplicate_groups(
        make_corpus_df(spark, map(" ".join, texts)), SimilarityConfig(0.85)
    )
    assert collect_rows(groups_df, "doc_id", "n_shingles", "component_id") == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


@pytest.mark.side_by_side
def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = " ".join(map(str, range(400_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "Same text"),
        (4, "Same text"),
        (5, "same\nTEXT"),
        (None, "same text"),
    ]
    rows += [
        (None, "unnamed"),
        (6, "one id"),
        (6, "two texts"),
        (8, long_text),
        (7, long_text + " more"),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "Same text"),
        (6, "one id"),
        (6, "two texts"),
        rows[-1],
        (None, "unnamed"),
    ]
    assert collect_rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_df(spark, rows):
    schema = pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def test_hnsw_recall_improves_with_wider_beam():
    vectors, queries = np.split(
        unit(np.random.default_rng(2).standard_normal((3200, 32))).astype(np.float32),
        [3000],
    )
    graph = HnswGraph(vectors)
    exact_nearest = (queries @ vectors.T).argmax(axis=1)
    narrow_recall, wide_recall = (
        (graph.nearest(queries, beam)[:, 0] == exact_nearest).mean()
        for beam in (2, 128)
    )
    assert [len(layer) for layer in graph.layers] == [3000, 188, 12]
    assert narrow_recall < 0.9 and wide_recall >= 0.98


def test_beam_widens_until_recall_target_is_met():
    vectors, queries = np.split(
        unit(np.random.default_rng(3).standard_normal((3200, 64))), [3000]
    )
    rows = build_graph(pa.table({"draw": range(3000), "vector": vectors.tolist()}))
    audits = [
        Shard(rows, SearchConfig(threshold)).audited_beam(queries)
        for threshold in (0.98, 0.4)
    ]
    assert (
        audits[0][0] < audits[1][0] < 3000
        and min(recall for _, recall in audits) >= 0.99
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("shard_values", [2**21, 24 * 300])
def test_vector_edges_and_components_match_brute_force(spark, shard_values):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((700, 24))
    copies = np.repeat(base[:100], [500] + [2] * 99, axis=0)
    arc = np.outer(np.cos(np.arange(20) * 0.15), base[100]) + np.outer(
        np.sin(np.arange(20) * 0.15), base[101]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                copies + 0.14 * rng.standard_normal(copies.shape),
                arc,
                copies[:60],
                3 * base[:9],
            ]
        )
    )
    labels = rng.choice([0, 0, 0, 0, 1], len(vectors))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    groups_df = embedding_duplicate_groups(
        make_vectors_df(spark, rows), SearchConfig(shard_values=shard_values)
    )
    assert collect_rows(groups_df.drop("audited_recall")) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]


@pytest.mark.side_by_side
def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None)]
    rows += [
        (14, [1.0, 0.0, 0.0], 0),
        (15, [1.0], 0),
        (20, [1.0, 0.0], 0),
        (20, [1.0, 0.0], 0),
        (21, [1e300, 1.0], 0),
    ]
    groups_df = embedding_duplicate_groups(
        make_vectors_df(spark, [*rows, (None, [1e-300, 0.0], 0)])
    ).drop("audited_recall")
    linked_rows = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert (
        collect_rows(groups_df)
        == [(vec_id, 0, vec_id, True) for vec_id in range(16)] + linked_rows
    )

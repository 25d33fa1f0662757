"""Connected components using union-find within each partition, then star contraction across partitions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isohyet.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``roots`` maps each node to its set's smallest node."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _reduce_to_star_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_pairs(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "root"])


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a materialized edge list to its ``component``.

    A component is identified by its smallest node, which has no output row of its own.
    """
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    return connected_components(
        edges.repartition(n_partitions).mapInArrow(
            _reduce_to_star_edges, "node long, root long"
        )
    )

"""Exact medians of the values within a radius of many query points, computed within a single task.

The query points are bisected recursively. At each node, the values within the radius of all its query points are sorted
once, and only those near the median are kept. Pairwise distances are computed only for the undecided boundary points of
leaf nodes, so a cluster that lies entirely within the radius needs none.

For a few points this overhead outweighs computing every distance, so small tiles are brute-forced in batches.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tile holds the daily means for one date that are within the search radius of one grid cell.
TILE = ["date", "x", "y", "z"]

_DISTANCES_AT_ONCE = 2**15
# Tolerance on the unit sphere: about six millimetres on Earth, far larger than any floating-point error.
_MARGIN = 1e-9


def to_unit_vectors(latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def chords(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between ``points`` and ``others``. Both may have leading batch dimensions."""
    return np.sqrt(
        sum(
            (points[..., :, None, axis] - others[..., None, :, axis]) ** 2
            for axis in range(3)
        )
    )


def middle_values_within_radius(
    queries: np.ndarray, points: np.ndarray, values: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each query point, return the count ``n`` of points within ``reach`` and their three middle values.

    The middle values start at rank ``n // 2 - 1``.
    """
    counts = np.zeros(len(queries), np.int64)
    middle_values = np.zeros((len(queries), 3))
    # Each node is (query indices, undecided point indices, values known to be in range, count trimmed from each end).
    stack = (
        [(np.arange(len(queries)), np.arange(len(points)), values[:0], 0)]
        if len(queries)
        else []
    )
    while stack:
        query_rows, undecided, inner_values, num_trimmed = stack.pop()
        bbox_min = queries[query_rows].min(axis=0)
        bbox_max = queries[query_rows].max(axis=0)
        node_radius = np.linalg.norm(bbox_max - bbox_min) / 2 + _MARGIN
        distance = chords((bbox_min + bbox_max)[None] / 2, points[undecided])[0]
        inner_values = np.sort(
            np.concatenate(
                [inner_values, values[undecided[distance + node_radius < reach]]]
            )
        )
        undecided = undecided[
            (distance + node_radius >= reach) & (distance - node_radius <= reach)
        ]
        num_to_trim = max((len(inner_values) - len(undecided)) // 2 - 3, 0)
        inner_values, num_trimmed = (
            inner_values[num_to_trim : len(inner_values) - num_to_trim],
            num_trimmed + num_to_trim,
        )

        same_neighbours = not len(undecided) or (bbox_min == bbox_max).all()
        if (
            not same_neighbours
            and len(query_rows) * (len(undecided) + len(inner_values))
            > _DISTANCES_AT_ONCE
        ):
            halves = np.array_split(
                query_rows[
                    np.argsort(queries[query_rows, np.argmax(bbox_max - bbox_min)])
                ],
                2,
            )
            stack += [(half, undecided, inner_values, num_trimmed) for half in halves]
            continue
        in_radius = (
            chords(
                queries[query_rows[:1] if same_neighbours else query_rows],
                points[undecided],
            )
            <= reach
        )
        candidates = np.concatenate([inner_values, values[undecided]])
        order = np.argsort(candidates)
        ranks = np.hstack(
            [np.ones((len(in_radius), len(inner_values)), bool), in_radius]
        )[:, order].cumsum(axis=1)
        counts[query_rows] = ranks[:, -1] + 2 * num_trimmed
        for offset in range(3):
            middle_values[query_rows, offset] = candidates[
                order[
                    (ranks >= np.maximum(ranks[:, -1:] // 2 + offset, 1)).argmax(axis=1)
                ]
            ]
    return counts, middle_values


def middle_values_from_candidates(
    queries: np.ndarray, points: np.ndarray, values: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Brute-force ``middle_values_within_radius`` for query points that each have their own small candidate set."""
    in_radius = chords(queries[:, None], points)[:, 0] <= reach
    counts = in_radius.sum(axis=1)
    # NaN sorts last, after the values within the radius.
    sorted_values = np.sort(np.where(in_radius, values, np.nan), axis=1)
    ranks = np.clip(counts[:, None] // 2 + [-1, 0, 1], 0, counts[:, None] - 1)
    return counts, np.take_along_axis(sorted_values, ranks, axis=1)


def _tile_starts(tiles: pa.Table | pa.RecordBatch) -> np.ndarray:
    keys = (
        tiles[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in TILE
    )
    return np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign batches sorted by tile so that no tile spans two batches. Each batch grows by at most one tile."""
    tile_buffer = []
    for batch in filter(len, batches):
        last_tile_start = _tile_starts(batch)[-1]
        if last_tile_start or (
            tile_buffer and tile_buffer[0].select(TILE)[:1] != batch.select(TILE)[:1]
        ):
            yield pa.Table.from_batches([*tile_buffer, batch[:last_tile_start]])
            tile_buffer = []
        tile_buffer.append(batch[last_tile_start:])
    if tile_buffer:
        yield pa.Table.from_batches(tile_buffer)


def neighbour_medians(reach: float, tiles: pa.Table) -> pa.Table:
    """For each row with a ``location_id``, return the count and median of its tile's other rows within ``reach``."""
    starts = _tile_starts(tiles)
    is_query = tiles["location_id"].is_valid().to_numpy()
    latitudes, longitudes, means = (
        tiles[name].to_numpy() for name in ("latitude", "longitude", "avg_temp_c")
    )
    points = to_unit_vectors(latitudes, longitudes)
    sizes = np.diff(starts, append=len(tiles))
    counts = np.zeros(is_query.sum(), np.int64)
    middle_values = np.zeros((is_query.sum(), 3))
    is_small = sizes**2 <= _DISTANCES_AT_ONCE
    for start, size in zip(starts[~is_small], sizes[~is_small], strict=True):
        tile = slice(start, start + size)
        output_rows = slice(is_query[:start].sum(), is_query[: start + size].sum())
        counts[output_rows], middle_values[output_rows] = middle_values_within_radius(
            points[tile][is_query[tile]], points[tile], means[tile], reach
        )
    query_rows = np.flatnonzero(is_query)
    for size in np.unique(sizes[is_small]):
        same_size_starts = starts[sizes == size]
        tiles_per_batch = _DISTANCES_AT_ONCE // size**2
        for batch_start in range(0, len(same_size_starts), tiles_per_batch):
            rows = same_size_starts[
                batch_start : batch_start + tiles_per_batch, None
            ] + np.arange(size)
            tile, offset = np.nonzero(is_query[rows])
            candidate_rows = rows[tile]
            output_rows = query_rows.searchsorted(rows[tile, offset])
            counts[output_rows], middle_values[output_rows] = (
                middle_values_from_candidates(
                    points[query_rows[output_rows]],
                    points[candidate_rows],
                    means[candidate_rows],
                    reach,
                )
            )
    # The values include the row's own mean. Exclude it by taking the next rank for values at or above it.
    lower, upper = np.where(
        middle_values[:, :2] < means[is_query, None],
        middle_values[:, :2],
        middle_values[:, 1:],
    ).T
    medians = np.where(counts % 2 == 0, lower, (lower + upper) / 2)
    query_cols = {
        name: tiles[name].filter(is_query)
        for name in ("location_id", "date", "avg_temp_c")
    }
    return pa.table(
        query_cols | {"neighbours": counts - 1, "neighbour_median_c": medians}
    )


def medians_of_batches(
    reach: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``neighbour_medians`` to a stream of batches of any size. Rows must be sorted by tile."""
    for tiles in rebatch_by_tile(batches):
        yield from neighbour_medians(reach, tiles).to_batches()

"""Sketches of shingle sets: SuperMinHash signatures (Ertl, 2017), LSH bands and parity bitmaps."""

import math

import numpy as np
import pyarrow as pa

from isohyet.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_to_bytes,
    splitmix64,
    sizes_to_offsets,
    ranges,
    offsets_to_row_indices,
)
from isohyet.llm.words import hash_word_runs

BAND_ROWS = 5
_PERMUTATION_CELLS = 2**23
_HALF_WORD_BITS = np.uint64(32)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``size``-word shingles, or one shingle if there are fewer words. Lowercases ASCII only."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``shingle_set`` as a flat array, with per-text offsets."""
    data, offsets = flatten_to_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    words = hash_word_runs(
        lowercased, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    n_words = np.diff(words.offsets)
    padding = np.maximum(size - n_words, 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for i in range(size):
        rolling_hashes = (
            rolling_hashes * np.uint64(0xD6E8FEB86659FD93)
            + padded[i : i + len(rolling_hashes)]
        )
    counts = np.where(n_words > 0, n_words + padding - size + 1, 0)
    hashes = splitmix64(
        rolling_hashes[ranges(sizes_to_offsets(n_words + padding)[:-1], counts)]
    )
    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1], is_first[offsets] = hashes[1:] != hashes[:-1], True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _compute_signature_batch(
    elements: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    signatures = np.full((len(offsets) - 1, length), length << 32, np.uint64)
    state = elements
    set_ids = offsets_to_row_indices(offsets)
    perm_rows = permutations = None
    for rank in range(length):
        # One step of a per-element Fisher-Yates shuffle selects the slot for that element's value at this rank.
        state = splitmix64(state)
        swap_idx = rank + (
            (state >> _HALF_WORD_BITS) * np.uint64(length - rank) >> _HALF_WORD_BITS
        ).astype(np.int64)
        slot = permutations[perm_rows, swap_idx] if rank else swap_idx
        np.minimum.at(
            signatures.ravel(),
            set_ids * length + slot,
            state & np.uint64(2**32 - 1) | np.uint64(rank << 32),
        )
        # Stop processing a set once no later rank can lower any of its slots.
        is_active = (signatures.max(axis=1) >> _HALF_WORD_BITS > rank)[set_ids]
        state = state[is_active]
        set_ids = set_ids[is_active]
        swap_idx = swap_idx[is_active]
        if not len(state):
            break
        if rank == 0:
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length)), (len(state), 1)
            )
        perm_rows = perm_rows[is_active] if rank else np.arange(len(state))
        permutations[perm_rows, swap_idx] = permutations[perm_rows, rank]
    return signatures


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute a signature per set. The fraction of matching slots estimates the Jaccard similarity of two sets.

    Each element assigns the values ``0 + u, 1 + u, ...`` to the slots in its own random order, and each slot keeps the
    minimum. No element can rank first in many slots, so the estimate has lower variance than with independent hashes.
    """
    batch_signatures = [
        _compute_signature_batch(
            elements[offsets[batch.start] : offsets[batch.stop]],
            offsets[batch.start : batch.stop + 1],
            length,
        )
        for batch in bounded_slices(np.diff(offsets) + 8, _PERMUTATION_CELLS // length)
    ]
    return np.concatenate(batch_signatures)


def required_band_count(threshold: float, miss_rate: float) -> int:
    """Return the number of bands needed so a pair at ``threshold`` is missed with probability at most ``miss_rate``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**BAND_ROWS)))
    )


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return one LSH bucket key for each band of each signature."""
    bands = signatures.reshape(len(signatures), -1, BAND_ROWS)
    keys = splitmix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(BAND_ROWS):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each element toggles one bit.

    The width is a power of two, with at least four bits per element. Shared elements cancel out, so the Hamming
    distance between two bitmaps is a lower bound on the size of their sets' symmetric difference. The bound still holds
    after the longer bitmap is XOR-folded to the length of the shorter one.
    """
    sizes = np.diff(offsets)
    widths = 2 ** np.ceil(np.log2(np.maximum(4 * sizes, 256))).astype(np.int64)
    starts = sizes_to_offsets(widths)
    bit_indices = np.repeat(starts[:-1], sizes) + (
        elements.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    return binary_array(
        np.packbits(np.bincount(bit_indices, minlength=starts[-1]) & 1), starts // 8
    )

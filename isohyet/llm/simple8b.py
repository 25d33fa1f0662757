"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word select how many equal-width values its 60-bit payload holds, lowest bits first. Selector 0 is
an escape: instead of values, it stores the top 4 bits of the single value in the next word, so any 64-bit value can be
encoded. Values are packed in word-aligned blocks, and decoding can start at any block offset.
"""

import numpy as np

from isohyet.llm.arrays import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE, SINGLE = 0, 15
PAYLOAD_BITS = np.uint64(60)
BLOCK_VALUES = 512


def _shifts(selector: int) -> np.ndarray:
    return (np.arange(COUNTS[selector]) * WIDTHS[selector]).astype(np.uint64)[:, None]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    n_blocks = -(-len(values) // BLOCK_VALUES)
    end_sentinel = 255
    bit_widths = np.full(n_blocks * BLOCK_VALUES, end_sentinel, np.uint8)
    bit_widths[: len(values)] = np.minimum(np.frexp(values.astype(np.float64))[1], 60)
    max_widths = bit_widths.reshape(n_blocks, BLOCK_VALUES)
    selectors = np.full(max_widths.shape, SINGLE, np.uint8)
    for selector in range(SINGLE - 1, ESCAPE, -1):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        max_widths[:, :-n_extra] = np.maximum(
            max_widths[:, :-n_extra], max_widths[:, n_extra:]
        )
        max_widths[:, -n_extra:] = end_sentinel
        selectors -= max_widths <= np.uint8(WIDTHS[selector])
    return selectors.ravel()[: len(values)]


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value under greedy packing, vectorised across blocks."""
    positions = np.arange(0, len(counts), BLOCK_VALUES)
    ends = np.minimum(positions + BLOCK_VALUES, len(counts))
    is_start = np.zeros(len(counts), bool)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[positions]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values, returning the packed words and the word offset of each block."""
    values = values.astype(np.uint64)
    best_selectors = _densest_selectors(values)
    starts = _word_starts(COUNTS.astype(np.uint8)[best_selectors])
    selectors = best_selectors[starts]
    words = np.zeros(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        word_values = values[starts[indices] + np.arange(COUNTS[selector])[:, None]]
        words[indices] = np.bitwise_or.reduce(word_values << _shifts(selector), axis=0)
    overflow = words >> PAYLOAD_BITS
    words ^= (overflow ^ selectors) << PAYLOAD_BITS
    escaped = np.flatnonzero(overflow)
    block_offsets = np.flatnonzero(starts % BLOCK_VALUES == 0)
    return np.insert(
        words, escaped, overflow[escaped]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode a sequence of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        mask = np.uint64(2 ** int(WIDTHS[selector]) - 1)
        values[starts[indices] + np.arange(COUNTS[selector])[:, None]] = (
            words[indices] >> _shifts(selector) & mask
        )
    escapes = np.flatnonzero(selectors == ESCAPE)
    values[starts[escapes]] |= words[escapes] << PAYLOAD_BITS
    return values

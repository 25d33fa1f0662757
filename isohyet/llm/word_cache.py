"""A per-task cache that tokenizes each distinct word once instead of on every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isohyet.llm.arrays import binary_array, flatten_to_bytes, merge_lists

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Characters with lead byte C3 are accented letters, except for those with these continuation bytes: × and ÷.
_NON_LETTER_BYTES = [0x97, 0xB7]
SPLIT_CHARACTERS = " \n.,"
_SPACE, _LINE_FEED, _STOP, _COMMA = SPLIT_CHARACTERS.encode()


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces. Return the pieces and the offset of each text's first piece.

    Splits only occur at boundaries that word-splitting tokenizers also use: before a space or line feed that starts a
    whitespace run, after such a line feed if a letter follows, and before a full stop or comma that follows a letter.
    """
    data, offsets = flatten_to_bytes(texts)
    inner = data[2:-1]
    positions = (
        np.flatnonzero(
            (inner == _SPACE)
            | (inner == _LINE_FEED)
            | (inner == _STOP)
            | (inner == _COMMA)
        )
        + 2
    )
    prev_bytes = data[positions - 1]
    after_space = (prev_bytes <= _SPACE) | (
        (prev_bytes >= 0x80) & np.isin(data[positions - 2], _WIDE_SPACE_BYTES)
    )
    after_letter = _is_letter(prev_bytes) | (
        (data[positions - 2] == 0xC3) & ~np.isin(prev_bytes, _NON_LETTER_BYTES)
    )
    positions = positions[
        np.where(data[positions] <= _SPACE, ~after_space, after_letter)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[
        positions[(data[positions] == _LINE_FEED) & _is_letter(data[positions + 1])] + 1
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Encodes texts as lists of token IDs. Requires that tokens never span a ``pre_tokenize`` boundary.

    ``encode`` is called only for cache misses. The cache is cleared once it exceeds ``max_bytes``.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = 32 * 2**20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        words, offsets = pre_tokenize(texts)
        dict_encoded = words.dictionary_encode()
        # Arrow rebuilds a hash table of the second argument on every call, so pass the smaller array there.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = dict_encoded.dictionary.take(cache_misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode(new_words.to_numpy(zero_copy_only=False).tolist()),
                ]
            )
        return merge_lists(
            self._ids.take(cache_indices).take(dict_encoded.indices), offsets
        )

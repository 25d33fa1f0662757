"""Word splitting used by most operators. Words are case-insensitive runs of Unicode letters, marks and digits."""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from isohyet.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    hash_strings,
    sizes_to_offsets,
)


class Words(NamedTuple):
    """The words of a batch of texts, flattened in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_word_runs(
    symbols: np.ndarray, in_word: np.ndarray, text_offsets: np.ndarray
) -> Words:
    """Hash each run of symbols marked ``in_word``. Positions are symbol offsets from the start of each text."""
    is_continuation = np.zeros(len(symbols) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    hashes = hash_strings(
        binary_array(symbols[in_word], sizes_to_offsets(ends - starts))
    )
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - text_starts, ends - text_starts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = flatten_to_bytes(texts)
    codes = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    return codes, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(codes: np.ndarray, func, dtype) -> np.ndarray:
    """Apply a per-character function to all code points, evaluating it once per distinct character."""
    distinct_codes = np.concatenate([np.arange(128), pd.unique(codes[codes > 127])])
    lookup_table = np.zeros(distinct_codes.max() + 1, dtype)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table.take(codes)


def _fold_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def split_code_points(codes: np.ndarray, offsets: np.ndarray) -> Words:
    folded = map_characters(codes, _fold_character, np.uint32)
    return hash_word_runs(folded, folded > 0, offsets)


def split_words(texts: pa.Array | Iterable[str]) -> Words:
    """Split each text into words, with positions measured in code points."""
    return split_code_points(
        *code_points(
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        )
    )

"""Approximate passage search using word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk that emits the current word, then advances
or stays according to a random bit derived from the step and the word. Similar sequences realign after an edit, so a
small edit distance becomes a small Hamming distance. Locality-sensitive hashing (LSH) over sampled steps of several
walks generates candidate passages for each window, which are then verified by exact edit distance.
"""

import logging
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd

from isohyet.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    ranges,
    offsets_to_row_indices,
)

logger = logging.getLogger(__name__)

TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 3
# Each table samples within this many steps, so its collision probability does not drop for longer passages.
SAMPLE_SPAN = 24
MAX_WALKS = 256
AUDIT_PROBES = 400
# Ratio between length bucket boundaries. Passages in the same bucket share a window size.
LENGTH_RATIO = 1.25
_MAX_CELLS_PER_BATCH = 2**21


class Match(NamedTuple):
    text: int
    passage: int
    edits: int
    start: int
    end: int


def closest_substring(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of ``text`` that best matches ``pattern``."""
    # Pack each cell as distance * scale + start, so taking the minimum also tracks the start position.
    scale = len(text) + 1
    row = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for word in pattern:
        next_row = row + scale
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + scale * (text != word))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), scale), end


def embed(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    step_multipliers: np.ndarray,
) -> np.ndarray:
    """Compute CGK embeddings of each ``words[start:end]``, shaped (step, walk, window) and zero-padded past the end."""
    positions = np.tile(starts, (step_multipliers.shape[1], 1))
    embeddings = np.empty((len(step_multipliers), *positions.shape), np.uint64)
    for step, multipliers in enumerate(step_multipliers):
        embeddings[step] = words.take(positions, mode="clip") * (positions < ends)
        positions += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0
    return embeddings


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:]


def _random_word_hashes(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(
    passage: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random substitutions, insertions or deletions, then pad both sides with random words."""
    words = passage.tolist()
    for pos in sorted(rng.choice(len(words), n_edits, replace=False), reverse=True):
        random_word = int(rng.integers(1, 2**63))
        words[pos : pos + 1] = ([random_word], [words[pos], random_word], [])[
            rng.integers(3)
        ]
    prefix, suffix = _random_word_hashes(rng, 2, len(passage) // 2)
    return np.concatenate([prefix, np.array(words, np.uint64), suffix])


class _LshTables:
    """LSH tables for passages of similar length. The window size is the length of the shortest passage."""

    def __init__(
        self,
        passages: list[np.ndarray],
        max_edits: int,
        n_walks: int,
        rng: np.random.Generator,
    ):
        self._count = len(passages)
        self._window = min(map(len, passages))
        self._least_pairs = self._window - 1 - 2 * max_edits
        n_steps = 2 * self._window
        n_tables = n_walks * TABLES_PER_WALK
        self._coins = _random_word_hashes(rng, n_steps, n_walks)
        self._walk = np.arange(n_tables) % n_walks
        self._factors = _random_word_hashes(rng, SAMPLES_PER_TABLE, n_tables, 1)
        span = min(SAMPLE_SPAN, n_steps)
        strata = np.arange(SAMPLES_PER_TABLE)[:, None]
        relative_offsets = (
            strata + rng.random((SAMPLES_PER_TABLE, n_tables))
        ) / SAMPLES_PER_TABLE
        self._samples = rng.integers(n_steps - span + 1, size=n_tables) + (
            relative_offsets * span
        ).astype(int)
        # The first table samples before any walk can end, so every passage has a key and exact copies are always found.
        self._samples[:, 0] = relative_offsets[:, 0] * self._window

        offsets = sizes_to_offsets(list(map(len, passages)))
        keys, passage_ids = [], []
        for batch_ids, table_keys, is_complete in self._keys(
            np.concatenate(passages), offsets[:-1], offsets[1:]
        ):
            keys.append(table_keys[is_complete])
            passage_ids.append(batch_ids[np.nonzero(is_complete)[1]])
        keys = np.concatenate(keys)
        passage_ids = np.concatenate(passage_ids)
        unique_keys, self._sizes = np.unique(keys, return_counts=True)
        self._index, self._firsts, self._owners = (
            pd.Index(unique_keys),
            sizes_to_offsets(self._sizes),
            passage_ids[np.argsort(keys)],
        )

    def _keys(
        self, words: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield window indices, their hash keys shaped (table, window), and a mask of keys that sample no padding."""
        ends = np.minimum(starts + self._window, limits)
        for batch in bounded_slices(
            np.full(len(starts), self._coins.size + self._samples.size),
            _MAX_CELLS_PER_BATCH,
        ):
            sampled = embed(words, starts[batch], ends[batch], self._coins)[
                self._samples, self._walk
            ]
            yield np.arange(batch.start, batch.stop), (sampled * self._factors).sum(
                axis=0
            ), sampled.all(axis=0)

    def propose(
        self, words: np.ndarray, offsets: np.ndarray, is_known_bigram: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate (text, passage, window start) rows for windows that share a hash key with a passage.

        An edit changes at most two bigrams, so windows with too few known bigrams are pruned before embedding.
        """
        prefix_sums = np.cumsum(
            np.concatenate([[False], is_known_bigram, np.zeros(self._window, bool)]),
            dtype=np.int32,
        )
        starts = np.flatnonzero(
            prefix_sums[self._window - 1 :][: len(words)] - prefix_sums[: len(words)]
            >= self._least_pairs
        )
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        for batch_ids, keys, _ in self._keys(words, starts, offsets[text_ids + 1]):
            buckets = self._index.get_indexer(keys.T.ravel())
            hit_windows = batch_ids[np.flatnonzero(buckets >= 0) // len(keys)]
            buckets = buckets[buckets >= 0]
            for batch in bounded_slices(self._sizes[buckets], _MAX_CELLS_PER_BATCH):
                sizes = self._sizes[buckets[batch]]
                hit_passages = self._owners[ranges(self._firsts[buckets[batch]], sizes)]
                candidates = np.unique(
                    np.repeat(hit_windows[batch], sizes) * self._count + hit_passages
                )
                window_ids, passage_ids = np.divmod(candidates, self._count)
                yield np.column_stack(
                    [text_ids[window_ids], passage_ids, starts[window_ids]]
                )


def _build_calibrated_tables(
    passages: list[np.ndarray], max_edits: list[int], target_recall: float, seed: int
) -> tuple[_LshTables, float]:
    """Double the walks until maximally edited probes meet the target, up to ``MAX_WALKS``. Return tables and recall."""
    rng = np.random.default_rng(seed)
    source_ids = rng.integers(len(passages), size=AUDIT_PROBES)
    probes = [
        _apply_random_edits(passages[source_id], max_edits[source_id], rng)
        for source_id in source_ids
    ]
    words = np.concatenate(probes)
    offsets = sizes_to_offsets(list(map(len, probes)))
    is_known_bigram = np.isin(
        _hash_bigrams(words), np.concatenate(list(map(_hash_bigrams, passages)))
    )
    n_walks = 1
    while True:
        tables = _LshTables(passages, max(max_edits), n_walks, rng)
        found = np.zeros(len(probes), bool)
        for candidates in tables.propose(words, offsets, is_known_bigram):
            probe_ids, passage_ids, _ = candidates.T
            found[probe_ids[source_ids[probe_ids] == passage_ids]] = True
        if found.mean() >= target_recall or n_walks == MAX_WALKS:
            return tables, float(found.mean())
        n_walks *= 2


class PassageIndex:
    """A fuzzy search index of passages (arrays of word hashes), allowing edits to ``max_edit_rate`` of their words.

    ``recall`` is the minimum recall across length buckets, measured on probes with the maximum allowed edits.
    """

    def __init__(
        self, passages: list[np.ndarray], max_edit_rate: float, target_recall: float
    ):
        self._passages = passages
        self._edits = [int(max_edit_rate * len(words) + 1e-9) for words in passages]
        get_length_bucket = [
            int(np.log(len(words)) / np.log(LENGTH_RATIO)) for words in passages
        ].__getitem__
        self._classes, self.recall = [], 1.0
        for bucket_id, passage_ids in groupby(
            sorted(range(len(passages)), key=get_length_bucket), get_length_bucket
        ):
            passage_ids = list(passage_ids)
            bucket_passages = [passages[i] for i in passage_ids]
            max_edits = [self._edits[i] for i in passage_ids]
            tables, recall = _build_calibrated_tables(
                bucket_passages, max_edits, target_recall, seed=bucket_id
            )
            self._classes.append((np.uint64(1 << bucket_id % 64), passage_ids, tables))
            self.recall = min(self.recall, recall)
        if self.recall < target_recall:
            logger.warning(
                "Audited recall is %.3f, under the target %s",
                self.recall,
                target_recall,
            )

        # Map each bigram to a bitmask of the length buckets containing it. The last entry is 0, for unknown bigrams.
        bigrams = [_hash_bigrams(words) for words in passages]
        codes, unique_bigrams = pd.factorize(
            np.concatenate([np.empty(0, np.uint64), *bigrams])
        )
        bits = np.array(
            [1 << get_length_bucket(i) % 64 for i in range(len(passages))], np.uint64
        )
        self._pairs = pd.Index(unique_bigrams)
        self._pair_classes = np.zeros(len(unique_bigrams) + 1, np.uint64)
        np.bitwise_or.at(
            self._pair_classes,
            codes,
            bits[offsets_to_row_indices(sizes_to_offsets(list(map(len, bigrams))))],
        )

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Return the best match of each passage in each text, sorted. Positions are indices into ``words``."""
        bucket_masks = self._pair_classes[self._pairs.get_indexer(_hash_bigrams(words))]
        regions = {}
        for bit, passage_ids, tables in self._classes:
            for candidates in tables.propose(words, offsets, bucket_masks & bit != 0):
                for text_id, local_idx, start in candidates.tolist():
                    first, last = regions.get(
                        (text_id, passage_ids[local_idx]), (start, start)
                    )
                    regions[text_id, passage_ids[local_idx]] = min(first, start), max(
                        last, start
                    )
        matches = []
        for (text_id, passage_id), (first, last) in sorted(regions.items()):
            max_length = len(self._passages[passage_id]) + self._edits[passage_id]
            low = max(first - max_length, offsets[text_id])
            high = min(last + 2 * max_length, offsets[text_id + 1])
            edits, start, end = closest_substring(
                self._passages[passage_id], words[low:high]
            )
            if edits <= self._edits[passage_id]:
                matches.append(
                    Match(text_id, passage_id, edits, low + start, low + end)
                )
        return matches

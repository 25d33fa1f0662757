"""Detect and remove documents that contain a benchmark item, verbatim or lightly edited.

Texts are compared word by word, ignoring case, punctuation and whitespace. The benchmark is sent to tasks in blocks
of bounded size, and the corpus is scanned once per block without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, zeroifnull

from isohyet.llm.arrays import group_by_row
from isohyet.llm.cgk import Match, PassageIndex
from isohyet.llm.texts import map_texts, clean_text
from isohyet.llm.words import split_words
from isohyet.session import materialize

_MATCH_FIELDS = {
    "item_id": "long",
    "n_words": "long",
    "edits": "long",
    "start": "long",
    "end": "long",
}


@dataclass(frozen=True)
class ContaminationConfig:
    """Match settings. A passage matches if at most ``max_edit_rate`` of its words were replaced, inserted or deleted.

    Each item is a passage, as is each of its lines with at least ``min_line_words`` words, so a question matches even
    without its answer. Exact copies are always found; ``target_recall`` applies to copies at the edit limit.
    """

    max_edit_rate: float = 0.2
    min_line_words: int = 13
    target_recall: float = 0.99
    block_chars: int = 2_000_000


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Yield deduplicated items in at least one block. A block ends once it reaches or exceeds ``block_chars``."""
    items = benchmark.select(
        col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    block, size = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _find_matches(items: list[tuple], config: ContaminationConfig) -> Column:
    """Return an array column of the matches for ``items`` in the ``text`` column."""
    segments = [(item_id, text, 1) for item_id, text in items]
    segments += [
        (item_id, line, config.min_line_words)
        for item_id, text in items
        if "\n" in text
        for line in text.split("\n")
    ]
    tokenized = split_words([text for _, text, _ in segments])
    passages = np.split(tokenized.hashes, tokenized.offsets[1:])
    valid_indices = [
        i
        for i, (_, _, min_words) in enumerate(segments)
        if len(passages[i]) >= max(min_words, 1)
    ]
    index = PassageIndex(
        [passages[i] for i in valid_indices], config.max_edit_rate, config.target_recall
    )
    item_ids = pa.array([segments[i][0] for i in valid_indices], pa.int64())
    word_counts = np.diff(tokenized.offsets)[valid_indices]

    def search_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        matches = index.search(words.hashes, words.offsets)
        text_ids, passage_ids, edits, starts, ends = (
            np.array(matches, np.int64).reshape(-1, len(Match._fields)).T
        )
        fields = [
            item_ids.take(passage_ids),
            word_counts[passage_ids],
            edits,
            words.starts[starts],
            words.ends[ends - 1],
        ]
        return group_by_row(
            pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS)),
            text_ids,
            len(texts),
        )

    return map_texts(
        "text",
        search_batch,
        f"array<struct<{', '.join(map(' '.join, _MATCH_FIELDS.items()))}>>",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best match of each passage in each row: ``doc_id``, ``item_id``, ``n_words``, ``edits``, and its
    ``start`` and exclusive ``end`` offsets in code points.

    ``benchmark`` must have ``item_id`` and ``text``. Items and documents that are null or have no words never match.
    There is no minimum item length: items under five words require an exact match, but common words can still match
    many documents.
    """
    blocks = _blocks(benchmark, config.block_chars)
    block_matches = [
        materialize(docs.select("doc_id", inline(_find_matches(items, config))))
        for items in blocks
    ]
    return reduce(DataFrame.union, block_matches)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and minimum distance ``least_edits``.

    Matches are aggregated across rows with the same id, treating null ids as equal.
    """
    matches = find_contamination(docs, benchmark, config).groupBy(
        col("doc_id").alias("found_in"), "item_id"
    )
    matches = (
        matches.agg(F.min("edits").alias("edits"))
        .groupBy("found_in")
        .agg(count("*"), F.min("edits"))
    )
    join_condition = col("doc_id").eqNullSafe(col("found_in"))
    joined = docs.select("doc_id").join(
        matches.toDF("found_in", "n_items", "least_edits"), join_condition, "left"
    )
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", is_contaminated, zeroifnull("n_items").alias("n_items"), "least_edits"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage, leaving all other rows unchanged."""
    for block_idx, items in enumerate(_blocks(benchmark, config.block_chars)):
        # Materialize between blocks so that a task does not hold every block's index in memory at once.
        docs = (materialize(docs) if block_idx else docs).filter(
            F.size(_find_matches(items, config)) == 0
        )
    return docs

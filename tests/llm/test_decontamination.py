"""Tests for fuzzy matching of benchmark passages, checked against a reference dynamic programming edit distance."""

import random
import re

import numpy as np
import pytest

from isohyet.llm import cgk, queries
from isohyet.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    decontaminate,
    find_contamination,
)
from isohyet.llm.words import split_words
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus_df, read_rows, words
from tests.support import collect_rows


def reference_edit_distance(pattern, text, anywhere=True):
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for pos in sorted(rng.sample(range(len(tokens)), num_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice(
            [[], words(rng, 1), [edited[pos], *words(rng, 1)]]
        )
    return edited


def test_closest_substring_matches_reference_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(200):
        pattern = rng.integers(3, size=rng.integers(1, 9))
        text = rng.integers(3, size=rng.integers(20))
        edits, start, end = cgk.closest_substring(pattern, text)
        assert (
            edits
            == reference_edit_distance(pattern, text)
            == reference_edit_distance(pattern, text[start:end], anywhere=False)
        )


def test_cgk_embeddings_realign_after_insertion():
    rng = np.random.default_rng(2)
    symbols = rng.integers(1, 2**64, size=101, dtype=np.uint64)
    hash_seeds = rng.integers(2**64, size=(180, 200), dtype=np.uint64) | np.uint64(1)
    embeddings = cgk.embed(symbols, np.array([0, 1]), np.array([101, 101]), hash_seeds)
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) <= 10


def test_search_meets_recall_target_and_reports_exact_edit_distances():
    rng = random.Random(3)
    items = [words(rng, size) for size in [1, 2, 4, 5, 9, 150, *range(14, 60, 2)]]
    source_ids = [item_id for item_id in range(len(items)) for _ in range(20)]
    variants = [
        apply_random_edits(
            rng,
            items[i],
            min(len(items[i]) // 5 + rng.choice([0, 0, 3]), len(items[i])),
        )
        for i in source_ids
    ]
    texts = [
        words(rng, rng.choice([0, 20])) + variant + words(rng, rng.choice([0, 20]))
        for variant in variants
    ]
    index = cgk.PassageIndex(
        [split_words([" ".join(item)]).hashes for item in items], 0.2, 0.99
    )
    matches = {
        match[:2]: match.edits
        for match in index.search(*split_words(list(map(" ".join, texts)))[:2])
    }

    assert all(
        edits == reference_edit_distance(items[i], texts[doc_id]) <= len(items[i]) // 5
        for (doc_id, i), edits in matches.items()
    )
    expected_pairs = [
        (doc_id, i)
        for doc_id, i in enumerate(source_ids)
        if reference_edit_distance(items[i], texts[doc_id]) <= len(items[i]) // 5
    ]
    assert (
        index.recall >= 0.99
        and np.mean([pair in matches for pair in expected_pairs]) >= 0.97
    )
    assert 350 < len(expected_pairs) < len(texts)


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_chars", [10**6, 50])
def test_handles_edge_cases_reformatted_copies_and_single_line_matches(
    spark, block_chars
):
    rng = random.Random(4)
    question, answer, passage = (" ".join(words(rng, size)) for size in (15, 10, 30))
    items = [
        (1, f"{question}?\n{answer}"),
        (2, passage),
        (2, passage),
        (3, None),
        (4, "..."),
        (None, "an unnamed item"),
    ]
    benchmark_df = make_corpus_df(spark, items, "item_id")
    config = ContaminationConfig(block_chars=block_chars)
    clean = [
        (1, None),
        (2, ""),
        (3, answer),
        (3, answer),
        (4, passage[:100]),
        (None, "nothing"),
    ]
    contaminated = [
        (5, f"🙂 {question.upper().replace(' ', ', ')}!"),
        (6, "filler " * 400_000 + passage),
        (7, "An unnamed item."),
    ]
    docs_df = make_corpus_df(spark, clean + contaminated)

    assert collect_rows(decontaminate(docs_df, benchmark_df, config)) == [
        (*row, *CONFLICTING_COLUMNS) for row in clean
    ]
    assert collect_rows(find_contamination(docs_df, benchmark_df, config)) == [
        (5, 1, 15, 0, 2, len(contaminated[0][1]) - 1),
        (6, 2, 30, 0, 2_800_000, len(contaminated[1][1])),
        (7, None, 3, 0, 0, 15),
    ]
    assert contamination_report(docs_df, benchmark_df.limit(0)).filter(
        "NOT contaminated"
    ).count() == len(clean + contaminated)


@pytest.mark.side_by_side
def test_query_flags_sample_documents_containing_benchmark_items(spark, data_dirs):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize(text)
        for (text,) in read_rows(data_dirs["sf0.01"], "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sorted(
            read_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
        )
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        collect_rows(
            queries.benchmark_contamination(spark, data_dirs["sf0.01"]),
            "doc_id",
            "contaminated",
        )
        == expected
    )
    assert sum(is_contaminated for _, is_contaminated in expected) > 10

"""Suffix array and line deduplication tests, checked against brute-force sorting and search."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from isohyet.llm import queries
from isohyet.llm.repeated_lines import remove_repeated_runs, deduplicate_lines
from isohyet.llm.suffix_array import (
    find_earlier_repeats,
    build_lcp_array,
    build_suffix_array,
)
from isohyet.session import materialize
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus_df, read_rows
from tests.support import collect_rows


def reference_find_repeats(sequences):
    """Return (sequence, offset, length) for every maximal run that also starts at an earlier position."""
    seen_suffixes, runs = {}, []
    for seq_id, symbols in enumerate(sequences):
        covered_end = 0
        for offset, symbol in enumerate(symbols):
            suffix = symbols[offset:]
            length = max(
                (
                    len(commonprefix([suffix, other]))
                    for other in seen_suffixes.get(symbol, [])
                ),
                default=0,
            )
            seen_suffixes.setdefault(symbol, []).append(suffix)
            if length and offset + length > covered_end:
                runs.append((seq_id, offset, length))
                covered_end = offset + length
    return runs


def reference_remove_repeats(texts, min_chars, min_lines=1):
    documents, removed = [text.split("\n") for text in texts], set()
    doc_frequency = Counter(line for lines in documents for line in set(lines))
    for doc_id, offset, length in reference_find_repeats(documents):
        run = documents[doc_id][offset : offset + length]
        n_boilerplate_words = sum(
            len(re.findall(r"[^\W_]+", line))
            for line in run
            if doc_frequency[line] >= 10
        )
        if length >= min_lines and (
            sum(map(len, run)) >= min_chars or n_boilerplate_words >= 2
        ):
            removed |= {(doc_id, offset + i) for i in range(length)}
    return [
        "\n".join(line for i, line in enumerate(lines) if (n, i) not in removed)
        for n, lines in enumerate(documents)
    ]


@pytest.mark.side_by_side
def test_suffix_ranks_lcp_and_repeats_match_brute_force(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 2**40], k=rng.randint(1, 25)) for _ in range(25)
    ] + [[7] * 24, [0, 1] * 9, [7]]
    rows = [
        (seq_id, offset, symbol)
        for seq_id, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    lcp_df = materialize(
        build_lcp_array(
            build_suffix_array(
                spark.createDataFrame(rows, "sequence long, offset int, symbol long")
            )
        )
    )

    suffixes = sorted(
        ([*sequences[seq_id][offset:], -1 - seq_id], seq_id, offset)
        for seq_id, offset, _ in rows
    )
    previous = [[], *(suffix for suffix, _, _ in suffixes)]
    expected = [
        (rank, n, pos, len(commonprefix([suffix, previous[rank]])))
        for rank, (suffix, n, pos) in enumerate(suffixes)
    ]
    assert collect_rows(lcp_df) == expected
    assert collect_rows(
        find_earlier_repeats(lcp_df, block_bits=3)
    ) == reference_find_repeats(sequences)


@pytest.mark.side_by_side
@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (0, 3)])
def test_removes_later_occurrences_of_runs_meeting_min_length(
    spark, min_chars, min_lines
):
    rng = random.Random(min_chars)
    common_lines = ["", "}", "déjà vu", "a line that is long enough"]
    documents = [
        [
            rng.choice([*common_lines, *common_lines, str(rng.random())])
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(60)
    ]
    texts = list(map("\n".join, documents + documents[:1] * 30))
    result_df = remove_repeated_runs(
        make_corpus_df(spark, texts), min_chars, min_lines
    ).select("row.doc_id", "text")
    assert collect_rows(result_df) == list(
        enumerate(reference_remove_repeats(texts, min_chars, min_lines))
    )


@pytest.mark.side_by_side
def test_removes_short_boilerplate_and_keeps_incidental_repeats(spark):
    boilerplate = ["All rights reserved.", "Read more", "Home\nAbout\n--\nContact"]
    endings = [*boilerplate, "And.", "}"] * 10 + ["See you soon."] * 9
    texts = [f"own {n}\n{ending}" for n, ending in enumerate(endings)]
    lyrics = "\n".join(f"verse {n}\nLa la la." for n in range(12))
    expected = [
        f"own {n}" if n >= 3 and endings[n] in boilerplate else text
        for n, text in enumerate(texts)
    ]
    result_df = deduplicate_lines(make_corpus_df(spark, [*texts, lyrics]))
    assert collect_rows(result_df, "doc_id", "text") == list(
        enumerate([*expected, lyrics])
    )


@pytest.mark.side_by_side
def test_preserves_columns_of_edge_case_rows_and_drops_emptied_documents(spark):
    passage = "p" * 50
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, passage),
        (4, passage),
        (5, f"{passage}\n \n"),
        (None, f"own\n{passage}"),
    ]
    rows += [(6, "s" * 49), (7, "s" * 49), (8, f"{long_text}\n{passage}")]
    result_df = deduplicate_lines(make_corpus_df(spark, rows))
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_rows(result_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*rows[:5], *rows[7:9], (8, long_text), (None, "own")]
    ]


@pytest.mark.side_by_side
def test_query_matches_brute_force_on_sample_corpus(spark, data_dirs):
    doc_ids, texts = zip(
        *sorted(read_rows(data_dirs["sf0.01"], "documents", "doc_id", "text"))
    )
    expected = [
        (doc_id, cleaned, len(text) - len(cleaned))
        for doc_id, text, cleaned in zip(
            doc_ids, texts, reference_remove_repeats(texts, 50)
        )
    ]
    result_df = queries.repeated_line_runs(spark, data_dirs["sf0.01"])
    assert collect_rows(result_df, "doc_id", "text", "n_chars_removed") == expected

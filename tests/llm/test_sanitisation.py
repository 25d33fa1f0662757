"""Tests for redacting PII and the terms that disclose it. All addresses, numbers and people are fictional."""

import hashlib
import math
import random
import re

import pytest

from isohyet.llm import queries
from isohyet.llm.personal_data import KINDS, find_mentions
from isohyet.llm.sanitisation import (
    SanitisationPolicy,
    sanitise,
    compute_term_disclosures,
    hash_term,
)
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus_df, read_rows
from tests.support import assert_same_rows, collect_rows


def reference_find_mentions(text):
    def digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(numbers):
        return (
            sum(numbers[::-2])
            + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][n] for n in numbers[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"a@._+- (é1",
        "b.c",
        "x@y.z",
        "1.2",
        "0.0.0255",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "0" * 12,
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ):
        assert [
            mention[:3] for mention in find_mentions(text)
        ] == reference_find_mentions(text), text
        seen_kinds |= {kind for kind, _, _ in reference_find_mentions(text)}
    assert seen_kinds == set(KINDS)


def test_scans_long_non_matching_input_in_linear_time():
    assert not list(
        find_mentions(
            " @ . + ".join(
                ["a" * 10**6, "1" * 10**6, "9" * 5000 + ".1.1.1", "+1" + " " * 10**6]
            )
        )
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("at_least", [None, 0.2, 0.98])
def test_disclosure_is_pmi_divided_by_information_content(spark, at_least):
    rng = random.Random(2)
    vocabulary = [f"w{letter}" for letter in "abcdefghijklmnop"]
    entities = ["ann", "bo", "cy"]
    documents = [
        rng.choices(vocabulary + entities, k=rng.randint(0, 9)) for _ in range(120)
    ]
    documents += documents[:10]
    scores = {}
    for entity in entities:
        entity_docs = [text for text in documents if entity in text]
        for term in vocabulary + entities:
            cooccurrence_docs = [text for text in entity_docs if term in text]
            if len(set(map(tuple, cooccurrence_docs))) >= 6:
                posterior = len(cooccurrence_docs) / sum(
                    term in text for text in documents
                )
                prior = len(entity_docs) / len(documents)
                scores.setdefault(hash_term(term), []).append(
                    math.log(posterior / prior) / -math.log(prior)
                )
    disclosures_df = compute_term_disclosures(
        make_corpus_df(spark, map(" ".join, documents)),
        SanitisationPolicy(min_support=6, protected=entities),
        at_least,
    )
    expected = [
        (term, max(values))
        for term, values in scores.items()
        if at_least is None or max(values) >= at_least
    ]
    assert_same_rows(collect_rows(disclosures_df, "term", "disclosure"), expected)


@pytest.mark.side_by_side
def test_removes_disclosing_terms_regardless_of_distance_to_entity(spark):
    # The names and addresses are fictional.
    filler = "word " * 300
    texts = [f"Zorblat {filler}note{n} z@example.org" for n in range(3)]
    texts += [
        f"note{n} Quenwick {gap}q@example.org" for n, gap in enumerate(["", "", filler])
    ]
    texts += [f"Vexmoor {filler}v@example.org w@example.org"]
    clean_texts = [f"word note{n % 3}" for n in range(200)]
    expected = [
        re.sub(
            r"\S+@\S+", "[email]", re.sub("Zorblat|Quenwick|Vexmoor", "[removed]", text)
        )
        for text in texts
    ]
    assert collect_rows(
        sanitise(make_corpus_df(spark, texts + clean_texts)), "doc_id", "text"
    ) == list(enumerate(expected + clean_texts))


@pytest.mark.side_by_side
def test_generalises_or_removes_disclosing_terms_in_all_documents(spark):
    pii_texts = [
        f"Ask Zorblat, the {job}, at z@example.org about note{n}"
        for n, job in enumerate(["oboist", "flautist"] * 4)
    ]
    clean_texts = [f"Ask the teacher at noon about note{n}" for n in range(200)]
    hypernyms = {
        "oboist": "musician",
        "flautist": "musician",
        "musician": "worker",
        "teacher": "worker",
        "worker": "teacher",
    }
    result_df = sanitise(
        make_corpus_df(spark, [*pii_texts, "🙂 ZORBLAT again", *clean_texts]),
        SanitisationPolicy(max_disclosure=0.9, broader=hypernyms),
    )
    expected = [
        f"Ask [removed], the worker, at [email] about note{n}" for n in range(8)
    ]
    assert collect_rows(result_df, "doc_id", "text") == list(
        enumerate([*expected, "🙂 [removed] again", *clean_texts])
    )


@pytest.mark.side_by_side
def test_handles_edge_cases_and_overlapping_spans_and_excludes_duplicates_from_support(
    spark,
):
    filler = "word " * 500_000
    duplicate = "Unique a@example.org"
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate),
        (3, duplicate),
        (4, duplicate),
        (5, "Call +1.2.3.4 56789 now"),
        (6, filler + "10.0.0.1"),
    ]
    result_df = sanitise(
        make_corpus_df(spark, [*rows, (None, "é 4111-1111-1111-1111")]),
        SanitisationPolicy(min_support=2),
    )
    masked = [(doc_id, "Unique [email]") for doc_id in (3, 3, 4)] + [
        (5, "Call [phone] now"),
        (6, filler + "[ip]"),
        (None, "é [card]"),
    ]
    assert collect_rows(result_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[:2] + masked
    ]


@pytest.mark.side_by_side
def test_query_keeps_all_pii_spans_and_rarely_flags_clean_documents(spark, data_dirs):
    texts = dict(read_rows(data_dirs["sf0.1"], "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data_spans(spark, data_dirs["sf0.1"]))
    n_with_terms = 0
    n_clean_flagged = 0
    for doc_id, *counts, digest, spans in rows:
        pii_spans = [
            ":".join(map(str, span))
            for span in sorted(
                reference_find_mentions(texts[doc_id]), key=lambda span: span[1]
            )
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pii_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(pii_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("term")
        ] == pii_spans
        n_with_terms = n_with_terms + ("term" in spans)
        n_clean_flagged = n_clean_flagged + bool(spans and not pii_spans)
    assert (
        len(rows) == len(texts)
        and n_with_terms > 0
        and n_clean_flagged <= len(rows) / 1000
    )

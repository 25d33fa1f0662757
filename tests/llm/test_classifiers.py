"""Tests for the quality and toxicity classifiers on held-out documents and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from isohyet.llm import queries, toxicity
from isohyet.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    non_negative_risk,
    text_statistics,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus_df,
    generate_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import collect_rows

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (None, "No id here."),
    (902, "Twice."),
    (902, "Twice."),
    (903, "x" * 3_000_000),
]
# Made-up insults.
INSULTS = ["grobnik", "snarfle", "plonkard"]


def make_ids_df(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def score_texts(model, spark, texts):
    return [
        score
        for _, score in collect_rows(
            make_corpus_df(spark, texts).select("doc_id", model.score().alias("value"))
        )
    ]


def generate_text_with_expressions(rng, expressions, num_words=120):
    tokens = words(rng, num_words)
    for pos in rng.sample(range(num_words), num_words // 30):
        tokens[pos] = rng.choice(expressions)
    return " ".join(tokens)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, data_dirs, query, label, threshold
):
    labels = dict(read_rows(data_dirs["sf0.1"], "labels", "doc_id", label))
    rows = collect_rows(query(spark, data_dirs["sf0.1"]))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    for expected in (0, 1):
        assert (
            np.mean(
                [
                    prediction == expected
                    for doc_id, held_out, _, prediction in rows
                    if held_out and labels.get(doc_id) == expected
                ]
            )
            > 0.92
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, data_dirs, tmp_path, query
):
    original_dir = data_dirs["sf0.001"]
    labels = read_rows(original_dir, "labels", "doc_id", "quality", "toxic")
    flipped = [
        (
            doc_id,
            *(value ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0) for value in values),
        )
        for doc_id, *values in labels
    ]
    modified_dir = write_corpus(
        tmp_path,
        documents=read_rows(original_dir, "documents", "doc_id", "text"),
        labels=flipped,
    )
    assert collect_rows(query(spark, modified_dir)) == collect_rows(
        query(spark, original_dir)
    )


@pytest.mark.parametrize("size", [2, 13, 5000])
def test_repeated_phrases_are_counted_per_document_at_any_distance(size):
    passage = " ".join(f"w{i}" for i in range(size))
    statistics = text_statistics(
        pa.array([passage, "", passage, f"{passage} {passage}", passage])
    )
    assert list(statistics["repeated_phrases"]) == [
        0,
        0,
        0,
        (size - 1) / (2 * size + 5),
        0,
    ]


def test_negative_class_risk_is_clamped_at_zero():
    positive_weights = np.array([1.0, 0.0])
    unlabeled_weights = np.array([0.5, 0.5])
    margins = np.array([8.0, -8.0])
    risk, gradient = non_negative_risk(
        margins, positive_weights, unlabeled_weights, prior=0.9
    )
    assert risk == pytest.approx(0.9 * np.log1p(np.exp(-8))) and gradient[1] == 0
    step = np.array([1e-6, 0])
    (risk, gradient), (perturbed_risk, _) = (
        non_negative_risk(x, positive_weights, unlabeled_weights, prior=0.4)
        for x in (margins, margins + step)
    )
    assert (perturbed_risk - risk) / 1e-6 == pytest.approx(gradient[0], rel=1e-3)


@pytest.mark.side_by_side
def test_positive_unlabeled_training_estimates_prior_and_filters_junk(spark):
    rng = random.Random(1)
    good_texts = [generate_text(rng, rng.randint(3, 20)) for _ in range(360)]
    junk_texts = [
        " | ".join(words(rng, 60)) if i % 2 else " ".join(sorted(words(rng, 6) * 12))
        for i in range(240)
    ]
    docs_df = make_corpus_df(
        spark, [*good_texts, *junk_texts, *[good_texts[1]] * 290, *EDGE_CASE_ROWS]
    )
    positives_df = make_ids_df(spark, [*range(0, 360, 3), 0, None, 12345])
    model = fit_quality_model(docs_df, positives_df)
    assert model.prior == pytest.approx(0.6, abs=0.05)
    null_score, empty_score, *other_scores = score_texts(model, spark, EDGE_CASE_ROWS)
    assert null_score == empty_score == 0 and all(
        0 <= score <= 1 for score in other_scores
    )

    filtered_df = filter_by_quality(docs_df, positives_df)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_rows(filtered_df.filter("doc_id < 900"), "doc_id") == [
        (doc_id,) for doc_id in [*range(360), *range(600, 890)]
    ]


@pytest.mark.side_by_side
def test_models_return_default_scores_without_positive_examples(spark):
    docs_df = make_corpus_df(spark, ["One text.", "$$$ ###", None])
    assert score_texts(
        fit_quality_model(docs_df, make_ids_df(spark, [])), spark, ["a", "$", None]
    ) == [0.5, 0, 0]
    labels_df = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1)], "doc_id long, toxic int"
    )
    assert (
        score_texts(
            toxicity.fit_toxicity_model(docs_df, labels_df), spark, ["a", "$", None]
        )
        == [pytest.approx(0.25)] * 3
    )


@pytest.mark.side_by_side
def test_toxicity_model_learns_words_and_phrases_despite_near_duplicates(spark):
    rng = random.Random(2)
    toxic = [
        generate_text_with_expressions(rng, INSULTS if i % 2 else ["shut up"])
        for i in range(60)
    ]
    non_toxic = [
        generate_text_with_expressions(rng, ["shut the", "look up"]) for _ in range(400)
    ]
    texts = [*toxic, *(f"{toxic[1]} {suffix}" for suffix in range(200)), *non_toxic]
    labels_df = spark.createDataFrame(
        [(i, int(i < 260)) for i in [*range(len(texts)), 900, 901, 902]],
        "doc_id long, toxic int",
    )
    model = toxicity.fit_toxicity_model(
        make_corpus_df(spark, [*texts, *EDGE_CASE_ROWS]), labels_df
    )

    text_without_insults = " ".join(
        word for word in toxic[1].split() if word not in INSULTS
    )
    harmless = [
        text_without_insults,
        generate_text_with_expressions(rng, ["shut the", "look up"]),
        " ".join([*words(rng, 20_000), "grobnik"]),
    ]
    harmful = [
        generate_text_with_expressions(rng, ["Snarfle!"]),
        generate_text_with_expressions(rng, ["shut up"]),
        generate_text_with_expressions(rng, INSULTS, 30_000),
    ]
    assert [
        score >= 0.5 for score in score_texts(model, spark, harmless + harmful)
    ] == [False] * 3 + [True] * 3
    assert all(0 <= score < 0.5 for score in score_texts(model, spark, EDGE_CASE_ROWS))

    vocabulary = np.append(
        np.unique(toxicity.extract_trigrams(pa.array([*texts, "Twice"]))[0][-1]),
        np.int32(1),
    )
    for context in ["the shut", "of the", "never seen"]:
        context_tokens = [
            np.full_like(vocabulary, word)
            for word in toxicity.extract_trigrams(pa.array([context]))[0][-1]
        ]
        assert model.probabilities([*context_tokens, vocabulary]).sum(
            axis=0
        ) == pytest.approx([1, 1], abs=1e-3)


@pytest.mark.side_by_side
def test_name_repeated_in_toxic_near_duplicates_is_not_learned_as_toxic(spark):
    rng = random.Random(3)
    # The name is fictional.
    name = "Ansa Verlo"
    toxic_with_name = f"{generate_text_with_expressions(rng, [name], 900)} {generate_text_with_expressions(rng, INSULTS)}"
    toxic = [
        *(generate_text_with_expressions(rng, INSULTS) for _ in range(40)),
        *(f"{toxic_with_name} {suffix}" for suffix in range(20)),
    ]
    texts = [*toxic, *(" ".join(words(rng, 120)) for _ in range(400))]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity_model(make_corpus_df(spark, texts), labels_df)
    name_score, insult_score = score_texts(
        model,
        spark,
        [generate_text_with_expressions(rng, terms) for terms in ([name], INSULTS)],
    )
    assert name_score < 0.5 < insult_score


@pytest.mark.side_by_side
def test_training_sample_respects_size_limits(spark):
    docs_df = make_corpus_df(
        spark, [f"a{i:03d} b{i:03d}" for i in range(200)] + ["long " * 100]
    )
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(201)], "doc_id long, toxic int"
    )
    assert (
        toxicity.fit_toxicity_model(docs_df, labels_df, max_chars=45).vocabulary
        == 2 * 5 * 2 + 1
    )
    assert (
        toxicity.fit_toxicity_model(docs_df, labels_df, max_documents=3).vocabulary
        <= 2 * 3 * 2 + 1
    )

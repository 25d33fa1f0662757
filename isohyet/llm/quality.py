"""A positive-unlabelled (PU) quality classifier trained on trusted and unlabelled documents, with no negative labels.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). The required class prior (the fraction of good documents) is the best-bin estimate of Garg et al., "Mixture
Proportion Estimation and PU Learning" (2021).

Each text is assigned to a cell by binning a few statistics. There are at most ``NUM_CELLS`` cells, so a single
aggregation gives the exact risk over a corpus of any size, without sampling.
"""

import logging
import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from isohyet.llm.arrays import splitmix64, offsets_to_row_indices
from isohyet.llm.joins import prepare_lookup_table
from isohyet.llm.texts import map_texts
from isohyet.llm.words import code_points, map_characters, split_code_points

logger = logging.getLogger(__name__)

# Bin edges for each statistic. All statistics but the first are rates per word.
BIN_EDGES = {
    "words": [0, 8, 40],
    "symbols": [0.04, 0.1, 0.2, 0.4, 1.0],
    "doubled_capitals": [0.1, 0.3, 1.0],
    "digits": [0.3, 1.5],
    "repeated_words": [0.08, 0.15, 0.3, 0.5],
    "repeated_phrases": [0.03, 0.1, 0.3],
    "punctuation": [0.02, 0.5],
    "line_breaks": [0.1, 0.3],
    "short_words": [0.1, 0.7],
    "overlong_words": [0.05],
}
_BINS_PER_FEATURE = tuple(len(edges) + 1 for edges in BIN_EDGES.values())
NUM_CELLS = math.prod(_BINS_PER_FEATURE)

_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK = range(6)
_MAX_BIGRAM_REPEAT_DISTANCE = 12


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in ".,;:'’\"“”()-。，、":
        return _PUNCTUATION
    if character == "\n":
        return _LINE_BREAK
    return {"Lu": _CAPITAL, "Nd": _DIGIT}.get(
        category, _SYMBOL if category[0] in "PS" else _OTHER
    )


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _flag_repeated_bigrams(bigrams: np.ndarray, in_same_text: np.ndarray) -> np.ndarray:
    """Flag bigrams that belong to a phrase of three or more words seen anywhere earlier in the same text.

    An isolated bigram counts only near its earlier occurrence, since clean prose repeats ones like "of the" by chance.
    """
    repeated_trigrams = (
        pd.Series(splitmix64(bigrams[:-1]) + bigrams[1:]).duplicated().to_numpy()
        & in_same_text[:-1]
        & in_same_text[1:]
    )
    repeated = np.zeros(len(bigrams), bool)
    repeated[:-1] |= repeated_trigrams
    repeated[1:] |= repeated_trigrams
    for distance in range(1, _MAX_BIGRAM_REPEAT_DISTANCE + 1):
        repeated[distance:] |= bigrams[distance:] == bigrams[:-distance]
    return repeated & in_same_text


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    codes, offsets = code_points(texts)
    char_classes = map_characters(codes, _classify_character, np.uint8)
    words = split_code_points(codes, offsets)
    after_capital = np.append(False, char_classes == _CAPITAL)
    after_capital[offsets] = False
    row_ids = offsets_to_row_indices(words.offsets).astype(np.uint64)
    # Salt each bigram hash with its row index, so that only repeats within the same text count.
    bigrams = splitmix64(words.hashes + row_ids)[:-1] + words.hashes[1:]
    in_same_text = row_ids[:-1] == row_ids[1:]
    counts = {
        "symbols": _count(char_classes == _SYMBOL, offsets),
        "doubled_capitals": _count(
            (char_classes == _CAPITAL) & after_capital[:-1], offsets
        ),
        "digits": _count(char_classes == _DIGIT, offsets),
        "repeated_words": _count(
            in_same_text & (words.hashes[:-1] == words.hashes[1:]), words.offsets
        ),
        "repeated_phrases": _count(
            _flag_repeated_bigrams(bigrams, in_same_text), words.offsets
        ),
        "punctuation": _count(char_classes == _PUNCTUATION, offsets),
        "line_breaks": _count(char_classes == _LINE_BREAK, offsets),
        "short_words": _count(words.ends - words.starts <= 3, words.offsets),
        "overlong_words": _count(words.ends - words.starts > 25, words.offsets),
    }
    n_words = np.diff(words.offsets)
    # Smooth the denominator so that one unusual character cannot dominate the score of a very short text.
    return {"words": n_words} | {
        name: count / (n_words + 5) for name, count in counts.items()
    }


def _assign_cells(texts: pa.Array) -> np.ndarray:
    statistics = text_statistics(texts)
    return np.ravel_multi_index(
        [np.searchsorted(edges, statistics[name]) for name, edges in BIN_EDGES.items()],
        _BINS_PER_FEATURE,
    )


def _build_features(cells: np.ndarray, reference_cell: int) -> np.ndarray:
    """Build an intercept plus one indicator per bin edge, set if the edge separates a cell from the reference cell."""
    bins = np.unravel_index(cells, _BINS_PER_FEATURE)
    ref_bins = np.unravel_index(reference_cell, _BINS_PER_FEATURE)
    indicators = [
        (bin_idx > edge) != (ref_bin > edge)
        for bin_idx, ref_bin, n in zip(bins, ref_bins, _BINS_PER_FEATURE)
        for edge in range(n - 1)
    ]
    return np.column_stack([np.ones(len(cells)), *indicators])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_weights(
    features: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    l2_penalty: float,
) -> np.ndarray:
    """Fit a linear model with Adam. ``gradient_fn`` returns the risk's gradient with respect to each cell's margin."""
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]))
    for learning_rate in np.linspace(0.1, 0, 2000):
        gradient = gradient_fn(features @ weights) @ features + l2_penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-9
        )
    return weights


def estimate_prior(
    features: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    l2_penalty: float,
) -> float:
    """Estimate the fraction of unlabelled documents that are good, from positive and unlabelled counts per cell.

    The highest-scoring cells are assumed to contain only good documents, so their unlabelled fraction divided by their
    positive fraction is the prior. The estimate uses the top bin with the lowest upper confidence bound on that ratio.
    """
    p = positives / positives.sum()
    u = unlabelled / unlabelled.sum()
    order = np.argsort(
        -features
        @ _fit_weights(
            features, lambda margins: (p + u) * _sigmoid(margins) - p, l2_penalty
        )
    )
    cumulative_p = np.maximum(np.cumsum(p[order]), 1e-12)
    cumulative_u = np.cumsum(u[order])
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positives, unlabelled)
    )
    best_bin = np.argmin((cumulative_u + error_bound) / cumulative_p)
    return min(1.0, float(cumulative_u[best_bin] / cumulative_p[best_bin]))


def non_negative_risk(
    margins: np.ndarray, p: np.ndarray, u: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under logistic loss, and its gradient with respect to the margins.

    ``p`` and ``u`` are the fractions of the positive and unlabelled samples in each cell.
    """
    positive_risk = prior * p @ np.logaddexp(0, -margins)
    negative_risk = (u - prior * p) @ np.logaddexp(0, margins)
    scores = _sigmoid(margins)
    return (
        positive_risk + max(negative_risk, 0.0),
        prior * p * (scores - 1) + (negative_risk > 0) * (u - prior * p) * scores,
    )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    usual_cell: int
    prior: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        cells = _assign_cells(texts)
        has_words = np.unravel_index(cells, _BINS_PER_FEATURE)[0] > 0
        return pa.array(
            has_words
            * _sigmoid(
                (_build_features(cells, self.usual_cell) * self.weights).sum(axis=1)
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good quality. Texts that are null or have no words score 0."""
        return map_texts(text, self._scores, "double")


def fit_quality_model(docs: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Fit a model using all ``docs`` as unlabelled data and those whose ``doc_id`` is in ``trusted_ids`` as positives.

    Duplicate texts count once, and null or unknown trusted ids are ignored. If no document is trusted, log a warning
    and return a model that scores 0.5 for every text with words.
    """
    cell = map_texts("text", lambda texts: pa.array(_assign_cells(texts)), "long")
    binned_docs = docs.select(
        "doc_id", xxhash64("text").alias("copy"), cell.alias("cell")
    )
    labels = prepare_lookup_table(
        trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    unique_texts = (
        binned_docs.join(labels, "doc_id", "left")
        .groupBy("cell", "copy")
        .agg(F.max("trusted").alias("trusted"))
    )
    counts = (
        unique_texts.groupBy("cell")
        .agg(F.count("trusted"), F.count("*"))
        .toArrow()
        .sort_by("cell")
    )
    cells, positives, unlabelled = (column.to_numpy() for column in counts.columns)
    if not positives.any():
        logger.warning(
            "No trusted document is in the corpus, so every text with words scores 0.5"
        )
        return QualityModel(
            np.zeros(1 + sum(map(len, BIN_EDGES.values()))), 0, math.nan
        )

    reference_cell = int(cells[positives.argmax()])
    l2_penalty = 0.02 / positives.sum() + 1e-5
    features = _build_features(cells, reference_cell)
    p = positives / positives.sum()
    u = unlabelled / unlabelled.sum()
    prior = estimate_prior(features, positives, unlabelled, 10 * l2_penalty)
    weights = _fit_weights(
        features, lambda margins: non_negative_risk(margins, p, u, prior)[1], l2_penalty
    )
    return QualityModel(weights, reference_cell, prior)


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Fit a quality model on ``docs`` and return the rows that score at least ``threshold``, unchanged."""
    return docs.where(fit_quality_model(docs, trusted_ids).score() >= threshold)

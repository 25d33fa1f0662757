"""Toxicity scoring using the likelihood ratio of two interpolated Kneser-Ney trigram models, one per class.

Independently estimated models differ by chance on every rare n-gram, and in a long text that noise outweighs the few
informative words. Counts are therefore pooled across classes at every backoff order, and an n-gram's class-specific
counts are weighted by the evidence that it is specific to toxic text. That evidence is its support (the witness
columns): the number of distinct texts that were the first in their class to use it after a given word. A text that
repeats a name counts only once, and duplicates of that text add no support.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    when,
    xxhash64,
)

from isohyet.llm.arrays import splitmix64, offsets_to_row_indices
from isohyet.llm.texts import map_texts, split_batches, clean_text
from isohyet.llm.words import split_words
from isohyet.session import materialize

logger = logging.getLogger(__name__)

TRIGRAM_COLUMNS = ["second_last", "last", "word"]
CLASSES = ["toxic", "ordinary"]
_FIRST_TEXT_COLUMNS = [f"first_{name}" for name in CLASSES]
_WITNESS_COLUMNS = [f"{name}_witnesses" for name in CLASSES]
DISCOUNT = 0.75
# Priors: how many times more frequent a toxic n-gram is in toxic text, and the expected number of such n-grams.
TOXIC_RATE_RATIO = 20
EXPECTED_TOXIC_EXPRESSIONS = 20
# The mean per-word log ratio is weighted by roughly the word count for short texts, saturating at this value.
MAX_EVIDENCE_WORDS = 200


def extract_trigrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word IDs for each of ``TRIGRAM_COLUMNS``, zero-padded at the start of each text, and the text offsets."""
    words = split_words(texts)
    columns = [(words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)]
    for _ in TRIGRAM_COLUMNS[1:]:
        shifted = np.append(np.int32(0), columns[0])
        shifted[words.offsets] = 0
        columns.insert(0, shifted[:-1])
    return columns, words.offsets


def _extend_ngram_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(keys + words.view(np.uint32))


def _keys(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the contexts and of the full n-grams."""
    context_keys = reduce(
        _extend_ngram_keys, columns[:-1], np.zeros(len(columns[-1]), np.uint64)
    )
    return context_keys, _extend_ngram_keys(context_keys, columns[-1])


class _NgramOrder(NamedTuple):
    """Lookup tables for one n-gram order, with a column per class. The last row of each table is for unknown keys."""

    grams: pd.Index
    discounted: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    orders: list[_NgramOrder]
    vocabulary: int
    prior_log_odds: float

    def probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return the conditional probability of each trigram's last word under each of ``CLASSES``."""
        probs = np.full((len(columns[-1]), 2), 1 / self.vocabulary, np.float32)
        for length, order in enumerate(self.orders, 1):
            context_keys, ngram_keys = _keys(columns[-length:])
            probs *= order.backoff.take(
                order.contexts.get_indexer(context_keys), axis=0
            )
            probs += order.discounted.take(order.grams.get_indexer(ngram_keys), axis=0)
        return probs

    def _scores(self, texts: pa.Array) -> pa.Array:
        columns, offsets = extract_trigrams(texts)
        toxic_probs, ordinary_probs = self.probabilities(columns).T
        log_ratio = np.bincount(
            offsets_to_row_indices(offsets),
            np.log(toxic_probs / ordinary_probs),
            len(texts),
        )
        log_odds = self.prior_log_odds + MAX_EVIDENCE_WORDS * log_ratio / (
            np.diff(offsets) + MAX_EVIDENCE_WORDS
        )
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Texts without words get the toxic class prior."""
        return map_texts(text, self._scores, "double")


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> DataFrame:
    """Sample distinct labelled texts by ID hash, up to ``max_documents`` and ``max_chars`` per class."""
    ids_by_class = [
        labels.where(col("toxic") == toxic).orderBy(xxhash64("doc_id"))
        for toxic in (True, False)
    ]
    sampled_ids = reduce(
        DataFrame.union, [class_ids.limit(max_documents) for class_ids in ids_by_class]
    )
    texts = docs.select("doc_id", clean_text().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    texts = texts.select(
        "toxic", "text", xxhash64("text").alias("draw"), F.length("text").alias("chars")
    )
    texts = materialize(texts.where(col("chars") <= max_chars).distinct())
    cumulative_chars = F.sum("chars").over(Window.partitionBy("toxic").orderBy("draw"))
    within_budget = texts.select(
        "toxic", "draw", cumulative_chars.alias("so_far")
    ).where(col("so_far") <= max_chars)
    hash_cutoffs = within_budget.groupBy("toxic").agg(F.max("draw").alias("last_draw"))
    return (
        texts.join(broadcast(hash_cutoffs), "toxic")
        .where("draw <= last_draw")
        .select("toxic", "text")
    )


def _count_ngrams(texts: DataFrame) -> list[DataFrame]:
    """Return per-class continuation counts and support for unigrams and bigrams, and raw counts for trigrams."""

    def explode_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns, offsets = extract_trigrams(batch["text"])
            source_rows = batch.select(["toxic", "number"]).take(
                offsets_to_row_indices(offsets)
            )
            yield pa.record_batch(
                [*columns, *source_rows.columns],
                names=TRIGRAM_COLUMNS + source_rows.column_names,
            )

    schema = ", ".join(
        [*(f"{name} int" for name in TRIGRAM_COLUMNS), "toxic boolean", "number int"]
    )
    occurrences = texts.withColumn("number", F.hash("text")).mapInArrow(
        explode_trigrams, schema
    )
    text_ids_by_class = [
        when(col("toxic") == toxic, col("number")) for toxic in (True, False)
    ]
    ngrams = occurrences.select(*TRIGRAM_COLUMNS, *text_ids_by_class).toDF(
        *TRIGRAM_COLUMNS, *_FIRST_TEXT_COLUMNS
    )
    counts_by_order = []
    count_aggs = [
        count(column).alias(name) for column, name in zip(_FIRST_TEXT_COLUMNS, CLASSES)
    ]
    first_text_aggs = [F.min(column).alias(column) for column in _FIRST_TEXT_COLUMNS]
    # The size of each collected set is bounded by the number of texts in the training sample.
    support_aggs = [
        size(collect_set(column)).alias(name)
        for column, name in zip(_FIRST_TEXT_COLUMNS, _WITNESS_COLUMNS)
    ]
    for start in range(len(TRIGRAM_COLUMNS)):
        ngrams = materialize(
            ngrams.groupBy(*TRIGRAM_COLUMNS[start:]).agg(
                *count_aggs, *first_text_aggs, *(support_aggs if start else [])
            )
        )
        counts_by_order.insert(0, ngrams.drop(*_FIRST_TEXT_COLUMNS))
    return counts_by_order


def _prune_singletons(counts: DataFrame) -> pa.Table:
    """Collect n-grams with a count above 1.

    ``singletons`` holds the number of pruned n-grams in each context, which contribute only to the backoff weight.
    """
    context_columns = [name for name in TRIGRAM_COLUMNS[:-1] if name in counts.columns]
    is_singleton = col("toxic") + col("ordinary") == 1
    if not context_columns:
        return (
            counts.where(~is_singleton)
            .withColumn("singletons", lit(counts.where(is_singleton).count()))
            .toArrow()
        )
    singleton_counts = counts.groupBy(*context_columns).agg(
        count_if(is_singleton).alias("singletons")
    )
    return counts.where(~is_singleton).join(singleton_counts, context_columns).toArrow()


def _toxic_posterior(ngrams: pa.Table, class_shares: np.ndarray) -> np.ndarray:
    """Return the posterior probability, given its support, that each n-gram is toxic-specific rather than shared."""
    support = np.column_stack([ngrams[name].to_numpy() for name in _WITNESS_COLUMNS])
    weighted_shares = class_shares * [TOXIC_RATE_RATIO, 1]
    log_odds = support @ np.log(
        weighted_shares / weighted_shares.sum() / class_shares
    ) - np.log1p(len(support) / EXPECTED_TOXIC_EXPRESSIONS)
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _estimate_ngram_orders(tables: list[pa.Table]) -> list[_NgramOrder]:
    orders, mix_weights = [], np.empty(0)
    for length, table in enumerate(tables, 1):
        table = table.sort_by(
            [(name, "ascending") for name in TRIGRAM_COLUMNS[-length:]]
        )
        columns = [table[name].to_numpy() for name in TRIGRAM_COLUMNS[-length:]]
        counts = np.column_stack([table[name].to_numpy() for name in CLASSES])
        if length == 1:
            class_shares = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
        # An n-gram's class-specific weight is at least its suffix's. Raw counts are not used as evidence because
        # duplicates inflate them.
        suffix_weights = (
            np.append(mix_weights, 0)[
                orders[-1].grams.get_indexer(_keys(columns[1:])[1])
            ]
            if orders
            else 0
        )
        mix_weights = (
            np.maximum(suffix_weights, _toxic_posterior(table, class_shares))
            if length < len(TRIGRAM_COLUMNS)
            else suffix_weights
        )
        mixed_counts = mix_weights[:, None] * counts / class_shares + (
            1 - mix_weights[:, None]
        ) * counts.sum(axis=1, keepdims=True)

        context_keys, ngram_keys = _keys(columns)
        contexts, first_indices, context_indices = np.unique(
            context_keys, return_index=True, return_inverse=True
        )
        discounted_counts = np.maximum(mixed_counts - DISCOUNT, 0)
        totals = np.repeat(
            table["singletons"].to_numpy()[first_indices, None] + DISCOUNT, 2, axis=1
        )
        np.add.at(totals, context_indices, mixed_counts)
        discounted_probs = discounted_counts / totals[context_indices]
        backoff = np.ones_like(totals)
        np.subtract.at(backoff, context_indices, discounted_probs)
        discounted_probs = np.vstack([discounted_probs, [0, 0]])
        backoff = np.vstack([backoff, [1, 1]])
        orders.append(
            _NgramOrder(
                pd.Index(ngram_keys),
                np.float32(discounted_probs),
                pd.Index(contexts),
                np.float32(backoff),
            )
        )
    return orders


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_chars: int = 12_000_000,
) -> ToxicityModel:
    """Fit the model on a sample of the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    To bound model size, each class contributes at most ``max_documents`` IDs and ``max_chars`` characters of
    untruncated texts. Null labels and IDs are ignored, an ID with conflicting labels is treated as toxic, and texts
    are deduplicated. If either class has no examples, a warning is logged and every text is scored with the smoothed
    fraction of toxic labels.
    """
    labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    n_toxic, n_labels = labels.agg(count_if("toxic"), count("*")).first()
    prior_log_odds = math.log((n_toxic + 1) / (n_labels - n_toxic + 2))
    counts_by_order = _count_ngrams(
        _sample_training_texts(docs, labels, max_documents, max_chars)
    )
    n_words, *class_totals = (
        counts_by_order[0].agg(count("*"), *map(F.sum, CLASSES)).first()
    )
    if not all(class_totals):
        logger.warning(
            "Toxic or ordinary examples are missing, so every text gets the same toxicity score"
        )
        return ToxicityModel([], 1, prior_log_odds)
    return ToxicityModel(
        _estimate_ngram_orders(
            [_prune_singletons(counts) for counts in counts_by_order]
        ),
        n_words + 1,
        prior_log_odds,
    )

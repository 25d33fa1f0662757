"""Redact personal data along with the terms that could re-identify it.

Masking an address is not enough if a word that occurs almost exclusively with it remains. Following Sanchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016), a term's disclosure of an entity is their
pointwise mutual information, normalised by the entity's information content::

    disclosure = log(p(entity | term) / p(entity)) / -log p(entity)

Probabilities are fractions of all rows in the corpus. Every occurrence of a term that reaches the threshold is replaced
with its most specific generalisation below the threshold, or redacted if there is none.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    expr,
    first,
    floor,
    format_string,
    inline,
    lit,
    log,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from isohyet.llm.arrays import (
    group_by_row,
    list_array,
    splitmix64,
    offsets_to_row_indices,
)
from isohyet.llm.joins import join_by_document, prepare_lookup_table
from isohyet.llm.personal_data import KINDS, Mention, find_mentions
from isohyet.llm.texts import digest, map_texts, split_batches, clean_text
from isohyet.llm.words import Words, split_words
from isohyet.session import materialize

SPAN_KINDS = [*KINDS, "entity", "term"]
REDACTION_PLACEHOLDER = "[removed]"
_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities are protected and how much a term may disclose about them.

    Entities are all personal data detected by pattern, plus the ``protected`` names. A term co-occurs with an entity if
    both appear anywhere in the same text, and the pair only counts if it appears in at least ``min_support`` distinct
    texts. The default is 1 because a rare surname may occur only once. ``broader`` maps a word to its generalisation,
    which may have an entry of its own.
    """

    max_disclosure: float = 0.98
    min_support: int = 1
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)


def hash_term(word: str) -> int:
    hashes = split_words([word]).hashes.view(np.int64)
    if len(hashes) != 1:
        raise ValueError(f"A term is one word, which {word!r} is not")
    return int(hashes[0])


def _build_generalisation_chains(
    broader: Mapping[str, str],
) -> list[tuple[int, int, int, str]]:
    """Return a (term hash, distance, ancestor hash, ancestor word) tuple for every ancestor of each term."""
    parents = {
        hash_term(word): (hash_term(parent), parent) for word, parent in broader.items()
    }
    chains = []
    for term in parents:
        path = [term]
        while path[-1] in parents and parents[path[-1]][0] not in path:
            chains.append((term, len(path), *parents[path[-1]]))
            path.append(parents[path[-1]][0])
    return chains


class _TextAnalyser:
    """Extracts mentions and terms from texts on the executors, according to a policy."""

    def __init__(self, policy: SanitisationPolicy):
        self.chains = _build_generalisation_chains(policy.broader)
        names = "|".join(
            map(
                re.escape, sorted(filter(None, policy.protected), key=len, reverse=True)
            )
        )
        self._names = (
            re.compile(rf"(?<!\w)(?:{names})(?!\w)", re.IGNORECASE) if names else None
        )
        by_step = pd.DataFrame(
            self.chains, columns=["term", "step", "broader", "spelling"]
        ).groupby("step")
        self._levels = [level.set_index("term")["broader"] for _, level in by_step]

    def mentions(self, texts: pa.Array) -> list[list[Mention]]:
        def find_protected_names(text: str) -> Iterator[Mention]:
            for match in self._names.finditer(text) if self._names else ():
                yield Mention("entity", *match.span(), match[0].lower())

        return [
            [*find_mentions(text), *find_protected_names(text)]
            for text in texts.to_pylist()
        ]

    def _with_broader(
        self, row_ids: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each term with all its generalisations and return the distinct (row, term) pairs."""
        parts = [(row_ids, terms)]
        for level in self._levels:
            indices = level.index.get_indexer(terms)
            parts.append(
                (row_ids[indices >= 0], level.to_numpy()[indices[indices >= 0]])
            )
        row_ids, terms = map(np.concatenate, zip(*parts))
        is_first = ~pd.Index(
            splitmix64(row_ids.view(np.uint64)) ^ terms.view(np.uint64)
        ).duplicated()
        return row_ids[is_first], terms[is_first]

    @staticmethod
    def _touched(words: Words, row: int, mention: Mention) -> slice:
        """Return the slice of words that overlap a mention."""
        row_start, row_end = words.offsets[row : row + 2]
        first_word = row_start + words.ends[row_start:row_end].searchsorted(
            mention.start, "right"
        )
        return slice(
            first_word,
            row_start + words.starts[row_start:row_end].searchsorted(mention.end),
        )

    def sightings(self, texts: pa.Array) -> pa.Array:
        """Return a list per text: one struct of its distinct entities and terms, or empty if it has no mentions."""
        mentions = self.mentions(texts)
        mention_rows = np.flatnonzero(list(map(len, mentions)))
        entities = [
            list(
                {
                    xxhash.xxh3_64_intdigest(f"{m.kind}:{m.value}".encode()) >> 1
                    for m in mentions[row]
                }
            )
            for row in mention_rows
        ]
        words = split_words(texts.take(mention_rows))
        row_ids, terms = self._with_broader(
            offsets_to_row_indices(words.offsets), words.hashes.view(np.int64)
        )
        order = np.argsort(row_ids, kind="stable")
        fields = [
            pa.array(entities, pa.list_(pa.int64())),
            group_by_row(terms[order], row_ids[order], len(mention_rows)),
        ]
        return group_by_row(
            pa.StructArray.from_arrays(fields, ["entities", "terms"]),
            mention_rows,
            len(texts),
        )

    def frequencies(self, texts: pa.Array, term_filter: Callable) -> pa.RecordBatch:
        """Return the document frequency of each term that passes ``term_filter``."""
        words = split_words(texts)
        _, terms = self._with_broader(
            offsets_to_row_indices(words.offsets), words.hashes.view(np.int64)
        )
        return pa.record_batch(
            list(np.unique(terms[term_filter(terms)], return_counts=True)),
            names=["term", "rows"],
        )

    def spans(
        self, texts: pa.Array, risky_filter: Callable, widespread_filter: Callable
    ) -> pa.Array:
        """Return each text's mentions, and the occurrences of potentially risky terms outside those mentions.

        A risky term that is not widespread only occurs in texts that contain a mention.
        """
        mentions = self.mentions(texts)
        words = split_words(texts)
        terms = words.hashes.view(np.int64)
        is_candidate = widespread_filter(terms)
        for row in (row for row, row_mentions in enumerate(mentions) if row_mentions):
            row_slice = slice(*words.offsets[row : row + 2])
            is_candidate[row_slice] |= risky_filter(terms[row_slice])
            for mention in mentions[row]:
                is_candidate[self._touched(words, row, mention)] = False
        idx = np.flatnonzero(is_candidate)
        candidates = pa.StructArray.from_arrays(
            [terms[idx], words.starts[idx], words.ends[idx]], ["term", "start", "end"]
        )
        mention_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        mention_spans = pa.array(
            [[mention[:3] for mention in row_mentions] for row_mentions in mentions],
            mention_type,
        )
        return pa.StructArray.from_arrays(
            [mention_spans, list_array(candidates, idx.searchsorted(words.offsets))],
            ["mentions", "suspects"],
        )


def _build_term_filter(terms: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size bitmap filter that accepts every ``term``. A later join removes its false positives."""
    slots = terms.groupBy(shiftright("term", 6).bitwiseAND(_FILTER_WORDS - 1))
    indices, bits = (
        slots.agg(bit_or(expr("shiftleft(1L, CAST(term & 63 AS int))")))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    bitmap[indices.to_numpy()] = bits.to_numpy()
    return (
        lambda hashes: bitmap[hashes >> 6 & _FILTER_WORDS - 1] >> (hashes & 63) & 1 == 1
    )


def _group_cooccurring_entities(texts: DataFrame) -> DataFrame:
    """Return one row per text hash (``copy``) and entity ``group``, with the ``entity_rows`` count its members share.

    Entities that occur in exactly the same texts have the same disclosure scores, so a list of thousands of addresses
    only needs to be scored once.
    """
    entities = texts.select("copy", "rows", explode("entities").alias("entity"))
    groups = entities.groupBy("entity").agg(
        bit_xor("copy").alias("group"), F.sum("rows").alias("entity_rows")
    )
    return materialize(
        entities.join(prepare_lookup_table(groups), "entity")
        .select("copy", "group", "entity_rows")
        .distinct()
    )


def compute_term_disclosures(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    at_least: float | None = None,
) -> DataFrame:
    """Return the maximum ``disclosure`` over all entities for each ``term`` hash that meets the minimum support.

    A term is ``widespread`` unless some entity occurs in every row that contains the term. If ``at_least`` is set, only
    terms with at least that disclosure are returned, which is much cheaper to compute.
    """
    analyser = _TextAnalyser(policy)
    extracted = map_texts(
        "text",
        analyser.sightings,
        "array<struct<entities array<long>, terms array<long>>>",
    )
    by_text = docs.select(xxhash64("text").alias("copy"), inline(extracted)).groupBy(
        "copy"
    )
    texts = materialize(
        by_text.agg(
            count("*").alias("rows"),
            first("entities").alias("entities"),
            first("terms").alias("terms"),
        )
    )
    groups = _group_cooccurring_entities(texts)
    text_terms = texts.select("copy", "rows", explode("terms").alias("term"))
    term_filter = _build_term_filter(text_terms)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            analyser.frequencies(batch["text"], term_filter)
            for batch in split_batches(batches)
        )

    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        count_terms, "term long, rows long"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("rows").alias("term_rows"))
    information = log(docs.count() / col("entity_rows"))
    can_reach_threshold = lit(True)
    if at_least is not None:
        # A more frequent term misses the threshold even if it occurs in all the entity's rows. Add 1 for rounding.
        max_term_rows = (
            floor(col("entity_rows") * exp((1 - at_least) * information)) + 1
        )
        term_counts = term_counts.where(
            col("term_rows") <= (groups.agg(F.max(max_term_rows)).first()[0] or 0)
        )
        can_reach_threshold = col("term_rows") <= max_term_rows
    pairs = (
        text_terms.join(prepare_lookup_table(term_counts), "term")
        .join(groups, "copy")
        .where(can_reach_threshold)
    )
    pairs = pairs.groupBy("term", "term_rows", "group", "entity_rows")
    pairs = pairs.agg(F.sum("rows").alias("joint_rows"), count("*").alias("support"))
    disclosure = try_divide(
        information + log(col("joint_rows") / col("term_rows")), information
    )
    is_widespread = bool_and(col("joint_rows") < col("term_rows"))
    by_term = pairs.where(col("support") >= policy.min_support).groupBy("term")
    scores = by_term.agg(
        F.max(disclosure).alias("disclosure"), is_widespread.alias("widespread")
    )
    return scores if at_least is None else scores.where(col("disclosure") >= at_least)


def _choose_replacements(
    docs: DataFrame, policy: SanitisationPolicy, chains: list[tuple]
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold, with its ``widespread`` flag and ``replacement``."""
    risky_terms = materialize(
        compute_term_disclosures(docs, policy, at_least=policy.max_disclosure)
    )
    ancestors = docs.sparkSession.createDataFrame(
        chains, "term long, step int, broader long, spelling string"
    )
    safe_ancestors = ancestors.join(
        risky_terms.select(col("term").alias("broader")), "broader", "left_anti"
    )
    replacements = safe_ancestors.groupBy("term").agg(
        min_by("spelling", "step").alias("replacement")
    )
    return prepare_lookup_table(
        risky_terms.join(replacements, "term", "left").fillna(REDACTION_PLACEHOLDER)
    )


def _build_span(
    kind: Column, start: Column, end: Column, replacement: Column
) -> Column:
    """Build a span struct that sorts by start, then by the position of its kind in ``SPAN_KINDS``."""
    fields = struct(
        start, array_position(lit(SPAN_KINDS), kind), end, kind, replacement
    )
    return fields.cast(
        "struct<start long, kind_number long, end long, kind string, replacement string>"
    )


def find_sensitive_spans(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``doc_id``, text ``digest`` and sorted sensitive ``spans`` of each row.

    A span has a ``kind`` from ``SPAN_KINDS``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``.
    Null and empty texts have no spans. Duplicate texts get the same spans regardless of id, and add no term support.
    """
    analyser = _TextAnalyser(policy)
    replacements = _choose_replacements(docs, policy, analyser.chains)
    risky_filter = _build_term_filter(replacements)
    widespread_filter = _build_term_filter(replacements.where("widespread"))
    schema = """mentions array<struct<kind string, start long, end long>>,
        suspects array<struct<term long, start long, end long>>"""
    matches = map_texts(
        "text",
        lambda texts: analyser.spans(texts, risky_filter, widespread_filter),
        schema,
    ).alias("found")
    analysed = materialize(
        docs.select("doc_id", digest().alias("digest"), matches).select(
            "doc_id", "digest", "found.*"
        )
    )

    term_span = _build_span(lit("term"), *map(col, ["start", "end", "replacement"]))
    confirmed = analysed.select("digest", inline("suspects")).join(replacements, "term")
    term_spans = prepare_lookup_table(
        confirmed.groupBy("digest").agg(collect_set(term_span).alias("added"))
    )
    mention_spans = transform(
        "mentions",
        lambda m: _build_span(
            m["kind"], m["start"], m["end"], format_string("[%s]", m["kind"])
        ),
    )
    spans = sort_array(concat(mention_spans, coalesce("added", array())))
    return analysed.join(term_spans, "digest", "left").select(
        "doc_id", "digest", spans.alias("spans")
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Replace every sensitive span in each row's ``text``. Overlapping spans are merged, and null texts stay null."""

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans)
        return pa.array(
            [
                _replace_spans(t.as_py(), s.as_py()) if s.is_valid else None
                for t, s in rows
            ],
            pa.string(),
        )

    with_spans = join_by_document(
        docs,
        prepare_lookup_table(
            find_sensitive_spans(docs, policy).where(size("spans") > 0).distinct()
        ),
    )
    text_to_redact = when(col("spans").isNotNull(), clean_text("row.text"))
    text = coalesce(arrow_udf(redact, "string")(text_to_redact, "spans"), "row.text")
    return with_spans.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )

"""Licence detection by hashing normalised text, using only built-in DataFrame functions.

Normalisation lowercases the text, strips copyright lines, list markers, punctuation and whitespace, and standardises
spelling. The digest of the result is joined to the digests of known licence texts. The wording must therefore match
exactly: a single added "not" prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from isohyet.llm.joins import prepare_lookup_table
from isohyet.llm.known_licences import KNOWN_TEXTS

# Spelling variants that do not change a licence's meaning, mapped to a canonical form. Applied after removing spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}

# Matches optional comment markers followed by a whole copyright line or a list item's number or letter.
_LINE_NOISE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+"
    r"(?:(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4})[^\n]*+|\(?(?:\d{1,2}[.)]|[a-z]\))(?=\h))"
)


def normalise_lines(text: Column) -> Column:
    """Normalise text for licence matching, preserving line breaks."""
    cleaned = replace(
        regexp_replace(lower(text), _LINE_NOISE_PATTERN, ""), lit("&"), lit("and")
    )
    alphanumeric = regexp_replace(cleaned, r"[^a-z\n\p{L}\p{N}]+", "")
    normalised = regexp_replace(
        alphanumeric, r"copyright(\n?)owner", "copyright$1holder"
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        normalised,
    )


def _digest(lines: Column) -> Column:
    return sha2(concat_ws("", split(lines, "\n")), 256)


def _split_paragraphs(lines: Column | str) -> Column:
    return split(lines, "\n\n+")


def read_licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as a ``licence`` and ``text`` row. The licence is the file name minus any ``.txt``."""
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        name.alias("licence"), F.col("value").alias("text")
    )


def build_licence_digests(known_licences: DataFrame) -> DataFrame:
    """Build a digest lookup table from ``licence`` and ``text`` rows, skipping texts with no words.

    A ``layout`` is either the whole text or the text split into paragraphs. It has one row for each of its ``n_parts``,
    containing the part's index and ``part_digest``, the ``licence`` and the ``digest`` of the whole text.
    """
    lines = normalise_lines(F.col("text"))
    empty_digest = _digest(lit(""))
    paragraph_digests = F.filter(
        transform(_split_paragraphs(lines), _digest), lambda part: part != empty_digest
    )
    layouts = explode(array(array(_digest(lines)), paragraph_digests))
    digests = known_licences.select(
        "licence", _digest(lines).alias("digest"), layouts.alias("parts")
    )
    digests = digests.filter(F.col("digest") != empty_digest).dropna().distinct()
    return digests.select(
        "licence",
        "digest",
        xxhash64("parts").alias("layout"),
        size("parts").alias("n_parts"),
        posexplode("parts").alias("part", "part_digest"),
    )


def _hash_text_segments(docs: DataFrame) -> DataFrame:
    """Hash each document, paragraph and line. ``wording`` distinguishes different texts with the same ``doc_id``."""
    normalised = docs.select(
        "doc_id", explode(array(normalise_lines(F.col("text")))).alias("lines")
    )
    by_scope = {
        "document": array("lines"),
        "paragraph": _split_paragraphs("lines"),
        "line": split("lines", "\n"),
    }
    text_hash = xxhash64("lines").alias("wording")
    scopes = [
        struct(text_hash, lit(scope).alias("scope"), col.alias("units"))
        for scope, col in by_scope.items()
    ]
    segments = normalised.select("doc_id", inline(array(*scopes)))
    segments = segments.select(
        "doc_id", "wording", "scope", posexplode("units").alias("position", "unit")
    )
    return segments.withColumn("part_digest", _digest(F.col("unit"))).drop("unit")


def find_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``scope``, ``position`` and ``digest`` for each full match of a known text.

    Licences are usually embedded in other text, so the scope can be a whole ``document``, ``paragraph`` or ``line``,
    or a ``passage``: consecutive paragraphs matching those of the known text. The position is a zero-based paragraph
    or line index. A text is reported in every scope it fully matches, and only once for duplicate rows.
    ``known_licences`` has ``licence`` and ``text`` columns, and defaults to the built-in texts.
    """
    if known_licences is None:
        known_licences = docs.sparkSession.createDataFrame(
            KNOWN_TEXTS, "licence string, text string"
        )
    hits = _hash_text_segments(docs).join(
        prepare_lookup_table(build_licence_digests(known_licences)), "part_digest"
    )
    hits = hits.filter("n_parts = 1 OR scope = 'paragraph'").withColumn(
        "position", F.col("position") - F.col("part")
    )
    # All parts of one occurrence share the same start position.
    occurrences = hits.groupBy(
        "doc_id",
        "wording",
        "licence",
        "scope",
        "position",
        "digest",
        "layout",
        "n_parts",
    )
    full_matches = occurrences.agg(size(collect_set("part")).alias("n_found")).filter(
        "n_found = n_parts"
    )
    scope = when(F.col("n_parts") > 1, "passage").otherwise(F.col("scope"))
    return full_matches.select(
        "doc_id", "licence", scope.alias("scope"), "position", "digest"
    )


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licences``, and ``is_licence_text`` (whether the whole document matches).

    Null or empty texts have no matches. Rows with the same id, including a null id, get the union of their matches.
    """
    matches_by_doc = find_licences(docs, known_licences).groupBy(
        F.col("doc_id").alias("found_in")
    )
    doc_licences = matches_by_doc.agg(
        collect_set("licence").alias("names"),
        bool_or(F.col("scope") == "document").alias("whole"),
    )
    return (
        docs.select("doc_id")
        .join(doc_licences, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select(
            "doc_id",
            coalesce(sort_array("names"), array()).alias("licences"),
            coalesce("whole", lit(False)).alias("is_licence_text"),
        )
    )

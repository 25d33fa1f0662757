"""Deduplicate repeated runs of lines using a suffix array over the corpus's line ids.

A unique line cannot be part of a repeat, so unique lines split each document into candidate sequences. Among identical
sequences, all but the first are exact duplicates. Only first occurrences enter the suffix array, which keeps it small
no matter how often a document is duplicated. Texts are read twice to avoid shuffling them along with their lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from isohyet.llm.joins import join_by_document, prepare_lookup_table
from isohyet.llm.suffix_array import (
    find_earlier_repeats,
    build_lcp_array,
    build_suffix_array,
)
from isohyet.llm.texts import digest, clean_text
from isohyet.session import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _with_ordered_ids(
    df: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Add non-consecutive ids that increase in the given sort order, and materialize the result."""
    return materialize(
        df.orderBy(*order_by).withColumn(id_column, monotonically_increasing_id())
    )


def _find_candidate_sequences(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return the maximal sequences of non-unique lines as ``document``, ``start`` and ``symbols``.

    A symbol is odd if its line occurs in at least ``min_documents`` documents.
    """
    lines = documents.select("document", posexplode("lines").alias("position", "line"))
    is_common = (count_distinct("document") >= min_documents).cast("long")
    repeated = (
        lines.groupBy("line")
        .agg(count("*").alias("count"), is_common.alias("common"))
        .filter("count > 1")
    )
    symbol = 2 * monotonically_increasing_id() + col("common")
    symbols = materialize(repeated.select("line", symbol.alias("symbol")))
    sequence_key = col("position") - row_number().over(
        Window.partitionBy("document").orderBy("position")
    )
    sorted_lines = sort_array(collect_list(struct("position", "symbol")))
    grouped = (
        lines.join(symbols, "line")
        .withColumn("stretch", sequence_key)
        .groupBy("document", "stretch")
    )
    return materialize(
        grouped.agg(
            F.min("position").alias("start"), sorted_lines["symbol"].alias("symbols")
        ).drop("stretch")
    )


def find_repeated_runs(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return the maximal ``runs`` of previously seen lines for each ``doc_id`` and text ``digest`` that has any.

    A run has a zero-based ``start`` line, an exclusive ``end``, and a ``common`` flag per line that is true if the line
    occurs in at least ``min_documents`` documents. Lines are split on line feeds and compared byte for byte. Previously
    seen means earlier in the same text, or in a document with a smaller id. Null ids sort last, documents that share an
    id are ordered by digest, and identical rows count as one document.
    """
    line_hashes = transform(split(clean_text(), "\n"), lambda line: digest(line))
    hashed = docs.select(
        "doc_id", digest().alias("digest"), line_hashes.alias("lines")
    ).distinct()
    documents = _with_ordered_ids(
        hashed, "document", asc_nulls_last("doc_id"), "digest"
    )

    candidates = _find_candidate_sequences(documents, min_documents)
    first_seen = candidates.groupBy("symbols").agg(
        F.min(struct("document", "start")).alias("place")
    )
    first_seen = _with_ordered_ids(
        first_seen.select("symbols", "place.*"), "sequence", "document", "start"
    )
    duplicates = candidates.join(first_seen, ["document", "start"], "left_anti").select(
        "document", "start", "symbols"
    )

    suffixes = build_suffix_array(
        first_seen.select("sequence", posexplode("symbols").alias("offset", "symbol"))
    )
    repeats = find_earlier_repeats(materialize(build_lcp_array(suffixes))).join(
        first_seen, "sequence"
    )
    run_symbols = F.slice("symbols", col("offset") + 1, col("length")).alias("symbols")
    runs = repeats.select(
        "document", (col("start") + col("offset")).alias("start"), run_symbols
    ).union(duplicates)
    run = struct(
        "start",
        col("start") + size("symbols"),
        transform("symbols", lambda symbol: symbol % 2 == 1),
    )
    run = run.cast("struct<start int, end int, common array<boolean>>")
    runs_by_document = runs.groupBy("document").agg(
        sort_array(collect_list(run)).alias("runs")
    )
    return runs_by_document.join(documents, "document").select(
        "doc_id", "digest", "runs"
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Maximal runs may overlap, but their starts and ends both increase."""
    gap_starts = array_prepend(runs["end"], 0)
    gap_ends = array_append(runs["start"], size(lines))
    return flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.slice(lines, a + 1, greatest(b - a, lit(0))),
        )
    )


def remove_repeated_runs(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_words: int = 2,
    min_documents: int = 10,
) -> DataFrame:
    """Return each input ``row`` with the runs ``removed`` from it and the remaining ``text``.

    A run of at least ``min_lines`` lines is removed if it has at least ``min_chars`` characters, excluding line feeds,
    or if it is boilerplate of any length: at least ``min_words`` words in lines that each occur in ``min_documents`` or
    more documents. An incidental repeat such as a closing brace is therefore only removed as part of a longer repeat.
    The first occurrence of a line is always kept. Texts with nothing to remove, including null and empty ones, are
    unchanged. See ``find_repeated_runs`` for how null and duplicate ids are handled.
    """

    def should_remove(run: Column) -> Column:
        n_lines = run["end"] - run["start"]
        run_lines = F.slice("lines", run["start"] + 1, n_lines)
        common_text = concat_ws(
            " ", F.filter(run_lines, lambda _, index: get(run["common"], index))
        )
        is_long = length(concat_ws("", run_lines)) >= min_chars
        return (n_lines >= min_lines) & (
            is_long | (regexp_count(common_text, lit(_WORD_PATTERN)) >= min_words)
        )

    with_runs = join_by_document(
        docs, prepare_lookup_table(find_repeated_runs(docs, min_documents))
    )
    # Exploding a one-element array makes Spark split each text once, rather than everywhere the lines are referenced.
    lines = explode(
        array(when(col("runs").isNotNull(), split(clean_text("row.text"), "\n")))
    )
    with_lines = with_runs.select("row", "runs", lines.alias("lines"))
    removed_runs = transform(
        F.filter("runs", should_remove), lambda run: run.dropFields("common")
    )
    with_removed = with_lines.select(
        "row", "lines", coalesce(removed_runs, array()).alias("removed")
    )
    remaining_text = concat_ws("\n", _lines_outside_runs(col("lines"), col("removed")))
    return with_removed.select(
        "row",
        "removed",
        when(size("removed") > 0, remaining_text)
        .otherwise(col("row.text"))
        .alias("text"),
    )


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_words: int = 2,
    min_documents: int = 10,
) -> DataFrame:
    """Remove repeated runs from each row's ``text``, dropping rows that the removal leaves blank."""
    deduped = remove_repeated_runs(docs, min_chars, min_lines, min_words, min_documents)
    deduped = deduped.filter((size("removed") == 0) | col("text").rlike(r"\S"))
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")

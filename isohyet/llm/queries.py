"""Queries that run each corpus operator with production parameters on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from isohyet.llm.bpe import BytePairCodec, encode_and_decode
from isohyet.llm.decontamination import contamination_report
from isohyet.llm.embedding_duplicates import SearchConfig, embedding_duplicate_groups
from isohyet.llm.inputs import (
    is_held_out,
    read_corpus_table,
    get_tokenizer_path,
    read_training_labels,
    read_trusted_doc_ids,
)
from isohyet.llm.licences import scan_licences
from isohyet.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from isohyet.llm.personal_data import KINDS
from isohyet.llm.quality import fit_quality_model
from isohyet.llm.repeated_lines import remove_repeated_runs
from isohyet.llm.sanitisation import find_sensitive_spans
from isohyet.llm.token_shards import read_token_shards, write_token_shards
from isohyet.llm.toxicity import fit_toxicity_model
from isohyet.session import new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors by cosine similarity >= 0.98, and mark the first of each group as kept."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_duplicate_groups(embeddings, SearchConfig(threshold=0.98)).drop(
        "audited_recall"
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Simple-8b token shards, and read back each document's offset, token count and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_shards(
        _read_documents(spark, data_dir), shard_dir, tokenizer_path, end_id=1
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without negative labels or held-out documents."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs.filter(~is_held_out()), read_trusted_doc_ids(spark, data_dir)
    )
    return _predict_labels(docs, model.score(), threshold=0.3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all its sensitive spans, including terms that would reveal PII."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return find_sensitive_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, allowing edits to at most 20% of the item's words."""
    return contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded text."""
    codec = BytePairCodec(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return encode_and_decode(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity >= 0.85 on 5-word shingles, and mark the first of each group as kept."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    ).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with language models trained without held-out documents."""
    docs = _read_documents(spark, data_dir)
    return _predict_labels(
        docs,
        fit_toxicity_model(docs, read_training_labels(spark, data_dir)).score(),
        threshold=0.5,
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, and return each remaining text and the removed positions."""
    deduplicated = remove_repeated_runs(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_chars_removed = zeroifnull(length("row.text") - length("text")).cast("long")
    return deduplicated.select(
        "row.doc_id",
        "text",
        n_chars_removed.alias("n_chars_removed"),
        col("removed").alias("removed_runs"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences and notices found in each document."""
    return scan_licences(_read_documents(spark, data_dir))

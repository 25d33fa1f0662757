"""Pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except the
last preserve their input columns. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from isohyet.llm.bpe import BytePairCodec, encode_and_decode
from isohyet.llm.decontamination import decontaminate
from isohyet.llm.inputs import (
    read_corpus_table,
    get_tokenizer_path,
    read_trusted_doc_ids,
)
from isohyet.llm.near_duplicates import drop_near_duplicates
from isohyet.llm.quality import filter_by_quality
from isohyet.llm.repeated_lines import deduplicate_lines
from isohyet.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on trusted documents. If there are none, only drop documents with no words."""
    return filter_by_quality(docs, read_trusted_doc_ids(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans, drop documents made up entirely of them, and recompute ``n_chars`` if present."""
    deduped_df = deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ``ids``, its token count, and whether decoding reproduces the original text."""
    encoded_df = encode_and_decode(
        docs, BytePairCodec(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trips"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet in shared cluster storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs

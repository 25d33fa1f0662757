"""Join results back to a corpus, broadcasting them where safe to avoid shuffling document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from isohyet.llm.texts import digest
from isohyet.session import new_scratch_path
from isohyet.sources.files import Folder

BROADCAST_ROWS = 300_000
BROADCAST_BYTES = 16 * 2**20


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per join key, and add a broadcast hint if its measured size allows.

    Larger tables fall back to a shuffle join. Both sides then read directly from a shuffle, which adaptive query
    execution requires to split a skewed key across tasks.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "lookup")
    rows.write.parquet(path)
    lookup = spark.read.schema(rows.schema).parquet(path)
    can_broadcast = (
        Folder(spark, path).size("") <= BROADCAST_BYTES
        and lookup.count() <= BROADCAST_ROWS
    )
    return broadcast(lookup) if can_broadcast else lookup


def join_by_document(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results`` on ``doc_id`` (null-safe) and text ``digest``.

    Each input row is nested in a ``row`` struct to avoid column name collisions.
    """
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        digest("row.text") == col("digest")
    )
    return docs.select(struct("*").alias("row")).join(results, join_condition, "left")

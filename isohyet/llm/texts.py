"""Apply vectorised functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from isohyet.llm.arrays import bounded_slices

# Working memory is tens of times the slice size or the longest text, whichever is larger.
SLICE_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)


def clean_text(text: Column | str = "text") -> Column:
    """Normalise text for the operators: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def digest(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(clean_text(text), 256), 1, 32))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. Each task gets its own copy of ``func`` and its state."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in text_slices(texts))
            pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(map_batches, return_type)(clean_text(text))

"""Read and write a corpus as binary shards of Simple-8b encoded token ids, in ascending ``doc_id`` order.

A shard file is a sequence of little-endian 64-bit words::

    token blocks | word offset of each block, plus the end offset | document ids | document lengths | trailer

Ids and lengths use the same encoding as the tokens. The trailer holds the start offsets of the second, third and fourth
sections, followed by ``MAGIC``. Documents with a null id come last and have no entry in the ids section.

Each task attempt writes uniquely named files. The ``manifest`` Parquet table, committed by Spark, lists only files from
successful attempts, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from isohyet.llm.arrays import binary_array, bounded_slices, sizes_to_offsets
from isohyet.llm.simple8b import BLOCK_VALUES, pack, unpack
from isohyet.llm.texts import split_batches, configure_arrow_batch_size, clean_text
from isohyet.llm.tokenizing import TextEncoder
from isohyet.sources.files import Folder
from isohyet.sources.task_files import open_folder

MAGIC = int.from_bytes(b"S8BTOKS1", "little")
MANIFEST_SCHEMA = "task long, part long, file string, n_docs long, n_tokens long"
TOKENS_PER_READ = 2**20


class ShardWriter:
    """Streams documents to a single shard file, buffering only the index data and one partial block in memory."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._unfinished = np.empty(0, np.int32)
        self._blocks = []
        self._doc_ids = []
        self._lengths = []
        self.n_docs = self.n_tokens = 0

    def _write(self, words: np.ndarray) -> int:
        start = self._stream.tell() // 8
        self._stream.write(words.astype("<u8").tobytes())
        return start

    def _write_blocks(self, tokens: np.ndarray) -> None:
        words, block_offsets = pack(tokens)
        self._blocks.append(self._write(words) + block_offsets)

    def add(self, doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_docs, self.n_tokens = self.n_docs + len(lengths), self.n_tokens + len(
            tokens
        )
        tokens = np.concatenate([self._unfinished, tokens])
        full_blocks, self._unfinished = np.split(
            tokens, [len(tokens) - len(tokens) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._unfinished)
        section_offsets = [
            self._write(np.concatenate([*self._blocks, [self._stream.tell() // 8]]))
        ]
        section_offsets += [
            self._write(pack(np.concatenate(column))[0])
            for column in (self._doc_ids, self._lengths)
        ]
        self._write(np.array([*section_offsets, MAGIC], np.uint64))


class ShardReader:
    """Provides random access to a single shard file. Also usable from a training process without Spark."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start = file.size() // 8 - 4
        if (
            trailer_start < 0
            or self._words(trailer_start + 3, trailer_start + 4)[0] != MAGIC
        ):
            raise ValueError("Not a complete token shard")
        index_start, ids_start, lengths_start = self._words(
            trailer_start, trailer_start + 3
        ).tolist()
        self._blocks = self._words(index_start, ids_start).astype(np.int64)
        self.offsets = sizes_to_offsets(
            unpack(self._words(lengths_start, trailer_start)).astype(np.int64)
        )
        non_null_ids = pa.array(
            unpack(self._words(ids_start, lengths_start)).view(np.int64)
        )
        self.doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(len(self.offsets) - 1 - len(non_null_ids), pa.int64()),
            ]
        )

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * (stop - start), 8 * start), "<u8")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // BLOCK_VALUES
        end_block = -(-stop // BLOCK_VALUES)
        return unpack(self._words(self._blocks[first_block], self._blocks[end_block]))[
            start % BLOCK_VALUES :
        ][: stop - start]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**27,
    by_word: bool = True,
) -> None:
    """Tokenise each row, append ``end_id``, and write the ids to ``folder``, which must not already have a manifest.

    A null or empty text is stored as just ``end_id``. Rows that share a ``doc_id`` are all kept, ordered by text hash,
    and null ids sort last. A task rolls over to a new file once the current one reaches ``shard_tokens``. See
    ``TextEncoder`` for ``by_word``.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    target = Folder(docs.sparkSession, folder)
    target.make("shards")
    uri = target.uri

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encode = TextEncoder(tokenizer_definition, by_word).encode
        for batch in split_batches(batches):
            ids = encode(batch["text"])
            lengths = ids.value_lengths().to_numpy()
            yield batch["doc_id"], np.insert(
                ids.flatten().to_numpy(), np.cumsum(lengths), end_id
            ), lengths + 1

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_batches = tokenise(batches)
        for part, first_batch in enumerate(token_batches):
            path = f"shards/{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.s8b"
            with open_folder(uri).open_output_stream(path) as stream:
                shard = ShardWriter(stream)
                for batch in chain([first_batch], token_batches):
                    shard.add(*batch)
                    if shard.n_tokens >= shard_tokens:
                        break
                shard.finish()
            entry = {
                "task": partition_id,
                "part": part,
                "file": path,
                "n_docs": shard.n_docs,
                "n_tokens": shard.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    configure_arrow_batch_size(docs.sparkSession)
    cleaned_docs = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    sorted_docs = cleaned_docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` (little-endian uint32)."""
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_folder(uri).open_input_file(entry["file"]) as file:
                shard = ShardReader(file)
                for row_slice in bounded_slices(
                    np.diff(shard.offsets), TOKENS_PER_READ
                ):
                    offsets = shard.offsets[row_slice.start : row_slice.stop + 1]
                    ids = binary_array(
                        shard.tokens(offsets[0], offsets[-1]).astype("<u4"),
                        offsets - offsets[0],
                    )
                    columns = [
                        shard.doc_ids[row_slice],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    # The unpartitioned window stays small: it has one row per file, not per document.
    start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - col("n_tokens")
    files = manifest.select("file", start.alias("start")).repartition(
        max(manifest.count(), 1)
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )

"""Executor-side file access through Arrow file systems: local and mounted folders, HDFS, S3, GCS and Azure."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_BATCH = 64
_ROWS_PER_BATCH = 10_000


def open_folder(uri: str) -> pafs.FileSystem:
    """Return a file system rooted at the given fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return pafs.SubTreeFileSystem(
            "/" + uri.removeprefix("file:").lstrip("/"), pafs.LocalFileSystem()
        )
    fs, path = pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return pafs.SubTreeFileSystem(path, fs)


def find_folders(
    uri: str, prefix: str, _: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``path`` of each folder whose name starts with ``prefix``, without descending into matches."""
    fs, parents = open_folder(uri), [""]
    while parents:
        folders = [
            entry
            for entry in fs.get_file_info(pafs.FileSelector(parents.pop()))
            if not entry.is_file
        ]
        parents += [
            folder.path for folder in folders if not folder.base_name.startswith(prefix)
        ]
        paths = [
            folder.path for folder in folders if folder.base_name.startswith(prefix)
        ]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})


def list_files(uri: str, folders: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively list the ``path`` and ``modified`` time of every file in ``folders``, including empty files."""
    fs = open_folder(uri)
    for batch in folders:
        for folder in batch["path"].to_pylist():
            files = [
                entry
                for entry in fs.get_file_info(pafs.FileSelector(folder, recursive=True))
                if entry.is_file
            ]
            modified = pa.array(
                [entry.mtime for entry in files], pa.timestamp("us", "UTC")
            )
            paths = pa.array([entry.path for entry in files], pa.string())
            yield pa.record_batch({"path": paths, "modified": modified})


def _read_bytes(files: pafs.FileSystem, path: str) -> bytes:
    with files.open_input_stream(path) as stream:
        return stream.read()


def add_content(uri: str, listed: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``content`` column with the bytes of the file at each ``path``."""
    read_file = partial(_read_bytes, open_folder(uri))
    for batch in listed:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            yield chunk.append_column(
                "content",
                pa.array(map(read_file, chunk["path"].to_pylist()), pa.binary()),
            )


def read_parquet(
    uri: str, schema: pa.Schema, listed: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the Parquet file at each ``path`` into ``schema``. Columns in ``listed`` override those in the file.

    Other columns are cast, or filled with null if missing. Naive timestamps are treated as UTC and truncated to
    microseconds. A task holds only one file's bytes and one batch of rows in memory, however many files it reads.
    """
    fs = open_folder(uri)
    types = dict(zip(schema.names, schema.types, strict=True))

    def conform_to_schema(batch: pa.RecordBatch, file_info: dict) -> pa.RecordBatch:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))

        def build_column(name: str, dtype: pa.DataType) -> pa.Array:
            if name in file_info or name not in columns:
                return pa.repeat(pa.scalar(file_info.get(name), dtype), len(batch))
            return (
                columns[name]
                if columns[name].type == dtype
                else columns[name].cast(dtype, safe=False)
            )

        return pa.record_batch(
            [build_column(name, dtype) for name, dtype in types.items()], schema=schema
        )

    def read_batches(file_info: dict) -> Iterator[pa.RecordBatch]:
        if content := _read_bytes(fs, file_info["path"]):
            for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches(
                _ROWS_PER_BATCH, use_threads=False
            ):
                yield conform_to_schema(batch, file_info)

    yield from _coalesce_batches(
        batch
        for listing in listed
        for file_info in listing.to_pylist()
        for batch in read_batches(file_info)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches. Both row count and batch count are capped, since tiny batches are mostly overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffer and (
            len(buffer) == _FILES_PER_BATCH
            or buffered_rows + len(batch) > _ROWS_PER_BATCH
        ):
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_rows = [], 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()

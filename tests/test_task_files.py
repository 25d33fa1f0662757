"""Verify that tasks read any number of files with bounded memory usage."""

import pyarrow as pa
import pyarrow.parquet as pq

from isohyet.sources import task_files

SCHEMA = pa.schema({"location_id": pa.string(), "humidity_pct": pa.float64()})


def read(folder, row_counts):
    paths = [f"{index}.parquet" for index in range(len(row_counts))]
    for path, row_count in zip(paths, row_counts, strict=True):
        pq.write_table(
            pa.table({"humidity_pct": pa.array(range(row_count), pa.int64())}),
            folder / path,
        )
    (folder / "blank.parquet").touch()
    file_listing = pa.record_batch(
        dict.fromkeys(["path", "location_id"], ["blank.parquet", *paths])
    )
    return task_files.read_parquet(f"file:{folder}", SCHEMA, [file_listing])


def test_memory_does_not_grow_with_file_count(tmp_path):
    def measure_peak_bytes(num_files):
        batches = read(tmp_path, [100] * num_files)
        baseline_bytes = pa.total_allocated_bytes()
        row_counts, allocated_bytes = zip(
            *[
                (len(batch), pa.total_allocated_bytes() - baseline_bytes)
                for batch in batches
            ],
            strict=True,
        )
        assert sum(row_counts) == 100 * num_files
        return max(allocated_bytes)

    assert measure_peak_bytes(1000) < 1.5 * measure_peak_bytes(200)


def test_large_file_is_fully_read_in_bounded_batches(tmp_path):
    row_counts = [3, 25_000, 0, 2]
    batches = list(read(tmp_path, row_counts))
    assert max(map(len, batches)) <= 10_000
    assert pa.Table.from_batches(batches, SCHEMA).to_pylist() == [
        {"location_id": f"{index}.parquet", "humidity_pct": value}
        for index, row_count in enumerate(row_counts)
        for value in range(row_count)
    ]

"""Builders for small test corpora. All texts, including any personal data in them, are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "or",
    "nid",
    "pe",
    "qua",
    "zu",
    "bel",
    "ño",
    "fy",
    "ga",
]
_COMMON = ["the", "of", "a", "in", "to", "and", "is"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "kept",
    "node",
    "count",
    "score",
    "runs",
    "lines",
    "spans",
    "ids",
    "component_id",
    "key",
]

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_COMMON)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int = 8) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable, id_column: str = "doc_id"
) -> DataFrame:
    """Build a corpus from (id, text) pairs or plain texts numbered by position, and add ``CONFLICTING_COLUMNS``."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        id_column: pa.array([pair[0] for pair in pairs], "int64"),
        "text": pa.array([pair[1] for pair in pairs], "string"),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}

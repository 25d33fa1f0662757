"""End-to-end tests for the corpus queries and pipeline, using reference SQL, injected cases and empty tables."""

import inspect
import random

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from isohyet.llm import joins, queries, queries_sql
from isohyet.llm.inputs import read_corpus_table, get_tokenizer_path
from isohyet.session import materialize
from tests.llm.support import TABLE_SCHEMAS, generate_text, write_corpus
from tests.support import assert_same_table, collect_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.side_by_side
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 12) for _ in range(100)]
    benchmark_item = generate_text(rng, 3)
    passage = generate_text(rng, 6)
    unique_text = generate_text(rng)
    clean_texts[0] += f"\n{passage}"
    junk_texts = [" | ".join(generate_text(rng).upper().split()) for _ in range(30)]
    injected_texts = [
        f"{passage}\n{unique_text}",
        clean_texts[1],
        clean_texts[2] + " More.",
        f"{generate_text(rng)} {benchmark_item}",
    ]
    documents = [
        (i, text, None, "web", len(text))
        for i, text in enumerate(clean_texts + junk_texts + injected_texts)
    ]
    labels = [(i, int(i < 100), 0) for i in range(0, 130, 2)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*documents, documents[5]],
        labels=labels,
        benchmark=[(0, benchmark_item)],
    )

    docs_df, ids_by_stage = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.columns == list(TABLE_SCHEMAS["documents"])
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")])
    ids_with_duplicate = sorted([*range(100), 5])
    unique_ids = list(range(100))
    assert ids_by_stage == [
        [*ids_with_duplicate, 130, 131, 132, 133],
        [*ids_with_duplicate, 130, 132, 133],
        [*unique_ids, 130, 133],
        [*unique_ids, 130],
    ]

    encodings = Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    ).encode_batch([*clean_texts, unique_text])
    expected = [
        (doc_id, encoding.ids, len(encoding), True)
        for doc_id, encoding in zip(ids_by_stage[-1], encodings)
    ]
    assert (
        collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
        == expected
    )


@pytest.mark.side_by_side
def test_pipeline_without_labels_drops_only_rows_with_no_words(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, None), (2, ""), (None, "a"), (None, None)],
        labels=[(None, None, None)],
    )
    assert collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "n_tokens") == [
        (None, 1)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES if hasattr(queries_sql, query.__name__.upper())],
)
def test_query_matches_reference_sql(spark, data_dirs, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                f"{data_dirs['sf0.01']}/{name}.parquet"
            ).create_view(name)
        expected = pa.table(
            connection.sql(getattr(queries_sql, query.__name__.upper()))
        )
    assert_same_table(query(spark, data_dirs["sf0.01"]).toArrow(), expected)


def test_lookup_uses_broadcast_join_when_small_and_skew_join_when_large(
    spark, settings, monkeypatch
):
    def get_executed_plan():
        skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS load"
        )
        joined_df = skewed_df.join(
            joins.prepare_lookup_table(
                spark.range(60_000).selectExpr("id AS key", "-id AS value")
            ),
            "key",
            "left",
        )
        joined_df.toArrow()
        return joined_df._jdf.queryExecution().executedPlan().toString()

    aqe_conf = {
        "advisoryPartitionSizeInBytes": "64k",
        "skewJoin.skewedPartitionThresholdInBytes": "64k",
        "skewJoin.skewedPartitionFactor": "2",
    }
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        | {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    )
    assert "BroadcastHashJoin" in get_executed_plan()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    assert "SortMergeJoin(skew=true)" in get_executed_plan()

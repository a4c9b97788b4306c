"""Tests for the corpus pipeline and behavior shared by all queries. The injected documents are synthetic."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rooftree.llm import queries
from rooftree.llm.__main__ import main
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import create_small_dataframe
from rooftree.sources.tables import read_table
from tests.llm.corpus import collect_by_id, generate_text, stored

# Expected row count of each query for the five documents in `unruly_dir`.
QUERIES = {
    queries.source_mix: 2,
    queries.license_scan: 4,
    queries.repeated_passages: 4,
    queries.toxicity_scores: 5,
    queries.personal_data: 5,
    queries.near_duplicates: 4,
    queries.quality_verdicts: 5,
    queries.benchmark_leaks: 5,
    **({queries.token_counts: 5} if "TOKENIZER_DIR" in os.environ else {}),
}
CONFLICTING_COLUMN_NAMES = "words size start end kind value row finds score kept hash fingerprint node count edits tree taken".split()


@pytest.fixture(scope="module")
def unruly_dir(corpus_dir, tmp_path_factory):
    """Write a dirty corpus with nulls in every column, a duplicate row and a duplicate ID.

    Extra columns deliberately collide with column names used by the operators.
    """
    output_dir = tmp_path_factory.mktemp("unruly")
    text = f"{generate_text(1, 200)} ann@example.org"
    docs = pa.Table.from_pylist(
        [{"doc_id": 1, "text": text}] * 2
        + [{"doc_id": 2}, {"doc_id": 2, "text": text[:600]}, {"text": text}],
        pq.read_schema(f"{corpus_dir}/documents.parquet"),
    )
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.array(["own"] * len(docs)))
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(
        pa.table(
            {
                "doc_id": [1, 1, 2, None],
                "quality": [1, 0, None, 0],
                "toxic": [0, None, 0, 1],
            }
        ),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{corpus_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def count_query_rows(spark, query_fns, data_dir):
    with ThreadPoolExecutor(5) as pool:
        return list(
            pool.map(
                lambda query: len(query(spark.newSession(), data_dir).collect()),
                query_fns,
            )
        )


def test_empty_tables_produce_empty_results(spark, empty_corpus_dir):
    assert set(
        count_query_rows(spark, [corpus_pipeline.run, *QUERIES], empty_corpus_dir)
    ) == {0}


def test_queries_handle_dirty_data(spark, unruly_dir):
    assert count_query_rows(spark, QUERIES, unruly_dir) == list(QUERIES.values())


def test_pipeline_preserves_columns_with_conflicting_names(spark, unruly_dir):
    rows = corpus_pipeline.run(spark, unruly_dir).collect()
    assert {row.doc_id for row in rows} == {1, 2}
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name != "taken"
    } == {"own"}
    assert not any("@" in row.text for row in rows)


def test_each_stage_affects_only_its_target_documents(spark, data_dirs):
    data_dir = data_dirs["medium"]
    texts = {
        -1: f"{generate_text(1, 80)} idiot moron stupid scum",
        -2: f"{generate_text(2, 2000)} more",
        -3: generate_text(2, 2000),
        -4: f"{generate_text(3, 300)} {stored(data_dir, 'benchmark')[0]['text']}",
        -5: f"ann@example.org {generate_text(4, 50)}",
        -6: generate_text(5, 50),
    }
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = docs_df.union(
        create_small_dataframe(
            spark,
            [(key, text, "en", "src0", len(text)) for key, text in texts.items()],
            docs_df.schema,
        )
    )
    remaining_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        remaining_by_stage.append(collect_by_id(docs_df.filter("doc_id < 0")))
    assert [sorted(rows, reverse=True) for rows in remaining_by_stage] == [
        [-2, -3, -4, -5, -6],
        [-3, -4, -5, -6],
        [-3, -5, -6],
        [-3, -5, -6],
    ]
    assert {key: row.text for key, row in remaining_by_stage[-1].items()} == {
        -3: texts[-3],
        -5: f"<EMAIL> {generate_text(4, 50)}",
        -6: texts[-6],
    }

    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs_df, data_dir).collect()
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    input_word_count = sum(len(row.text.split()) for row in docs_df.collect())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * input_word_count, rel=0.005
    )


def test_cli_writes_query_output(spark, data_dirs, tmp_path):
    main(
        [
            "chat_windows",
            "--data",
            data_dirs["small"],
            "--output",
            str(tmp_path / "windows.parquet"),
        ]
    )
    expected_conv_ids = {
        row["conv_id"] for row in stored(data_dirs["small"], "conversations")
    }
    assert {row["conv_id"] for row in stored(tmp_path, "windows")} == expected_conv_ids

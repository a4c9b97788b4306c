import os
import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from rooftree.llm import queries
from rooftree.llm.entities import spans_to_edits, find_entity_spans
from rooftree.llm.expressions import apply_text_edits
from rooftree.llm.token_counts import PRE_TOKEN_PATTERN, TokenCounter
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, documents, generate_text, read_stored_texts

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def whole_count():
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=TokenCounter.from_file().ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


def edit(spark, counter, counts_df, edits):
    edits_df = create_small_dataframe(
        spark, edits.items(), f"doc_id long, edits {EDITS_TYPE}"
    )
    return counter.edit(counts_df.join(edits_df, "doc_id", "left"), col("edits")).drop(
        "edits"
    )


def test_token_counts_match_full_text_encoding(spark, corpus_dir, whole_count):
    texts = read_stored_texts(corpus_dir)
    result = collect_by_id(queries.token_counts(spark, corpus_dir))
    redaction = apply_text_edits(col("text"), spans_to_edits(find_entity_spans("text")))
    redacted = dict(documents(spark, texts).select("doc_id", redaction).collect())
    assert {doc_id: row[1:3] for doc_id, row in result.items()} == {
        doc_id: (whole_count(text), whole_count(redacted[doc_id]))
        for doc_id, text in texts.items()
    }
    assert all(
        (row.encoded_chars > 0) == (redacted[doc_id] != texts[doc_id])
        for doc_id, row in result.items()
    )


def test_materialized_trees_stay_correct_across_successive_edits(spark, whole_count):
    rng = random.Random(4)
    counter = TokenCounter.from_file(segment_chars=4)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "the",
        "ing",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        "é",
        "😀",
        " ",
        "\x1c",
    ]
    texts = {n: "".join(rng.choices(parts, k=rng.randrange(60))) for n in range(300)}
    counts_df = counter.count(documents(spark, texts))
    for _ in range(3):
        edits = {}
        for doc_id, text in texts.items():
            offsets = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(9)))
            )
            edits[doc_id] = [
                (
                    start,
                    rng.choice([start, end]),
                    "".join(rng.choices(parts, k=rng.choice([0, 1, 2, 20]))),
                )
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = materialize(edit(spark, counter, counts_df, edits))
        assert {
            doc_id: (row.text, row.n_tokens)
            for doc_id, row in collect_by_id(counts_df).items()
        } == {doc_id: (text, whole_count(text)) for doc_id, text in texts.items()}


def test_edit_reencodes_only_nearby_text(spark, whole_count):
    text = generate_text(1, 50_000)
    counter = TokenCounter.from_file()
    [row] = edit(
        spark,
        counter,
        counter.count(documents(spark, {1: text})),
        {1: [(99_000, 99_003, "new")]},
    ).collect()
    assert row.n_tokens == whole_count(f"{text[:99_000]}new{text[99_003:]}")
    assert 0 < row.encoded_chars < 1100


def test_applies_thousands_of_edits_to_one_document(spark, whole_count):
    text = generate_text(2, 100_000)
    counter = TokenCounter.from_file()
    starts = range(0, len(text), 100)
    edits = [(start, start + 9, "<GAP>") for start in starts]
    [row] = edit(
        spark, counter, counter.count(documents(spark, {1: text})), {1: edits}
    ).collect()
    expected = "".join(f"<GAP>{text[start + 9 : start + 100]}" for start in starts)
    assert (row.text, row.n_tokens) == (expected, whole_count(expected))


def test_handles_out_of_range_overlapping_and_null_edits(spark):
    counter = TokenCounter.from_file()
    edits = {
        1: [(-5, 1, "X"), (99, 200, "!")],
        2: [(2, 5, "B"), (0, 4, "A")],
        3: [(None, 2, "X"), None, (0, 1, None), (4, 2, "_")],
        4: None,
        5: [(0, 0, "new")],
    }
    counts_df = counter.count(
        documents(spark, {**dict.fromkeys(edits, "abcdef"), 5: None})
    )
    result = {
        doc_id: row.text
        for doc_id, row in collect_by_id(edit(spark, counter, counts_df, edits)).items()
    }
    assert result == {1: "Xbcdef!", 2: "ABf", 3: "bcd_ef", 4: "abcdef", 5: "new"}

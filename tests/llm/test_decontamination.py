import random

import pytest

from rooftree.llm import queries
from rooftree.llm.decontamination import find_leaks
from rooftree.llm.definitions import BENCHMARK_LEAKS_SQL
from rooftree.runtime.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_multiset, run_sql

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def test_benchmark_leaks_matches_reference_sql(spark, corpus_dir):
    result = queries.benchmark_leaks(spark, corpus_dir).toArrow()
    assert_same_rows(result, run_sql(BENCHMARK_LEAKS_SQL, corpus_dir))
    assert any(result["contaminated"].to_pylist())


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_sketches_have_no_false_negatives_for_partial_leaks(tight_spark, threshold):
    rng = random.Random(11)
    items = {
        n: f"which of the following is {generate_text(n, rng.choice([0, 4, 9, 31, 32, 140]))}"
        for n in range(30)
    }
    texts = {}
    for doc_id in range(300):
        tokens = items[doc_id % 30].split()
        prefix = tokens[: round(len(tokens) * rng.uniform(0.4, 1.1))]
        texts[doc_id] = " ".join(
            [
                generate_text(doc_id + 100, 30),
                *prefix,
                *prefix,
                generate_text(doc_id + 900, 5),
            ]
        )
    expected = {
        (doc_id, item_id, containment): 1
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (containment := len(shingles(text) & shingles(item)) / len(shingles(item)))
        >= threshold
    }
    benchmark_df = create_small_dataframe(tight_spark, items.items(), ITEM_SCHEMA)
    assert (
        collect_multiset(
            find_leaks(documents(tight_spark, texts), benchmark_df, threshold)
        )
        == expected
    )


def test_short_and_unsegmented_items_require_full_match(spark):
    items = {
        1: "Bade kale?",
        2: "zéno",
        3: "fi go hu ka",
        4: "法国的首都是哪里",
        5: "แมวกินปลา",
        6: "?!",
        7: generate_text(1, 9),
    }
    texts = [
        "bade, KALE",
        "mi zéno fi go hu ka le",
        "请问法国的首都是哪里呢",
        "วันนี้แมวกินปลาทู",
        f"mi {items[7]}",
    ]
    texts += ["kale bade mi kale", "zénomi fi go hu", "法国的天气", "?!", None]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_small_dataframe(spark, items.items(), ITEM_SCHEMA),
    )
    assert collect_multiset(leaks_df) == {
        (*pair, 1.0): 1 for pair in [(0, 1), (1, 2), (1, 3), (2, 4), (3, 5), (4, 7)]
    }


def test_detects_reformatted_item_at_end_of_long_document(spark):
    item = generate_text(1, 12)
    docs_df = documents(
        spark,
        {
            1: f"{generate_text(2, 60_000)}\n{item.upper().replace(' ', '! | ')}",
            2: generate_text(3, 100),
        },
    )
    assert collect_multiset(
        find_leaks(
            docs_df,
            create_small_dataframe(
                spark, [(7, item), (7, item), (None, item)], ITEM_SCHEMA
            ),
        )
    ) == {(1, 7, 1.0): 1}

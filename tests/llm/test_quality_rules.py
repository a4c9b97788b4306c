from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from rooftree.llm import queries
from rooftree.llm.quality_rules import (
    Condition,
    DecisionList,
    RuleLearner,
    classify_quality,
)
from rooftree.llm.text_statistics import compute_text_statistics
from rooftree.sources.tables import read_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    read_stored_texts,
    split_words,
)


def reference_statistics(text):
    tokens = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_brute_force(spark, corpus_dir):
    result = collect_by_id(queries.quality_verdicts(spark, corpus_dir))
    expected = {
        doc_id: reference_statistics(text)
        for doc_id, text in read_stored_texts(corpus_dir).items()
    }
    assert {doc_id: row[1:7] for doc_id, row in result.items()} == expected
    assert not any(row.kept and row.base_failed for row in result.values())


def test_learned_rules_generalize_to_holdout_set(spark, data_dirs):
    docs_df, labels_df = (
        read_table(spark, data_dirs["medium"], name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(docs_df, labels_df.filter("doc_id % 3 > 0")).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert (
        predictions_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.96
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(10)
    train_set, test_set = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = (
        RuleLearner()
        .cover(train_set, compute_true_labels(train_set) ^ (rng.random(4000) < 0.02))
        .rules
    )
    rejected = np.any(
        [
            np.all([condition.holds(test_set) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert len(rules) <= 4 and np.mean(rejected == compute_true_labels(test_set)) > 0.98


def test_decision_list_applies_first_matching_rule(spark):
    rules = DecisionList(
        [
            [Condition("n_symbols", True, 1.5), Condition("n_words", False, 30.0)],
            [Condition("n_symbols", True, 0.5)],
        ]
    )
    repeated_ngram = "a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        f"{generate_text(1, 10)} ##",
        f"{generate_text(1, 40)} ##",
        f"{repeated_ngram} {generate_text(1, 40)} {repeated_ngram}",
        f"{repeated_ngram} {generate_text(1, 39)} {repeated_ngram}",
    ]
    predictions_df = rules.apply(
        compute_text_statistics(documents(spark, enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.rule for row in predictions_df.collect()] == [0, None, 1, 2, None, 0]

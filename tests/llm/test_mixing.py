from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from rooftree.llm import queries
from rooftree.llm.mixing import mix_sources, named_weights, cyclic_weights
from rooftree.runtime.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, generate_text, stored, split_words
from tests.support import collect_multiset

SCHEMA = "doc_id long, text string, source string"


def allocate_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_reach_their_capped_targets(spark, corpus_dir):
    result = collect_by_id(queries.source_mix(spark, corpus_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    docs = stored(corpus_dir)
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = allocate_targets(sizes)
    assert len(result) == len(docs)
    for doc in docs:
        row = result[doc["doc_id"]]
        assert (row.size, row.source_size) == (
            len(split_words(doc["text"])),
            sizes[doc["source"]],
        )
        assert row.target == pytest.approx(float(targets[doc["source"]]))
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[doc["source"]] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 128 for source, target in targets.items()
    )


def test_apportions_equal_sized_blocks_by_highest_quotient(spark):
    rows = [(n, generate_text(n, 20 + n % 7), "abcaad-"[n % 7]) for n in range(400)]
    weights = dict(zip("abcd", [531, 243, 227, 9]))
    mix = mix_sources(
        create_small_dataframe(spark, rows, SCHEMA),
        named_weights(weights),
        0.6,
        block_words=2,
        shard_blocks=7,
    )
    seats = mix.seats.orderBy("seat").collect()
    seat_counts = Counter()
    assert len(seats) == round(
        0.6 * sum(len(split_words(text)) for _, text, _ in rows) / 2
    )
    for i, seat in enumerate(seats):
        expected_source = max(
            weights,
            key=lambda source: Fraction(weights[source], 2 * seat_counts[source] + 1),
        )
        assert tuple(seat) == (
            i,
            f"+{expected_source}",
            seat_counts[expected_source],
            i // 7,
        )
        seat_counts[expected_source] += 1
    assert collect_multiset(mix.quotas().filter("shard = 0")) == Counter(
        [(0, "a", 4), (0, "b", 2), (0, "c", 1)]
    )
    assert {
        size for _, size in mix.pieces.groupBy("seat").sum("n_words").collect()
    } == {2}


def test_sampling_is_deterministic_per_seed(spark, tight_spark):
    rows = [(n, generate_text(n, 10), "hot" if n % 3 else None) for n in range(90)]

    def collect_usage(session, rows, seed):
        docs_df = create_small_dataframe(session, rows, SCHEMA)
        return collect_multiset(
            mix_sources(
                docs_df, cyclic_weights([1]), 0.5, block_words=4, seed=seed
            ).usage()
        )

    assert (
        collect_usage(spark, rows, 1)
        == collect_usage(tight_spark, rows[::-1] + rows[:5], 1)
        != collect_usage(spark, rows, 2)
    )


def test_mixed_documents_are_truncated_to_sampled_word_count(spark):
    texts = {n: f" {generate_text(n, 9)}\n" for n in range(10)}
    docs_df = create_small_dataframe(
        spark, [(n, text, "a") for n, text in texts.items()], SCHEMA
    )
    samples_by_epoch = defaultdict(list)
    for row in (
        mix_sources(docs_df, cyclic_weights([1]), 1.45, block_words=5)
        .documents(docs_df)
        .collect()
    ):
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(split_words(row.text)) == row.taken
        )
        samples_by_epoch[row.epoch].append((row.taken, row.text == texts[row.doc_id]))
    assert sorted(samples_by_epoch[0]) == [(9, True)] * 10
    assert sorted(samples_by_epoch[1]) == [(4, False)] + [(9, True)] * 4


def test_deduplicates_by_doc_id_keeping_longest_text(tight_spark):
    rows = [(1, "a b c d", "web")] * 30 + [
        (2, "z", "web"),
        (2, "e f g", "web"),
        (2, None, None),
        (3, "h", "web"),
    ]
    docs_df = create_small_dataframe(tight_spark, rows, SCHEMA)
    mixed_df = mix_sources(docs_df, cyclic_weights([1]), block_words=1).documents(
        docs_df
    )
    assert collect_multiset(mixed_df.select("doc_id", "text", "taken")) == Counter(
        [(1, "a b c d", 4), (2, "e f g", 3), (3, "h", 1)]
    )

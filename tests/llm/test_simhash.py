import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rooftree.llm import queries
from rooftree.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    build_index_masks,
    choose_key_bytes,
)
from rooftree.runtime.session import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_stored_texts,
    split_words,
)
from tests.support import collect_multiset


def reference_fingerprint(text):
    tokens = split_words(text.encode().lower().decode())
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    components = {}
    for root in sorted(fingerprints):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in components:
                components[node] = root
                frontier += [
                    other
                    for other in fingerprints
                    if (fingerprints[node] ^ fingerprints[other]).bit_count()
                    <= max_distance
                ]
    return components


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_stored_texts(corpus_dir).items()
    }
    components = reference_components(fingerprints)
    expected = {
        doc_id: (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert collect_by_id(queries.near_duplicates(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "key_bytes", "tile_rows"),
    [(4, 3, 8), (4, 1, 1024), (4, 4, 64), (2, 4, 16)],
)
def test_grouping_matches_brute_force_for_chains_and_dense_clusters(
    tight_spark, distance, key_bytes, tile_rows
):
    rng = random.Random(9)

    def flip_bits(value, n_bytes):
        return value ^ sum(
            1 << (8 * position + rng.randrange(8))
            for position in rng.sample(range(8), n_bytes)
        )

    values = (
        [0] * 30 + [flip_bits(0, rng.randint(3, 7)) for _ in range(300)] + [2**64 - 1]
    )
    for _ in range(25):
        values.append(flip_bits(values[-1], distance))
    for pair_distance in [distance, distance + 1] * 150:
        values += [base := rng.getrandbits(64), flip_bits(base, pair_distance)]
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    grouped_df = group_fingerprints(
        create_small_dataframe(
            tight_spark, signed_rows, "doc_id long, fingerprint long"
        ),
        distance,
        key_bytes,
        tile_rows,
    )
    assert {
        row.doc_id: row.component_id for row in grouped_df.collect()
    } == reference_components(fingerprints, distance)


def test_key_length_grows_with_corpus_size_to_keep_buckets_small():
    assert [
        choose_key_bytes(n) for n in (0, 10**6, 2**32, 2**32 + 1, 10**11)
    ] == [3, 3, 3, 4, 4]


@pytest.mark.parametrize("key_bytes", [3, 4, 5])
@pytest.mark.parametrize("least_shared", range(1, 9))
def test_every_shared_byte_combination_contains_an_index_mask(least_shared, key_bytes):
    masks = [mask % 2**64 for mask in build_index_masks(least_shared, key_bytes)]
    for positions in combinations(range(8), least_shared):
        assert any(
            mask & ~sum(255 << 8 * position for position in positions) == 0
            for mask in masks
        )


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [(1, first, "a")] * 30 + [
        (1, first, "b"),
        (2, first, "a"),
        (2, second, "a"),
        (3, second, "a"),
    ]
    rows += [(4, None, "a"), (4, None, "a"), (None, third, "a")]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, text_hash string"
    )
    expected = [(1, first, "b"), (2, second, "a"), (4, None, "a"), (None, third, "a")]
    assert collect_multiset(drop_near_duplicates(docs_df)) == dict.fromkeys(expected, 1)

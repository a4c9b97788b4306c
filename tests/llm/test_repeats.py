import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import queries
from rooftree.llm.batches import SLICE_BYTES
from rooftree.llm.prefix_free import PrefixFreeParse
from rooftree.llm.repeats import remove_repeats
from tests.llm.corpus import collect_by_id, documents, generate_text, read_stored_texts
from tests.support import new_session_with_settings

repetitive_bytes = st.lists(
    st.sampled_from(
        [b"\0", b"a", b"b", b"ab" * 9, b"\xff" * 20, b"a long, stock phrase"]
    )
).map(b"".join)


def deduplicate_brute_force(texts, window=50):
    """Return the removed byte ranges and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed = np.zeros(len(data), dtype=bool)
        for start, substring in enumerate(windows):
            if substring in seen:
                removed[start : start + window] = True
        seen.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        result[doc_id] = (
            list(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return result


def outcome(df):
    return {
        doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for doc_id, row in collect_by_id(df).items()
    }


@given(st.lists(repetitive_bytes, max_size=5), st.integers(16, 60))
@settings(deadline=None, derandomize=True, database=None)
def test_prefix_free_parse_sorts_all_windows(texts, depth):
    texts, parse = [*texts, b"a long, stock phrase" * 4], PrefixFreeParse(depth)
    [(occurrences, _)] = parse.occurrences(np.arange(len(texts)), pa.array(texts))
    substrings = [
        texts[row["doc_id"]][row["start"] :][: int(row["windows"]) + depth - 1]
        for row in occurrences
    ]
    indices, offsets, differs_from_previous = parse.corpus_order(
        pa.array(substrings), occurrences["lead"].astype(int)
    )
    windows = [
        substrings[index][start : start + depth]
        for index, start in zip(indices, offsets)
    ]
    assert windows == sorted(
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )
    assert differs_from_previous.tolist() == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]


def test_repeated_passages_query_matches_brute_force(spark, corpus_dir):
    texts = read_stored_texts(corpus_dir)
    expected = {
        doc_id: (
            doc_id,
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(deduplicated),
            len(removed_ranges),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (removed_ranges, deduplicated) in deduplicate_brute_force(
            texts
        ).items()
    }
    assert collect_by_id(queries.repeated_passages(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("window", "trigger_rows", "batch_rows"),
    [(50, 20_000, 1000), (50, 25, 7), (17, 25, 1)],
)
def test_deduplicates_fragments_near_window_length_with_skewed_triggers(
    spark, window, trigger_rows, batch_rows
):
    rng = random.Random(window)
    shared_text = generate_text(5, 25)

    def make_fragment():
        return shared_text[rng.randrange(100) :][
            : window + rng.randint(-8, 6)
        ] + generate_text(rng.random(), rng.randrange(3))

    texts = {
        rng.randint(-(2**62), 2**62): "".join(
            make_fragment() for _ in range(rng.randrange(5))
        )
        for _ in range(200)
    }
    session = new_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    )
    assert outcome(
        remove_repeats(documents(session, texts), window, trigger_rows)
    ) == deduplicate_brute_force(texts, window)


def test_detects_repeats_across_slice_boundaries(spark):
    long_text = random.Random(6).randbytes(SLICE_BYTES // 2 + 500).hex()
    boundary_texts = {
        offset: long_text[SLICE_BYTES - offset :][:50] for offset in range(1, 51)
    }
    result = outcome(
        remove_repeats(
            documents(spark, {0: long_text, **boundary_texts, 99: long_text[:49]})
        )
    )
    assert result == {
        0: ([], long_text.encode()),
        **dict.fromkeys(boundary_texts, ([(0, 50)], b"")),
        99: ([], long_text[:49].encode()),
    }

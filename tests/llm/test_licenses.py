import re

import pytest

from rooftree.llm import queries
from rooftree.llm.licenses import LicenseIndex, LicenseNotice
from tests.llm.corpus import collect_by_id, documents, read_stored_texts
from tests.support import collect_multiset

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_license_family_phrases_match_brute_force_search(spark, corpus_dir):
    result = collect_by_id(queries.license_scan(spark, corpus_dir))
    texts = read_stored_texts(corpus_dir)
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts, labels, row = (
            [start for start, _ in matches],
            {label for _, label in matches},
            result[doc_id],
        )
        expected = (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(labels)),
        )
        assert row[1:6] == expected
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert any(row.labels != row.base_labels for row in result.values())


def test_fuzzy_notice_matching_requires_key_phrases(spark):
    texts = {
        1: "x y. Licensed under the Apache License, Version 2.0.",
        2: "Licensed to you under the terms of Apache License (the) version 2.0",
        3: "Licensed under the Apache License, Version 1.1",
        4: "Licensed under the License Apache, Version 2.0",
        5: "Apache License a b c d e f g version 2.0",
        6: "under the GNU General Public License, version 3",
    }
    matches_df = LicenseIndex.build(documents(spark, texts)).matches()
    scores = {
        (row.doc_id, row.label, row.position): row.score for row in matches_df.collect()
    }
    assert scores.keys() == {
        (1, "apache-2.0", 5),
        (2, "apache-2.0", 7),
        (6, "gpl", 3),
        (6, "gpl-3.0", 2),
    }
    assert 0.5 < scores[2, "apache-2.0", 7] < scores[1, "apache-2.0", 5] == 1


def test_words_are_weighted_by_idf(spark):
    texts = {1: "common key", 2: "key rare", **dict.fromkeys(range(3, 40), "common")}
    index = LicenseIndex.build(
        documents(spark, texts), [LicenseNotice("own", "common [key] rare")]
    )
    assert index.idf["common"] < index.idf["key"] < index.idf["rare"]
    assert list(collect_multiset(index.matches(least_score=0.7).select("doc_id"))) == [
        (2,)
    ]


def test_matches_every_occurrence_of_repeated_notice(spark):
    assert (
        LicenseIndex.build(documents(spark, {1: "cc by " * 20_000})).matches().count()
        == 20_000
    )


def test_rejects_notice_without_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseNotice("own", "no brackets here")

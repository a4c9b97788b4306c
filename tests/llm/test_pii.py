"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from rooftree.llm import queries
from rooftree.llm.entities import find_entity_spans
from rooftree.llm.pii import PatternBootstrapper
from rooftree.runtime.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, documents, generate_text, read_stored_texts
from tests.support import collect_multiset


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0])
    ]


def test_personal_data_query_matches_reference_regexes(spark, corpus_dir):
    result = collect_by_id(queries.personal_data(spark, corpus_dir))
    texts = read_stored_texts(corpus_dir)
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert result[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(result[doc_id].spans.split(","))


def test_optimized_regexes_match_reference_on_random_text(spark):
    rng = random.Random(8)
    parts = [
        *"01259..  -+@_(a)é😀\n",
        "255",
        "256",
        "1.2",
        "4111111111111111",
        "x@y.z",
        "+49 30 ",
    ]
    texts = {n: "".join(rng.choices(parts, k=40 if n else 40_000)) for n in range(1500)}
    for doc_id, spans in (
        documents(spark, texts).select("doc_id", find_entity_spans("text")).collect()
    ):
        assert [(span.kind, span.start, span.end) for span in spans] == reference_spans(
            texts[doc_id]
        )


def test_bootstrapping_discovers_new_identifiers_and_patterns_from_seeds(tight_spark):
    lines = [f"call +1 202 555 01{n:02}" for n in range(40)]
    lines += [f"{cue} 555-02{n:02}" for n in range(9) for cue in ("call", "pager")]
    lines += ["pager (202) 555-0399", "555-0201", "invoice 555-0400", "call 12"]
    texts = {
        n: f"{generate_text(n, 9)} {line} {generate_text(-n, 9)}"
        for n, line in enumerate(lines)
    }
    docs_df = documents(tight_spark, texts)

    def collect_non_seed_entities(extraction):
        return [
            (span.kind, texts[span.doc_id][span.start : span.end])
            for span in extraction.spans.filter("NOT seed").collect()
        ]

    first_pass_entities = [
        ("phone", f"555-02{n:02}") for n in [*range(9), *range(9), 1]
    ]
    assert sorted(
        collect_non_seed_entities(PatternBootstrapper(iterations=1).extract(docs_df))
    ) == sorted(first_pass_entities)
    extraction = PatternBootstrapper().extract(docs_df)
    assert sorted(collect_non_seed_entities(extraction)) == sorted(
        [*first_pass_entities, ("phone", "(202) 555-0399")]
    )
    assert {row.pattern for row in extraction.patterns.collect()} == {
        "call <number>",
        "pager <number>",
    }


def test_only_known_entities_of_other_kinds_count_as_negative_matches(spark):
    lines = [f"call +1 202 555 01{n:02}" for n in range(40)] + [
        f"call 555-02{n:02}" for n in range(30)
    ]
    lines += [
        f"see {value}"
        for n in range(10)
        for value in (f"+1 303 555 01{n:02}", f"10.0.0.{n}")
    ] + ["see 555-0400"]
    docs_df = documents(
        spark,
        {
            n: f"{generate_text(n, 9)} {line} {generate_text(-n, 9)}"
            for n, line in enumerate(lines)
        },
    )
    non_seed_df = (
        PatternBootstrapper()
        .extract(docs_df)
        .spans.filter("NOT seed")
        .select("doc_id", "kind")
    )
    assert collect_multiset(non_seed_df) == {
        (doc_id, "phone"): 1 for doc_id in range(40, 70)
    }


def test_common_word_is_not_learned_as_pattern(spark):
    texts = {
        n: f"the {generate_text(n, 1)} the 10.0.0.{n} {generate_text(-n, 5)}"
        for n in range(60)
    } | {99: "and the 12345678 too"}
    assert (
        PatternBootstrapper()
        .extract(documents(spark, texts))
        .spans.filter("NOT seed")
        .collect()
        == []
    )


def test_redaction_replaces_only_detected_spans(spark):
    expected = {
        (1, "😀 ann@example.org, 10.0.0.1!"): "😀 <EMAIL>, <IP>!",
        (
            2,
            'token = "0123456789abcdef0123" 4111 1111 1111 1111',
        ): 'token = "<SECRET>" <CARD>',
        (3, "ann@10.0.0.1.org and +1 20.20.55.50 143."): "<EMAIL> and <PHONE>.",
        (4, "é10.0.0.2 " * 9000): "é<IP> " * 9000,
        (5, "version 2.0 of 1999"): "version 2.0 of 1999",
        (6, None): None,
        (None, "bob@example.org"): "<EMAIL>",
    }
    docs_df = documents(spark, list(expected))
    redacted_df = PatternBootstrapper().extract(docs_df).redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert {row.doc_id: row.text for row in redacted_df.collect()} == {
        key[0]: text for key, text in expected.items()
    }


def test_documents_with_duplicate_ids_are_redacted_independently(spark):
    # The email addresses are synthetic.
    texts = [
        "ann@example.org wrote this",
        "write to bob@example.org",
        "nothing personal stands here",
        None,
    ]
    docs_df = create_small_dataframe(
        spark,
        [(1, text, "own") for text in texts * 2],
        "doc_id long, text string, text_hash string",
    )
    redacted_texts = ["<EMAIL> wrote this", "write to <EMAIL>", *texts[2:]]
    assert collect_multiset(PatternBootstrapper().extract(docs_df).redact(docs_df)) == {
        (1, text, "own"): 2 for text in redacted_texts
    }

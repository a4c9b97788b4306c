"""License notice detection using a positional index of license terms.

A single pass over the texts records the positions of all terms used in any notice. Each notice is then looked up by
its anchor: the key phrase term with the highest inverse document frequency (IDF). Around each hit, the document's
postings are intersected with the notice's by relative position, and the notice's key phrases are verified. Every true
match contains the anchor, so the lookup has no false negatives.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    col,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from rooftree.llm.expressions import total, extract_words
from rooftree.llm.frames import select_texts_with_id, create_literal_table
from rooftree.runtime.scratch import materialize

# Matches runs of any characters except ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTINGS_DDL = "array<struct<offset: int, term: string, weight: double>>"
_ENTRY_FIELDS = (
    f"anchor: string, label: string, postings: {_POSTINGS_DDL}, "
    f"phrases: array<struct<slack: int, postings: {_POSTINGS_DDL}>>"
)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class LicenseNotice:
    """The standard wording of a license notice. Key phrases are enclosed in square brackets and must match word for word."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"The notice for {self.label} needs key phrases, each with a word"
            )

    @property
    def terms(self) -> list[str]:
        return _tokenize(self.wording)

    @property
    def key_phrases(self) -> list[range]:
        """The token positions of each key phrase."""
        return [
            range(
                len(_tokenize(self.wording[: phrase.start()])),
                len(_tokenize(self.wording[: phrase.end()])),
            )
            for phrase in re.finditer(r"\[.*?]", self.wording)
        ]


# Phrases that identify a license family regardless of context.
FAMILY_NOTICES = (
    LicenseNotice("cc-by", "[CC BY]"),
    LicenseNotice("gpl", "[General Public License]"),
    LicenseNotice("reserved", "[All rights reserved]"),
)
# Standard notices for common licenses, labeled with their SPDX identifiers.
SPECIFIC_NOTICES = (
    LicenseNotice(
        "agpl-3.0", "under the [GNU Affero General Public License], [version 3]"
    ),
    LicenseNotice("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseNotice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    LicenseNotice("cc-by-4.0", "under [CC BY 4.0]"),
    LicenseNotice(
        "cc-by-4.0", "under a [Creative Commons Attribution 4.0] International License"
    ),
    LicenseNotice("cc-by-nc-4.0", "under [CC BY-NC 4.0]"),
    LicenseNotice("cc-by-nd-4.0", "under [CC BY-ND 4.0]"),
    LicenseNotice("cc-by-sa-4.0", "under [CC BY-SA 4.0]"),
    LicenseNotice("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseNotice("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    LicenseNotice(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseNotice("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    LicenseNotice(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseNotice("lgpl", "under the [GNU Lesser General Public License]"),
    LicenseNotice("mit", "under the [MIT License]"),
    LicenseNotice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy",
    ),
    LicenseNotice(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseNotice(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)


@dataclass(frozen=True)
class LicenseIndex:
    """Positional index of license terms. `documents` holds `doc_id`, `n_words` and `postings` (position, term)."""

    documents: DataFrame
    notices: Sequence[LicenseNotice]
    idf: Mapping[str, float]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        notices: Sequence[LicenseNotice] = FAMILY_NOTICES + SPECIFIC_NOTICES,
    ) -> "LicenseIndex":
        """Index every row with a non-null `doc_id`. Only ASCII letters are lowercased, and positions are zero-based."""
        vocabulary = sorted({term for notice in notices for term in notice.terms})

        def to_posting(word: Column, position: Column) -> Column:
            term = translate(word, string.ascii_uppercase, string.ascii_lowercase)
            # `lower` also folds non-ASCII letters, but is much faster than `translate`, so use it as a prefilter.
            in_vocabulary = lower(word).isin([term.lower() for term in vocabulary])
            return when(in_vocabulary, _posting(position, term))

        tokenized = select_texts_with_id(docs).select(
            "doc_id", extract_words("text", _WORD_PATTERN).alias("words")
        )
        postings = array_compact(transform("words", to_posting)).alias("postings")
        documents = materialize(
            tokenized.select(
                "doc_id", size("words").cast("long").alias("n_words"), postings
            )
        )

        terms = documents.select(explode(array_distinct("postings.term")).alias("term"))
        doc_frequency = dict(
            terms.filter(col("term").isin(vocabulary)).groupBy("term").count().collect()
        )
        n_documents = documents.count()
        idf = {
            term: 1 + math.log((1 + n_documents) / (1 + doc_frequency.get(term, 0)))
            for term in vocabulary
        }
        return cls(documents, notices, idf)

    def matches(self, least_score: float = 0.5, slack: int = 3) -> DataFrame:
        """Return one row per notice match: `doc_id`, `label`, the `position` of its first key phrase, and `score`.

        The score is the IDF-weighted fraction of the notice's terms found within `slack` words of their expected
        positions. Overlapping matches are all returned; duplicate input rows produce no extra matches.
        """
        entries = [self._entry(notice, slack) for notice in self.notices]
        window_radius = max(len(notice.terms) for notice in self.notices) + slack
        postings = col("postings")

        def to_anchor_hit(posting: Column, index: Column) -> Column:
            indices = sequence(
                greatest(index - window_radius, lit(0)),
                least(index + window_radius, size(postings) - 1),
            )
            nearby = transform(indices, lambda i: postings[i])
            hit = struct(
                posting.term.alias("anchor"),
                posting.position.alias("at"),
                nearby.alias("nearby"),
            )
            return when(posting.term.isin([entry["anchor"] for entry in entries]), hit)

        def has_posting(expected: Column, shift: Column) -> Column:
            return array_contains(
                "nearby", _posting(col("at") + expected.offset + shift, expected.term)
            )

        def find_phrase_start(phrase: Column) -> Column:
            allowed_shifts = sequence(-phrase.slack, phrase.slack)
            matching_shifts = F.filter(
                allowed_shifts,
                lambda shift: forall(phrase.postings, lambda p: has_posting(p, shift)),
            )
            return (
                col("at") + phrase.postings[0].offset + get(matching_shifts, 0)
            ).cast("long")

        shifts = lit(sorted(range(-slack, slack + 1), key=abs))
        matched_postings = F.filter(
            postings, lambda p: exists(shifts, lambda shift: has_posting(p, shift))
        )
        score = total(matched_postings["weight"], "double") / total(
            postings["weight"], "double"
        )
        hits = self.documents.select(
            "doc_id", inline(array_compact(transform(postings, to_anchor_hit)))
        )
        return (
            hits.join(
                broadcast(
                    create_literal_table(hits.sparkSession, entries, _ENTRY_FIELDS)
                ),
                "anchor",
            )
            .filter(
                forall("phrases", lambda phrase: find_phrase_start(phrase).isNotNull())
            )
            .groupBy(
                "doc_id",
                "label",
                find_phrase_start(col("phrases")[0]).alias("position"),
            )
            .agg(F.max(score).alias("score"))
            .filter(col("score") >= least_score)
        )

    def _entry(self, notice: LicenseNotice, slack: int) -> dict:
        """Build a notice's lookup entry: its postings and key phrases, with offsets relative to the anchor term."""
        terms = notice.terms
        anchor_pos = max(
            (pos for phrase in notice.key_phrases for pos in phrase),
            key=lambda pos: self.idf[terms[pos]],
        )

        def build_postings(positions: range) -> list[dict]:
            return [
                {
                    "offset": pos - anchor_pos,
                    "term": terms[pos],
                    "weight": self.idf[terms[pos]],
                }
                for pos in positions
            ]

        return {
            "anchor": terms[anchor_pos],
            "label": notice.label,
            "postings": build_postings(range(len(terms))),
            "phrases": [
                {
                    "slack": 0 if anchor_pos in phrase else slack,
                    "postings": build_postings(phrase),
                }
                for phrase in notice.key_phrases
            ],
        }


def _posting(position: Column, term: Column) -> Column:
    return struct(position.alias("position"), term.alias("term"))

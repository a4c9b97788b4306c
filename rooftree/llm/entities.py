"""Pattern-based PII detection using Spark's built-in regex functions.

Spans use zero-based code point offsets with an exclusive end. The patterns avoid backtracking and match only from the
start of a run, so they take linear time and little stack space on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from rooftree.llm.expressions import (
    count_of,
    let,
    null_to_empty,
    prefix_scan,
    total,
    extract_words,
)


@dataclass(frozen=True)
class Recognizer:
    """Finds the leftmost, non-overlapping matches of `pattern` and keeps those that pass `valid`.

    `clue` is a cheap prefilter that must be true for any text containing a match.
    """

    kind: str
    pattern: str
    clue: Callable[[Column], Column]
    valid: Callable[[Column], Column] = isnotnull

    def spans(self, text: Column) -> Column:
        """Return an array of (`start`, `end`, `kind`, `value`) structs, deriving offsets from match and gap lengths."""

        def locate_matches(matches: Column) -> Column:
            def build_span(ends: Column, value: Column, index: Column) -> Column:
                start = ends[index + 1] - length(value)
                end = ends[index + 1]
                kind = lit(self.kind).alias("kind")
                return struct(
                    start.alias("start"), end.alias("end"), kind, value.alias("value")
                )

            lengths = zip_with(
                split(text, self.pattern),
                matches,
                lambda gap, value: length(gap) + length(value),
            )
            candidates = let(
                prefix_scan(lengths),
                lambda ends: transform(
                    matches, lambda value, i: build_span(ends, value, i)
                ),
            )
            return when(
                size(matches) > 0,
                F.filter(candidates, lambda span: self.valid(span.value)),
            )

        return coalesce(
            when(
                self.clue(text), let(extract_words(text, self.pattern), locate_matches)
            ),
            array(),
        )


def has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return (
            when(index % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    checksum = total(transform(reverse(extract_words(value, "[0-9]")), luhn_term))
    return count_of(value, "[0-9]").between(13, 19) & (checksum % 10 == 0)


PII_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
    ),
    Recognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", has_digit, _is_ip
    ),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", has_digit, _is_card),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: count_of(value, "[0-9]").between(9, 15),
    ),
)
# Matches a long quoted value assigned to a name ending in key, password, secret or token.
SECRET_RECOGNIZER = Recognizer(
    "secret",
    r"""(?<=["'])(?<=(?i:key|password|secret|token)\x20?=\x20?["'])[A-Za-z0-9_+/-]{16,}+(?=["'])""",
    lambda text: text.contains("="),
    has_digit,
)


def find_entity_spans(
    text: Column | str, recognizers: Sequence[Recognizer] = PII_RECOGNIZERS
) -> Column:
    """Concatenate the spans from all recognizers, in recognizer order. Spans of different kinds may overlap."""
    return concat(
        *(recognizer.spans(null_to_empty(text)) for recognizer in recognizers)
    )


def placeholder(span: Column) -> Column:
    return concat(lit("<"), upper(span.kind), lit(">"))


def spans_to_edits(
    spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Convert spans to sorted replacement edits, trimming each span to the part not covered by earlier spans."""

    def build_edits(sorted_spans: Column, max_ends: Column) -> Column:
        trimmed = transform(
            sorted_spans,
            lambda span, i: span.withField("start", greatest(span.start, max_ends[i])),
        )
        return transform(
            F.filter(trimmed, lambda span: span.start < span.end),
            lambda span: struct(
                span.start.alias("start"),
                span.end.alias("end"),
                replacement(span).alias("replacement"),
            ),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: build_edits(sorted_spans, max_ends),
        ),
    )

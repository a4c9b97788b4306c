"""Column expressions for text and word arrays, using only Spark's built-in functions."""

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Returns the substring for the code point range [start, end), clamped to the bounds of the text.
SubstringFn = Callable[[Column, Column], Column]

_CHUNK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_of(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array 0, step, 2 * step, ..., up to but excluding `stop`."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `width` words. Return an empty array if there are too few words."""
    return let(
        words,
        lambda tokens: transform(
            index_range(size(tokens) - width + 1),
            lambda start: combine(*(tokens[start + k] for k in range(width))),
        ),
    )


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the n + 1 prefix aggregates of n values, starting from 0. Computes prefix sums by default.

    Results are appended in chunks because each append copies the array.
    """

    def scan_chunk(prefixes: Column, chunk: Column) -> Column:
        chunk_prefixes = aggregate(
            chunk,
            array(element_at(prefixes, -1)),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )
        return concat(prefixes, F.slice(chunk_prefixes, 2, _CHUNK_SIZE))

    return let(
        values,
        lambda bound_values: aggregate(
            index_range(size(bound_values), _CHUNK_SIZE),
            array(lit(0)).cast("array<bigint>"),
            lambda prefixes, start: scan_chunk(
                prefixes, F.slice(bound_values, start + 1, _CHUNK_SIZE)
            ),
        ),
    )


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call `body` with a substring function whose cost depends only on the length of the substring.

    Spark's `substring` scans from the start of the text, so many calls on a long text would take quadratic time.
    """

    def substring(chunks: Column, start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        chunk_indices = sequence(
            (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
        )
        joined_chunks = array_join(
            transform(chunk_indices, lambda i: get(chunks, i)), ""
        )
        return joined_chunks.substr(
            (start % _CHUNK_SIZE + 1).cast("int"), (end - start).cast("int")
        )

    return let(
        extract_words(text, f"(?s).{{1,{_CHUNK_SIZE}}}"),
        lambda chunks: body(partial(substring, chunks)),
    )


def apply_text_edits(text: Column, edits: Column) -> Column:
    """Apply (`start`, `end`, `replacement`) edits to the text. Edits must be sorted and non-overlapping."""

    def apply_edits(bound_edits: Column, substring: SubstringFn) -> Column:
        def build_segment(edit: Column, index: Column) -> Column:
            return concat(
                substring(zeroifnull(get(bound_edits, index - 1).end), edit.start),
                edit.replacement,
            )

        suffix = substring(element_at(bound_edits, -1).end, length(text))
        return concat(array_join(transform(bound_edits, build_segment), ""), suffix)

    return let(
        edits,
        lambda bound_edits: when(
            size(bound_edits) > 0,
            with_fast_substring(text, partial(apply_edits, bound_edits)),
        ).otherwise(text),
    )

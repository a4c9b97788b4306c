"""Per-document text statistics for quality filtering, computed in one pass without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rooftree.llm.expressions import (
    WORD_PATTERN,
    count_of,
    let,
    null_to_empty,
    shingles,
    total,
    extract_words,
)

REPEAT_WINDOW = 5


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return one row per input row, with its `doc_id` and the following counts (all 0 for null or empty text):

    `n_words`; `word_chars`, the code points in words; `n_symbols`, the characters among `#*$%&|<>`; `n_dup_lines`,
    the lines with a word that duplicate an earlier line; `n_repeat_words`, the words in five-word windows that occur
    more than once; `n_lines`, the lines with a word; `n_distinct_words`; `n_capitals`; and `n_non_letters` in words.
    """
    text = null_to_empty("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id",
        text.alias("text"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_of(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            shingles(words, REPEAT_WINDOW, xxhash64), _count_words_in_repeats
        ),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": count_of(text, r"\p{Lu}"),
        "n_non_letters": count_of(text, r"[^\p{L}\p{M}\s]"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words in repeated windows, counting overlaps once. Repeats are found by sorting the 64-bit hashes."""

    def find_repeat_starts(ordered: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return (get(ordered, index - 1).hash == window.hash) | (
                get(ordered, index + 1).hash == window.hash
            )

        return sort_array(F.filter(ordered, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
        )

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_repeat_starts), count_covered_words)
    )

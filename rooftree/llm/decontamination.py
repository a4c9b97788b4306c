"""Detect short benchmark items in long documents using MinHash containment search.

Jaccard similarity is unsuitable because an item is only a tiny fraction of the document that leaks it. Instead, only
the items are sketched, using their smallest shingle hashes, and each document probes the sketches with all of its
hashes. Items are bucketed by size, and each bucket's sketch size exceeds the number of shingles that can be missing
from a match of its largest item. This guarantees no false negatives. The few resulting candidates are then verified
against the exact shingle text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    log2,
    lower,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rooftree.llm.expressions import let, shingles, extract_words
from rooftree.llm.frames import select_texts_with_id
from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
# Case and punctuation are ignored, so that reformatting doesn't hide a leak.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Extra hashes per sketch beyond those allowed to be missing, so a single common phrase doesn't produce a candidate.
_EXTRA_SKETCH_HASHES = 3


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find pairs where a document contains at least `threshold` of an item's distinct `width`-word shingles.

    `items` must have `item_id` and `text` columns. The result has `doc_id`, `item_id` and the exact `containment`.
    An item with fewer than `width` words is a single shingle that must match in full. Texts with no words never match.
    Rows with the same id are treated as one text with the union of their shingles. Rows with a null id are dropped.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width positive"
        )
    texts = select_texts_with_id(docs)
    item_shingles = materialize(
        items.dropna(subset="item_id")
        .select("item_id", inline(_item_shingles(width)))
        .distinct()
    )
    widths = sorted(
        row.width for row in item_shingles.select("width").distinct().collect()
    ) or [width]
    candidates = materialize(
        _find_candidates(
            texts, materialize(_build_sketches(item_shingles, threshold)), widths
        )
    )
    scored_pairs = _compute_containment(
        candidates, texts, item_shingles.select("item_id", "shingle"), widths
    )
    return scored_pairs.filter(col("containment") >= threshold)


def drop_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    contaminated_ids = materialize(
        find_leaks(docs, items, threshold, width).select("doc_id").distinct()
    )
    return lookup_join(docs, contaminated_ids, ["doc_id"], "left_anti")


def _tokenize() -> Column:
    return extract_words(
        regexp_replace(lower("text"), f"[{_UNSPACED_SCRIPT_RANGES}]", " $0 "),
        _WORD_PATTERN,
    )


def _item_shingles(width: int) -> Column:
    def build_shingles(words: Column) -> Column:
        short_cases = (
            when(F.size(words) == size, shingles(words, size, _shingle_struct))
            for size in range(1, width)
        )
        return coalesce(*short_cases, shingles(words, width, _shingle_struct))

    return let(_tokenize(), build_shingles)


def _shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    return let(
        _tokenize(),
        lambda words: concat(*(shingles(words, width, combine) for width in widths)),
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingle_struct(*words: Column) -> Column:
    width = lit(len(words))
    return struct(
        _join_words(*words).alias("shingle"),
        xxhash64(*words).alias("hash"),
        width.alias("width"),
    )


def _build_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `hash` in each item's sketch, with `least_hits`, the minimum sketch matches for a leak.

    Shingles shared between items are ranked last. Otherwise, a prompt common to thousands of items would pair all of
    them with every document that contains it.
    """
    shared_hashes = (
        item_shingles.groupBy("hash")
        .agg(count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    ranked_hashes = sort_array(collect_set(struct(zeroifnull("sharers"), "hash")))[
        "hash"
    ]
    items = (
        lookup_join(item_shingles, shared_hashes, ["hash"], "left")
        .groupBy("item_id")
        .agg(count("*").alias("n_shingles"), ranked_hashes.alias("hashes"))
    )

    def max_missing_shingles(size: Column) -> Column:
        return ceil(size * (1 - threshold)).cast("int")

    size_bucket = F.pow(2, ceil(log2("n_shingles")))
    sketch = F.slice(
        "hashes", 1, max_missing_shingles(size_bucket) + _EXTRA_SKETCH_HASHES
    )
    min_hits = F.size(sketch) - max_missing_shingles(col("n_shingles"))
    return items.select(
        "item_id",
        "n_shingles",
        min_hits.alias("least_hits"),
        explode(sketch).alias("hash"),
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    doc_hashes = texts.select(
        "doc_id", explode(array_distinct(_shingles(widths, xxhash64))).alias("hash")
    )
    hits = (
        lookup_join(doc_hashes, sketches, ["hash"])
        .groupBy("doc_id", "item_id", "n_shingles", "least_hits")
        .count()
    )
    return hits.filter(col("count") >= col("least_hits")).select(
        "doc_id", "item_id", "n_shingles"
    )


def _compute_containment(
    candidates: DataFrame,
    texts: DataFrame,
    item_shingles: DataFrame,
    widths: Sequence[int],
) -> DataFrame:
    candidate_docs = lookup_join(
        texts, candidates.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "doc_id", explode(_shingles(widths, _join_words)).alias("shingle")
    )
    doc_shingles = lookup_join(
        doc_shingles,
        item_shingles.select("shingle").distinct(),
        ["shingle"],
        "left_semi",
    )
    pair_shingles = lookup_join(candidates, item_shingles, ["item_id"])
    match_counts = (
        pair_shingles.join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_id", "n_shingles")
        .count()
    )
    return match_counts.select(
        "doc_id", "item_id", (col("count") / col("n_shingles")).alias("containment")
    )

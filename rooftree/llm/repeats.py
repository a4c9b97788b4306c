"""Exact substring deduplication across documents, using a suffix array built with prefix-free parsing.

The full suffix array of the corpus is never materialized. Identical windows share a trigger, so Spark partitions the
parse by trigger and each task sorts its own partition:

1. Parse the texts and shuffle occurrences as fingerprints. A phrase that recurs with the same following bytes is a
   duplicate as a whole, and one whose trigger is in no other text needs no sorting. Repetitive text leaves little else.
2. Join the remaining occurrences to their bytes. Combine the suffix order of their dictionary with that of the parse,
   and in each run of identical windows keep only those from the earliest document.
3. Remove the marked ranges from the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    pmod,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rooftree.llm.batches import (
    reduce_runs,
    pack_records,
    mark_run_starts,
    unpack_records,
)
from rooftree.llm.expressions import let
from rooftree.llm.frames import (
    choose_num_buckets,
    select_texts_with_id,
    materialize_and_release,
)
from rooftree.llm.prefix_free import (
    OCCURRENCE_DTYPE,
    REPEAT,
    UNIQUE,
    PrefixFreeParse,
    classify_occurrences,
)
from rooftree.operators.skew import lookup_join

_TEXT_BYTES_PER_BUCKET = 8 << 20
_SORT_ROWS_PER_BUCKET = 20_000
_RANGES_DDL = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, window: int = 50, trigger_rows: int = 1000
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes` of the UTF-8 text, the maximal `removed` ranges, and the `kept` bytes, which may begin
    or end mid-character. Windows never span documents and are matched against the original input. Whole occurrences
    are compared by 96-bit fingerprint, and everything else byte for byte. A skewed trigger with more than
    `trigger_rows` occurrences to sort is salted across tasks, which does not change the result.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other and have the same
    ranges removed. Rows with a null id are dropped.
    """
    parse = PrefixFreeParse(window)
    texts = select_texts_with_id(docs).withColumn("text", col("text").cast("binary"))
    shared = materialize_and_release(_find_shared_occurrences(texts, parse))
    candidates = materialize_and_release(
        _with_bytes(shared.filter("NOT repeat"), texts)
    )
    known_repeats = shared.filter("repeat").select("doc_id", "start", "end")
    return _remove_ranges(
        texts,
        known_repeats.union(_find_repeated_windows(candidates, parse, trigger_rows)),
    )


def _find_shared_occurrences(texts: DataFrame, parse: PrefixFreeParse) -> DataFrame:
    """Return occurrences with a non-unique trigger. They are packed into one row per batch and bucket to shuffle."""
    n_bytes = texts.agg(zeroifnull(F.sum(length("text")))).first()[0]
    n_buckets = choose_num_buckets(texts.sparkSession, n_bytes, _TEXT_BYTES_PER_BUCKET)

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records, triggers in parse.occurrences(
                batch["doc_id"].to_numpy(), batch["text"]
            ):
                # Only a trigger's representatives must be co-located across batches. Salt the rest to avoid skew.
                salt = np.where(
                    classify_occurrences(records, triggers),
                    0,
                    records["doc_id"] + records["start"],
                ).astype(np.uint64)
                buckets = ((triggers + salt) % n_buckets).astype(
                    np.min_scalar_type(n_buckets)
                )
                order = np.argsort(buckets, kind="stable")
                bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
                packed = pack_records(
                    records.take(order), np.diff(bucket_starts, append=len(order))
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[bucket_starts]].astype(np.int64),
                        "packed": packed,
                    }
                )

    def classify_bucket(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket["packed"].combine_chunks(), OCCURRENCE_DTYPE)
        classify_occurrences(records, records["trigger"])
        records = records[records["state"] != UNIQUE]
        end = records["start"] + records["windows"] + (parse.depth - 1)
        columns = [
            records["doc_id"],
            records["start"],
            end,
            records["lead"].astype(np.int32),
            records["state"] == REPEAT,
        ]
        return pa.table(
            [np.ascontiguousarray(column) for column in columns],
            ["doc_id", "start", "end", "lead", "repeat"],
        )

    bucketed = texts.mapInArrow(partition_occurrences, "bucket long, packed binary")
    return bucketed.groupBy("bucket").applyInArrow(
        classify_bucket, "doc_id long, start int, end int, lead int, repeat boolean"
    )


def _with_bytes(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    doc_spans = occurrences.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "lead")).alias("wanted")
    )

    def extract_bytes(text: Column) -> Column:
        return transform(
            "wanted",
            lambda span: span.withField(
                "bytes", text.substr(span.start + 1, span.end - span.start)
            ),
        )

    rows = texts.join(doc_spans.hint("merge"), "doc_id").select(
        "doc_id", inline(let(col("text"), extract_bytes))
    )
    return rows.filter(length("bytes") == col("end") - col("start")).drop("end")


def _find_repeated_windows(
    candidates: DataFrame, parse: PrefixFreeParse, trigger_rows: int
) -> DataFrame:
    """Return ranges covering the repeated windows. Salted triggers get a second deduplication pass across slices."""
    keyed = candidates.withColumn(
        "trigger", xxhash64(substring("bytes", col("lead") + 1, parse.trigger_bytes))
    )
    slice_counts = keyed.groupBy("trigger").agg(
        ceil(count("*") / trigger_rows).alias("slices")
    )
    sliced = lookup_join(
        keyed,
        materialize_and_release(slice_counts.filter("slices > 1")),
        ["trigger"],
        "left",
    )
    salt = pmod(xxhash64("doc_id", "start"), "slices")
    n_buckets = choose_num_buckets(
        keyed.sparkSession, candidates.count(), _SORT_ROWS_PER_BUCKET
    )
    bucket = pmod(xxhash64("trigger", salt), n_buckets)
    classified = materialize_and_release(
        sliced.select(
            *candidates.columns,
            col("slices").isNotNull().alias("split"),
            bucket.alias("bucket"),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda group: _classify_windows(group, parse),
            "doc_id long, start int, end int, survivor binary",
        )
    )
    unresolved = classified.dropna(subset="survivor")
    first_docs = unresolved.groupBy("survivor").agg(F.min("doc_id").alias("first"))
    duplicates = unresolved.join(first_docs, "survivor").filter("doc_id > first")
    return (
        classified.filter("survivor IS NULL")
        .drop("survivor")
        .union(duplicates.select("doc_id", "start", "end"))
    )


def _classify_windows(bucket: pa.Table, parse: PrefixFreeParse) -> pa.Table:
    doc_ids, starts, leads, is_salted = (
        bucket[name].to_numpy() for name in ("doc_id", "start", "lead", "split")
    )
    strings = bucket["bytes"].combine_chunks()
    occurrence, offset, run_starts = parse.corpus_order(strings, leads)
    is_repeat = doc_ids[occurrence] > reduce_runs(
        np.minimum, doc_ids[occurrence], run_starts
    )

    def build_ranges(
        rows: np.ndarray, first: np.ndarray, last: np.ndarray, unresolved: list
    ) -> pa.Table:
        start = (starts[rows] + first).astype(np.int32)
        end = (starts[rows] + last + parse.depth).astype(np.int32)
        return pa.table(
            {
                "doc_id": doc_ids[rows],
                "start": start,
                "end": end,
                "survivor": pa.array(unresolved, pa.binary()),
            }
        )

    # All windows of an occurrence overlap, so its first and last repeated windows cover those in between.
    first = np.full(len(bucket), parse.depth)
    last = np.full(len(bucket), -1)
    np.minimum.at(first, occurrence[is_repeat], offset[is_repeat])
    np.maximum.at(last, occurrence[is_repeat], offset[is_repeat])
    matched = np.flatnonzero(last >= 0)
    rows, positions = (
        column[~is_repeat & is_salted[occurrence]] for column in (occurrence, offset)
    )
    windows = [
        string[pos : pos + parse.depth]
        for string, pos in zip(strings.take(rows).to_pylist(), positions)
    ]
    return pa.concat_tables(
        [
            build_ranges(matched, first[matched], last[matched], [None] * len(matched)),
            build_ranges(rows, positions, positions, windows),
        ]
    )


def _remove_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    result_type = pa.struct(
        {
            "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            "kept": pa.binary(),
        }
    )

    @arrow_udf(f"struct<removed: {_RANGES_DDL}, kept: binary>")
    def strip_ranges(texts: pa.Array, packed_ranges: pa.Array) -> pa.Array:
        results = [
            (
                _remove_ranges_from_text(text.as_py(), packed.values.to_numpy())
                if packed.is_valid
                else None
            )
            for text, packed in zip(texts, packed_ranges)
        ]
        return pa.array(results, result_type)

    packed_range = shiftleft(col("start").cast("long"), 32) + col("end")
    doc_ranges = ranges.groupBy("doc_id").agg(collect_list(packed_range).alias("marks"))
    joined = texts.join(doc_ranges.hint("merge"), "doc_id", "left")
    return joined.withColumn(
        "cut", strip_ranges(when(col("marks").isNotNull(), col("text")), "marks")
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("cut.removed", array().cast(_RANGES_DDL)).alias("removed"),
        coalesce("cut.kept", "text").alias("kept"),
    )


def _remove_ranges_from_text(text: bytes, packed_ranges: np.ndarray) -> dict:
    """Merge ranges, each packed as start * 2**32 + end, and remove them from the text."""
    starts, ends = np.minimum(np.divmod(np.sort(packed_ranges), 1 << 32), len(text))
    max_ends = np.maximum.accumulate(ends)
    is_new_range = np.append(True, starts[1:] > max_ends[:-1])
    starts, ends = (
        starts[is_new_range].tolist(),
        max_ends[np.roll(is_new_range, -1)].tolist(),
    )
    remaining = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return {
        "removed": [
            {"start": start, "end": end}
            for start, end in zip(starts, ends)
            if start < end
        ],
        "kept": remaining,
    }

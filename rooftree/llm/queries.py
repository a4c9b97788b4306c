"""Queries that run the LLM operators on a data directory's `documents`, `labels`, `benchmark` and `conversations`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from rooftree.llm.chat import format_windows
from rooftree.llm.decontamination import find_leaks
from rooftree.llm.entities import PII_RECOGNIZERS, spans_to_edits, find_entity_spans
from rooftree.llm.licenses import FAMILY_NOTICES, LicenseIndex
from rooftree.llm.mixing import build_standard_mix
from rooftree.llm.pii import PatternBootstrapper
from rooftree.llm.quality_rules import classify_quality
from rooftree.llm.repeats import remove_repeats
from rooftree.llm.simhash import compute_fingerprints, group_fingerprints
from rooftree.llm.token_counts import TokenCounter
from rooftree.llm.toxicity import ToxicityLearner
from rooftree.sources.tables import read_table


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations into windows of at most 1,024 tokens, each with a loss mask."""
    return format_windows(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and top score. The base columns cover phrases naming a license family."""
    index = LicenseIndex.build(read_table(spark, data_dir, "documents"))
    is_base = col("label").isin([notice.label for notice in FAMILY_NOTICES])

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    match_stats = (
        index.matches()
        .groupBy("doc_id")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("position"))).alias("first_word"),
            F.max(when(is_base, col("position"))).alias("last_word"),
            concat_labels(when(is_base, col("label"))).alias("base_labels"),
            concat_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        index.documents.select("doc_id", "n_words")
        .join(match_stats, "doc_id", "left")
        .fillna(defaults)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after PII redaction, and the number of characters re-encoded."""
    counter = TokenCounter.from_file()
    counted = counter.count(read_table(spark, data_dir, "documents")).withColumn(
        "before", col("n_tokens")
    )
    redacted = counter.edit(counted, spans_to_edits(find_entity_spans("text")))
    return redacted.select(
        "doc_id",
        col("before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_redacted"),
        "encoded_chars",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = ToxicityLearner().fit(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the base PII recognizers' matches, plus the `spans` of all matches."""
    docs = read_table(spark, data_dir, "documents")
    bootstrapper = PatternBootstrapper()
    base_kinds = [recognizer.kind for recognizer in PII_RECOGNIZERS]
    rank = array_position(
        lit([recognizer.kind for recognizer in bootstrapper.seeds]), col("kind")
    )
    entry = struct(
        rank, "start", concat_ws(":", "kind", "start", "end").alias("written")
    )

    def concat_spans(entries: Column) -> Column:
        return array_join(sort_array(collect_list(entries))["written"], ",")

    counts = {
        f"n_{kind}": count_if(col("seed") & (col("kind") == kind))
        for kind in base_kinds
    }
    pii_stats = (
        bootstrapper.extract(docs)
        .spans.drop("text_hash")
        .distinct()
        .groupBy("doc_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            concat_spans(when(col("seed") & col("kind").isin(base_kinds), entry)).alias(
                "base"
            ),
            concat_spans(entry).alias("spans"),
        )
    )
    all_docs = (
        docs.select("doc_id")
        .join(pii_stats, "doc_id", "left")
        .fillna(0, list(counts))
        .fillna("", ["base", "spans"])
    )
    return all_docs.select(
        "doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    grouped = group_fingerprints(
        compute_fingerprints(read_table(spark, data_dir, "documents")).drop("text_hash")
    )
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it is kept, and the number of the rule that rejected it."""
    classified = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, number of matching benchmark items and maximum containment."""
    docs = read_table(spark, data_dir, "documents")
    leaks = (
        find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
        )
    )
    defaults = {"contaminated": False, "n_items": 0, "containment": 0.0}
    return docs.select("doc_id").join(leaks, "doc_id", "left").fillna(defaults)

"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and PII redaction.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages handle null, empty
and very long texts, duplicate rows and empty tables, and pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rooftree.llm.decontamination import drop_leaks
from rooftree.llm.frames import materialize_and_release
from rooftree.llm.mixing import build_standard_mix
from rooftree.llm.pii import PatternBootstrapper
from rooftree.llm.simhash import drop_near_duplicates
from rooftree.llm.toxicity import ToxicityLearner
from rooftree.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Documents with no words are kept."""
    return (
        ToxicityLearner()
        .fit(docs, read_table(spark, sf_dir, "labels"))
        .drop_toxic(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id per group. Documents with no words form one group."""
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Documents with no words are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped."""
    return _recompute_n_chars(PatternBootstrapper().extract(docs).redact(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with `epoch`, `shard` and word count `taken`.

    Only documents with an id and at least one word are eligible.
    """
    return _recompute_n_chars(build_standard_mix(docs).documents(docs))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs

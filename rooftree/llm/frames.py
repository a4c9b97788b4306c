"""DataFrame transformations shared by several operators."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from rooftree.llm.expressions import null_to_empty
from rooftree.operators.skew import SLICES_PER_PARTITION, lookup_join
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import get_shuffle_partitions

# Composite key that identifies a text even when several texts share a `doc_id`.
TEXT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, filling null text with "". Rows with a null id can't be referenced and are dropped."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the output of `select_texts_with_id` with `text_hash` added to complete the `TEXT_KEY`."""
    return select_texts_with_id(docs).withColumn("text_hash", xxhash64("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's `TEXT_KEY` and pack its original columns into a `row` struct to avoid name collisions."""
    return docs.select(
        "doc_id",
        xxhash64(null_to_empty("text")).alias("text_hash"),
        struct("*").alias("row"),
    )


def deduplicate_keyed_rows(
    keyed_df: DataFrame, duplicate_keys: DataFrame, *rank_cols: Column
) -> DataFrame:
    """Unpack the output of `pack_keyed_rows`, keeping one row for each key in `duplicate_keys`.

    The row with the highest `rank_cols` is kept, with ties broken by row content. Only rows with duplicate keys are
    shuffled, after map-side partial aggregation.
    """
    keys = duplicate_keys.columns
    n_keys = duplicate_keys.count()
    top_row = max_by("row", struct(*rank_cols, col("row").cast("string"))).alias("row")
    deduplicated = (
        lookup_join(keyed_df, duplicate_keys, keys, "left_semi", n_keys)
        .groupBy(*keys)
        .agg(top_row)
    )
    return (
        lookup_join(keyed_df, duplicate_keys, keys, "left_anti", n_keys)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def create_literal_table(
    spark: SparkSession, records: Sequence[Mapping], fields_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few, possibly nested, parameter records embedded as a literal in the query plan."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(records)), f"array<struct<{fields_ddl}>>"))
    )


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the smallest `doc_id` hashes. Scans `df` twice.

    Rows are prefiltered by hash. Otherwise, every partition would send its own top `limit` rows to a single task.
    """
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        df.filter(normalized_hash * df.count() <= 1.2 * limit + 100)
        .orderBy(normalized_hash, *df.columns)
        .limit(limit)
    )


def choose_num_buckets(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Choose a bucket count that keeps buckets small at any data size and spreads them evenly across partitions."""
    return max(
        total_size // bucket_size + 1,
        SLICES_PER_PARTITION * get_shuffle_partitions(spark),
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately instead of at a later garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    band_col: str,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in `amounts` holding its exclusive prefix sum within the group.

    `band_col` splits the sort order into contiguous ranges so that no task processes a whole group. One window sums
    the rows within a band, and another sums the band totals within a group. Group and band columns must not be null.
    """
    keys = [*group_cols, band_col]
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bands = (
        Window.partitionBy(*group_cols)
        .orderBy(band_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_totals = df.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    band_offsets = band_totals.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_bands)) for name in amounts}
    )
    return df.join(band_offsets.hint("merge"), keys).withColumns(
        {
            name: col(name) + zeroifnull(F.sum(amount).over(preceding_rows))
            for name, amount in amounts.items()
        }
    )

"""Row numbers, lags and ranks for groups that may be too large for a single window partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rooftree.operators.skew import (
    HotKeys,
    find_large_groups,
    lookup_join,
    salted_join,
    repartition_by_keys,
    estimate_partition_count,
)
from rooftree.runtime.scratch import materialize

# Maps each output column to (source column, row offset). A negative offset gives a lead.
Lags = Mapping[str, tuple[str, int]]


def with_global_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a zero-based global row index in ascending order, without a single-partition sort.

    Each range partition is indexed independently. Only per-partition summaries are collected to the driver.
    """
    # A unique id lets partition boundaries split ties. Materializing keeps the id stable across task retries.
    with_ids = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    partitioned = materialize(
        with_ids.repartitionByRange(*order_by, "_serial")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, spark_partition_id().alias("_range"))
        .withColumn(index_column, monotonically_increasing_id())
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min(index_column)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = {
        partition_id: start - first_id
        for (partition_id, _, first_id), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        *df.columns,
        (col(index_column) + expr(f"array({offsets_sql})[_range]")).alias(index_column),
    )


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys,
    lags: Lags,
    row_number_column: str | None = None,
) -> DataFrame:
    """Add lag columns and an optional row number within each group, in ascending order with nulls first.

    Null keys form a group, as in a window. `hot_keys` is defined on a subset of `keys`. Hot groups use a
    distributed sort and a self-join on row index; all other groups use a regular window.
    """
    if not hot_keys:
        return _lag_by_window(df, keys, order_by, lags, row_number_column)
    regular_df, hot_df = hot_keys.split(df)
    return _lag_by_window(
        regular_df, keys, order_by, lags, row_number_column
    ).unionByName(_lag_by_row_index(hot_df, keys, order_by, lags, row_number_column))


def _lag_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lags: Lags,
    row_number_column: str | None,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    new_columns = {
        name: lag(source, offset).over(window)
        for name, (source, offset) in lags.items()
    }
    if row_number_column:
        new_columns[row_number_column] = F.row_number().over(window).cast("long")
    return repartition_by_keys(df, estimate_partition_count(df), *keys).withColumns(
        new_columns
    )


def _lag_by_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lags: Lags,
    row_number_column: str | None,
) -> DataFrame:
    # Structs compare equal even when their fields are null, which makes the joins null-safe.
    indexed = with_global_row_index(df, [*keys, *order_by], "_position").withColumn(
        "_group", struct(*keys)
    )
    result = indexed
    if row_number_column:
        group_starts = indexed.groupBy("_group").agg(F.min("_position").alias("_start"))
        row_number = col("_position") - col("_start") + 1
        result = lookup_join(indexed, group_starts, ["_group"]).withColumn(
            row_number_column, row_number
        )
    for name, (source, offset) in lags.items():
        shifted_position = (col("_position") + offset).alias("_position")
        lagged = indexed.select("_group", shifted_position, col(source).alias(name))
        result = result.join(lagged, ["_group", "_position"], "left")
    return result.drop("_group", "_position", "_start")


def rank_descending(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], band: Column
) -> DataFrame:
    """Add each row's descending `rank` within its group, and the `group_size`. Ties share a rank.

    Large groups are ranked in bands: `band` buckets the sort key into a bounded number of narrow ranges and
    must be non-decreasing in that key. Key and sort columns must be non-null. `df` is scanned more than once,
    so it should be materialized.
    """
    if find_large_groups(df, keys).count():
        return _rank_in_bands(df.withColumn("_band", band), keys, order_by).select(
            *df.columns, "rank", "group_size"
        )
    return _rank_by_window(df, keys, order_by).withColumn(
        "group_size", count("*").over(Window.partitionBy(*keys))
    )


def _rank_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Rank with a window, repartitioning first so that computed sort keys are not shuffled."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.repartition(*keys).withColumn("rank", F.rank().over(window).cast("long"))


def _rank_in_bands(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Rank within each `_band` and add the row count of all higher bands, shuffling the rows only once."""
    band_keys = [*keys, "_band"]
    group_window = Window.partitionBy(*keys)
    rank_offset = F.sum("_size").over(group_window.orderBy(desc("_band"))) - col(
        "_size"
    )
    sizes = df.groupBy(*band_keys).agg(count("*").alias("_size"))
    bands = materialize(
        sizes.withColumns(
            {
                "_above_band": rank_offset,
                "group_size": F.sum("_size").over(group_window),
            }
        )
    )

    def rank_regular_bands(regular_df: DataFrame) -> DataFrame:
        ranked = _rank_by_window(regular_df, band_keys, order_by).join(
            bands.hint("merge"), band_keys
        )
        return ranked.withColumn("rank", col("_above_band") + col("rank"))

    hot_bands = HotKeys.from_counts(bands, band_keys, "_size")
    if not hot_bands:
        return rank_regular_bands(df)
    flagged = hot_bands.with_slice_count(df)
    hot_ranked = _rank_by_distinct_values(
        flagged.filter("_slices IS NOT NULL").drop("_slices"),
        band_keys,
        order_by,
        bands,
    )
    return (
        rank_regular_bands(flagged.filter("_slices IS NULL"))
        .select(*hot_ranked.columns)
        .union(hot_ranked)
    )


def _rank_by_distinct_values(
    df: DataFrame,
    band_keys: Sequence[str],
    order_by: Sequence[Column | str],
    bands: DataFrame,
) -> DataFrame:
    """Rank bands too large for one task. Ties are pre-aggregated, so the window only processes distinct values."""
    sort_columns = [f"_order_{i}" for i in range(len(order_by))]
    df = df.select("*", *order_by).toDF(*df.columns, *sort_columns)
    tie_keys = [*band_keys, *sort_columns]
    tie_counts = materialize(df.groupBy(*tie_keys).agg(count("*").alias("_tied")))
    band_window = Window.partitionBy(*band_keys).orderBy(*map(desc, sort_columns))
    rank = col("_above_band") + F.sum("_tied").over(band_window) - col("_tied") + 1
    ranks = tie_counts.join(bands, band_keys).select(
        *tie_keys, rank.alias("rank"), "group_size"
    )
    return salted_join(
        df, ranks, tie_keys, "inner", HotKeys.from_counts(tie_counts, tie_keys, "_tied")
    ).drop(*sort_columns)

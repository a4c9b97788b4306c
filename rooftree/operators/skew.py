"""Utilities for balancing tasks when a table has skewed keys or too few input files."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from rooftree.runtime.files import estimate_total_bytes
from rooftree.runtime.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_BYTES,
    get_shuffle_partitions,
    create_small_dataframe,
)

# Caps the number of keys collected and broadcast. Any key beyond the cap holds under 0.01% of the rows
# and is processed as a regular key, with the same result.
MAX_HOT_KEYS = 10_000
# Slices (salt buckets) are hash-partitioned, so several per partition are needed to balance the load.
SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Key values, including nulls, that have too many rows for one task. Falsy if there are none.

    `slices` maps each hot key to its number of salt buckets.
    """

    columns: Sequence[str]
    slices: Mapping[tuple, int]

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "HotKeys":
        return cls.from_counts(find_large_groups(df, columns), columns, "_rows")

    @classmethod
    def from_counts(
        cls, counts: DataFrame, columns: Sequence[str], count_column: str
    ) -> "HotKeys":
        """Detect hot keys from a DataFrame with one row per key and its row count in `count_column`."""
        hot_counts = counts.filter(
            col(count_column) > HOT_KEY_ROWS.of(counts.sparkSession)
        ).select(*columns, count_column)
        top_counts = (
            hot_counts.orderBy(desc(count_column)).limit(MAX_HOT_KEYS).collect()
        )
        return cls.from_sizes(
            counts.sparkSession,
            columns,
            {tuple(key): size for *key, size in top_counts},
        )

    @classmethod
    def from_sizes(
        cls, spark: SparkSession, columns: Sequence[str], sizes: Mapping[tuple, int]
    ) -> "HotKeys":
        threshold = HOT_KEY_ROWS.of(spark)
        max_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        return cls(
            columns,
            {
                key: min(math.ceil(size / threshold), max_slices)
                for key, size in sizes.items()
                if size > threshold
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into (regular, hot) rows by the first key column only. Both filters are pushed down to the scan."""
        column = col(self.columns[0])
        hot_values = {key[0] for key in self.slices}
        is_hot = column.isin(*hot_values - {None})
        if None in hot_values:
            return df.filter(column.isNotNull() & ~is_hot), df.filter(
                column.isNull() | is_hot
            )
        return df.filter(column.isNull() | ~is_hot), df.filter(is_hot)

    def salt(
        self, skewed_df: DataFrame, replicated_df: DataFrame, salt_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each hot key's rows in `skewed_df` and replicate its rows in `replicated_df` for every salt value.

        `salt_column` starts at 1 for hot keys and is 0 for regular keys.
        """
        # Unlike a random salt, this is deterministic across task retries. Adding the partition id
        # spreads identical rows from different partitions across slices.
        row_hash = F.hash(*skewed_df.columns).cast("long") + spark_partition_id()
        salt_value = coalesce(pmod(salt_column, "_slices").cast("int") + 1, lit(0))
        return (
            self.with_slice_count(skewed_df.withColumn(salt_column, row_hash))
            .withColumn(salt_column, salt_value)
            .drop("_slices"),
            self.copy_to_slices(replicated_df, salt_column),
        )

    def copy_to_slices(self, df: DataFrame, salt_column: str) -> DataFrame:
        salt_values = explode(coalesce(sequence(lit(1), "_slices"), lit([0])))
        return (
            self.with_slice_count(df)
            .withColumn(salt_column, salt_values)
            .drop("_slices")
        )

    def with_slice_count(self, df: DataFrame) -> DataFrame:
        """Add `_slices`, the key's number of salt buckets, or null for regular keys."""
        aliases = [f"_hot_{column}" for column in self.columns]
        schema = (
            df.select(*self.columns)
            .toDF(*aliases)
            .schema.toNullable()
            .add("_slices", "integer")
        )
        counts = create_small_dataframe(
            df.sparkSession,
            [(*key, count) for key, count in self.slices.items()],
            schema,
        )
        join_conditions = [
            col(column).eqNullSafe(col(alias))
            for column, alias in zip(self.columns, aliases)
        ]
        return df.join(broadcast(counts), join_conditions, "left").drop(*aliases)


NO_HOT_KEYS = HotKeys((), {})


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups that are too large for one task, with their row counts in `_rows`."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return sizes.filter(col("_rows") > HOT_KEY_ROWS.of(df.sparkSession))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few splits to keep all cores busy during expensive work.

    Inputs large enough to make the shuffle costly already have enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > cores or len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores)


def estimate_partition_count(df: DataFrame, weight: int = 1) -> int | None:
    """Estimate a partition count from the input file sizes, or return None if one per core is enough.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, but these tables expand up to 50x in a sort
    or aggregation. `weight` scales the estimate for operations that hold several copies of each row.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        weight * estimate_total_bytes(spark, df.inputFiles()) / TASK_BYTES.of(spark)
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`. An explicit count from `estimate_partition_count` prevents AQE from coalescing."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a narrow lookup table with few rows per key.

    Uses a broadcast join if the lookup is small and salts the hot keys otherwise. `how` must be a join type
    that drops unmatched lookup rows. `lookup_rows` (an upper bound on the lookup's row count) and `hot`
    (the fact table's hot keys) are computed if not provided.
    """
    if lookup_rows is None:
        lookup_rows = lookup.count()
    if lookup_rows <= BROADCAST_ROWS.of(facts.sparkSession):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(
        facts, lookup, keys, how, HotKeys.of(facts, *keys) if hot is None else hot
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    """Join like `lookup_join` when the lookup is known to be large. `hot` covers some or all of the join keys.

    `hot` only affects the query plan, so it may be computed on a table upstream of `facts`.
    """
    if not hot:
        return facts.join(lookup, list(keys), how)
    facts, lookup = hot.salt(facts, lookup, "_slice")
    return facts.join(lookup, [*keys, "_slice"], how).drop("_slice")

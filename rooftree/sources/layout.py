"""Parquet partitioning and sort orders that enable data skipping for lookups by (state, date) or by date."""

import datetime as dt
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, spark_partition_id, year

from rooftree.operators.skew import estimate_partition_count
from rooftree.operators.unions import union_all
from rooftree.sources.warehouse import BY_YEAR, Warehouse, repartition_for_write

_PARTITION_COLUMNS = ("state_bucket", "period")
_SORT_COLUMNS = ("state", "date", "region_id")


def replace_raw(warehouse: Warehouse, name: str, rows: DataFrame) -> int:
    """Write a raw table partitioned by year, rebalanced into well-sized files that are sorted by state.

    Within a state, each region's months are contiguous, which helps queries aggregate them before a shuffle.
    """
    return warehouse.replace(
        name,
        repartition_for_write(rows, [BY_YEAR]),
        [BY_YEAR],
        sort_by=("state_name", "region_id", "date"),
    )


def replace_clustered(warehouse: Warehouse, name: str, rows: DataFrame) -> int:
    """Write a staging table or mart partitioned by year, with each file sorted by date and state.

    Plain date filters, with or without a state, can then skip other years' files and most of the remaining pages.
    No shuffle is needed: each task writes one file per year in its data. `Warehouse.compact` merges these files.
    """
    return warehouse.replace(
        name, rows, [BY_YEAR], sort_by=("date", "state", "region_id")
    )


def read_in_chunks(warehouse: Warehouse, name: str, *sort_columns: str) -> DataFrame:
    """Read a full layer table in partitions small enough to sort in memory.

    Spark splits each scan across all cores, so a large table is scanned a few years at a time. In that case each
    partition is also sorted by `sort_columns`, because similar rows compress much better in a shuffle when adjacent.
    """
    full_df = warehouse.read(name)
    num_partitions = estimate_partition_count(full_df, weight=4)
    if not num_partitions or warehouse.tables[name]["partition_by"] != [BY_YEAR]:
        return full_df
    years = sorted(warehouse.partitions(name), key=str)
    num_chunks = min(
        math.ceil(num_partitions / warehouse.spark.sparkContext.defaultParallelism),
        len(years),
    )
    scans = [
        warehouse.read(name, years[offset::num_chunks]) for offset in range(num_chunks)
    ]
    return union_all(
        scan.sortWithinPartitions(*sort_columns) if sort_columns else scan
        for scan in scans
    )


def read_date_range(
    warehouse: Warehouse,
    name: str,
    first_date: dt.date,
    last_date: dt.date,
    state: str | None = None,
) -> DataFrame:
    """Read an inclusive date range from a layer table. Other years' partitions are pruned before file listing."""
    df = warehouse.read(name, range(first_date.year, last_date.year + 1))
    if state is not None:
        df = df.filter(
            col("state_name" if "state_name" in df.columns else "state") == state
        )
    return df.filter(df.date.between(first_date, last_date))


def get_latest_date(warehouse: Warehouse, name: str) -> dt.date | None:
    """Return the latest date in a layer table, scanning only its latest year partition."""
    latest_partition = sorted(warehouse.partitions(name) - {None})[-1:]
    return warehouse.read(name, latest_partition).agg(F.max("date")).first()[0]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by state bucket and period, so that even a state-only lookup reads just a few partitions.

    States are bucketed by checksum because Spark would read an empty state back from a partition
    path as null, and some file systems are case-insensitive. Use finer partitioning for larger tables.
    """

    state_buckets: int = 8
    years_per_period: int = 5

    def state_bucket(self, state: Column) -> Column:
        return (crc32(state.cast("binary")) % self.state_buckets).cast("int")

    def period(self, date: Column) -> Column:
        return year(date) - year(date) % self.years_per_period


DEFAULT_PARTITION_LAYOUT = PartitionLayout()


def replace_with_layout(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    layout: PartitionLayout = DEFAULT_PARTITION_LAYOUT,
) -> int:
    """Write a table for `read_by_state_and_date`, saving the layout as metadata so readers need not specify it."""
    bucketed_df = rows.withColumns(
        {
            "state_bucket": layout.state_bucket(col("state")),
            "period": layout.period(col("date")),
        }
    )
    if num_partitions := estimate_partition_count(rows, weight=2):
        # Salt with the input partition ID so that rows with equal keys can span range partitions.
        salted_df = bucketed_df.withColumn("_split", spark_partition_id())
        repartitioned_df = salted_df.repartitionByRange(
            num_partitions, *_PARTITION_COLUMNS, *_SORT_COLUMNS, "_split"
        ).drop("_split")
    else:
        repartitioned_df = bucketed_df.hint("rebalance", *_PARTITION_COLUMNS)
    with warehouse.draft() as transaction:
        transaction.commit(notes={f"grid.{name}": asdict(layout)})
        return transaction.replace(
            name, repartitioned_df, _PARTITION_COLUMNS, sort_by=_SORT_COLUMNS
        )


def read_by_state_and_date(
    warehouse: Warehouse,
    name: str,
    state: str | None = None,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
) -> DataFrame:
    """Read a table written by `replace_with_layout`, filtered by state, an inclusive date range, or both."""
    layout = PartitionLayout(**warehouse.notes[f"grid.{name}"])
    df = warehouse.read(name)
    if state is not None:
        df = df.filter(
            (df.state_bucket == layout.state_bucket(lit(state))) & (df.state == state)
        )
    if first_date is not None:
        df = df.filter(
            (df.period >= layout.period(lit(first_date))) & (df.date >= first_date)
        )
    if last_date is not None:
        df = df.filter(
            (df.period <= layout.period(lit(last_date))) & (df.date <= last_date)
        )
    return df.drop(*_PARTITION_COLUMNS)

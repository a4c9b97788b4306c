"""Extract wide CSV sources to intermediate JSON snapshots and profile their contents."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
)

from rooftree.functions.arrays import to_string_array
from rooftree.functions.cells import is_missing
from rooftree.operators.reshape import parse_header_dates
from rooftree.runtime.session import run_concurrently, create_small_dataframe
from rooftree.sources.snapshots import read_snapshot, write_snapshot
from rooftree.sources.wide_csv import CsvSource


def snapshot_panels(
    spark: SparkSession, panels: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each panel to a snapshot at `folder/<name>` and read it back for the next stage."""

    def write_and_read_snapshot(name: str) -> DataFrame:
        write_snapshot(panels[name], f"{folder}/{name}")
        return read_snapshot(spark, f"{folder}/{name}")

    return dict(
        zip(
            panels,
            run_concurrently(
                spark, *[partial(write_and_read_snapshot, name) for name in panels]
            ),
        )
    )


def extract(
    spark: SparkSession, sources: Mapping[str, CsvSource], folder: str
) -> dict[str, DataFrame]:
    """Read the named CSV sources and snapshot each as JSON, keeping cell values as strings."""
    return snapshot_panels(
        spark, {name: source.read(spark) for name, source in sources.items()}, folder
    )


def describe_panel(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of a panel's dimensions, month header range and non-missing cell count."""
    header_dates = parse_header_dates(panel)
    dates = [date for date in header_dates.values() if date]
    non_missing_count = array_size(
        F.filter(to_string_array(list(header_dates)), lambda cell: ~is_missing(cell))
    )
    return panel.agg(
        count("*").alias("row_count"),
        lit(len(panel.columns)).alias("column_count"),
        lit(len(header_dates)).alias("month_count"),
        lit(min(dates, default=None)).cast("date").alias("first_month"),
        lit(max(dates, default=None)).cast("date").alias("last_month"),
        coalesce(F.sum(non_missing_count), lit(0)).alias("filled_cells"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the count, distinct count and total string length of each column's non-null values.

    Aggregates in long format because hundreds of distinct counts in one aggregation would each replicate every row.
    """
    cells = df.select(posexplode(to_string_array(df.columns)).alias("index", "text"))
    value_counts = (
        cells.filter(cells.text.isNotNull())
        .groupBy((cells.index + 1).alias("column_no"), "text")
        .count()
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("filled"),
        count("*").alias("distinct_values"),
        F.sum(col("count") * length("text")).alias("total_length"),
    )
    columns = create_small_dataframe(
        df.sparkSession, enumerate(df.columns, 1), "column_no int, column_name string"
    )
    return columns.join(column_stats, "column_no", "left").fillna(0)

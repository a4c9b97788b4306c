"""Audits of the raw tables and their source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from rooftree.operators.deliveries import Deliveries
from rooftree.operators.layers import ROW_KEY
from rooftree.operators.unions import union_histories, union_all, union_with_labels
from rooftree.quality.checks import run_checks
from rooftree.quality.suites import raw_column_suite


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""

    def get_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
        )

    return union_with_labels(
        "table_name", {name: get_shape(df) for name, df in tables.items()}
    )


def count_column_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each column constraint in each raw table."""
    report = run_checks(
        raw_tables, [check for table in raw_tables for check in raw_column_suite(table)]
    )
    return report.select(
        "table_name",
        "column_name",
        report.check_name.alias("rule"),
        report.observed.alias("violations"),
        "status",
    )


def find_duplicate_keys(raw: DataFrame, value_column: str) -> DataFrame:
    """Return duplicate (region, date) keys with their row count, distinct value count and value range.

    Duplicates cause join fan-out in the price-to-rent mart and shift the twelve-row lag in the growth mart.
    """
    value_counts = (
        raw.dropna(subset=list(ROW_KEY)).groupBy(*ROW_KEY, value_column).count()
    )
    key_stats = value_counts.groupBy(*ROW_KEY).agg(
        F.sum("count").alias("row_count"),
        count(value_column).alias("distinct_values"),
        F.min(value_column).alias("min_value"),
        F.max(value_column).alias("max_value"),
    )
    return key_stats.filter(key_stats.row_count > 1)


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Profile each landed file and assign a pass, warn or fail status based on the raw table rules."""
    profile = Deliveries(files.select("file_id", "csv_text")).profile()
    status = (
        when((profile.long_rows == 0) | (profile.negative_rows > 0), "fail")
        .when((profile.overlong_records > 0) | (profile.stateless_rows > 0), "warn")
        .otherwise("pass")
    )
    return profile.withColumn("status", status)


def reconcile_layers(home: DataFrame, rent: DataFrame) -> DataFrame:
    """Summarize raw rows by outcome: their staging drop reason or join cardinality with the other metric."""
    raw = union_histories(home, rent)
    drop_reason = (
        when(raw.state_name.isNull(), "null_state")
        .when(raw.amount.isNull(), "null_value")
        .when(raw.date.isNull(), "null_date")
    )
    # Count matches instead of joining to avoid fan-out on duplicate keys: each key has at most six groups.
    counts = raw.groupBy(*ROW_KEY, "metric", drop_reason.alias("dropped_for")).agg(
        count("*").alias("rows"), F.sum("amount").alias("value")
    )
    staged_count = when(counts.dropped_for.isNull(), counts.rows)
    match_count = F.sum(staged_count).over(Window.partitionBy(*ROW_KEY)) - staged_count
    outcome = coalesce(
        "dropped_for",
        when(col("region_id").isNull() | (col("partners") == 0), "unmatched")
        .when(col("partners") == 1, "matched_once")
        .otherwise("matched_many"),
    )
    return (
        counts.withColumn("partners", match_count)
        .groupBy("metric", outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("region_id").alias("region_count"),
            F.sum("value").cast("decimal(38,2)").alias("value_sum"),
        )
    )


def find_conflicting_regions(
    home: DataFrame, rent: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find regions in the history tables that have multiple names, types or states, or no directory entry."""
    count_aliases = {
        "region_name": "name_count",
        "region_type": "type_count",
        "state_name": "state_count",
    }

    def select_labels(df: DataFrame, is_directory: bool) -> DataFrame:
        return df.filter(df.region_id.isNotNull()).select(
            "region_id", *count_aliases, lit(is_directory).alias("listed")
        )

    combined = union_all(
        [
            select_labels(home, False),
            select_labels(rent, False),
            select_labels(directory, True),
        ]
    )
    regions = (
        combined.distinct()
        .groupBy("region_id")
        .agg(
            *[
                count_distinct(column).cast("int").alias(name)
                for column, name in count_aliases.items()
            ],
            bool_or("listed").alias("in_directory"),
            bool_and("listed").alias("without_history"),
        )
    )
    has_conflict = (greatest(*count_aliases.values()) > 1) | ~regions.in_directory
    return regions.filter(has_conflict & ~regions.without_history).drop(
        "without_history"
    )

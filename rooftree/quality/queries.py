"""Entry points that run quality checks and audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.metrics import HOME, METRICS, RENT
from rooftree.operators.reshape import unpivot_with_raw_ids, parse_valid_cells
from rooftree.operators.series import (
    home_and_rent_observations,
    aggregate_monthly_by_metric,
)
from rooftree.operators.unions import union_with_labels
from rooftree.quality import series, tables
from rooftree.quality.tallies import build_layer_report
from rooftree.sources.tables import read_histories, read_table
from rooftree.sources.wide_csv import read_panel


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all six layer tables for row counts, emptiness, nulls, negative values and date ranges."""
    return build_layer_report(*read_histories(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for each wide panel and the raw table derived from it."""
    tables_by_name = {}
    for metric in METRICS:
        panel = tables_by_name[metric.panel_table] = read_panel(spark, data_dir, metric)
        tables_by_name[metric.raw_table] = parse_valid_cells(
            unpivot_with_raw_ids(panel), metric.value_column
        )
    return tables.get_table_shapes(tables_by_name)


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables for nulls in key columns and strings that exceed their length limit."""
    home, rent = read_histories(spark, data_dir)
    return tables.count_column_violations({"home_history": home, "rent_history": rent})


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (region, date) keys in the raw tables and report whether their values conflict."""
    home, rent = read_histories(spark, data_dir)
    duplicates = {
        "home_history": tables.find_duplicate_keys(home, HOME.value_column),
        "rent_history": tables.find_duplicate_keys(rent, RENT.value_column),
    }
    return union_with_labels("table_name", duplicates)


def dq_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and validate each landed file before it is loaded."""
    return tables.validate_deliveries(read_table(spark, data_dir, "landed_files"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by staging drop reason or join cardinality with the other metric."""
    return tables.reconcile_layers(*read_histories(spark, data_dir))


def region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions whose name, type or state differs between rows, metrics and the directory."""
    directory = read_table(spark, data_dir, "region_directory")
    return tables.find_conflicting_regions(*read_histories(spark, data_dir), directory)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing months inside each home value and rent series."""
    return series.find_gaps(_read_monthly_values(spark, data_dir))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date range, lag behind the latest month and how long its value has been unchanged."""
    return series.measure_freshness(_read_monthly_values(spark, data_dir))


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values that are outliers relative to the neighbouring months."""
    return series.find_spikes(_read_monthly_values(spark, data_dir))


def _read_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_monthly_by_metric(
        home_and_rent_observations(*read_histories(spark, data_dir))
    )

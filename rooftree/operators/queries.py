"""Standalone queries that run individual ingestion and mart steps on the tables in a data directory.

They write no output and are meant for debugging the effect of a single step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rooftree.metrics import HOME, RENT
from rooftree.operators import layers, reshape
from rooftree.operators.deliveries import describe_headers
from rooftree.sources.tables import read_table
from rooftree.sources.wide_csv import read_panel


def classify_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file's headers as month or id columns, with their dates and standard names."""
    return describe_headers(read_table(spark, data_dir, "landed_files"))


def parse_period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct month header in the landed files, its parsed date (if any) and its occurrence count."""
    headers = describe_headers(read_table(spark, data_dir, "landed_files"))
    return (
        headers.filter(headers.role != "id")
        .groupBy("header", "date")
        .agg(count("*").alias("column_count"))
    )


def unpivot_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the rent panel to one row per cell, including empty cells. Month columns are inferred from headers."""
    return reshape.unpivot_months(read_panel(spark, data_dir, RENT))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the id column names of the unpivoted rent panel, leaving unknown headers unchanged."""
    return reshape.standardize_columns(unpivot_auto(spark, data_dir))


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rent cells that are empty or contain a missing-value marker such as NA."""
    return reshape.drop_missing(standardize_columns(spark, data_dir))


def conform_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rent cells to the raw layer's seven-column schema, with amounts rounded to cents."""
    return reshape.parse_valid_cells(
        reshape.unpivot_with_raw_ids(read_panel(spark, data_dir, RENT)),
        RENT.value_column,
    )


def stage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw home rows with a non-null state, date and value."""
    return layers.filter_complete_rows(
        read_table(spark, data_dir, "home_history"), HOME.value_column
    )


def stage_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five staging columns from the raw home rows."""
    return layers.select_staging_columns(
        read_table(spark, data_dir, "home_history"), HOME.value_column
    )


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staged home values to rents on region and date."""
    return layers.join_rents(
        _read_staged_homes(spark, data_dir), _read_staged_rents(spark, data_dir)
    )


def price_to_rent_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each staged home value to its region's annual rent."""
    mart = layers.time_series_mart(
        _read_staged_homes(spark, data_dir), _read_staged_rents(spark, data_dir)
    )
    return mart.select("region_id", "date", "price_to_rent_ratio")


def lag_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 12-row lag of each staged home value within its region."""
    return layers.with_lagged_home_value(_read_staged_homes(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged home value's growth relative to its 12-row lag."""
    homes = _read_staged_homes(spark, data_dir).select(
        "region_id", "date", "home_value"
    )
    return layers.growth_mart(homes).select("region_id", "date", "home_value_yoy")


def _read_staged_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.build_staging_table(
        read_table(spark, data_dir, "home_history"), HOME.value_column
    )


def _read_staged_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.build_staging_table(
        read_table(spark, data_dir, "rent_history"), RENT.value_column
    )

"""Queries that run each reader and writer on a data folder's tables and return the data read back."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_join, array_size, desc

from rooftree.functions.arrays import to_string_array
from rooftree.metrics import HOME, METRICS, RENT, Metric
from rooftree.operators import reshape
from rooftree.operators.deliveries import Deliveries
from rooftree.operators.layers import build_staging_table
from rooftree.operators.series import aggregate_monthly_home_values
from rooftree.operators.unions import union_with_labels
from rooftree.runtime.scratch import materialize, create_scratch_folder
from rooftree.sources.database import Database
from rooftree.sources.layout import read_by_state_and_date, replace_with_layout
from rooftree.sources.tables import read_table
from rooftree.sources.warehouse import Warehouse
from rooftree.sources.wide_csv import land_panels, read_panel, write_csv

LOOKUP_RANGE = (dt.date(2020, 1, 1), dt.date(2022, 12, 31))
LOOKUP_DATE = dt.date(2024, 12, 31)


def scan_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered CSV files with differing headers, mapping each field to its own file's header."""
    files_df = read_table(spark, data_dir, "landed_files").select("file_id", "csv_text")
    deliveries = Deliveries(files_df, store=materialize)
    Warehouse.scratch(spark).store("overlong_records", deliveries.overlong_records())
    return deliveries.fields()


def scan_metric_sources(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Read and unpivot the home value source, the rent source or both, keeping raw values and ID columns."""
    sources = zip(metrics, land_panels(spark, data_dir, metrics))
    panels = {
        metric.name: reshape.unpivot_months(source.read(spark))
        for metric, source in sources
    }
    return union_with_labels("metric", panels, fill_missing=True)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw home values table by name, using its declared schema."""
    return read_table(spark, data_dir, "home_history")


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the older rent release as the raw table, then atomically replace it with the latest release."""
    warehouse = Warehouse.scratch(spark)
    latest_df = reshape.unpivot_with_raw_ids(read_panel(spark, data_dir, RENT))
    warehouse.replace(RENT.raw_table, read_table(spark, data_dir, "rent_history"))
    warehouse.replace(
        RENT.raw_table, reshape.parse_valid_cells(latest_df, RENT.value_column)
    )
    return warehouse.read(RENT.raw_table)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rent history and then the rent updates to a new raw table, matching columns by name."""
    warehouse = Warehouse.scratch(spark)
    updates_df = read_table(spark, data_dir, "value_updates")
    rent_updates_df = updates_df.filter(updates_df.metric == RENT.name).select(
        "date", updates_df.amount.alias(RENT.value_column), "state_name", "region_id"
    )
    warehouse.append(RENT.raw_table, read_table(spark, data_dir, "rent_history"))
    warehouse.append(RENT.raw_table, rent_updates_df)
    return warehouse.read(RENT.raw_table)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stored rent table by overwriting it with a query that reads from the same table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(RENT.raw_table, read_table(spark, data_dir, "rent_history"))
    warehouse.replace(RENT.raw_table, warehouse.read(RENT.raw_table).distinct())
    return warehouse.read(RENT.raw_table)


def land_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw home values with every column cast to string, preserving nulls."""
    string_df = reshape.cast_columns_to_string(
        read_table(spark, data_dir, "home_history")
    )
    return Warehouse.scratch(spark).store("home_values_as_text", string_df)


def sink_jdbc(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the staged rents into a relational database twice to simulate a rerun, then read them back."""
    database = database or Database.from_session(spark)
    rents_df = build_staging_table(
        read_table(spark, data_dir, "rent_history"), RENT.value_column
    )
    database.replace(RENT.staging_table, rents_df)
    database.replace(RENT.staging_table, rents_df)
    return database.read(RENT.staging_table, split_by="date")


def layout_by_state_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition staged home values for fast lookups, then query three years of the largest state and a single date."""
    warehouse = Warehouse.scratch(spark)
    name = HOME.staging_table
    staged_df = build_staging_table(
        read_table(spark, data_dir, "home_history"), HOME.value_column
    )
    replace_with_layout(warehouse, name, staged_df)
    top_state_row = (
        staged_df.groupBy("state").count().orderBy(desc("count"), "state").first()
    )
    lookups = {
        "state_range": read_by_state_and_date(
            warehouse,
            name,
            top_state_row.state if top_state_row else None,
            *LOOKUP_RANGE,
        ),
        "single_date": read_by_state_and_date(
            warehouse, name, first_date=LOOKUP_DATE, last_date=LOOKUP_DATE
        ),
    }
    return union_with_labels("lookup", lookups)


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned home values as CSV with one column per month, and return the records read back."""
    wide_df = reshape.pivot_months(
        aggregate_monthly_home_values(read_table(spark, data_dir, "home_history"))
    )
    exported_df = write_csv(
        wide_df, f"{create_scratch_folder(spark, 'export')}/home_values"
    ).read(spark)
    records_df = exported_df.select(
        "RegionID", to_string_array(exported_df.columns[1:]).alias("cells")
    )
    return records_df.select(
        records_df.RegionID.cast("bigint").alias("region_id"),
        array_size(array_compact("cells")).alias("filled"),
        array_join("cells", ",", "").alias("cells"),
    )

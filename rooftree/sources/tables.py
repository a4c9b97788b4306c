"""Read input tables from a warehouse, or from a data folder with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.metrics import HOME, RENT
from rooftree.sources.warehouse import Warehouse

_REGION_SCHEMA = "region_id bigint, size_rank int, region_name string, region_type string, state_name string"

SCHEMAS = {
    "home_history": f"{_REGION_SCHEMA}, date date, home_value decimal(12,2)",
    "rent_history": f"{_REGION_SCHEMA}, date date, rent_value decimal(12,2)",
    "tier_history": "region_id bigint, state_name string, tier string, date date, home_value decimal(12,2)",
    "value_updates": (
        "update_id bigint, region_id bigint, state_name string, metric string, date date, "
        "amount decimal(12,2), published_at timestamp, received_at timestamp"
    ),
    "landed_files": (
        "file_id bigint, file_name string, metric string, released_on date, landed_at timestamp, "
        "csv_text string"
    ),
    "region_directory": (
        "region_id bigint, region_name string, region_type string, state_name string, size_rank int, "
        "parent_id bigint, metro_id bigint"
    ),
    "market_events": "event_id bigint, event_name string, state_name string, start_date date",
    "release_archive": f"{_REGION_SCHEMA}, date date, amount decimal(12,2), metric string, released_on date",
}

# In a warehouse, the history tables map to the raw tables from the last refresh.
_WAREHOUSE_NAMES = {"home_history": HOME.raw_table, "rent_history": RENT.raw_table}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The wide panels gain a column each month, so their schema is inferred from the files."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).read(_WAREHOUSE_NAMES.get(name, name))
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw layer's home value and rent tables, in long format."""
    return read_table(spark, data_dir, "home_history"), read_table(
        spark, data_dir, "rent_history"
    )

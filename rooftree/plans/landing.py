"""Load overlapping deliveries from the landing folder, each with its own months and id columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rooftree.functions.headers import DEFAULT_HEADER_RULES, STANDARD_NAMES, HeaderRules
from rooftree.operators.deliveries import Deliveries
from rooftree.runtime.session import run_concurrently
from rooftree.sources.warehouse import Warehouse

LANDED_VALUES = "landed_values"
MERGED_VALUES = "merged_values"
LANDING_QUARANTINE = "landing_quarantine"


def load_deliveries(
    warehouse: Warehouse,
    files: DataFrame,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
    id_columns: Mapping[str, str] = STANDARD_NAMES,
) -> int:
    """Overwrite the long-format landed table with the values from all files, and quarantine invalid data."""
    with Deliveries.stored(files, rules, id_columns) as deliveries:
        return _replace_with_quarantine(
            warehouse, LANDED_VALUES, deliveries.values(), deliveries
        )


def merge_deliveries(warehouse: Warehouse, files: DataFrame) -> int:
    """Overwrite the merged table with the latest release of each value, and quarantine invalid data."""
    with Deliveries.stored(
        files.select("file_id", "metric", "released_on", "csv_text")
    ) as deliveries:
        return _replace_with_quarantine(
            warehouse,
            MERGED_VALUES,
            select_latest_release_values(deliveries.values()),
            deliveries,
        )


def select_latest_release_values(values: DataFrame) -> DataFrame:
    """Return the latest released value per metric, region and date, breaking ties by highest file id, then amount.

    File arrival time is ignored, and a cell missing from a newer file doesn't delete the older value.
    """
    key_columns = ["metric", "region_id", "date"]
    valid_values = values.filter(col("region_id").isNotNull())
    per_file = valid_values.groupBy(*key_columns, "released_on", "file_id").agg(
        F.max("amount").alias("amount")
    )
    merged = per_file.groupBy(*key_columns).agg(
        F.max(struct("released_on", "file_id", "amount")).alias("newest"),
        count("*").alias("file_count"),
    )
    return merged.select(
        *key_columns,
        "newest.amount",
        "newest.file_id",
        "newest.released_on",
        "file_count"
    )


def _replace_with_quarantine(
    warehouse: Warehouse, table_name: str, rows: DataFrame, deliveries: Deliveries
) -> int:
    with warehouse.draft() as draft:
        rows_written, _ = run_concurrently(
            draft.spark,
            lambda: draft.replace(table_name, rows),
            lambda: draft.replace(LANDING_QUARANTINE, deliveries.faults()),
        )
    return rows_written

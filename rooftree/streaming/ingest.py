"""Ingest delivered files into the long-format raw table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from rooftree.operators.deliveries import Deliveries
from rooftree.plans.merging import select_new_rows
from rooftree.runtime.scratch import materialized
from rooftree.runtime.session import run_concurrently
from rooftree.sources.warehouse import Warehouse

INGESTED_VALUES = "ingested_values"
INGESTED_FILES = "ingested_files"
INGEST_QUARANTINE = "ingest_quarantine"

_FILE_KEY_COLUMNS = ("file_name", "metric", "sha256")


def ingest_files(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append values from files not yet ingested, and quarantine data that can't be loaded.

    Redelivered files are deduplicated by name, metric and content. Only a hash of the content is stored.
    """
    hashed_df = deliveries.withColumn("sha256", sha2("csv_text", 256))
    new_files_df = select_new_rows(
        warehouse, INGESTED_FILES, hashed_df, _FILE_KEY_COLUMNS
    )
    with (
        materialized(new_files_df) as files_df,
        Deliveries.stored(
            files_df.select("file_id", "file_name", "metric", "csv_text")
        ) as parsed,
        warehouse.draft() as transaction,
    ):
        run_concurrently(
            transaction.spark,
            lambda: transaction.append(INGESTED_FILES, files_df.drop("csv_text")),
            lambda: transaction.append(INGESTED_VALUES, parsed.values()),
            lambda: transaction.append(INGEST_QUARANTINE, parsed.faults()),
        )

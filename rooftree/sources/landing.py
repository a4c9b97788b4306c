"""Read a landing folder of small CSV files as a deliveries table with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

_WHOLE_FILE_OPTIONS = {
    "wholetext": True,
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
}


def read_landing_folder(spark: SparkSession, path: str, metric: str) -> DataFrame:
    """Recursively read the CSV files under `path`, regardless of header. Use `CsvSource` for one very large file."""
    return _as_deliveries(spark.read.text(path, **_WHOLE_FILE_OPTIONS), metric)


def watch_landing_folder(
    spark: SparkSession, path: str, metric: str, files_per_batch: int
) -> DataFrame:
    """Stream CSV files as they arrive, with the same schema as `read_landing_folder`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _as_deliveries(reader.text(path, **_WHOLE_FILE_OPTIONS), metric)


def _as_deliveries(files_df: DataFrame, metric: str) -> DataFrame:
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        lit(metric).alias("metric"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("csv_text"),
    )

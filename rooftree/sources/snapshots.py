"""Lossless JSON Lines snapshots for passing a table to another stage or tool."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftree.runtime.files import Folder

_SCHEMA_FILE = "_schema.json"
_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder, followed by its schema.

    JSON alone would lose the types, the column order and every all-null column. The schema is written last
    so that an incomplete snapshot can't be restored by mistake.
    """
    df.write.options(**_MICROSECOND_FORMATS).json(path)
    Folder(df.sparkSession, path).create_text(_SCHEMA_FILE, df.schema.json())


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot using its saved schema. A malformed record fails the read."""
    schema = StructType.fromJson(
        json.loads(Folder(spark, path).read_text(_SCHEMA_FILE))
    )
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_MICROSECOND_FORMATS)
        .json(path)
    )

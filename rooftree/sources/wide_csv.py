"""Read and write wide panels (one row per region, one column per month) in the publisher's CSV format."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, format_string, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from rooftree.functions.cells import csv_fields
from rooftree.functions.headers import STANDARD_NAMES
from rooftree.metrics import METRICS, Metric
from rooftree.operators.skew import ensure_min_parallelism
from rooftree.runtime.scratch import create_scratch_folder
from rooftree.runtime.session import run_concurrently
from rooftree.sources.tables import read_table

# Maps each ID column of a stored panel to the publisher's header.
SOURCE_HEADERS = {
    **{name: header for header, name in STANDARD_NAMES.items()},
    "metro": "Metro",
    "county_name": "CountyName",
}

_STORED_MONTH_PATTERN = re.compile(r"\Am_([0-9]{4})_([0-9]{2})_([0-9]{2})\Z")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_malformed_record"
_RECORDS_PER_FILE = 50_000


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, or a folder of files with the same header.

    Set `multiline` if quoted fields may contain line breaks. Spark then can't split a file between tasks.
    """

    path: str
    multiline: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every column in the header as a string.

        Missing trailing fields are null. A mismatched header or a record with too many fields fails the
        read, whereas Spark by default would assign the values to the wrong month columns.
        """
        # With column pruning, the parser would count only the fields that the query selects.
        options = {
            **_CSV_OPTIONS,
            "enforceSchema": False,
            "columnPruning": False,
            "multiLine": self.multiline,
        }
        header_schema = spark.read.options(**options).csv(self.path).schema
        schema = StructType(
            [*header_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        df = spark.read.options(**options).csv(
            self.path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
        )
        has_extra_fields = array_size(csv_fields(df[_CORRUPT_RECORD_COLUMN])) > len(
            header_schema
        )
        error_message = format_string(
            "The record that starts with %s has more fields than the header", df[0]
        )
        return df.filter(
            when(has_extra_fields, raise_error(error_message)).otherwise(True)
        ).drop(_CORRUPT_RECORD_COLUMN)


def write_csv(panel_df: DataFrame, path: str) -> CsvSource:
    """Write a panel to a new folder as CSV files, each with a header and small enough for one task."""
    panel_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
        path, **_CSV_OPTIONS
    )
    return CsvSource(path, multiline=True)


def with_source_headers(
    panel_df: DataFrame, headers: Mapping[str, str] = SOURCE_HEADERS
) -> DataFrame:
    """Rename columns to the publisher's headers, e.g. `region_id` to `RegionID` and `m_2000_01_31` to `2000-01-31`."""
    return panel_df.toDF(
        *[
            headers.get(name) or _STORED_MONTH_PATTERN.sub(r"\1-\2-\3", name)
            for name in panel_df.columns
        ]
    )


def read_panel(
    spark: SparkSession,
    data_dir: str,
    metric: Metric,
    headers: Mapping[str, str] = SOURCE_HEADERS,
) -> DataFrame:
    """Read a metric's stored panel, with columns renamed to the source headers."""
    return with_source_headers(read_table(spark, data_dir, metric.panel_table), headers)


def land_panels(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[Metric] = METRICS,
    headers: Mapping[str, str] = SOURCE_HEADERS,
) -> list[CsvSource]:
    """Write the metrics' stored panels to a landing folder as CSV sources for the load jobs."""
    landing_dir = create_scratch_folder(spark, "landing")

    def land_panel(metric: Metric) -> CsvSource:
        panel_df = ensure_min_parallelism(read_panel(spark, data_dir, metric, headers))
        return write_csv(panel_df, f"{landing_dir}/{metric.name}")

    return run_concurrently(spark, *[partial(land_panel, metric) for metric in metrics])

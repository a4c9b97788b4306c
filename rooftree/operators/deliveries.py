"""Parse delivered CSV files that each have their own header.

Spark's CSV reader applies one header to all files. Each file is therefore passed in as a row, with a `file_id`
and its full contents in `csv_text`, and parsed with column expressions. Other input columns are passed
through to avoid joining them back later.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from rooftree.functions.cells import (
    cell_fault,
    csv_fields,
    extract_csv_header,
    split_csv_lines,
    empty_to_null,
    parse_amount,
    parse_digits,
)
from rooftree.functions.headers import (
    DEFAULT_HEADER_RULES,
    STANDARD_NAMES,
    HeaderRules,
    standardize_header,
)
from rooftree.operators.reshape import RAW_ID_TYPES, parse_valid_cells
from rooftree.runtime.scratch import materialized
from rooftree.runtime.session import CHUNK_LINES


def describe_headers(
    files: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> DataFrame:
    """Return one row per file and header field, with its role and its standardized name or date."""
    headers = csv_fields(col("header_line"))
    header_lines = files.select(
        "file_id", extract_csv_header(col("csv_text")).alias("header_line")
    )
    fields = header_lines.select(
        "file_id", posexplode(headers).alias("index", "header")
    )
    header = col("header")
    return fields.withColumn("role", rules.role(header)).select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        empty_to_null(header).alias("header"),
        "role",
        when(col("role") == "id", standardize_header(empty_to_null(header))).alias(
            "standard_name"
        ),
        rules.date(header).alias("date"),
    )


class Deliveries:
    """Parsed views of delivered files: records, fields, values and validation errors.

    `ids` maps the id headers to keep to their output column names. When reading more than one view, pass a
    `store` function that materializes the chunks, so the files are split and shuffled only once.
    """

    def __init__(
        self,
        files: DataFrame,
        rules: HeaderRules = DEFAULT_HEADER_RULES,
        ids: Mapping[str, str] = STANDARD_NAMES,
        store: Callable[[DataFrame], DataFrame] = lambda chunks: chunks,
    ):
        self._carried = [name for name in files.columns if name != "csv_text"]
        self._ids = list(ids.values())
        self._records = _records(store(_split_into_chunks(files)), rules, ids)

    @classmethod
    @contextmanager
    def stored(
        cls,
        files: DataFrame,
        rules: HeaderRules = DEFAULT_HEADER_RULES,
        ids: Mapping[str, str] = STANDARD_NAMES,
    ) -> Iterator["Deliveries"]:
        """Yield a `Deliveries` whose chunks stay materialized for the duration of the `with` block."""
        with ExitStack() as stack:
            yield cls(
                files,
                rules,
                ids,
                lambda chunks: stack.enter_context(materialized(chunks)),
            )

    def fields(self) -> DataFrame:
        """Return every field as text, paired with its header from the same file. Overlong records are excluded."""
        records = self._records.filter(col("record_no").isNotNull() & ~col("overlong"))
        header_field_pairs = posexplode(arrays_zip("headers", "fields")).alias(
            "index", "pair"
        )
        return records.select(*self._carried, "record_no", header_field_pairs).select(
            *self._carried,
            "record_no",
            (col("index") + 1).alias("column_no"),
            empty_to_null(col("pair.headers")).alias("header"),
            empty_to_null(col("pair.fields")).alias("cell"),
        )

    def values(self) -> DataFrame:
        """Unpivot the valid month cells of accepted files to long format: ids, `date` and `amount`."""
        records = self._records.filter(col("record_no").isNotNull() & _is_loadable())
        cells = records.select(
            *self._carried, *self._ids, inline(_dated_fields()).alias("date", "cell")
        )
        return parse_valid_cells(cells.filter(cells.date.isNotNull()), "amount")

    def overlong_records(self) -> DataFrame:
        """Return records with more fields than their header. Their fields can't be reliably mapped to columns."""
        return self._records.filter("overlong").select(
            *self._carried, "record_no", "line"
        )

    def faults(self) -> DataFrame:
        """Return the validation errors that exclude data from `values`, with the `reason` and the offending `text`.

        `bad_header` rejects the whole file, `overlong_record` rejects one record, and `overflow` or
        `not_a_number` rejects one cell.
        """

        def build_fault(
            reason: Column | str, text: Column, date: Column | None = None
        ) -> Column:
            fault_date = lit(date).cast("date")
            return struct(
                fault_date.alias("date"),
                lit(reason).alias("reason"),
                text.alias("text"),
            )

        invalid_cells = F.filter(
            _dated_fields(),
            lambda cell: cell.dates.isNotNull() & cell_fault(cell.fields).isNotNull(),
        )
        header_faults = transform(
            "bad_headers", lambda header: build_fault("bad_header", header)
        )
        cell_faults = transform(
            invalid_cells,
            lambda cell: build_fault(cell_fault(cell.fields), cell.fields, cell.dates),
        )
        fault_arrays = array(
            when(coalesce("record_no", lit(1)) == 1, header_faults),
            when(col("overlong"), array(build_fault("overlong_record", col("line")))),
            when(_is_loadable(), cell_faults),
        )
        faults = self._records.select(
            *self._carried, "record_no", inline(flatten(array_compact(fault_arrays)))
        )
        return faults.withColumn(
            "record_no", when(faults.reason != "bad_header", faults.record_no)
        )

    def profile(self) -> DataFrame:
        """Return record, column, fault and value counts for each file, including empty files."""
        amounts = transform(
            _dated_fields(),
            lambda cell: when(cell.dates.isNotNull(), parse_amount(cell.fields)),
        )
        records = self._records.withColumn(
            "amounts", when(_is_loadable(), array_compact(amounts))
        )
        valid_count = array_size("amounts")
        negative_count = array_size(F.filter("amounts", lambda amount: amount < 0))
        counts = records.groupBy("file_id").agg(
            count("record_no").alias("record_count"),
            count_if("overlong").alias("overlong_records"),
            F.max(array_size("headers")).alias("column_count"),
            F.max(array_size("bad_headers")).alias("bad_headers"),
            F.sum(valid_count).alias("long_rows"),
            F.sum(negative_count).alias("negative_rows"),
            F.sum(when(col("state_name").isNull(), valid_count)).alias(
                "stateless_rows"
            ),
        )
        return counts.fillna(0)


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split files into chunks of lines, each with the header, so that large files are parsed in parallel."""
    spark = files.sparkSession
    chunk_size = CHUNK_LINES.of(spark)
    lines = col("all_lines")
    chunk_starts = sequence(
        lit(1), greatest(array_size(lines) - 1, lit(1)), lit(chunk_size)
    )
    chunks = transform(
        chunk_starts,
        lambda start: struct(
            get(lines, 0).alias("header_line"),
            start.alias("first_record"),
            F.slice(lines, start + 1, chunk_size).alias("lines"),
        ),
    )
    chunked = files.withColumn("all_lines", split_csv_lines(col("csv_text"))).select(
        "*", inline(chunks)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions()
    )
    return chunked.drop("csv_text", "all_lines").repartition(
        num_partitions, "file_id", "first_record"
    )


def _records(
    chunks: DataFrame, rules: HeaderRules, ids: Mapping[str, str]
) -> DataFrame:
    """Parse chunks into one row per record. A file with no records gets one row with a null `record_no`."""
    with_headers = chunks.withColumn(
        "headers", csv_fields(col("header_line"))
    ).withColumns(
        {
            "dates": transform("headers", rules.date),
            "bad_headers": F.filter(
                "headers", lambda header: rules.role(header) == "bad_month"
            ),
        }
    )
    lines = with_headers.select(
        "*", posexplode_outer("lines").alias("line_index", "line")
    )
    records = lines.withColumn("fields", csv_fields(col("line")))

    def parse_id_field(header: str, name: str) -> Column:
        text = empty_to_null(
            get("fields", array_position("headers", header).cast("int") - 1)
        )
        data_type = RAW_ID_TYPES.get(name, "string")
        return text if data_type == "string" else parse_digits(text, data_type)

    return records.withColumns(
        {
            "record_no": col("first_record") + col("line_index"),
            "overlong": array_size("fields") > array_size("headers"),
            **{name: parse_id_field(header, name) for header, name in ids.items()},
        }
    )


def _is_loadable() -> Column:
    return (array_size("bad_headers") == 0) & ~col("overlong")


def _dated_fields() -> Column:
    return arrays_zip("dates", "fields")

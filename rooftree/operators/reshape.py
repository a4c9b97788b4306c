"""Pivot and unpivot between wide panels (one column per month) and long tables (one row per month)."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from rooftree.functions.arrays import to_string_array
from rooftree.functions.cells import (
    cell_fault,
    empty_to_null,
    is_amount,
    is_missing,
    parse_amount,
)
from rooftree.functions.headers import (
    DEFAULT_HEADER_RULES,
    STANDARD_NAMES,
    HeaderRules,
    quoted,
    to_snake_case,
)
from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end
from rooftree.metrics import METRICS
from rooftree.operators.skew import ensure_min_parallelism
from rooftree.runtime.session import create_small_dataframe

# The raw layer's id columns and their types.
RAW_ID_TYPES = {
    "region_id": "bigint",
    "size_rank": "int",
    "region_name": "string",
    "region_type": "string",
    "state_name": "string",
}


class HeaderError(ValueError):
    """Raised when a month header is not a valid date or an id column's name collides with another column."""


def parse_header_dates(
    panel: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> dict[str, dt.date | None]:
    """Map each non-id header to its date, or to None if it cannot be parsed."""
    headers = create_small_dataframe(
        panel.sparkSession, [(name,) for name in panel.columns], "header string"
    )
    classified = headers.select(
        "header", rules.role(headers.header), rules.date(headers.header)
    ).collect()
    return {header: date for header, role, date in classified if role != "id"}


def get_month_columns(
    panel: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> dict[str, dt.date]:
    """Map month headers to dates. Raise `HeaderError` for an invalid header, even if its column is empty."""
    dates = parse_header_dates(panel, rules)
    invalid_headers = [header for header, date in dates.items() if date is None]
    if invalid_headers:
        raise HeaderError(
            f"These headers are neither id columns nor dates: {', '.join(invalid_headers)}"
        )
    return dates


def unpivot_months(
    panel: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> DataFrame:
    """Unpivot to one row per panel row and month column, with the id columns, `date` and `cell` as a string."""
    months = get_month_columns(panel, rules)
    return _unpivot(
        panel,
        [col(quoted(name)) for name in panel.columns if name not in months],
        months,
    )


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename the publisher's id columns to their standard names. All other columns pass through."""
    return df.toDF(*[STANDARD_NAMES.get(name, name) for name in df.columns])


def drop_missing(cells: DataFrame) -> DataFrame:
    """Drop cells that are empty or contain a missing-value marker such as NA. Id columns are not checked."""
    return cells.filter(~is_missing(cells.cell))


def unpivot_with_raw_ids(
    panel: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> DataFrame:
    """Unpivot like `unpivot_months`, but with the raw layer's id columns, cast once per panel row."""
    months = get_month_columns(panel, rules)
    id_columns = [_cast_raw_id(panel, name) for name in RAW_ID_TYPES]
    if rules.keep_extra_ids:
        id_columns += _extra_id_columns(
            [header for header in panel.columns if header not in months]
        )
    return _unpivot(panel, id_columns, months)


def parse_valid_cells(cells: DataFrame, value_column: str) -> DataFrame:
    """Keep cells with a valid amount, replacing `cell` with the parsed amount in `value_column`."""
    return (
        cells.filter(is_amount(cells.cell))
        .withColumn(value_column, parse_amount(cells.cell))
        .drop("cell")
    )


def find_invalid_cells(
    panel: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> DataFrame:
    """Return cells that are neither missing nor valid amounts, untrimmed and with the failure `reason`.

    Invalid cells are rare, so each row's cell array is filtered before it is exploded.
    """
    months = get_month_columns(panel, rules)
    packed = _pack_month_cells(panel, [_cast_raw_id(panel, "region_id")], months)

    def build_error_struct(cell: Column, month_index: Column) -> Column:
        error = struct(
            _date_array_literal(months)[month_index].alias("date"),
            cell.alias("cell"),
            cell_fault(cell).alias("reason"),
        )
        return when(cell_fault(cell).isNotNull(), error)

    return packed.select(
        "region_id", inline(array_compact(transform("_cells", build_error_struct)))
    )


def _cast_raw_id(panel: DataFrame, name: str) -> Column:
    headers = {STANDARD_NAMES.get(header, header): header for header in panel.columns}
    source = col(quoted(headers[name])) if name in headers else lit(None)
    return empty_to_null(source.cast("string")).try_cast(RAW_ID_TYPES[name]).alias(name)


def _extra_id_columns(id_headers: list[str]) -> list[Column]:
    used_names = {
        *RAW_ID_TYPES,
        "date",
        "cell",
        *(metric.value_column for metric in METRICS),
    }
    columns = []
    for header in id_headers:
        if STANDARD_NAMES.get(header, header) in RAW_ID_TYPES:
            continue
        if (name := to_snake_case(header)) in used_names:
            raise HeaderError(
                f"The id column {header} can't be kept, because the name {name} is taken"
            )
        used_names.add(name)
        columns.append(empty_to_null(col(quoted(header)).cast("string")).alias(name))
    return columns


def _unpivot(
    panel: DataFrame, id_columns: list[Column], months: dict[str, dt.date]
) -> DataFrame:
    """Unpivot by exploding an array, which avoids the per-month code generation of `DataFrame.unpivot`."""
    packed = _pack_month_cells(panel, id_columns, months)
    cells = packed.select("*", posexplode("_cells").alias("_month", "cell"))
    return cells.select(
        *map(quoted, packed.columns[:-1]),
        _date_array_literal(months)[col("_month")].alias("date"),
        "cell",
    )


def _pack_month_cells(
    panel: DataFrame, id_columns: list[Column], months: dict[str, dt.date]
) -> DataFrame:
    return ensure_min_parallelism(
        panel.select(*id_columns, to_string_array(list(months)).alias("_cells"))
    )


def _date_array_literal(months: dict[str, dt.date]) -> Column:
    return expr(
        "array({})".format(", ".join(f"date'{date}'" for date in months.values()))
    ).cast("array<date>")


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast all columns to string, preserving nulls."""
    return df.selectExpr(
        *[f"string({name}) AS {name}" for name in map(quoted, df.columns)]
    )


def pivot_months(monthly: DataFrame) -> DataFrame:
    """Pivot a monthly series to the publisher's wide format: `RegionID`, then one column per month with data."""
    distinct_months = monthly.select("month").distinct()
    headers = dict(
        sorted(
            distinct_months.select("month", month_end("month").cast("string")).collect()
        )
    )
    amounts = monthly.select("region_id", "month", from_cents("cents").alias("amount"))
    wide = (
        amounts.groupBy("region_id").pivot("month", list(headers)).agg(F.max("amount"))
    )
    return wide.toDF("RegionID", *headers.values())

"""CSV parsing: split lines and fields, and classify cells as numeric, missing or invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from rooftree.functions.money import MONEY

# Missing-value markers used by data providers, in lowercase.
MISSING_MARKERS = ("", "na", "n/a", "nan", "null")

_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?+[0-9]++ *+\z"
# Fast path for nearly all cells: matching values can't overflow, so they can be validated without parsing.
_ORDINARY_NUMBER = r"\A[0-9]{1,9}+(?:\z|\.[0-9]*+\z)"
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_csv_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any byte-order mark."""
    body = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    return array_remove(split(body, r"\r?\n"), "")


def extract_csv_header(text: Column) -> Column:
    """Return the first line that `split_csv_lines` would produce, without splitting the whole file."""
    return empty_to_null(
        regexp_extract(text, r"\A\uFEFF?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1)
    )


def csv_fields(line: Column) -> Column:
    """Split a line into any number of unquoted fields. `from_csv` would need the field count up front."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def is_missing(cell: Column) -> Column:
    return cell.isNull() | lower(trim(cell)).isin(*MISSING_MARKERS)


def parse_amount(cell: Column) -> Column:
    """Parse a cell as an amount, rounded half away from zero to cents. Return null if non-numeric or on overflow."""
    amount = cell.try_cast(MONEY)
    # Check extreme exponents as doubles, because the decimal cast would expand them digit by digit.
    magnitude = F.abs(cell.try_cast("double"))
    scientific_amount = when(magnitude < 1e-3, lit(0).cast(MONEY)).when(
        magnitude < 1e11, amount
    )
    return when(cell.rlike(_PLAIN_NUMBER), amount).when(
        cell.rlike(_SCIENTIFIC_NUMBER), scientific_amount
    )


def is_amount(cell: Column) -> Column:
    """Check whether `parse_amount` succeeds. Cheaper than filtering on its result, which Spark would compute twice."""
    return cell.isNotNull() & (
        cell.rlike(_ORDINARY_NUMBER) | parse_amount(cell).isNotNull()
    )


def cell_fault(cell: Column) -> Column:
    """Return a cell's parse error, `overflow` or `not_a_number`, or null for valid amounts and missing values."""
    is_numeric = cell.rlike(_PLAIN_NUMBER) | cell.rlike(_SCIENTIFIC_NUMBER)
    return when(
        ~is_amount(cell) & ~is_missing(cell),
        when(is_numeric, "overflow").otherwise("not_a_number"),
    )


def parse_digits(cell: Column, data_type: str) -> Column:
    """Cast a digits-only identifier to `data_type`. Return null for any other input or on overflow."""
    return when(cell.rlike(r"\A[0-9]+\z"), cell.try_cast(data_type))

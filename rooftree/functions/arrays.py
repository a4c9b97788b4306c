"""Helpers for array columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, shiftright, when

from rooftree.functions.headers import quoted


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles. Return null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def median_by_rank(value_at: Callable[[Column], Column], count: Column) -> Column:
    """Return the median of `count` values, or null if there are none. `value_at` looks up a value by 0-based rank."""
    return when(
        count > 0,
        (value_at(shiftright(count - 1, 1)) + value_at(shiftright(count, 1))) / 2,
    )


def to_string_array(column_names: Sequence[str]) -> Column:
    """Combine columns into a string array, using a single SQL expression regardless of the column count."""
    elements_sql = ", ".join(f"string({quoted(name)})" for name in column_names)
    return expr(f"array({elements_sql})").cast("array<string>")

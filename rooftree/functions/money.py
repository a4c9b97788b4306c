"""Column expressions for monetary amounts and ratios.

Tables store amounts as decimal(12,2). Analyses use integer cents, which are cheap to shuffle and exactly
representable as doubles, so equal ratios always evaluate to equal doubles.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

MONEY = "decimal(12,2)"

# A 12-digit amount in cents multiplied by this step still fits in a bigint.
_DIVISION_STEP = 1_000_000


def to_cents(amount: Column) -> Column:
    return (amount.cast(MONEY) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    cents = col(cents) if isinstance(cents, str) else cents
    return (cents.cast("decimal(14,0)") * lit(Decimal("0.01"))).cast(MONEY)


def price_to_rent(home: str, rent: str) -> Column:
    """Divide home value by annual rent. Return null unless the rent is positive."""
    return when(
        col(rent) > 0, col(home).cast("double") / (col(rent) * 12).cast("double")
    )


def relative_change(value_col: str, base_col: str) -> Column:
    """Return the unrounded fractional change from `base_col`, or null if the base is not positive."""
    base = col(base_col)
    return when(base > 0, (col(value_col) - base).cast("double") / base.cast("double"))


def annual_rate(end_col: str, start_col: str, months: Column) -> Column:
    """Return the compound annual growth rate (CAGR) from `start_col` to `end_col`, or null for periods under a year."""
    return when(months >= 12, F.pow(col(end_col) / col(start_col), 12 / months) - 1)


def compare_quotients(left: tuple[str, str], right: tuple[str, str]) -> Column:
    """Compare two ratios exactly. The result is positive if `left` > `right`, zero if equal and negative otherwise.

    Each side is a (numerator, denominator) pair of columns holding positive amounts in cents.
    """
    (a, b), (c, d) = (
        [col(name).cast("decimal(12,0)") for name in side] for side in (left, right)
    )
    return a * d - c * b


def quotient_sort_key(numerator: str, denominator: str) -> tuple[Column, Column]:
    """Return two bigints that form an exact, tie-preserving sort key for a ratio of positive amounts in cents.

    The key holds the quotient to 24 decimal places, computed by long division. Distinct ratios of 12-digit numbers
    differ by more than 1e-24, but can be too close to distinguish in double precision.
    """
    divisor = col(denominator)
    remainder = col(numerator)
    digits = []
    for _ in range(4):
        digits.append(call_function("div", remainder * _DIVISION_STEP, divisor))
        remainder = remainder * _DIVISION_STEP % divisor
    return (
        digits[0],
        (digits[1] * _DIVISION_STEP + digits[2]) * _DIVISION_STEP + digits[3],
    )

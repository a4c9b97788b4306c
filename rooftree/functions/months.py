"""Calendar months as consecutive integers, so a one-year lag is a subtraction of 12."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

_EPOCH_MONTH_END = dt.date(1970, 1, 31)
_SECONDS_PER_DAY = 86_400


def month_number(date: Column | str) -> Column:
    """Return the number of months since January 1970, ignoring the day of the month."""
    return (year(date) - _EPOCH_MONTH_END.year) * 12 + F.month(date) - 1


def month_number_of(date: dt.date) -> int:
    """Return the `month_number` of a Python date, such as a job parameter."""
    return (date.year - _EPOCH_MONTH_END.year) * 12 + date.month - 1


def month_end(month: Column | str) -> Column:
    """Convert a month number to its month-end date."""
    return add_months(lit(_EPOCH_MONTH_END), month)


def calendar_year(month: str) -> Column:
    return (floor(col(month) / 12) + _EPOCH_MONTH_END.year).cast("int")


def month_of_year(month: str) -> Column:
    return pmod(month, lit(12)) + 1


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date, regardless of the session time zone."""
    return timestamp_seconds(unix_date(date).cast("long") * _SECONDS_PER_DAY)

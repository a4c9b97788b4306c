"""Point-in-time region features for the forecasting models.

History is split into years ending in the cutoff's calendar month. Each earlier year end is then a training
example with the same seasonality as the cutoff, labelled by the year that follows it.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, first, floor, lit, when

from rooftree.functions.months import month_number_of
from rooftree.operators.series import with_monthly_change

# Mean monthly log changes over the last month, quarter and year, and over the same periods a year earlier.
MOMENTUM_FEATURES = (
    "last_month",
    "last_quarter",
    "last_year",
    "prior_month",
    "prior_quarter",
    "prior_year",
)

# Monthly log changes above this magnitude are treated as data errors.
_MAX_PLAUSIBLE_CHANGE = 0.25


def build_year_end_features(monthly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build one feature row per region and year whose last month has a value; `years_back` is 0 at the cutoff.

    Rows contain `MOMENTUM_FEATURES`, the `closing` value in cents, `level` (the closing value, or the previous
    month's if the year ends in a spike), twelve monthly `changes` (null if missing or implausible), and the
    following year's `next_closing` and `next_changes`. Data after the cutoff is excluded.
    """
    cutoff_month = month_number_of(cutoff)
    history = with_monthly_change(monthly.filter(monthly.month <= cutoff_month))
    months_back = cutoff_month - history.month
    monthly_changes = history.select(
        "region_id",
        "cents",
        floor(months_back / 12).alias("years_back"),
        (12 - months_back % 12).alias("step"),
        when(
            F.abs(history.log_change) <= _MAX_PLAUSIBLE_CHANGE, history.log_change
        ).alias("change"),
    )

    def value_at(step: int, column: str) -> Column:
        return F.max(when(monthly_changes.step == step, monthly_changes[column]))

    last_quarter_mean = avg(when(monthly_changes.step > 9, monthly_changes.change))
    ends_in_spike = value_at(12, "change").isNull() & value_at(11, "change").isNotNull()
    yearly = monthly_changes.groupBy("region_id", "years_back").agg(
        value_at(12, "cents").alias("closing"),
        when(ends_in_spike, value_at(11, "cents"))
        .otherwise(value_at(12, "cents"))
        .alias("level"),
        array(*[value_at(step, "change") for step in range(1, 13)]).alias("changes"),
        coalesce(
            value_at(12, "change"), last_quarter_mean, avg("change"), lit(0.0)
        ).alias("last_month"),
        coalesce(last_quarter_mean, avg("change"), lit(0.0)).alias("last_quarter"),
        coalesce(avg("change"), lit(0.0)).alias("last_year"),
    )

    def lag_years(column: str, offset: int) -> Column:
        return first(column).over(
            Window.partitionBy("region_id")
            .orderBy("years_back")
            .rangeBetween(offset, offset)
        )

    lag_lead_columns = {
        **{
            f"prior_{period}": coalesce(lag_years(f"last_{period}", 1), "last_year")
            for period in ("month", "quarter", "year")
        },
        "next_closing": lag_years("closing", -1),
        "next_changes": lag_years("changes", -1),
    }
    return yearly.withColumns(lag_lead_columns).filter(yearly.closing.isNotNull())

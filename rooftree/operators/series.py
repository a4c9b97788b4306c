"""Cleaned monthly time series used by all analyses.

History tables may contain any number of rows per region and month. They are first deduplicated to one value
per month, using map-side aggregation. Each series is then bounded by the number of calendar months, so
windows partitioned by region are safe regardless of skew in the source.

Series have the columns `region_id`, `month` (see `functions.months`) and amounts in cents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    log,
    lower,
    pmod,
    row_number,
    sort_array,
    struct,
    trim,
    when,
)

from rooftree.functions.headers import quoted
from rooftree.functions.money import from_cents, relative_change, to_cents
from rooftree.functions.months import month_end, month_number
from rooftree.metrics import HOME, RENT
from rooftree.operators.skew import repartition_by_keys, estimate_partition_count


def select_observations(
    history: DataFrame, value_column: str, metric: Column | str
) -> DataFrame:
    """Select rows with a non-null region, state and date and a positive value, labelled with `metric`."""
    valid_df = history.filter(
        col("region_id").isNotNull()
        & col("state_name").isNotNull()
        & col("date").isNotNull()
        & (col(value_column) > 0)
    )
    return valid_df.select(
        lit(metric).alias("metric"),
        "region_id",
        month_number("date").alias("month"),
        to_cents(col(value_column)).alias("cents"),
    )


def home_and_rent_observations(home: DataFrame, rent: DataFrame) -> DataFrame:
    return select_observations(home, HOME.value_column, HOME.name).unionByName(
        select_observations(rent, RENT.value_column, RENT.name)
    )


def tier_observations(tiers: DataFrame) -> DataFrame:
    """Return `home_top` and `home_bottom` observations, ignoring case and surrounding spaces in `tier`."""
    tier = lower(trim("tier"))
    return select_observations(
        tiers.filter(tier.isin("top", "bottom")),
        "home_value",
        concat(lit("home_"), tier),
    )


def aggregate_monthly_home_values(home: DataFrame) -> DataFrame:
    """Return the maximum home value per region and month as `cents`."""
    return _aggregate_monthly_max(
        select_observations(home, HOME.value_column, HOME.name),
        ["region_id"],
        ["cents"],
    )


def aggregate_monthly_by_metric(observations: DataFrame) -> DataFrame:
    """Return the maximum value per metric, region and month as `cents`."""
    return _aggregate_monthly_max(observations, ["metric", "region_id"], ["cents"])


def pivot_monthly_metrics(observations: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per region and month with a column of cents per metric, avoiding a join."""
    wide = observations.withColumns(
        {
            name: when(observations.metric == name, observations.cents)
            for name in metrics
        }
    )
    return _aggregate_monthly_max(wide, ["region_id"], metrics)


def pivot_monthly_home_and_rent(home: DataFrame, rent: DataFrame) -> DataFrame:
    """Return one row per region and month that has either metric, with `home` and `rent` columns."""
    return pivot_monthly_metrics(
        home_and_rent_observations(home, rent), [HOME.name, RENT.name]
    )


def build_monthly_table(observations: DataFrame) -> DataFrame:
    """Aggregate monthly values into the published schema, with each value's input row count in `source_rows`."""
    return observations.groupBy(
        "metric", "region_id", month_end("month").alias("date")
    ).agg(from_cents(F.max("cents")).alias("amount"), count("*").alias("source_rows"))


def _aggregate_monthly_max(
    observations: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute the maximum per series and month, partitioned by region for downstream windows and joins.

    Each year's 12 months are pivoted into one row. Raw tables are clustered by region, so this cuts the row count
    of both shuffles by a factor of 12. It also hides the final rows per task from Spark, so the partition count
    is estimated from the input size.
    """
    slot_columns = {
        slot: {name: quoted(f"{name}_{slot}") for name in value_columns}
        for slot in range(12)
    }
    max_exprs = [
        expr(f"max(if(slot = {slot}, {quoted(name)}, NULL)) AS {column}")
        for slot, columns in slot_columns.items()
        for name, column in columns.items()
    ]
    with_slot = observations.withColumn("slot", pmod("month", lit(12)))
    yearly = with_slot.groupBy(
        *keys, (with_slot.month - with_slot.slot).alias("january")
    ).agg(*max_exprs)
    stack_args = ", ".join(
        f"january + {slot}, {', '.join(columns.values())}"
        for slot, columns in slot_columns.items()
    )
    by_region = repartition_by_keys(
        yearly, estimate_partition_count(observations, weight=4), "region_id"
    )
    monthly = by_region.select(
        *keys, expr(f"stack(12, {stack_args})").alias("month", *value_columns)
    )
    return monthly.filter(coalesce(*value_columns).isNotNull())


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by region and `extra_keys`, ordered by month."""
    return Window.partitionBy("region_id", *extra_keys).orderBy("month")


def lag_calendar_months(column: str, months: int, *extra_keys: str) -> Column:
    """Return the value exactly `months` calendar months earlier (later if negative), or null if absent."""
    return F.max(column).over(series_window(*extra_keys).rangeBetween(-months, -months))


def with_yearly_growth(monthly: DataFrame, *extra_keys: str) -> DataFrame:
    """Add `year_ago` (cents) and `growth`, both null unless the same month of the prior year has a value."""
    lagged = monthly.withColumn(
        "year_ago", lag_calendar_months("cents", 12, *extra_keys)
    )
    return lagged.withColumn("growth", relative_change("cents", "year_ago"))


def with_monthly_change(monthly: DataFrame, *extra_keys: str) -> DataFrame:
    """Add `month_ago` (cents) and `log_change`, both null unless the previous month has a value."""
    lagged = monthly.withColumn(
        "month_ago", lag_calendar_months("cents", 1, *extra_keys)
    )
    return lagged.withColumn("log_change", log(col("cents") / col("month_ago")))


def with_run_id(monthly: DataFrame, *extra_keys: str) -> DataFrame:
    """Add `run`, an id shared by consecutive months within a series (gaps and islands)."""
    return monthly.withColumn(
        "run", col("month") - row_number().over(series_window(*extra_keys))
    )


def collect_series_arrays(monthly: DataFrame, column: str) -> DataFrame:
    """Collect each region's non-null values into parallel `months` and `values` arrays, sorted by month."""
    points = sort_array(collect_list(struct("month", column)))
    series = (
        monthly.filter(col(column).isNotNull())
        .groupBy("region_id")
        .agg(points.alias("points"))
    )
    return series.select(
        "region_id",
        series.points["month"].alias("months"),
        series.points[column].alias("values"),
    )

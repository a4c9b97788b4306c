"""Top-tier versus bottom-tier home values. `tiers` has `home_top` and `home_bottom` per region and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, when

from rooftree.analytics.geography import get_region_states
from rooftree.functions.money import (
    annual_rate,
    compare_quotients,
    from_cents,
    relative_change,
)
from rooftree.functions.months import calendar_year, month_end, month_of_year
from rooftree.operators.medians import aggregate_with_medians
from rooftree.operators.series import lag_calendar_months
from rooftree.runtime.scratch import materialize

TOP, BOTTOM = TIERS = ("home_top", "home_bottom")


def compute_divergence(tiers: DataFrame) -> DataFrame:
    """Compute the tier gap, tier ratio and each tier's year-over-year growth for months with both tiers."""
    lagged = _with_prior_year_values(tiers)
    return lagged.select(
        "region_id",
        month_end("month").alias("date"),
        from_cents(TOP).alias("top_value"),
        from_cents(BOTTOM).alias("bottom_value"),
        from_cents(lagged[TOP] - lagged[BOTTOM]).alias("tier_gap"),
        (lagged[TOP] / lagged[BOTTOM]).alias("tier_ratio"),
        relative_change(TOP, "top_year_ago").alias("top_growth"),
        relative_change(BOTTOM, "bottom_year_ago").alias("bottom_growth"),
    )


def compare_appreciation(tiers: DataFrame) -> DataFrame:
    """Compare tier growth between each region's first and last month with both tiers, if at least a year apart."""
    endpoints = (
        tiers.dropna(subset=TIERS)
        .groupBy("region_id")
        .agg(
            F.min("month").alias("start"),
            F.max("month").alias("end"),
            min_by(TOP, "month").alias("top_opening"),
            max_by(TOP, "month").alias("top_closing"),
            min_by(BOTTOM, "month").alias("bottom_opening"),
            max_by(BOTTOM, "month").alias("bottom_closing"),
        )
    )
    elapsed_months = endpoints.end - endpoints.start
    top_cols = ("top_closing", "top_opening")
    bottom_cols = ("bottom_closing", "bottom_opening")
    comparison = compare_quotients(top_cols, bottom_cols)
    return endpoints.filter(elapsed_months >= 12).select(
        "region_id",
        month_end("start").alias("first_month"),
        month_end("end").alias("last_month"),
        annual_rate(*top_cols, elapsed_months).alias("top_annual_growth"),
        annual_rate(*bottom_cols, elapsed_months).alias("bottom_annual_growth"),
        when(comparison > 0, "top")
        .when(comparison < 0, "bottom")
        .otherwise("equal")
        .alias("faster_tier"),
    )


def compute_polarization(tiers: DataFrame, region_directory: DataFrame) -> DataFrame:
    """Aggregate December top-to-bottom ratios by state and year, including the share that rose year over year."""
    december_values = _with_prior_year_values(
        tiers.filter(month_of_year("month") == 12)
    )
    ratios = december_values.join(
        get_region_states(region_directory), "region_id"
    ).select(
        "state",
        calendar_year("month").alias("calendar_year"),
        (col(TOP) / col(BOTTOM)).alias("ratio"),
        (compare_quotients(TIERS, ("top_year_ago", "bottom_year_ago")) > 0).alias(
            "widened"
        ),
    )
    state_stats = aggregate_with_medians(
        materialize(ratios),
        ["state", "calendar_year"],
        {"median_ratio": "ratio"},
        count("*").alias("region_count"),
        F.max("ratio").alias("max_ratio"),
        avg(col("widened").cast("double")).alias("widening_share"),
    )
    return state_stats.select(
        "state",
        "calendar_year",
        "region_count",
        "median_ratio",
        "max_ratio",
        "widening_share",
    )


def _with_prior_year_values(tiers: DataFrame) -> DataFrame:
    lag_cols = {
        "top_year_ago": lag_calendar_months(TOP, 12),
        "bottom_year_ago": lag_calendar_months(BOTTOM, 12),
    }
    return tiers.withColumns(lag_cols).dropna(subset=TIERS)

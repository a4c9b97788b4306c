"""Month-over-month, year-over-year and long-run growth, and regional growth rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    log1p,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    when,
)

from rooftree.functions.money import (
    annual_rate,
    from_cents,
    price_to_rent,
    quotient_sort_key,
    relative_change,
)
from rooftree.functions.months import calendar_year, month_end
from rooftree.operators.ordering import rank_descending
from rooftree.operators.series import (
    series_window,
    lag_calendar_months,
    with_monthly_change,
    with_yearly_growth,
)
from rooftree.runtime.scratch import materialize

# Each ranking bucket spans 0.1% of growth; at most about 42,000 buckets cover all possible quotients.
_BUCKETS_PER_LOG_UNIT = 1000


def calendar_growth(monthly_df: DataFrame) -> DataFrame:
    """Compute calendar-aligned year-over-year and month-over-month growth.

    `twelfth_back_months` exceeds 12 where the growth mart's 12-row lag reaches back more than a year.
    """
    lagged_df = with_monthly_change(with_yearly_growth(monthly_df))
    return lagged_df.select(
        "region_id",
        month_end("month").alias("date"),
        from_cents("cents").alias("home_value"),
        from_cents("year_ago").alias("home_value_last_year"),
        lagged_df.growth.alias("home_value_yoy"),
        relative_change("cents", "month_ago").alias("home_value_mom"),
        (lagged_df.month - lag("month", 12).over(series_window())).alias(
            "twelfth_back_months"
        ),
    )


def rank_by_growth(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Rank regions by year-over-year growth within each region type, metric and month."""
    growth_df = _join_region_types(
        with_yearly_growth(monthly_df, "metric"),
        directory_df.select("region_id", "region_type"),
    )
    materialized_df = materialize(
        growth_df.select(
            "metric", "region_id", "month", "region_type", "cents", "year_ago"
        )
    )
    coarse_key, fine_key = quotient_sort_key("cents", "year_ago")
    bucket = floor(log1p(coarse_key) * _BUCKETS_PER_LOG_UNIT)
    ranked_df = rank_descending(
        materialized_df,
        ["month", "metric", "region_type"],
        [coarse_key, fine_key],
        bucket,
    )
    return ranked_df.select(
        "metric",
        "region_id",
        month_end("month").alias("date"),
        "region_type",
        relative_change("cents", "year_ago").alias("growth"),
        ranked_df.rank.alias("growth_rank"),
        ranked_df.group_size.alias("peer_count"),
        lag_calendar_months("rank", 12, "metric").alias("rank_last_year"),
    )


def get_top_and_bottom_regions(
    monthly_df: DataFrame, directory_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the `top` and `bottom` regions by year-over-year growth per type and month. Ties go to the smaller id.

    Spark applies the limit within each task before the shuffle, so no task receives a whole month.
    """
    regions_df = directory_df.select("region_id", "region_type", "region_name")
    growth_df = _with_growth_sort_key(
        _join_region_types(with_yearly_growth(monthly_df), regions_df)
    )
    exploded_df = growth_df.withColumn("side", explode(lit(["top", "bottom"])))
    sign = when(exploded_df.side == "top", -1).otherwise(1)
    rank_window = Window.partitionBy("month", "region_type", "side").orderBy(
        sign * exploded_df.coarse, sign * exploded_df.fine, "region_id"
    )
    ranked_df = exploded_df.withColumn("place", row_number().over(rank_window))
    return ranked_df.filter(ranked_df.place <= limit).select(
        "region_type",
        month_end("month").alias("date"),
        "side",
        "place",
        "region_id",
        "region_name",
        "growth",
    )


def _join_region_types(growth_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    return growth_df.filter(growth_df.year_ago.isNotNull()).join(
        regions_df.filter(regions_df.region_type.isNotNull()), "region_id"
    )


def _with_growth_sort_key(growth_df: DataFrame) -> DataFrame:
    coarse_key, fine_key = quotient_sort_key("cents", "year_ago")
    return growth_df.withColumns({"coarse": coarse_key, "fine": fine_key})


def long_run_growth(monthly_df: DataFrame) -> DataFrame:
    """Compute total growth, annual growth and annualized volatility over the full history, per metric and region."""
    summary_df = (
        with_monthly_change(monthly_df, "metric")
        .groupBy("metric", "region_id")
        .agg(
            F.min("month").alias("start"),
            F.max("month").alias("end"),
            min_by("cents", "month").alias("opening"),
            max_by("cents", "month").alias("closing"),
            stddev_samp("log_change").alias("monthly_deviation"),
        )
    )
    return summary_df.select(
        "metric",
        "region_id",
        month_end("start").alias("first_month"),
        month_end("end").alias("last_month"),
        relative_change("closing", "opening").alias("total_growth"),
        annual_rate("closing", "opening", summary_df.end - summary_df.start).alias(
            "annual_growth"
        ),
        (summary_df.monthly_deviation * 12**0.5).alias("volatility"),
    )


def fill_gaps(monthly_df: DataFrame, max_gap_months: int = 12) -> DataFrame:
    """Fill gaps of at most `max_gap_months` by linear interpolation."""
    spans_df = monthly_df.withColumns(
        {
            "span": lead("month").over(series_window()) - monthly_df.month,
            "rise": lead("cents").over(series_window()) - monthly_df.cents,
        }
    )
    months_to_fill = when(
        spans_df.span <= max_gap_months + 1, spans_df.span - 1
    ).otherwise(0)
    steps_df = spans_df.withColumn("step", explode(sequence(lit(0), months_to_fill)))
    delta_cents = when(
        steps_df.step > 0, steps_df.rise * steps_df.step / steps_df.span
    ).otherwise(0)
    return steps_df.select(
        "region_id",
        month_end(steps_df.month + steps_df.step).alias("date"),
        ((steps_df.cents + delta_cents) / 100).alias("home_value"),
        (steps_df.step > 0).alias("is_filled"),
    )


def annual_summary(home_rent_df: DataFrame) -> DataFrame:
    """Aggregate by region and year: month counts, means, closing home value and mean price-to-rent ratio."""
    closing_cents = max_by(
        "home", when(home_rent_df.home.isNotNull(), home_rent_df.month)
    )
    return home_rent_df.groupBy(
        "region_id", calendar_year("month").alias("calendar_year")
    ).agg(
        count("home").cast("int").alias("home_months"),
        count("rent").cast("int").alias("rent_months"),
        (avg("home") / 100).alias("mean_home_value"),
        (avg("rent") / 100).alias("mean_rent"),
        from_cents(closing_cents).alias("closing_home_value"),
        avg(price_to_rent("home", "rent")).alias("mean_ratio"),
    )

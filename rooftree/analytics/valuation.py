"""Home values versus rents: relative growth and market valuation by price-to-rent ratio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    exp,
    floor,
    inline,
    last,
    lit,
    log,
    log1p,
    max_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from rooftree.functions.money import (
    compare_quotients,
    from_cents,
    price_to_rent,
    quotient_sort_key,
    relative_change,
)
from rooftree.functions.months import month_end
from rooftree.operators.ordering import rank_descending
from rooftree.operators.series import series_window, lag_calendar_months, with_run_id
from rooftree.runtime.scratch import materialize

# Months with many rows are ranked in buckets of ratios within 0.1% of each other.
_BUCKETS_PER_LOG_UNIT = 1000


def home_vs_rent_growth(paired: DataFrame) -> DataFrame:
    """Compute year-over-year home value and rent growth and their difference, where both are available."""
    return _with_growth_gap(paired).select(
        "region_id",
        month_end("month").alias("date"),
        "home_growth",
        "rent_growth",
        "growth_gap",
        "homes_faster",
    )


def find_price_pressure_periods(paired: DataFrame, min_months: int = 6) -> DataFrame:
    """Find runs of consecutive months in which home value growth was positive and exceeded rent growth."""
    growth = _with_growth_gap(paired)
    pressure_months = growth.filter(
        growth.homes_faster & (growth.home > growth.home_year_ago)
    )
    periods = (
        with_run_id(pressure_months)
        .groupBy("region_id", "run")
        .agg(
            month_end(F.min("month")).alias("start_month"),
            month_end(F.max("month")).alias("end_month"),
            count("*").cast("int").alias("month_count"),
            avg("growth_gap").alias("mean_gap"),
            F.max("growth_gap").alias("peak_gap"),
            max_by(price_to_rent("home", "rent"), "month").alias("end_ratio"),
        )
    )
    return periods.filter(periods.month_count >= min_months).drop("run")


def _with_growth_gap(paired: DataFrame) -> DataFrame:
    lagged = paired.withColumns(
        {
            "home_year_ago": lag_calendar_months("home", 12),
            "rent_year_ago": lag_calendar_months("rent", 12),
        }
    )
    home_cols = ("home", "home_year_ago")
    rent_cols = ("rent", "rent_year_ago")
    return lagged.dropna(subset=[*home_cols, *rent_cols]).withColumns(
        {
            "home_growth": relative_change(*home_cols),
            "rent_growth": relative_change(*rent_cols),
            "growth_gap": relative_change(*home_cols) - relative_change(*rent_cols),
            "homes_faster": compare_quotients(home_cols, rent_cols) > 0,
        }
    )


def compare_ratio_to_history(
    paired: DataFrame, lookback_months: int = 60, min_months: int = 24
) -> DataFrame:
    """Compare each price-to-rent ratio with the mean and standard deviation of the region's preceding ratios."""
    trailing_window = series_window().rangeBetween(-lookback_months, -1)
    ratios = paired.dropna(subset=["home", "rent"]).withColumn(
        "ratio", price_to_rent("home", "rent")
    )
    with_stats = ratios.withColumns(
        {
            "history_months": count("*").over(trailing_window).cast("int"),
            "usual": avg("ratio").over(trailing_window),
            "deviation": stddev_samp("ratio").over(trailing_window),
        }
    )
    history_mean = when(with_stats.history_months >= min_months, with_stats.usual)
    return with_stats.select(
        "region_id",
        month_end("month").alias("date"),
        with_stats.ratio.alias("price_to_rent_ratio"),
        "history_months",
        history_mean.alias("history_mean"),
        (with_stats.ratio / history_mean).alias("relative_level"),
        try_divide(with_stats.ratio - history_mean, with_stats.deviation).alias(
            "z_score"
        ),
    )


def ratio_with_latest_rent(paired: DataFrame, tolerance_months: int = 3) -> DataFrame:
    """Compute price-to-rent ratios, forward-filling missing rents for up to `tolerance_months`.

    This is an as-of join, implemented as a window over the aligned series.
    """
    lookback_window = series_window().rangeBetween(-tolerance_months, 0)
    filled = paired.withColumns(
        {
            "rent_month": F.max(when(paired.rent.isNotNull(), paired.month)).over(
                lookback_window
            ),
            "latest_rent": last("rent", ignorenulls=True).over(lookback_window),
        }
    )
    return filled.filter(filled.home.isNotNull()).select(
        "region_id",
        month_end("month").alias("date"),
        from_cents("home").alias("home_value"),
        month_end("rent_month").alias("rent_month"),
        from_cents("latest_rent").alias("rent_value"),
        price_to_rent("home", "latest_rent").alias("price_to_rent_ratio"),
    )


def backtest(paired: DataFrame, horizons: Sequence[int] = (12, 36, 60)) -> DataFrame:
    """Rank each month's markets into price-to-rent quintiles and measure forward growth at each horizon, in months.

    Quintile 1 is the cheapest, and ties share a quintile. To avoid look-ahead bias, markets without future values
    are still included in the ranking. Growth factors are geometric means of future values divided by starting values.
    """

    def build_outcome(horizon: int) -> Column:
        lead_cols = [
            lag_calendar_months(metric, -horizon).alias(f"later_{metric}")
            for metric in ("home", "rent")
        ]
        return struct(lit(horizon).alias("horizon_months"), *lead_cols)

    def compute_growth_factor(metric: str) -> Column:
        return exp(avg(log(col(f"later_{metric}") / col(metric)))).alias(
            f"{metric}_factor"
        )

    markets = materialize(
        paired.dropna().withColumn("outcomes", array(*map(build_outcome, horizons)))
    )
    coarse_key, fine_key = quotient_sort_key("home", "rent")
    with_sort_keys = markets.withColumns({"coarse": -coarse_key, "fine": -fine_key})
    bucket = -floor(log1p(-col("coarse")) * _BUCKETS_PER_LOG_UNIT)
    ranked = rank_descending(with_sort_keys, ["month"], ["coarse", "fine"], bucket)
    quintile = (
        (call_function("div", 5 * (ranked.rank - 1), ranked.group_size) + 1)
        .cast("int")
        .alias("quintile")
    )
    outcomes = ranked.select(
        "month", quintile, "home", "rent", inline("outcomes")
    ).dropna()
    return outcomes.groupBy(
        month_end("month").alias("date"), "quintile", "horizon_months"
    ).agg(
        count("*").alias("region_count"),
        avg(price_to_rent("home", "rent")).alias("mean_ratio"),
        compute_growth_factor("home"),
        compute_growth_factor("rent"),
        avg((col("later_home") < col("home")).cast("double")).alias("fell_share"),
    )

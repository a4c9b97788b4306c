"""Time series decomposition: seasonality, long-term trend and change points in the growth rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    avg,
    col,
    collect_list,
    exp,
    inline,
    lag,
    lead,
    ln,
    map_from_entries,
    struct,
    transform,
)

from rooftree.functions.arrays import array_sum
from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end, month_of_year
from rooftree.operators.fitting import detect_change_points, fit_hp_trend
from rooftree.operators.series import (
    series_window,
    collect_series_arrays,
    with_monthly_change,
)

# Standard Hodrick-Prescott smoothing parameter for monthly data, from Ravn and Uhlig (2002).
MONTHLY_HP_LAMBDA = 129_600


def compute_seasonal_factors(monthly: DataFrame) -> DataFrame:
    """Compute 12 seasonal factors (mean 1) per metric and region from ratios to a centered 12-month moving average."""
    window = series_window("metric")
    endpoint_sum = lag("cents", 6).over(window) + lead("cents", 6).over(window)
    trend = (2 * F.sum("cents").over(window.rowsBetween(-6, 6)) - endpoint_sum) / 24
    is_contiguous = lead("month", 6).over(window) - lag("month", 6).over(window) == 12
    ratios = monthly.withColumns(
        {"ratio": monthly.cents / trend, "unbroken": is_contiguous}
    ).filter("unbroken")
    means = ratios.groupBy(
        "metric", "region_id", month_of_year("month").alias("month_of_year")
    ).agg(F.count("*").cast("int").alias("year_count"), avg("ratio").alias("ratio"))
    by_series = Window.partitionBy("region_id", "metric")
    factors = means.withColumns(
        {
            "seasonal_factor": means.ratio / avg("ratio").over(by_series),
            "complete": F.count("*").over(by_series) == 12,
        }
    )
    return factors.filter("complete").drop("ratio", "complete")


def seasonally_adjusted(monthly: DataFrame) -> DataFrame:
    """Divide each value by its seasonal factor. The adjusted amount is null for series without factors."""
    factor_map = map_from_entries(
        collect_list(struct("month_of_year", "seasonal_factor"))
    )
    series_factors = (
        compute_seasonal_factors(monthly)
        .groupBy("metric", "region_id")
        .agg(factor_map.alias("factors"))
    )
    # Aggregate to one row per region so the join key matches the existing partitioning of the series.
    region_factors = series_factors.groupBy("region_id").agg(
        map_from_entries(collect_list(struct("metric", "factors"))).alias("patterns")
    )
    factor = col("patterns")[col("metric")][month_of_year("month")]
    return monthly.join(region_factors, "region_id", "left").select(
        "metric",
        "region_id",
        month_end("month").alias("date"),
        from_cents("cents").alias("amount"),
        factor.alias("seasonal_factor"),
        (col("cents") / 100 / factor).alias("adjusted_amount"),
    )


def decompose_trend_cycle(
    monthly: DataFrame, hp_lambda: float = MONTHLY_HP_LAMBDA
) -> DataFrame:
    """Compute the Hodrick-Prescott trend and value-to-trend ratio for each region with at least three values."""
    series = collect_series_arrays(monthly, "cents").filter(array_size("months") >= 3)
    fitted = series.withColumn(
        "trend", fit_hp_trend("months", transform("values", ln), hp_lambda)
    )
    points = inline(arrays_zip("months", "values", "trend")).alias(
        "month", "cents", "log_trend"
    )
    return fitted.select("region_id", points).select(
        "region_id",
        month_end("month").alias("date"),
        from_cents("cents").alias("home_value"),
        (exp("log_trend") / 100).alias("trend_value"),
        (col("cents") / exp("log_trend")).alias("cycle_ratio"),
    )


def detect_growth_regimes(
    monthly: DataFrame, min_size: int = 12, penalty: float = 0.0003
) -> DataFrame:
    """Split each region's monthly changes into constant-growth segments using change point detection."""
    series = collect_series_arrays(with_monthly_change(monthly), "log_change").filter(
        array_size("months") >= min_size
    )
    with_change_points = series.withColumn(
        "cuts", detect_change_points("values", min_size, penalty)
    )
    count = array_size("cuts") - 1
    bounds = inline(
        arrays_zip(F.slice("cuts", 1, count), F.slice("cuts", 2, count))
    ).alias("start", "end")
    segments = with_change_points.select("region_id", "months", "values", bounds)
    length = segments.end - segments.start
    total_log_change = array_sum(F.slice("values", segments.start + 1, length))
    return segments.select(
        "region_id",
        month_end(segments.months[segments.start]).alias("start_month"),
        month_end(segments.months[segments.end - 1]).alias("end_month"),
        length.alias("change_count"),
        exp(12 * total_log_change / length).alias("annual_factor"),
    )

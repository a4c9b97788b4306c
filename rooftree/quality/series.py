"""Audits of monthly series by metric: gaps, staleness and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    get,
    lead,
    row_number,
    sort_array,
    when,
)

from rooftree.functions.arrays import median_by_rank
from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end
from rooftree.operators.series import series_window

_NEIGHBOUR_MONTHS = 3
_MIN_NEIGHBOURS = 4


def find_gaps(monthly: DataFrame) -> DataFrame:
    """Find ranges of missing months within each series. Gaps make row-based growth lags look back too far."""
    window = series_window("metric")
    with_next = monthly.withColumns(
        {
            "next_month": lead("month").over(window),
            "next_cents": lead("cents").over(window),
        }
    )
    return with_next.filter(with_next.next_month > with_next.month + 1).select(
        "metric",
        "region_id",
        month_end(with_next.month + 1).alias("gap_start"),
        month_end(with_next.next_month - 1).alias("gap_end"),
        (with_next.next_month - with_next.month - 1).alias("missing_months"),
        from_cents("cents").alias("value_before"),
        from_cents("next_cents").alias("value_after"),
    )


def measure_freshness(monthly: DataFrame) -> DataFrame:
    """Return each series' date range, lag behind its metric's latest month and count of trailing unchanged values."""
    newest_first = Window.partitionBy("region_id", "metric").orderBy(desc("month"))
    ranked = monthly.withColumns(
        {
            "newer": row_number().over(newest_first) - 1,
            "latest": first("cents").over(newest_first),
        }
    )
    series_stats = ranked.groupBy("metric", "region_id").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        count("*").cast("int").alias("month_count"),
        F.max("latest").alias("latest"),
        F.min(when(ranked.cents != ranked.latest, ranked.newer)).alias("since_change"),
    )
    latest_months = monthly.groupBy("metric").agg(F.max("month").alias("newest"))
    # One row per metric, so it is safe to broadcast.
    return series_stats.join(broadcast(latest_months), "metric").select(
        "metric",
        "region_id",
        month_end("first").alias("first_month"),
        month_end("last").alias("last_month"),
        "month_count",
        (col("newest") - col("last")).alias("months_behind"),
        from_cents("latest").alias("latest_value"),
        coalesce("since_change", "month_count").alias("unchanged_count"),
    )


def find_spikes(
    monthly: DataFrame, max_ratio: float = 1.5, min_ratio: float = 0.5
) -> DataFrame:
    """Find values whose ratio to their neighbours' median is out of bounds, such as misplaced decimal points.

    Neighbours are the values within three calendar months on either side; at least four are required.
    """
    window = series_window("metric").rangeBetween(-_NEIGHBOUR_MONTHS, _NEIGHBOUR_MONTHS)
    windowed = monthly.withColumn("around", collect_list("cents").over(window))
    neighbour_count = array_size("around") - 1
    # Prefilter on the window's min and max so the median is computed only for the few possible outliers.
    is_candidate = (windowed.cents > max_ratio * array_min("around")) | (
        windowed.cents < min_ratio * array_max("around")
    )

    def get_neighbour(rank: Column) -> Column:
        """Return the neighbour at the given rank, skipping the current row's own value in the window frame."""
        ordered = sort_array("around")
        return when(get(ordered, rank) < windowed.cents, get(ordered, rank)).otherwise(
            get(ordered, rank + 1)
        )

    candidates = windowed.filter(is_candidate & (neighbour_count >= _MIN_NEIGHBOURS))
    candidates = candidates.withColumn(
        "median", median_by_rank(get_neighbour, neighbour_count)
    )
    return candidates.filter(
        (candidates.cents > max_ratio * candidates.median)
        | (candidates.cents < min_ratio * candidates.median)
    ).select(
        "metric",
        "region_id",
        month_end("month").alias("date"),
        from_cents("cents").alias("amount"),
        (candidates.median / 100).alias("neighbour_median"),
        (candidates.cents / candidates.median).alias("spike_ratio"),
    )

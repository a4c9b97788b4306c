"""State home value indexes from ZIP areas, unaffected by regions entering and leaving the data."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    first,
    inline,
    lit,
    log,
    posexplode,
    rank,
    sort_array,
    transform,
    when,
)

from rooftree.analytics.geography import get_region_states, get_zip_areas
from rooftree.functions.arrays import array_sum
from rooftree.functions.months import month_end, month_number
from rooftree.operators.series import collect_series_arrays, with_monthly_change
from rooftree.runtime.scratch import materialize


def compute_chained_index(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compute a chained index (base 100) from the geometric mean change of regions present in consecutive months."""
    changes_df = with_monthly_change(monthly_df).join(
        get_region_states(get_zip_areas(directory_df)), "region_id"
    )
    links_df = changes_df.groupBy("state", "month").agg(
        count("log_change").alias("matched_regions"),
        coalesce(avg("log_change"), lit(0.0)).alias("link"),
    )
    cumulative_log_change = F.sum("link").over(
        Window.partitionBy("state").orderBy("month")
    )
    return links_df.select(
        "state",
        month_end("month").alias("date"),
        "matched_regions",
        exp("link").alias("link_ratio"),
        (100 * exp(cumulative_log_change)).alias("index_value"),
    )


def rank_states(index_df: DataFrame) -> DataFrame:
    """Rank states by year-over-year index growth within each month."""
    prior_year_window = (
        Window.partitionBy("state").orderBy(month_number("date")).rangeBetween(-12, -12)
    )
    growth = index_df.index_value / first("index_value").over(prior_year_window) - 1
    # Round so that floating-point differences caused by summation order don't break ties.
    rank_window = Window.partitionBy("date").orderBy(F.round("growth", 9).desc())
    growth_df = index_df.select("state", "date", growth.alias("growth")).dropna()
    return growth_df.withColumns(
        {
            "growth_rank": rank().over(rank_window),
            "state_count": count("*").over(Window.partitionBy("date")),
        }
    )


def fit_panel_index(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Fit a state index (last month = 100) by least squares on log values with region and month fixed effects.

    Demeaning by region removes the region effects and leaves one normal equation per month. Spark sums
    these equations across regions, so the size of the system each task solves depends only on the number of
    months, not on the number of regions in the state.
    """
    log_series_df = collect_series_arrays(
        monthly_df.withColumn("log_value", log("cents")), "log_value"
    )
    series_df = materialize(
        log_series_df.join(get_region_states(get_zip_areas(directory_df)), "region_id")
    )
    index_df = (
        _compute_month_totals(series_df)
        .groupBy("state")
        .cogroup(_build_overlap_difference_matrix(series_df).groupBy("corner_state"))
        .applyInPandas(
            _solve_state_index,
            "state string, month int, region_count bigint, index_value double",
        )
    )
    return index_df.select(
        "state", month_end("month").alias("date"), "region_count", "index_value"
    )


def _compute_month_totals(series_df: DataFrame) -> DataFrame:
    """Count regions and sum their demeaned values per state and month."""
    region_mean = array_sum("values") / array_size("values")
    observations_df = series_df.withColumn("mean", region_mean).select(
        "state", "mean", inline(arrays_zip("months", "values"))
    )
    return observations_df.groupBy("state", col("months").alias("month")).agg(
        count("*").alias("region_count"),
        F.sum(col("values") - col("mean")).alias("deviation"),
    )


def _build_overlap_difference_matrix(series_df: DataFrame) -> DataFrame:
    """Build each state's month-by-month region overlap matrix, encoded as a 2D difference array.

    A region with n months adds 1/n to every pair of them. Its months form a few contiguous runs, so it adds
    rectangular blocks, each encoded by its four corners. Prefix sums along both axes reconstruct the matrix.
    The `regions` column does the same with integer counts, so overlap can be detected exactly.
    """
    next_months = transform("months", lambda month: month + 1)
    run_boundaries = concat(
        array_except("months", next_months), array_except(next_months, "months")
    )
    # Once sorted, the boundaries alternate between a run's start (inclusive) and end (exclusive).
    patterns_df = series_df.groupBy(
        col("state").alias("corner_state"),
        sort_array(run_boundaries).alias("edges"),
        array_size("months").alias("n"),
    ).count()
    corners_df = patterns_df.select("*", posexplode("edges").alias("i", "row")).select(
        "*", posexplode("edges").alias("j", "column")
    )
    signed_count = when((corners_df.i + corners_df.j) % 2 == 0, col("count")).otherwise(
        -col("count")
    )
    return corners_df.groupBy("corner_state", "row", "column").agg(
        F.sum(signed_count).alias("regions"),
        F.sum(signed_count / corners_df.n).alias("weight"),
    )


def _solve_state_index(totals: pd.DataFrame, corners: pd.DataFrame) -> pd.DataFrame:
    totals = totals.sort_values("month")
    months = totals["month"].to_numpy()
    corner_indices = np.searchsorted(months, corners["row"]), np.searchsorted(
        months, corners["column"]
    )

    def reconstruct_matrix(column: str) -> np.ndarray:
        differences = np.zeros((len(months) + 1,) * 2, dtype=corners[column].dtype)
        np.add.at(differences, corner_indices, corners[column].to_numpy())
        return differences.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]

    adjacency = reconstruct_matrix("regions") > 0
    connected = adjacency[-1]
    while (reachable := adjacency[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable

    # The last month is the base period, so its effect is fixed at zero and its equation dropped.
    free_indices = np.flatnonzero(connected)[:-1]
    normal_matrix = np.diag(totals["region_count"]) - reconstruct_matrix("weight")
    month_effects = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)],
        totals["deviation"].to_numpy()[free_indices],
    )
    index_pdf = totals.loc[connected, ["state", "month", "region_count"]]
    return index_pdf.assign(index_value=100 * np.exp(np.append(month_effects, 0)))

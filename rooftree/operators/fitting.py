"""Trend fitting and change point detection, which use recurrences that window functions can't express.

Spark collects each series into one array, whose size is bounded by the date range. NumPy then vectorizes each
step across a batch of series, so the Python loops run over months rather than regions.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Cells per batch (series x months), sized to roughly fit in one core's CPU cache.
_BATCH_CELLS = 40_000


def fit_hp_trend(
    months: Column | str, values: Column | str, smoothing: float
) -> Column:
    """Fit the Hodrick-Prescott trend at the given months. Requires at least three months, in ascending order.

    Minimizes the sum of squared residuals plus `smoothing` times the sum of the trend's squared second
    differences. Missing months contribute to the second term only.
    """

    @pandas_udf("array<double>")
    def trend_udf(months: pd.Series, values: pd.Series) -> pd.Series:
        result = [None] * len(months)
        for batch in _batch_by_length([series[-1] - series[0] for series in months]):
            for index, trend in zip(
                batch,
                _fit_trend_batch(months.iloc[batch], values.iloc[batch], smoothing),
            ):
                result[index] = trend
        return pd.Series(result)

    return trend_udf(months, values)


def detect_change_points(
    values: Column | str, min_length: int, penalty: float
) -> Column:
    """Return the boundaries of constant-mean segments, as ascending offsets from 0 to the series length.

    Minimizes the sum of squared deviations from the segment means plus `penalty` per segment. Every segment
    has at least `min_length` values, and each input series must be at least that long.
    """

    @pandas_udf("array<int>")
    def change_points_udf(values: pd.Series) -> pd.Series:
        result = [None] * len(values)
        for batch in _batch_by_length([len(series) for series in values]):
            for index, change_points in zip(
                batch,
                _find_optimal_change_points(values.iloc[batch], min_length, penalty),
            ):
                result[index] = change_points
        return pd.Series(result)

    return change_points_udf(values)


def _batch_by_length(lengths: list[int]) -> Iterator[np.ndarray]:
    sorted_indices = np.argsort(lengths)[::-1]
    while len(sorted_indices):
        batch, sorted_indices = np.split(
            sorted_indices, [1 + _BATCH_CELLS // lengths[sorted_indices[0]]]
        )
        yield batch


def _fit_trend_batch(
    months: pd.Series, values: pd.Series, smoothing: float
) -> list[np.ndarray]:
    offsets = [series - series[0] for series in months]
    spans = np.array([series[-1] + 1 for series in offsets])
    time = np.arange(spans.max() + 2)[:, None]
    observed, target = np.zeros((2, len(time), len(spans)))
    for column, (rows, series) in enumerate(zip(offsets, values)):
        observed[rows, column], target[rows, column] = 1, series

    # The filter preserves linear trends, so detrend first to reduce rounding error.
    first_value = target[0]
    last_value = target[spans - 1, np.arange(len(spans))]
    linear_trend = first_value + (last_value - first_value) * time / (spans - 1)

    penalty = smoothing * (time + 2 < spans)
    penalty_lag1 = np.roll(penalty, 1, axis=0)
    penalty_lag2 = np.roll(penalty, 2, axis=0)
    diagonal = observed + (time >= spans) + penalty + 4 * penalty_lag1 + penalty_lag2
    trend = linear_trend + _solve_banded(
        diagonal,
        -2.0 * (penalty + penalty_lag1),
        penalty,
        observed * (target - linear_trend),
    )
    return [trend[rows, column] for column, rows in enumerate(offsets)]


def _solve_banded(
    diagonal: np.ndarray, off_diag1: np.ndarray, off_diag2: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve one symmetric pentadiagonal system per column, in place. The last two rows are padding."""
    rows = range(len(diagonal) - 2)
    for row in rows:
        multiplier1 = off_diag1[row] / diagonal[row]
        multiplier2 = off_diag2[row] / diagonal[row]
        diagonal[row + 1] -= multiplier1 * off_diag1[row]
        off_diag1[row + 1] -= multiplier1 * off_diag2[row]
        diagonal[row + 2] -= multiplier2 * off_diag2[row]
        rhs[row + 1] -= multiplier1 * rhs[row]
        rhs[row + 2] -= multiplier2 * rhs[row]
    for row in reversed(rows):
        rhs[row] = (
            rhs[row] - off_diag1[row] * rhs[row + 1] - off_diag2[row] * rhs[row + 2]
        ) / diagonal[row]
    return rhs


def _find_optimal_change_points(
    values: pd.Series, min_length: int, penalty: float
) -> Iterator[list[int]]:
    """Find change points by optimal partitioning.

    The total sum of squares is the same for every segmentation, so the cost omits it and scores only the
    reduction from fitting segment means.
    """
    max_series_length = max(map(len, values))
    prefix_sums = np.zeros((len(values), max_series_length + 1))
    for row, series in enumerate(values):
        prefix_sums[row, 1 : len(series) + 1] = np.cumsum(series - series.mean())

    min_cost = np.full(prefix_sums.shape, np.inf)
    min_cost[:, 0] = 0
    last_change_point = np.zeros(prefix_sums.shape, dtype=int)
    for end in range(min_length, max_series_length + 1):
        num_starts = end - min_length + 1
        cost = min_cost[:, :num_starts] - (
            prefix_sums[:, end, None] - prefix_sums[:, :num_starts]
        ) ** 2 / (end - np.arange(num_starts))
        last_change_point[:, end] = cost.argmin(axis=1)
        min_cost[:, end] = (
            cost[np.arange(len(cost)), last_change_point[:, end]] + penalty
        )

    for row, series in enumerate(values):
        change_points = [len(series)]
        while change_points[-1]:
            change_points.append(int(last_change_point[row, change_points[-1]]))
        yield change_points[::-1]

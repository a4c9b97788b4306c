"""Find strongly correlated series within each group without materializing all pairs.

Each pair is correlated over its overlapping months only, so no index can prune pairs exactly. Instead, each
group is split into blocks of bounded size. Each pair of blocks forms a tile, which one task processes with a
few matrix multiplications, emitting only the qualifying pairs. Large groups are spread across many tiles.

The input has one row per region: `region_id`, the group column, `months` and `values`
(see `series.collect_series_arrays`).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import BLOCK_REGIONS

# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_MIN_RELIABLE_VARIANCE = 1e-4
_PAIR_BATCH_SIZE = 4096


def find_correlated_pairs(
    series: DataFrame, group_column: str, min_months: int, min_correlation: float
) -> DataFrame:
    """Return one row per qualifying pair: `region_a` < `region_b`, the group, `shared_months` and `correlation`."""

    def find_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_pairs_in_tile(tile, min_months, min_correlation).assign(
            **{group_column: tile[group_column].iloc[0]}
        )

    group_type = series.schema[group_column].dataType.simpleString()
    schema = f"region_a bigint, region_b bigint, {group_column} {group_type}, shared_months int, correlation double"
    return _group_into_tiles(series, group_column).applyInPandas(find_pairs, schema)


def find_spanning_edges(
    series: DataFrame, group_column: str, min_months: int, min_correlation: float
) -> DataFrame:
    """Return edges with the same connected components as `find_correlated_pairs`, at most one per region and tile."""

    def find_edges(tile: pd.DataFrame) -> pd.DataFrame:
        return _to_star_edges(_find_pairs_in_tile(tile, min_months, min_correlation))

    return _group_into_tiles(series, group_column).applyInPandas(
        find_edges, "region_a bigint, region_b bigint"
    )


def _group_into_tiles(series: DataFrame, group_column: str) -> GroupedData:
    non_constant = materialize(series.where(array_min("values") < array_max("values")))
    block_count = ceil(count("*") / BLOCK_REGIONS.of(series.sparkSession)).alias(
        "blocks"
    )
    with_block_count = lookup_join(
        non_constant,
        non_constant.groupBy(group_column).agg(block_count),
        [group_column],
    )
    replicated = with_block_count.withColumn(
        "block", pmod(xxhash64("region_id"), "blocks")
    ).withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    tiled = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return tiled.groupBy(group_column, "low", "high")


def _find_pairs_in_tile(
    tile: pd.DataFrame, min_months: int, min_correlation: float
) -> pd.DataFrame:
    months, columns = np.unique(
        np.concatenate(tile["months"].tolist()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(tile)), tile["months"].map(len))
    matrix = np.full((len(tile), len(months)), np.nan)
    matrix[rows, columns] = np.concatenate(tile["values"].tolist())

    low_mask = (tile["block"] == tile["low"]).to_numpy()
    high_mask = (tile["block"] == tile["high"]).to_numpy()
    region_ids = tile["region_id"].to_numpy()
    shared_months, correlation = _compute_correlation_matrix(
        matrix[low_mask], matrix[high_mask], min_months
    )
    pair_mask = (shared_months >= min_months) & (correlation >= min_correlation)
    if tile["low"].iloc[0] == tile["high"].iloc[0]:
        pair_mask &= region_ids[:, None] < region_ids
    left_indices, right_indices = np.nonzero(pair_mask)
    endpoints = region_ids[low_mask][left_indices], region_ids[high_mask][right_indices]
    return pd.DataFrame(
        {
            "region_a": np.minimum(*endpoints),
            "region_b": np.maximum(*endpoints),
            "shared_months": shared_months[pair_mask].astype("int32"),
            "correlation": correlation[pair_mask].clip(-1, 1),
        }
    )


def _compute_correlation_matrix(
    left: np.ndarray, right: np.ndarray, min_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared month counts and Pearson correlations for all left/right row pairs. NaN marks a missing month."""
    mask_x, mask_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x, y = _center_rows(left), _center_rows(right)
    shared_months = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_xx, sum_yy = x**2 @ mask_y.T, mask_x @ y.T**2
    with np.errstate(invalid="ignore", divide="ignore"):
        centered_xx = sum_xx - sum_x**2 / shared_months
        centered_yy = sum_yy - sum_y**2 / shared_months
        correlation = (x @ y.T - sum_x * sum_y / shared_months) / np.sqrt(
            centered_xx * centered_yy
        )

    is_reliable = (centered_xx > _MIN_RELIABLE_VARIANCE * sum_xx) & (
        centered_yy > _MIN_RELIABLE_VARIANCE * sum_yy
    )
    unreliable_pairs = np.argwhere(~is_reliable & (shared_months >= min_months))
    for start in range(0, len(unreliable_pairs), _PAIR_BATCH_SIZE):
        rows, columns = unreliable_pairs[start : start + _PAIR_BATCH_SIZE].T
        correlation[rows, columns] = _compute_rowwise_correlations(
            left[rows], right[columns]
        )
    return shared_months, correlation


def _compute_rowwise_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate corresponding rows, centered over their shared months. Returns NaN if either is constant over them."""
    shared_mask = np.isfinite(left) & np.isfinite(right)
    masked = [np.where(shared_mask, matrix, np.nan) for matrix in (left, right)]
    x, y = (
        _center_rows(matrix - np.nanmin(matrix, axis=1, keepdims=True))
        for matrix in masked
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))


def _center_rows(matrix: np.ndarray) -> np.ndarray:
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def _to_star_edges(pairs: pd.DataFrame) -> pd.DataFrame:
    """Reduce a tile's pairs to one edge from each region to the smallest region id in its connected component."""
    region_ids, endpoints = np.unique(
        pairs[["region_a", "region_b"]].to_numpy(), return_inverse=True
    )
    src, dst = endpoints.reshape(-1, 2).T
    root = np.arange(len(region_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"region_a": region_ids[root], "region_b": region_ids})[
        region_ids[root] != region_ids
    ]

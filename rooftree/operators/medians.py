"""Exact medians for groups of any size.

Spark's `median` holds all distinct values of a group in one task. This module only collects a whole group
after a count shows it is small. For large groups, a quantile sketch first finds tight bounds on the median.
Values outside the bounds are only counted, and the few inside are collected and sorted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    percentile_approx,
    raise_error,
    sort_array,
    when,
)

from rooftree.functions.arrays import median_by_rank
from rooftree.operators.skew import find_large_groups, lookup_join
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import HOT_KEY_ROWS

_MIN_ACCURACY = 1000


def aggregate_with_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Group by non-null `keys` and compute `medians` (output name to source column) and any `extra_aggs`.

    Medians ignore nulls and average the two middle values for even counts. `df` is scanned several times,
    so it should be materialized.
    """
    large_groups, median_fn = find_large_groups(df, keys), _small_group_median
    num_large_groups, max_group_size = large_groups.agg(
        count("*"), F.max("_rows")
    ).first()
    if num_large_groups:
        large_group_rows = lookup_join(
            df, large_groups, keys, "left_semi", num_large_groups
        )
        bounds = _compute_median_bounds(
            large_group_rows,
            keys,
            list(dict.fromkeys(medians.values())),
            max_group_size,
        )
        df, median_fn = (
            lookup_join(df, bounds, keys, "left", num_large_groups),
            _median_within_bounds,
        )
    return df.groupBy(*keys).agg(
        *[median_fn(source).alias(name) for name, source in medians.items()],
        *extra_aggs,
    )


def _small_group_median(source: str) -> Column:
    sorted_values = sort_array(collect_list(col(source).cast("double")))
    return median_by_rank(
        lambda rank: get(sorted_values, rank.cast("int")), count(source)
    )


def _compute_median_bounds(
    df: DataFrame, keys: Sequence[str], sources: list[str], max_group_size: int
) -> DataFrame:
    """Compute lower and upper bounds on the middle values of groups with more than `HOT_KEY_ROWS` values."""
    # At this accuracy, the sketch size and the number of values within the bounds are both O(sqrt(group size)).
    accuracy = max(_MIN_ACCURACY, math.isqrt(max_group_size))
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    margin = min(0.5, 2 / accuracy + 2 / threshold)

    def estimate_bounds(source: str) -> Column:
        bounds = percentile_approx(
            col(source).cast("double"), [0.5 - margin, 0.5 + margin], accuracy
        )
        return when(count(source) > threshold, bounds).alias(f"_around_{source}")

    return materialize(df.groupBy(*keys).agg(*map(estimate_bounds, sources)))


def _median_within_bounds(source: str) -> Column:
    """Compute the exact median using its bounds. Small groups have null bounds, so all their values are collected."""
    value = col(source).cast("double")
    bounds = col(f"_around_{source}")
    low, high = bounds[0], bounds[1]
    candidates = sort_array(
        collect_list(when(bounds.isNull() | ((value > low) & (value < high)), value))
    )
    rank_offset = count_if(value <= low)

    def get_value_at_rank(rank: Column) -> Column:
        out_of_bounds = (rank < count_if(value < low)) | (
            rank >= count(value) - count_if(value > high)
        )
        return (
            when(
                out_of_bounds, raise_error(f"The bracket misses the median of {source}")
            )
            .when(rank < rank_offset, F.max(low))
            .otherwise(
                coalesce(
                    get(candidates, (rank - rank_offset).try_cast("int")), F.max(high)
                )
            )
        )

    return median_by_rank(get_value_at_rank, count(value))

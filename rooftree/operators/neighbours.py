"""Approximate nearest neighbour search for low-dimensional vectors, in time linear in the number of points.

Points are sorted along several randomly rotated and shifted Z-order curves. Each ordering is split into
equal-sized blocks, and an exact search runs within each block. Nearby points share a block on most curves.
Blocking by row index rather than by spatial cell keeps blocks balanced regardless of point density.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    transform,
)

from rooftree.operators.ordering import with_global_row_index
from rooftree.runtime.session import BLOCK_REGIONS


def find_nearest_neighbours(
    points: DataFrame, vector_column: str, count: int, num_curves: int = 16
) -> DataFrame:
    """Return up to `count` neighbours per `region_id`, each with `similar_id`, rank (`place`) and exact `distance`.

    More curves improve recall. `points` is scanned more than once, so it should be materialized.
    """
    num_points, max_abs = points.agg(
        F.count("*"), F.max(array_max(transform(vector_column, F.abs)))
    ).first()
    num_blocks = max(
        num_points // max(BLOCK_REGIONS.of(points.sparkSession), count + 1), 1
    )
    keys = posexplode(_z_order_keys(vector_column, max_abs or 1.0, num_curves)).alias(
        "curve", "key"
    )
    indexed = with_global_row_index(
        points.select("region_id", vector_column, keys),
        ["curve", "key", "region_id"],
        "position",
    )
    # Every curve has `num_points` positions, so no block spans two curves.
    block_id = call_function(
        "div", indexed.position.cast("decimal(19,0)") * num_blocks, lit(num_points)
    )
    blocked = indexed.withColumn("block", block_id)

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("region_id")
        return _find_nearest_in_block(
            block["region_id"].to_numpy(), np.stack(block[vector_column]), count
        )

    candidates = (
        blocked.select("block", "region_id", vector_column)
        .groupBy("block")
        .applyInPandas(
            search_block, "region_id bigint, similar_id bigint, distance double"
        )
    )
    # A region has at most `count` candidates per curve, so deduplication and ranking can share one shuffle.
    deduplicated = candidates.repartition("region_id").dropDuplicates(
        ["region_id", "similar_id"]
    )
    rank = row_number().over(
        Window.partitionBy("region_id").orderBy("distance", "similar_id")
    )
    ranked = deduplicated.select(
        "region_id", rank.alias("place"), "similar_id", "distance"
    )
    return ranked.where(ranked.place <= count)


def _z_order_keys(vector_column: str, max_abs: float, num_curves: int) -> Column:
    """Return one binary Z-order sort key per curve. Coordinates must not exceed `max_abs` in absolute value."""

    @pandas_udf("array<binary>")
    def encode_keys(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors)
        in_unit_ball = points / (max_abs * math.sqrt(points.shape[1]))
        return pd.Series(
            map(
                list,
                zip(
                    *[_encode_z_order(in_unit_ball, seed) for seed in range(num_curves)]
                ),
            )
        )

    return encode_keys(vector_column)


def _encode_z_order(points: np.ndarray, seed: int) -> list[bytes]:
    num_points, dimensions = points.shape
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    in_unit_cube = (np.einsum("ij,jk->ik", points, rotation) + 1) / 4 + rng.uniform(
        0.01, 0.49, dimensions
    )
    quantized = np.ascontiguousarray(in_unit_cube * 2**32, dtype=">u4")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        num_points, dimensions, 32
    )
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(num_points, -1), axis=1)
    return np.ascontiguousarray(interleaved).view(f"V{4 * dimensions}").ravel().tolist()


def _find_nearest_in_block(
    ids: np.ndarray, points: np.ndarray, count: int
) -> pd.DataFrame:
    count = min(count, len(ids) - 1)
    centered = points - np.median(points, axis=0)
    # These equal the squared distances up to a per-row constant, so they rank neighbours the same way.
    scores = (centered**2).sum(axis=1) - 2 * centered @ centered.T
    np.fill_diagonal(scores, np.inf)
    nearest = scores.argpartition(count, axis=1)[:, :count]
    distances = np.linalg.norm(points[:, None] - points[nearest], axis=2)
    return pd.DataFrame(
        {
            "region_id": ids.repeat(count),
            "similar_id": ids[nearest].ravel(),
            "distance": distances.ravel(),
        }
    )

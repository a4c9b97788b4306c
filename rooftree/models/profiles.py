"""Regional growth profiles, with k-means market segmentation and principal component analysis (PCA)."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    covar_pop,
    forall,
    isnotnull,
    log,
    posexplode,
    sqrt,
    when,
)

from rooftree.functions.months import month_number_of
from rooftree.metrics import HOME
from rooftree.operators.series import select_observations
from rooftree.runtime.session import create_small_dataframe

_CLUSTERING_SEEDS = range(20)
_PROFILES_PER_TASK = 100_000


def build_growth_profiles(home: DataFrame, years: range) -> DataFrame:
    """Build each region's `profile` of December-to-December log changes from raw home values."""
    decembers = [
        month_number_of(dt.date(year, 12, 31)) for year in (years[0] - 1, *years)
    ]
    observations = select_observations(home, HOME.value_column, HOME.name).filter(
        col("month").isin(decembers)
    )
    closing_values = [
        F.max(when(observations.month == month, observations.cents))
        for month in decembers
    ]
    log_changes = array(
        *[log(current / previous) for previous, current in pairwise(closing_values)]
    )
    return (
        observations.groupBy("region_id")
        .agg(log_changes.alias("profile"))
        .filter(forall("profile", isnotnull))
    )


def segment_regions(
    profiles: DataFrame, years: range, count: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster materialized profiles into `count` k-means segments, or one per distinct profile if there are fewer.

    Returns each region's `segment` and `distance` from its centroid, and each segment's size and mean profile.
    Segments are numbered from 1 in order of their smallest region id.
    """
    clustered = _with_cluster(profiles, count)
    mean_profile = array(
        *[avg(clustered.profile[index]) for index in range(len(years))]
    )
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(F.min("region_id").alias("first"), F.count("*"), mean_profile)
        .collect()
    )
    segment_rows = [
        (cluster, segment_no, size, centroid)
        for segment_no, (cluster, _, size, centroid) in enumerate(
            sorted(cluster_stats, key=lambda row: row.first), 1
        )
    ]
    schema = "cluster int, segment int, region_count bigint, mean_profile array<double>"
    segments = create_small_dataframe(profiles.sparkSession, segment_rows, schema)
    squared_distance = sum(
        (col("profile")[index] - col("mean_profile")[index]) ** 2
        for index in range(len(years))
    )
    assignments = clustered.join(broadcast(segments), "cluster")
    return assignments.select(
        "region_id", "segment", sqrt(squared_distance).alias("distance")
    ), segments.drop("cluster")


def _with_cluster(profiles: DataFrame, count: int) -> DataFrame:
    distinct_profiles = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    distinct_count = distinct_profiles.count()
    if distinct_count <= count:
        labels = enumerate(row.profile for row in distinct_profiles.collect())
        cluster_lookup = create_small_dataframe(
            profiles.sparkSession, labels, "cluster int, profile array<double>"
        )
        return profiles.join(broadcast(cluster_lookup), "profile")

    # Random initialization depends on partitioning and row order, so derive both from the data for reproducibility.
    num_partitions = 1 + distinct_count // _PROFILES_PER_TASK
    training_df = distinct_profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    feature_columns = {"features": array_to_vector(col("profile"))}
    for seed in _CLUSTERING_SEEDS:
        k_means = KMeans(
            k=count,
            seed=seed,
            initSteps=count,
            maxIter=100,
            tol=1e-5,
            weightCol="weight",
        )
        model = k_means.setPredictionCol("cluster").fit(
            training_df.withColumns(feature_columns)
        )
        if np.count_nonzero(model.summary.clusterSizes) == count:
            return model.transform(profiles.withColumns(feature_columns)).drop(
                "features"
            )
    raise RuntimeError(f"k-means left one of {count} segments empty from every start")


@dataclass(frozen=True)
class Factors:
    """The leading principal components of the profiles, in descending order of explained variance."""

    years: Sequence[int]
    region_count: int
    center: Sequence[float] = ()
    directions: Sequence[Sequence[float]] = ()
    variance_shares: Sequence[float] = ()

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings as one row per factor and year."""
        rows = [
            (factor_no, year, loading, variance_share, self.region_count)
            for factor_no, (direction, variance_share) in enumerate(
                zip(self.directions, self.variance_shares), 1
            )
            for year, loading in zip(self.years, direction)
        ]
        schema = "factor_no int, calendar_year int, loading double, variance_share double, region_count bigint"
        return create_small_dataframe(spark, rows, schema)

    def scores(self, profiles: DataFrame) -> DataFrame:
        """Project the mean-centered profiles onto each factor, returning one row per region and factor."""
        centered = [
            profiles.profile[index] - mean for index, mean in enumerate(self.center)
        ]
        projections = [
            sum(value * loading for value, loading in zip(centered, direction))
            for direction in self.directions
        ]
        scores = profiles.select(
            "region_id", posexplode(array(*projections).cast("array<double>"))
        )
        return scores.select(
            "region_id", (scores.pos + 1).alias("factor_no"), scores.col.alias("score")
        )


def fit_factors(profiles: DataFrame, years: range, count: int) -> Factors:
    """Fit `count` principal components from a covariance matrix computed in a single pass over the profiles.

    Returns no factors if the profiles are too few or all identical. Signs are normalized so that each
    factor's largest-magnitude loading is positive.
    """
    log_changes = [profiles.profile[index] for index in range(len(years))]
    lower_indices = np.tril_indices(len(years))
    region_count, all_equal, center, covariances = profiles.agg(
        F.count("*"),
        # Detect zero variance with min == max, because merging partial covariances introduces rounding error.
        array(*map(F.min, log_changes)) == array(*map(F.max, log_changes)),
        array(*map(avg, log_changes)),
        array(
            *[
                covar_pop(log_changes[row], log_changes[column])
                for row, column in zip(*lower_indices)
            ]
        ),
    ).first()
    if region_count <= count or all_equal:
        return Factors(years, region_count)

    covariance_matrix = np.zeros((len(years), len(years)))
    covariance_matrix[lower_indices] = covariances
    eigenvalues, eigenvectors = np.linalg.eigh(covariance_matrix, UPLO="L")
    directions = eigenvectors.T[::-1][:count]
    max_abs_indices = np.abs(directions).round(12).argmax(axis=1)
    directions = (
        directions * np.sign(directions[np.arange(count), max_abs_indices])[:, None]
    )
    variance_shares = eigenvalues[::-1][:count].clip(0) / covariance_matrix.trace()
    return Factors(
        years, region_count, center, directions.tolist(), variance_shares.tolist()
    )

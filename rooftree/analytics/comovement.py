"""Correlation analysis between a region's rents and home values, and between markets within a metro."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from rooftree.functions.money import relative_change
from rooftree.operators.correlation import find_spanning_edges, find_correlated_pairs
from rooftree.operators.graphs import connected_components
from rooftree.operators.series import (
    series_window,
    collect_series_arrays,
    lag_calendar_months,
    with_monthly_change,
)
from rooftree.operators.skew import lookup_join

# Correlations within this tolerance differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def compute_lead_lag_correlations(
    home_rent_df: DataFrame, max_lead: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate each region's monthly home value changes with its rent changes 0 to `max_lead` months later.

    `is_best` flags the lead with the highest correlation. Ties go to the shortest lead.
    """
    unbounded_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = home_rent_df.withColumns(
        {
            "home_ago": lag_calendar_months("home", 1),
            "rent_ago": lag_calendar_months("rent", 1),
            "first_rent": F.min(
                when(home_rent_df.rent.isNotNull(), home_rent_df.month)
            ).over(unbounded_window),
        }
    )
    changes_df = lagged_df.filter(
        lagged_df.month >= lagged_df.first_rent - max_lead
    ).select(
        "region_id",
        "month",
        relative_change("home", "home_ago").alias("home"),
        relative_change("rent", "rent_ago").alias("rent"),
    )
    rent_leads = array(
        *[lag_calendar_months("rent", -lead) for lead in range(max_lead + 1)]
    )
    pairs_df = changes_df.withColumn("later_rents", rent_leads).select(
        "region_id", "home", posexplode("later_rents").alias("lead_months", "rent")
    )
    # Spark's `corr` raises an error when either series is constant; those leads are dropped here instead.
    correlation = try_divide(
        covar_pop("home", "rent"), stddev_pop("home") * stddev_pop("rent")
    )
    leads_df = (
        pairs_df.dropna()
        .groupBy("region_id", "lead_months")
        .agg(
            count("*").cast("int").alias("pair_count"), correlation.alias("correlation")
        )
    )
    region_window = Window.partitionBy("region_id")
    valid_df = leads_df.filter(
        (leads_df.pair_count >= min_pairs) & leads_df.correlation.isNotNull()
    )
    flagged_df = valid_df.withColumn(
        "highest",
        valid_df.correlation
        > F.max("correlation").over(region_window) - _ROUNDING_TOLERANCE,
    )
    best_lead = F.min(when(flagged_df.highest, flagged_df.lead_months)).over(
        region_window
    )
    return flagged_df.withColumn("is_best", flagged_df.lead_months == best_lead).drop(
        "highest"
    )


def find_correlated_metro_pairs(
    monthly_df: DataFrame,
    directory_df: DataFrame,
    min_months: int = 36,
    min_correlation: float = 0.95,
) -> DataFrame:
    """Return pairs of regions in the same metro whose monthly changes are strongly correlated."""
    return find_correlated_pairs(
        _get_changes_by_metro(monthly_df, directory_df),
        "metro_id",
        min_months,
        min_correlation,
    )


def cluster_submarkets(
    monthly_df: DataFrame,
    directory_df: DataFrame,
    min_months: int = 36,
    min_correlation: float = 0.95,
) -> DataFrame:
    """Cluster each metro's regions into connected components of correlated pairs, labeled by smallest region id."""
    edges_df = find_spanning_edges(
        _get_changes_by_metro(monthly_df, directory_df),
        "metro_id",
        min_months,
        min_correlation,
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "region_id"
    )
    members_df = _get_metro_members(directory_df).join(
        components_df, "region_id", "left"
    )
    members_df = members_df.withColumn("cluster_id", coalesce("root", "region_id"))
    sizes_df = components_df.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    clusters_df = lookup_join(members_df, sizes_df, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
    return clusters_df.select("region_id", "metro_id", "cluster_id", "cluster_size")


def _get_metro_members(directory_df: DataFrame) -> DataFrame:
    return directory_df.filter(directory_df.metro_id.isNotNull()).select(
        "region_id", "metro_id"
    )


def _get_changes_by_metro(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    changes_df = with_monthly_change(monthly_df).withColumn(
        "change", relative_change("cents", "month_ago")
    )
    return collect_series_arrays(changes_df, "change").join(
        _get_metro_members(directory_df), "region_id"
    )

"""Comparisons of regions with their metro and state, and rollups along the geographic hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stack,
    try_divide,
    when,
)

from rooftree.functions.money import from_cents
from rooftree.functions.months import calendar_year, month_end
from rooftree.operators.graphs import find_ancestor_paths
from rooftree.operators.medians import aggregate_with_medians
from rooftree.operators.series import with_yearly_growth
from rooftree.operators.skew import HotKeys, lookup_join, salted_join
from rooftree.runtime.scratch import materialize


def get_region_states(directory_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `region_id`, `state` and `extra_cols` for regions with a non-null state."""
    with_state_df = directory_df.filter(directory_df.state_name.isNotNull())
    return with_state_df.select(
        "region_id", with_state_df.state_name.alias("state"), *extra_cols
    )


def get_zip_areas(directory_df: DataFrame) -> DataFrame:
    """Return ZIP areas, the leaf level of the hierarchy. Aggregating only these avoids double counting."""
    return directory_df.filter(directory_df.region_type == "zip")


def explode_geo_levels(df: DataFrame, **levels: Column) -> DataFrame:
    """Explode each row into `geo_level`, `area` rows: one for the nation and one per level with a non-null area."""
    area_by_level = {**levels, "nation": lit("all")}
    stack_args = [
        arg
        for level, area in area_by_level.items()
        for arg in (lit(level), area.cast("string"))
    ]
    return df.select(
        "*", stack(lit(len(area_by_level)), *stack_args).alias("geo_level", "area")
    ).dropna(subset="area")


def compare_to_metro(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compare the value and year-over-year growth of each ZIP area and city with its metro's published series."""
    members_df = directory_df.filter(
        directory_df.region_type.isin("zip", "city") & directory_df.metro_id.isNotNull()
    )
    metro_ids_df = members_df.select(members_df.metro_id.alias("region_id")).distinct()
    metros_df = with_yearly_growth(monthly_df.join(metro_ids_df, "region_id")).select(
        col("region_id").alias("metro_id"),
        "month",
        col("cents").alias("metro_cents"),
        col("growth").alias("metro_growth"),
    )
    local_df = with_yearly_growth(monthly_df).join(
        members_df.select("region_id", "metro_id"), "region_id"
    )
    # A metro has at most one row per member per month, so hot keys can be detected from the directory alone.
    return salted_join(
        local_df,
        metros_df,
        ["metro_id", "month"],
        "inner",
        HotKeys.of(members_df, "metro_id"),
    ).select(
        "region_id",
        month_end("month").alias("date"),
        "metro_id",
        from_cents("cents").alias("home_value"),
        from_cents("metro_cents").alias("metro_value"),
        (col("cents") / col("metro_cents")).alias("value_ratio"),
        col("growth").alias("local_growth"),
        "metro_growth",
        (col("growth") - col("metro_growth")).alias("excess_growth"),
    )


def compare_to_state(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compare each region's year-over-year growth with the median for its state and region type."""
    regions_df = get_region_states(directory_df, "region_type").dropna()
    peer_keys = ["state", "region_type", "month"]
    growth_df = (
        with_yearly_growth(monthly_df).select("region_id", "month", "growth").dropna()
    )
    growth_df = materialize(growth_df.join(regions_df, "region_id"))
    medians_df = aggregate_with_medians(
        growth_df, peer_keys, {"state_growth": "growth"}, count("*").alias("peer_count")
    )
    return lookup_join(growth_df, medians_df, peer_keys).select(
        "region_id",
        month_end("month").alias("date"),
        "state",
        "region_type",
        "growth",
        "state_growth",
        (col("growth") - col("state_growth")).alias("excess_growth"),
        "peer_count",
    )


def roll_up_zip_areas(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compute the monthly count, mean, median, min and max of ZIP values at metro, state and national level."""
    zips_df = get_zip_areas(directory_df).select("region_id", "metro_id", "state_name")
    values_df = materialize(monthly_df.join(zips_df, "region_id").drop("region_id"))
    rollup_df = aggregate_with_medians(
        explode_geo_levels(
            values_df, metro=values_df.metro_id, state=values_df.state_name
        ),
        ["month", "area", "geo_level"],
        {"median_cents": "cents"},
        count("*").alias("zip_count"),
        (avg("cents") / 100).alias("mean_value"),
        from_cents(F.min("cents")).alias("min_value"),
        from_cents(F.max("cents")).alias("max_value"),
    )
    return rollup_df.select(
        "geo_level",
        "area",
        month_end("month").alias("date"),
        "zip_count",
        "mean_value",
        (rollup_df.median_cents / 100).alias("median_value"),
        "min_value",
        "max_value",
    )


def get_ancestors(directory_df: DataFrame) -> DataFrame:
    """Return each region's ancestors with their distance in hops, region type and root flag."""
    ancestors_df = directory_df.select(
        directory_df.region_id.alias("ancestor_id"),
        directory_df.region_type.alias("ancestor_type"),
        directory_df.parent_id.isNull().alias("is_root"),
    )
    paths_df = lookup_join(
        find_ancestor_paths(directory_df), ancestors_df, ["ancestor_id"]
    )
    return paths_df.select(
        "region_id", "ancestor_id", "distance", "ancestor_type", "is_root"
    )


def roll_up_hierarchy(monthly_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compare the mean of each region's descendant ZIP areas with the region's published value."""
    zip_paths_df = find_ancestor_paths(directory_df).join(
        get_zip_areas(directory_df), "region_id", "semi"
    )
    # A self-path for each ancestor includes its own value in the same aggregation, avoiding another join.
    self_paths_df = zip_paths_df.select(
        zip_paths_df.ancestor_id.alias("region_id"),
        "ancestor_id",
        lit(0).alias("distance"),
    )
    values_df = monthly_df.join(
        zip_paths_df.unionByName(self_paths_df.distinct()), "region_id"
    )
    descendant_cents = when(values_df.distance > 0, values_df.cents)
    means_df = values_df.groupBy(col("ancestor_id").alias("region_id"), "month").agg(
        count(descendant_cents).alias("zip_count"),
        avg(descendant_cents).alias("mean_cents"),
        F.max(when(values_df.distance == 0, values_df.cents)).alias("cents"),
    )
    return means_df.filter(means_df.zip_count > 0).select(
        "region_id",
        month_end("month").alias("date"),
        "zip_count",
        (col("mean_cents") / 100).alias("zip_mean"),
        from_cents("cents").alias("published_value"),
        (col("cents") / col("mean_cents")).alias("published_ratio"),
    )


def metric_coverage(home_rent_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Count region-months with one or both metrics per state and year. A price-to-rent ratio requires both."""
    with_state_df = home_rent_df.join(get_region_states(directory_df), "region_id")
    counts_df = with_state_df.groupBy(
        "state", calendar_year("month").alias("calendar_year")
    ).agg(
        count_distinct("region_id").alias("region_count"),
        count_if(with_state_df.home.isNotNull() & with_state_df.rent.isNotNull()).alias(
            "both_months"
        ),
        count_if(with_state_df.rent.isNull()).alias("home_only_months"),
        count_if(with_state_df.home.isNull()).alias("rent_only_months"),
    )
    return counts_df.withColumn(
        "rent_coverage",
        try_divide("both_months", counts_df.both_months + counts_df.home_only_months),
    )

"""Home value inequality, decomposed by geographic level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from rooftree.analytics.geography import get_region_states, get_zip_areas
from rooftree.functions.months import month_end

# The index is scale-invariant. Scaling by a typical home value keeps the logs and their rounding errors small.
_UNIT_CENTS = 2**24


def compute_theil_decomposition(
    monthly_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Decompose the monthly Theil index of ZIP values into between-state, between-metro and within-metro components.

    At each level, from ZIP to nation, sum each group's total times the log of its mean. Each component comes from
    the difference of two such sums, so plain aggregations suffice and no group means need to be joined back.
    A state's ZIP areas without a metro are treated as one metro.
    """

    def compute_level_term(alias: str) -> Column:
        return (F.sum("total") * log(F.sum("total") / F.sum("zip_count"))).alias(alias)

    def sum_columns(*extra_cols: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in ("zip_count", "total", *extra_cols)]

    def compute_component(finer_level: str, coarser_level: str) -> Column:
        return (col(finer_level) - col(coarser_level)) / col("total")

    scaled_value = col("cents") / _UNIT_CENTS
    zips_df = monthly_df.join(
        get_region_states(get_zip_areas(directory_df), "metro_id"), "region_id"
    ).withColumns(
        {
            "zip_count": lit(1),
            "total": scaled_value,
            "zips": scaled_value * log(scaled_value),
        }
    )
    metros_df = zips_df.groupBy("month", "state", "metro_id").agg(
        *sum_columns("zips"), compute_level_term("metros")
    )
    states_df = metros_df.groupBy("month", "state").agg(
        *sum_columns("zips", "metros"), compute_level_term("states")
    )
    nation_df = states_df.groupBy("month").agg(
        *sum_columns("zips", "metros", "states"), compute_level_term("nation")
    )
    return nation_df.select(
        month_end("month").alias("date"),
        "zip_count",
        compute_component("zips", "nation").alias("theil_index"),
        compute_component("states", "nation").alias("between_states"),
        compute_component("metros", "states").alias("between_metros"),
        compute_component("zips", "metros").alias("within_metros"),
    )

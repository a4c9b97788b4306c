"""Region dimension (SCD Type 2) for dashboards, tracking each region's name, type and state over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, struct

from rooftree.functions.months import month_end, month_number
from rooftree.operators.series import series_window

REGION_DIMENSION = "region_dimension"


def build_label_periods(home: DataFrame, rent: DataFrame) -> DataFrame:
    """Return one row per period in which a region's label is unchanged. Missing months don't end a period.

    Conflicts within a month are resolved by preferring home rows over rent rows, then the greatest state, name
    and type. Each period's `valid_to` is the next period's `valid_from`, or null for the latest period.
    """

    def select_labels(history: DataFrame, priority: int) -> DataFrame:
        label = struct(
            col("state_name").alias("state"), "region_name", "region_type"
        ).alias("label")
        valid = history.dropna(subset=["region_id", "state_name", "date"])
        return valid.select(
            "region_id",
            month_number("date").alias("month"),
            lit(priority).alias("priority"),
            label,
        )

    candidates = select_labels(home, 1).union(select_labels(rent, 0))
    monthly = candidates.groupBy("region_id", "month").agg(
        F.max(struct("priority", "label"))["label"].alias("label")
    )
    flagged = monthly.withColumn(
        "changed", ~monthly.label.eqNullSafe(lag("label").over(series_window()))
    )
    versions = flagged.withColumn(
        "version_no", count_if("changed").over(series_window()).cast("int")
    )
    periods = versions.groupBy("region_id", "version_no", "label").agg(
        month_end(F.min("month")).alias("valid_from"),
        count("*").cast("int").alias("month_count"),
    )
    return periods.select(
        "region_id",
        "version_no",
        "label.region_name",
        "label.region_type",
        "label.state",
        "valid_from",
        lead("valid_from")
        .over(Window.partitionBy("region_id").orderBy("version_no"))
        .alias("valid_to"),
        "month_count",
    )

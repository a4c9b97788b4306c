"""Track revisions to published values across full releases and incremental updates."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rooftree.functions.money import relative_change
from rooftree.functions.months import utc_midnight
from rooftree.operators.ordering import with_lag_columns
from rooftree.operators.skew import HotKeys
from rooftree.operators.versions import (
    PRECEDENCE,
    VALUE_KEY,
    latest_versions,
    valid_updates,
)


def diff_releases(old: DataFrame, new: DataFrame, value_column: str) -> DataFrame:
    """Return the (region, date) keys that differ between two raw tables, as `added`, `removed` or `revised`.

    Each side uses its maximum value per key. A single aggregation over the union deduplicates and aligns them.
    """

    def select_values(raw: DataFrame, alias: str) -> DataFrame:
        return raw.select("region_id", "date", raw[value_column].alias(alias)).dropna()

    combined = select_values(old, "old_value").unionByName(
        select_values(new, "new_value"), allowMissingColumns=True
    )
    aligned = combined.groupBy("region_id", "date").agg(
        F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
    )
    change_type = (
        when(aligned.old_value.isNull(), "added")
        .when(aligned.new_value.isNull(), "removed")
        .otherwise("revised")
    )
    return aligned.filter(~aligned.old_value.eqNullSafe(aligned.new_value)).select(
        "region_id",
        "date",
        change_type.alias("change_type"),
        "old_value",
        "new_value",
        relative_change("new_value", "old_value").alias("relative_change"),
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each value, with version numbers and validity periods.

    An update that leaves the amount unchanged does not create a version. A deletion (null amount) does.
    """
    valid = valid_updates(updates).select(*VALUE_KEY, *PRECEDENCE, "amount")
    order_by = ["published_at"]
    hot_keys = HotKeys.of(valid, "region_id")
    deduplicated = latest_versions(valid, [*VALUE_KEY, *order_by]).withColumn(
        "content", struct("amount")
    )
    lagged = with_lag_columns(
        deduplicated, VALUE_KEY, order_by, hot_keys, {"previous": ("content", 1)}
    )
    changes = lagged.filter(~lagged.content.eqNullSafe(lagged.previous)).drop(
        "content", "previous"
    )
    versions = with_lag_columns(
        changes,
        VALUE_KEY,
        order_by,
        hot_keys,
        {"valid_to": ("published_at", -1)},
        "version_no",
    )
    return versions.select(
        "metric",
        "region_id",
        "date",
        versions.version_no.cast("int"),
        "amount",
        "update_id",
        versions.published_at.alias("valid_from"),
        "valid_to",
    )


def get_latest_values_as_of(
    updates: DataFrame, cutoffs: Sequence[dt.date]
) -> DataFrame:
    """Return each series' latest non-deleted value, using updates received before midnight UTC of each cutoff."""
    cutoff = explode(lit(sorted(set(cutoffs)))).alias("cutoff")
    received = (
        valid_updates(updates)
        .select("*", cutoff)
        .filter(col("received_at") < utc_midnight("cutoff"))
    )
    latest = latest_versions(
        received.select("cutoff", *VALUE_KEY, *PRECEDENCE, "amount"),
        ["cutoff", *VALUE_KEY],
    )
    series = (
        latest.filter(latest.amount.isNotNull())
        .groupBy("cutoff", "metric", "region_id")
        .agg(
            F.max(struct("date", "amount", "update_id")).alias("newest"),
            count("*").cast("int").alias("known_dates"),
        )
    )
    return series.select("cutoff", "metric", "region_id", "newest.*", "known_dates")


def compute_revision_statistics(updates: DataFrame) -> DataFrame:
    """Summarize the relative change from each region's first to last positive amount, per metric and date."""
    positive_updates = valid_updates(updates).filter(col("amount") > 0)
    sort_key = struct(*PRECEDENCE)
    first_and_last = positive_updates.groupBy(*VALUE_KEY).agg(
        min_by("amount", sort_key).alias("first"),
        max_by("amount", sort_key).alias("last"),
    )
    revision = relative_change("last", "first")
    return first_and_last.groupBy("metric", "date").agg(
        count("*").alias("region_count"),
        count_if(col("first") != col("last")).alias("revised_regions"),
        avg(revision).alias("mean_revision"),
        avg(F.abs(revision)).alias("mean_abs_revision"),
        F.max(F.abs(revision)).alias("max_abs_revision"),
    )

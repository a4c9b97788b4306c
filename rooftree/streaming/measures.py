"""Incrementally maintain price-to-rent ratios and year-over-year growth from the update feed.

Each job upserts the latest update per key into a ledger table and recomputes the rows affected by each batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count, explode, last_day, when

from rooftree.functions.money import price_to_rent, relative_change
from rooftree.metrics import HOME, RENT
from rooftree.operators.layers import ROW_KEY, filter_complete_rows
from rooftree.operators.versions import PRECEDENCE, VALUE_KEY, valid_updates
from rooftree.plans.merging import (
    Batch,
    upsert_latest_versions,
    replace_affected_rows,
    filter_to_month_range,
    winning_versions,
)
from rooftree.sources.warehouse import Warehouse

STREAMED_RATIOS = "streamed_ratios"
STREAMED_GROWTH = "streamed_growth"


def update_ratios(warehouse: Warehouse, updates: DataFrame) -> None:
    """Recompute the ratio for each region and date where either metric was published or withdrawn."""

    def max_for_metric(metric: str, column: str) -> Column:
        return F.max(when(col("metric") == metric, col(column)))

    ledger_table = f"{STREAMED_RATIOS}_ledger"
    versions_df = valid_updates(updates).select(
        *VALUE_KEY, *PRECEDENCE, "state_name", "amount"
    )
    with warehouse.draft() as transaction, winning_versions(
        transaction, ledger_table, versions_df
    ) as batch:
        upsert_latest_versions(transaction, ledger_table, batch)
        current_df = batch.touched(
            filter_complete_rows(
                transaction.read(ledger_table, batch.months), "amount"
            ),
            ROW_KEY,
        )
        pivoted_df = current_df.groupBy(*ROW_KEY).agg(
            max_for_metric(HOME.name, "state_name").alias("state"),
            max_for_metric(HOME.name, "amount").alias("home_value"),
            max_for_metric(RENT.name, "amount").alias("rent_value"),
        )
        ratios_df = pivoted_df.withColumn(
            "price_to_rent_ratio", price_to_rent("home_value", "rent_value")
        )
        replace_affected_rows(
            transaction,
            STREAMED_RATIOS,
            batch,
            ROW_KEY,
            ratios_df.filter(ratios_df.home_value.isNotNull()),
        )


def update_growth(warehouse: Warehouse, updates: DataFrame, home: DataFrame) -> None:
    """Recompute year-over-year growth for each month a batch updates, and for the same month one year later.

    The prior-year value is the latest one streamed for that month, even if withdrawn. If none was streamed,
    it falls back to the history table.
    """
    ledger_table = f"{STREAMED_GROWTH}_ledger"
    home_updates_df = valid_updates(updates).filter(col("metric") == HOME.name)
    versions_df = home_updates_df.select(
        "region_id", last_day("date").alias("date"), *PRECEDENCE, "amount"
    )
    with warehouse.draft() as transaction, winning_versions(
        transaction, ledger_table, versions_df, ROW_KEY
    ) as batch:
        upsert_latest_versions(transaction, ledger_table, batch, ROW_KEY)
        expanded_batch = Batch(
            batch.rows.select(
                "region_id",
                explode(array("date", _month_end_next_year())).alias("date"),
            ),
            batch.months | {month + 12 for month in batch.months},
            2 * batch.most_rows,
        )
        prior_year_months = {month - 12 for month in expanded_batch.months}
        prior_year_df = _get_prior_year_values(
            transaction.read(ledger_table, prior_year_months),
            filter_to_month_range(home, prior_year_months),
        )
        current_df = transaction.read(ledger_table, expanded_batch.months).select(
            *ROW_KEY, col("amount").alias("home_value")
        )
        joined_df = expanded_batch.touched(current_df.dropna(), ROW_KEY).join(
            expanded_batch.touched(prior_year_df, ROW_KEY), list(ROW_KEY), "left"
        )
        growth_df = joined_df.withColumn(
            "home_value_yoy", relative_change("home_value", "home_value_last_year")
        )
        replace_affected_rows(
            transaction, STREAMED_GROWTH, expanded_batch, ROW_KEY, growth_df
        )


def _get_prior_year_values(streamed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each region's monthly value as `home_value_last_year`, with the date shifted forward one year."""
    shifted_date = _month_end_next_year().alias("date")
    combined_df = streamed_df.select(
        "region_id", shifted_date, "update_id", "amount"
    ).unionByName(
        history_df.select("region_id", shifted_date, "home_value"),
        allowMissingColumns=True,
    )
    value = when(count("update_id") > 0, F.max("amount")).otherwise(F.max("home_value"))
    return combined_df.groupBy(*ROW_KEY).agg(value.alias("home_value_last_year"))


def _month_end_next_year() -> Column:
    return last_day(add_months("date", 12))

"""Test that incremental update batches are order-independent and rewrite only the affected partitions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, raise_error
from rooftree.functions.months import month_number_of
from rooftree.metrics import HOME, METRICS, RENT
from rooftree.plans import incremental
from rooftree.sources.tables import read_histories, read_table
from tests.support import collect_multiset, month_end

INCREMENTAL_TABLES = (
    incremental.CURRENT_VALUES,
    incremental.CURRENT_TIME_SERIES,
    incremental.CURRENT_GROWTH,
)


@pytest.fixture
def updates(spark, data_dirs):
    return read_table(spark, data_dirs["awkward"], "value_updates")


@pytest.fixture
def loaded(spark, warehouse, data_dirs):
    for metric, history_df in zip(METRICS, read_histories(spark, data_dirs["awkward"])):
        warehouse.replace(metric.raw_table, history_df)
    return warehouse


def make_three_year_history(spark, metric):
    """Build 36 months of history for two regions, starting in January 2020."""
    date_expr = "add_months(date'2020-01-31', int(id / 2)) AS date"
    value_expr = f"100::decimal(12,2) AS {metric.value_column}"
    return spark.range(72).selectExpr(
        "id % 2 AS region_id", "'AA' AS state_name", date_expr, value_expr
    )


def make_revision(spark, update_id, region=1):
    """Build a home value update for March 2021. Higher update IDs have later publication timestamps."""
    return spark.sql(
        f"""SELECT {update_id}L AS update_id, {region}L AS region_id, 'AA' AS state_name, 'home' AS metric,
            date'2021-03-31' AS date, {update_id}::decimal(12,2) AS amount, timestamp_seconds({update_id}) AS published_at"""
    )


def test_failed_batch_leaves_tables_unchanged(loaded, updates):
    incremental.apply_updates(loaded, updates.limit(0))
    tables_before = loaded.tables
    with pytest.raises(PySparkException, match="lost"):
        incremental.apply_updates(
            loaded,
            updates.withColumn("amount", coalesce("amount", raise_error("lost"))),
        )
    assert loaded.tables == tables_before


def test_batch_rewrites_only_changed_month_partitions(spark, warehouse):
    for metric in METRICS:
        warehouse.replace(metric.raw_table, make_three_year_history(spark, metric))
    incremental.apply_updates(warehouse, make_revision(spark, 5).limit(0))

    def apply_and_get_rewritten_months(batch_df):
        tables_before = warehouse.tables
        incremental.apply_updates(warehouse, batch_df)
        changed_folders = (
            set(tables_before[name]["folders"]) ^ set(warehouse.tables[name]["folders"])
            for name in INCREMENTAL_TABLES
        )
        return [
            {int(folder.rpartition("=")[2]) for folder in folders}
            for folders in changed_folders
        ]

    march = month_number_of(month_end(2021, 3))
    assert apply_and_get_rewritten_months(make_revision(spark, 5)) == [
        {march},
        {march},
        {march, march + 12},
    ]
    tables_before_replay = warehouse.tables
    incremental.apply_updates(
        warehouse, make_revision(spark, 5).union(make_revision(spark, 4))
    )
    assert warehouse.tables == tables_before_replay


@pytest.mark.parametrize("streamed_before_the_load", [False, True])
def test_first_batch_preserves_streamed_updates(
    spark, warehouse, streamed_before_the_load
):
    warehouse.replace(HOME.raw_table, make_three_year_history(spark, HOME))
    steps = [
        lambda: warehouse.replace(RENT.raw_table, make_three_year_history(spark, RENT)),
        lambda: incremental.merge_updates(warehouse, make_revision(spark, 5)),
    ]
    for step in reversed(steps) if streamed_before_the_load else steps:
        step()
    incremental.apply_updates(warehouse, make_revision(spark, 6, region=0))
    assert collect_multiset(
        incremental.read_active_values(warehouse).select("update_id")
    ) == {(5,): 1, (6,): 1, (None,): 142}


def test_full_reload_supersedes_earlier_updates(loaded, updates):
    incremental.apply_updates(loaded, updates)
    loaded.replace(HOME.raw_table, loaded.read(HOME.raw_table))
    incremental.apply_updates(
        loaded, updates.filter("region_id = 1 AND metric = 'rent'")
    )
    assert (
        incremental.read_active_values(loaded)
        .filter("metric = 'home' AND update_id IS NOT NULL")
        .isEmpty()
    )
    assert (
        loaded.read(incremental.CURRENT_TIME_SERIES)
        .filter("year(date) = 2025")
        .isEmpty()
    )

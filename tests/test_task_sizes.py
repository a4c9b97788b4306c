"""Tests that task size stays bounded as tables grow, and that shuffle volume and file sizes stay small."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    input_file_name,
    rank,
    spark_partition_id,
    when,
)

from rooftree.catalog import QUERIES
from rooftree.operators.layers import growth_mart, build_staging_table
from rooftree.operators.ordering import rank_descending
from rooftree.operators.reshape import pivot_months
from rooftree.operators.series import aggregate_monthly_home_values
from rooftree.plans import incremental
from rooftree.plans.queries import _describe_regions
from rooftree.runtime.session import HOT_KEY_ROWS, TASK_BYTES
from rooftree.sources import layout
from rooftree.sources.tables import read_histories
from rooftree.sources.warehouse import Warehouse
from tests.support import collect_multiset, executed_plan, new_session_with_settings


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session whose target task size splits a few thousand rows into more tasks than there are cores."""
    return new_session_with_settings(spark, {TASK_BYTES.key: "4000"})


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write five years of data from January 2015 for 60 regions. The first six are parent cities of the rest."""
    folder = tmp_path_factory.mktemp("regions")
    for metric in ("home", "rent"):
        spark.range(3600, numPartitions=1).selectExpr(
            "id div 60 AS region_id",
            "'Alpha' AS region_name",
            "'AA' AS state_name",
            "add_months(date'2015-01-31', int(id % 60)) AS date",
            f"(1000 + pmod(hash(id), 9000))::decimal(12,2) AS {metric}_value",
        ).write.parquet(f"{folder}/{metric}_history.parquet")
    spark.range(60, numPartitions=1).selectExpr(
        "id AS region_id",
        "if(id < 6, 'city', 'zip') AS region_type",
        "if(id < 6, NULL, id % 6) AS parent_id",
    ).write.parquet(f"{folder}/region_directory.parquet")
    return str(folder)


def get_explicit_partition_count(df):
    """Return the explicit partition count of the shuffle on region_id, or 0 if Spark chooses the count."""
    match = re.search(
        r"hashpartitioning\(region_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        executed_plan(df),
    )
    return int(match[1]) if match else 0


def test_bucketed_ranking_shuffles_input_rows_once(spark):
    session = new_session_with_settings(spark, {HOT_KEY_ROWS.key: "200"})
    df = session.range(900).selectExpr("id % 2 AS key", "id % 301 AS value")
    window = Window.partitionBy("key")
    ranked = rank_descending(df, ["key"], ["value"], floor(col("value") / 10))
    assert executed_plan(ranked).count("- Exchange ") == 2
    assert collect_multiset(ranked) == collect_multiset(
        df.select(
            "*", rank().over(window.orderBy(desc("value"))), count("*").over(window)
        )
    )


def test_growth_update_extends_lookback_only_for_sparse_regions(
    spark, warehouse, data_dir, monkeypatch
):
    home, _ = read_histories(spark, data_dir)
    home = home.filter("region_id = 0 OR (region_id = 1 AND month(date) % 3 = 0)")
    updates = spark.sql(
        """SELECT id AS update_id, id AS region_id, 'AA' AS state_name, 'home' AS metric, date'2019-06-30' AS date,
           NULL::decimal(12,2) AS amount, timestamp_seconds(1) AS published_at FROM range(2)"""
    )
    incremental.initialize_growth(warehouse, home)
    growth_mart_spy = Mock(wraps=growth_mart)
    monkeypatch.setattr(
        incremental,
        "growth_mart",
        lambda df, hot: growth_mart_spy(df.localCheckpoint(), hot),
    )
    incremental.update_growth(warehouse, updates)

    assert collect_multiset(growth_mart_spy.call_args.args[0].select("region_id")) == {
        (0,): 18 + 6,
        (1,): 19,
    }
    remaining = build_staging_table(
        home.filter("date != '2019-06-30'"), "home_value"
    ).drop("region_name")
    assert collect_multiset(
        warehouse.read(incremental.CURRENT_GROWTH)
    ) == collect_multiset(growth_mart(remaining))


def test_stored_tables_are_smaller_than_default_parquet(spark, warehouse, tmp_path):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS region_id", "'Region ' || id AS region_name"
    )
    df.write.parquet(str(tmp_path / "default"))
    assert collect_multiset(warehouse.store("regions", df)) == collect_multiset(df)
    (stored_file,), (default_file,) = (
        Path(tmp_path, folder).rglob("*.parquet") for folder in ("warehouse", "default")
    )
    assert stored_file.stat().st_size < default_file.stat().st_size / 2


def test_large_panel_pivot_is_split_across_tasks(spark, small_tasks, data_dir):
    expected, actual = (
        pivot_months(
            aggregate_monthly_home_values(read_histories(session, data_dir)[0])
        )
        for session in (spark, small_tasks)
    )
    assert get_explicit_partition_count(actual) > 10
    assert collect_multiset(actual) == collect_multiset(expected)


def test_describe_regions_uses_available_id_columns(spark, data_dir):
    _, rent = read_histories(spark, data_dir)
    expected = rent.groupBy("region_id").agg(
        count("*"), F.min("date"), F.max("date"), F.sum("rent_value")
    )
    assert collect_multiset(_describe_regions(rent)) == collect_multiset(expected)


def test_read_in_chunks_returns_all_rows_in_small_sorted_partitions(
    small_tasks, data_dir, tmp_path
):
    warehouse, (home, _) = Warehouse(
        small_tasks, str(tmp_path / "a b%")
    ), read_histories(small_tasks, data_dir)
    home = home.withColumn("date", when(home.region_id > 0, home.date))
    layout.replace_clustered(
        warehouse, "homes", home.withColumnRenamed("state_name", "state")
    )
    chunked = layout.read_in_chunks(warehouse, "homes", "region_id")
    assert collect_multiset(chunked) == collect_multiset(home)
    partition_rows = chunked.select(spark_partition_id(), "region_id").collect()
    assert partition_rows == sorted(partition_rows)
    assert (
        len({partition_id for partition_id, _ in partition_rows})
        > warehouse.read("homes").rdd.getNumPartitions()
    )


def test_large_state_sort_is_split_across_tasks(small_tasks, data_dir, tmp_path):
    warehouse, (home, _) = Warehouse(small_tasks, str(tmp_path)), read_histories(
        small_tasks, data_dir
    )
    layout.replace_with_layout(
        warehouse, "homes", build_staging_table(home, "home_value")
    )
    assert collect_multiset(
        layout.read_by_state_and_date(warehouse, "homes", "AA")
    ) == collect_multiset(build_staging_table(home, "home_value"))
    assert (
        max(
            collect_multiset(warehouse.read("homes").select(input_file_name())).values()
        )
        < 3600 / 4
    )


def test_dq_report_preaggregates_hot_keys_without_changing_results(spark, data_dir):
    report = QUERIES["dq_report"](
        new_session_with_settings(spark, {HOT_KEY_ROWS.key: "100"}), data_dir
    )
    assert re.search(r"hashpartitioning\(region_id#\w+, date#", executed_plan(report))
    assert collect_multiset(report) == collect_multiset(
        QUERIES["dq_report"](spark, data_dir)
    )


def test_initial_ratios_are_computed_after_final_shuffle(
    spark, warehouse, data_dir, monkeypatch
):
    replace_mock = Mock()
    monkeypatch.setattr(Warehouse, "replace", replace_mock)
    incremental.initialize_time_series(warehouse, *read_histories(spark, data_dir))
    post_shuffle_plan, _, pre_shuffle_plan = executed_plan(
        replace_mock.call_args.args[1]
    ).partition("- Exchange ")
    assert (
        "AS price_to_rent_ratio" in post_shuffle_plan
        and "price_to_rent_ratio" not in pre_shuffle_plan
    )

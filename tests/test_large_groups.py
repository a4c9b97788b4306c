"""Test that the operators for hot keys and large groups match native Spark results and distribute work across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    lit,
    median,
    nullif,
    rank,
    row_number,
    spark_partition_id,
)

from rooftree.operators.graphs import find_ancestor_paths, connected_components
from rooftree.operators.layers import time_series_mart
from rooftree.operators.medians import aggregate_with_medians
from rooftree.operators.ordering import (
    with_lag_columns,
    rank_descending,
    with_global_row_index,
)
from rooftree.operators.skew import HotKeys, lookup_join
from rooftree.plans.sql_layer import EXAMPLE_LAYER, build_sql_layer, read_statements
from rooftree.runtime.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    create_small_dataframe,
)
from rooftree.sources.warehouse import Warehouse
from tests.support import (
    TIGHT_LIMITS,
    collect_multiset,
    executed_plan,
    new_session_with_settings,
)


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with 16 shuffle partitions and AQE coalescing disabled, so per-task load can be measured."""
    settings = {
        HOT_KEY_ROWS.key: "200",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return new_session_with_settings(spark, TIGHT_LIMITS | settings)


def make_skewed_frame(spark, hot_key):
    """Build a DataFrame of 6,000 rows, half of which are identical rows with the given hot key."""
    return spark.range(6000, numPartitions=24).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 100) AS key",
        "if(id % 2 = 0, 0, id % 7) AS value",
    )


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_keys_include_null(cluster):
    assert HotKeys.of(make_skewed_frame(cluster, "NULL"), "key").slices == {(None,): 15}


def test_salting_is_deterministic_when_task_retry_reorders_rows(cluster):
    df = cluster.range(3000, numPartitions=3).selectExpr(
        "0 AS key", "id % 500 AS value"
    )
    hot_keys = HotKeys.of(df, "key")
    first_df, retry_df = (
        hot_keys.salt(input_df, df, "slice")[0]
        for input_df in (df, df.sortWithinPartitions(desc("value")))
    )
    assert collect_multiset(first_df) == collect_multiset(retry_df)


@pytest.mark.parametrize("values", [1, 4000], ids=["copies", "different"])
def test_high_fanout_join_key_is_distributed_at_default_thresholds(
    spark, tmp_path, values
):
    session = new_session_with_settings(spark, {})
    for table, column in (
        ("home_history", "home_value"),
        ("rent_history", "rent_value"),
    ):
        session.range(4010, numPartitions=1).selectExpr(
            "greatest(id, 3999) AS region_id",
            "'Alpha' AS region_name",
            "'AA' AS state_name",
            "date'2020-01-31' AS date",
            f"(id % {values})::decimal(12,2) AS {column}",
        ).createOrReplaceTempView(table)
    *upstream_statements, mart_statement, _ = read_statements(EXAMPLE_LAYER)
    build_sql_layer(Warehouse(session, str(tmp_path)), upstream_statements)

    mart_df = time_series_mart(
        session.table("stg_home_values"), session.table("stg_rents")
    )
    for df in (mart_df, session.sql(mart_statement.query)):
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 4000 * 4000 + 10
        assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_is_broadcast_only_within_row_threshold(spark):
    session = new_session_with_settings(
        spark, {BROADCAST_ROWS.key: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert "Broadcast" in executed_plan(
        lookup_join(session.range(99), session.range(10), ["id"])
    )
    assert "Broadcast" not in executed_plan(
        lookup_join(session.range(99), session.range(11), ["id"])
    )


def test_global_row_index_follows_sort_order_and_distributes_duplicates(cluster):
    indexed_df = with_global_row_index(
        make_skewed_frame(cluster, "1").coalesce(1), ["key", "value"], "position"
    )
    rows = sorted(indexed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(6000))
    assert rows == sorted(rows)
    assert (
        max(cluster.read.parquet(file).count() for file in indexed_df.inputFiles())
        < 1500
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lags_and_row_numbers_match_window_functions(cluster, hot_key):
    df = make_skewed_frame(cluster, hot_key).withColumn(
        "part", nullif(col("value") % 2, lit(0))
    )
    window = Window.partitionBy("key", "part").orderBy("value")
    expected_df = df.select(
        "*",
        *[
            expr.over(window)
            for expr in (lag("value", 12), lead("value"), row_number())
        ],
    )
    lags = {"before": ("value", 12), "after": ("value", -1)}
    assert collect_multiset(
        with_lag_columns(
            df, ["key", "part"], ["value"], HotKeys.of(df, "key"), lags, "number"
        )
    ) == collect_multiset(expected_df)


def test_bucketed_ranks_match_window_functions(cluster):
    df = make_skewed_frame(cluster, "1")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", rank().over(window.orderBy(desc("value"))), count("*").over(window)
    )
    assert collect_multiset(
        rank_descending(df, ["key"], ["value"], floor(col("value") / 3))
    ) == collect_multiset(expected_df)


def test_ranking_distributes_tied_rows_across_partitions(cluster):
    assert (
        max_partition_share(
            rank_descending(
                make_skewed_frame(cluster, "1"), ["key"], ["value"], col("value")
            )
        )
        < 0.25
    )


def test_medians_of_large_and_small_groups_are_exact(cluster):
    df = cluster.range(60_001, numPartitions=7).selectExpr(
        "CASE WHEN id < 40 THEN id % 9 WHEN id <= 20040 THEN 10 ELSE 11 END AS key",
        "hash(id) / 7 AS scattered",
        "if(id % 2 = 0, 1e9, -1.0) AS two_values",
        "if(id % 3 = 0 AND id > 20, id, NULL) AS sparse",
    )
    columns = df.columns[1:]
    medians_df = aggregate_with_medians(
        df, ["key"], {f"median_{name}": name for name in columns}, count("*")
    )
    assert collect_multiset(medians_df) == collect_multiset(
        df.groupBy("key").agg(*map(median, columns), count("*"))
    )


def test_connected_components_of_chain_cycle_and_star_graphs(spark):
    node_ids = random.Random(1).sample(range(-500, 500), 300)
    chain = node_ids[:150]
    cycle = node_ids[150:200]
    star = node_ids[200:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        *[(star[0], node) for node in star] * 2,
    ]
    expected = {
        (node, min(component)): 1
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    }
    assert (
        collect_multiset(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
        == expected
    )


def test_ancestor_paths_match_brute_force_on_random_graph(spark):
    rng = random.Random(2)
    parents = {
        region: rng.choice([region - 1] * 9 + [rng.randrange(130)])
        for region in range(120)
    }
    expected = {}
    for region in parents:
        path = [region]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
            expected[region, path[-1], len(path) - 1] = 1
    assert (
        collect_multiset(
            find_ancestor_paths(
                create_small_dataframe(
                    spark, parents.items(), "region_id bigint, parent_id bigint"
                )
            )
        )
        == expected
    )

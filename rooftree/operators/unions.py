"""Union DataFrames by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rooftree.metrics import METRICS


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by name. Missing columns are filled with null if `fill_missing` is set, and raise otherwise."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_labels(
    label_column: str, dfs: Mapping[str, DataFrame], fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each DataFrame's key in `dfs`."""
    return union_all(
        (df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()),
        fill_missing,
    )


def union_histories(home: DataFrame, rent: DataFrame | None = None) -> DataFrame:
    """Union the raw histories in the update schema: `metric`, `region_id`, `state_name`, `date` and `amount`."""
    histories = {
        metric.name: history.select(
            "region_id", "state_name", "date", col(metric.value_column).alias("amount")
        )
        for metric, history in zip(METRICS, (home, rent))
        if history is not None
    }
    return union_with_labels("metric", histories)

"""Incrementally update stored values and marts without a full reload.

Each job applies a batch in one commit. Batches may arrive out of order, overlap or be replayed: each mart has a
ledger table holding the latest update per value key, and only updates that supersede it take effect.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rooftree.functions.months import month_number
from rooftree.metrics import HOME, METRICS, RENT, Metric
from rooftree.operators.joins import HeavyKeys
from rooftree.operators.layers import (
    GROWTH_LAG,
    ROW_KEY,
    filter_complete_rows,
    growth_mart,
    time_series_mart,
    with_growth,
    with_ratio,
)
from rooftree.operators.skew import HotKeys, lookup_join
from rooftree.operators.unions import union_histories, union_all
from rooftree.operators.versions import (
    PRECEDENCE,
    VALUE_KEY,
    invalid_updates,
    latest_versions,
    valid_updates,
)
from rooftree.plans.merging import (
    Batch,
    upsert_latest_versions,
    replace_by_month,
    replace_affected_rows,
    filter_to_month_range,
    select_new_rows,
    winning_versions,
)
from rooftree.runtime.scratch import materialized
from rooftree.runtime.session import run_concurrently
from rooftree.sources.warehouse import Warehouse

CURRENT_VALUES = "current_values"
UPDATE_QUARANTINE = "update_quarantine"
CURRENT_TIME_SERIES = "current_time_series"
CURRENT_GROWTH = "current_growth"

# Enough months to cover the growth mart's row-based lag for all but the sparsest regions.
_LOOKBACK_MONTHS = 18


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply a batch to the current values and both current marts, initializing them first if the raw load is new."""
    home = warehouse.read(HOME.raw_table)
    rent = warehouse.read(RENT.raw_table)
    with warehouse.draft() as draft:
        if _record_load_if_new(draft, "current_marts"):
            run_concurrently(
                draft.spark,
                lambda: initialize_time_series(draft, home, rent),
                lambda: initialize_growth(draft, home),
            )
        run_concurrently(
            draft.spark,
            lambda: merge_updates(draft, updates),
            lambda: update_time_series(draft, home, rent, updates),
            lambda: update_growth(draft, updates),
        )


def initialize_current_values(
    warehouse: Warehouse, home: DataFrame, rent: DataFrame, keep_updates: bool = False
) -> int:
    """Initialize the merge target table from the histories, keeping the maximum value per key."""
    values = union_histories(home, rent).dropna(subset=[*VALUE_KEY, "amount"])
    versions = values.groupBy("metric", *ROW_KEY).agg(
        F.max("amount").alias("amount"),
        lit(None).cast("bigint").alias("update_id"),
        lit(None).cast("timestamp").alias("published_at"),
    )
    if keep_updates and CURRENT_VALUES in warehouse.tables:
        versions = latest_versions(
            versions.unionByName(
                warehouse.read(CURRENT_VALUES).dropna(subset="update_id")
            )
        )
    return replace_by_month(warehouse, CURRENT_VALUES, versions)


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge new, revised and withdrawn values, and quarantine invalid updates.

    This is the entry point for both batch and streaming jobs. If the warehouse has raw tables, the values are
    initialized from them, preserving any earlier updates. A later full reload supersedes the updates merged so far.
    """
    versions = valid_updates(updates).select(
        "metric", *ROW_KEY, "amount", "update_id", "published_at"
    )

    def merge_valid_updates(draft: Warehouse) -> None:
        is_first_load = _load_metadata_key(CURRENT_VALUES) not in draft.notes
        if _record_load_if_new(draft, CURRENT_VALUES):
            initialize_current_values(
                draft,
                draft.read(HOME.raw_table),
                draft.read(RENT.raw_table),
                is_first_load,
            )
        with winning_versions(draft, CURRENT_VALUES, versions) as batch:
            upsert_latest_versions(draft, CURRENT_VALUES, batch)

    with warehouse.draft() as draft:
        rejected = select_new_rows(
            draft, UPDATE_QUARANTINE, invalid_updates(updates), ["update_id"]
        )
        run_concurrently(
            draft.spark,
            lambda: merge_valid_updates(draft),
            lambda: draft.append(UPDATE_QUARANTINE, rejected),
        )


def read_latest_values(warehouse: Warehouse) -> DataFrame:
    """Read the latest version of every value, including withdrawn values."""
    return warehouse.read(CURRENT_VALUES).withColumn(
        "withdrawn", col("amount").isNull()
    )


def read_active_values(warehouse: Warehouse) -> DataFrame:
    """Read the current values, excluding withdrawals. `update_id` is null for values that were never updated."""
    return (
        warehouse.read(CURRENT_VALUES)
        .filter(col("amount").isNotNull())
        .drop("published_at")
    )


def initialize_time_series(
    warehouse: Warehouse, home: DataFrame, rent: DataFrame
) -> int:
    """Write the price-to-rent mart from the histories as the baseline for `update_time_series`."""
    values = union_histories(home, rent)
    heavy_keys = HeavyKeys.of(home, rent, "region_id")
    max_rows_by_region = {
        region: max(home_count, 1) * max(rent_count, 1)
        for region, (home_count, rent_count) in heavy_keys.sizes.items()
    }
    mart = time_series_mart(
        _to_staged_rows(values, HOME), _to_staged_rows(values, RENT), heavy_keys
    )
    hot_regions = HotKeys.from_sizes(
        warehouse.spark, heavy_keys.columns, max_rows_by_region
    )
    return _initialize_mart(
        warehouse, CURRENT_TIME_SERIES, mart, hot_regions, with_ratio
    )


def update_time_series(
    warehouse: Warehouse, home: DataFrame, rent: DataFrame, updates: DataFrame
) -> None:
    """Recompute the price-to-rent mart for the regions and dates whose latest update changes in this batch.

    `home` and `rent` are the histories the mart was initialized from. For an affected key, they supply the value
    of any metric that has never been updated.
    """
    with warehouse.draft() as draft, _upsert_into_ledger(
        draft, CURRENT_TIME_SERIES, updates
    ) as batch:
        if not batch.months:
            return
        history = filter_to_month_range(union_histories(home, rent), batch.months)
        ledger = draft.read(_ledger(CURRENT_TIME_SERIES), batch.months).drop(
            *PRECEDENCE
        )
        ledger_batch = replace(
            batch,
            rows=batch.touched(ledger, ROW_KEY),
            most_rows=len(METRICS) * batch.most_rows,
        )
        never_updated = ledger_batch.untouched(
            batch.touched(history, ROW_KEY), VALUE_KEY
        )
        with materialized(never_updated.unionByName(ledger_batch.rows)) as values:
            recomputed = time_series_mart(
                _to_staged_rows(values, HOME), _to_staged_rows(values, RENT)
            )
            replace_affected_rows(
                draft, CURRENT_TIME_SERIES, batch, ROW_KEY, recomputed
            )


def initialize_growth(warehouse: Warehouse, home: DataFrame) -> int:
    """Write the growth mart from the home value history as the baseline for `update_growth`."""
    staged_homes = _to_staged_rows(union_histories(home), HOME)
    hot_regions = HotKeys.of(home, "region_id")
    return _initialize_mart(
        warehouse,
        CURRENT_GROWTH,
        growth_mart(staged_homes, hot_regions),
        hot_regions,
        with_growth,
    )


def update_growth(warehouse: Warehouse, updates: DataFrame) -> None:
    """Recompute the growth mart for the regions where this batch changes a value's latest update.

    The lag is row-based, so gaps and duplicates determine which later months are affected. Affected months outside
    the batch are found by diffing stored and recomputed rows. The mart holds every staged row, so the history
    doesn't need to be reread.
    """
    home_updates = updates.filter(updates.metric == HOME.name)
    region_key = ["region_id"]
    with warehouse.draft() as draft, _upsert_into_ledger(
        draft, CURRENT_GROWTH, home_updates
    ) as batch:
        if not batch.months:
            return
        region_ids = batch.rows.select(*region_key).distinct()
        regions = replace(batch, rows=region_ids, most_rows=region_ids.count())
        month = month_number("date")
        first_month = min(batch.months)
        later_months = {
            partition
            for partition in draft.partitions(CURRENT_GROWTH)
            if partition > first_month
        } - batch.months
        later_rows = draft.read(CURRENT_GROWTH, later_months)
        changed_rows = _to_staged_rows(batch.rows, HOME)
        unmatched_rows = batch.untouched(
            draft.read(CURRENT_GROWTH, batch.months), ROW_KEY
        )
        unchanged_rows = union_all(
            [_read_lookback_rows(draft, regions), unmatched_rows, later_rows]
        ).select(*changed_rows.columns)
        recomputed = growth_mart(
            regions.touched(unchanged_rows, region_key).unionByName(changed_rows),
            batch.hot_regions,
        )
        with materialized(recomputed.filter(month >= first_month)) as new_rows:
            changed_months = _find_changed_months(
                regions.touched(later_rows, region_key),
                new_rows.filter(month.isin(list(later_months))),
            )
            rewrite_batch = replace(regions, months=batch.months | changed_months)
            replace_affected_rows(
                draft,
                CURRENT_GROWTH,
                rewrite_batch,
                region_key,
                new_rows.filter(month.isin(list(rewrite_batch.months))),
            )


def _read_lookback_rows(draft: Warehouse, regions: Batch) -> DataFrame:
    """Read growth mart rows before the batch's first month, including at least those its regions need for the lag."""
    first_month = min(regions.months)
    lookback_start = first_month - _LOOKBACK_MONTHS
    recent_rows = draft.read(CURRENT_GROWTH, range(lookback_start, first_month))
    older_rows = draft.read(
        CURRENT_GROWTH,
        {month for month in draft.partitions(CURRENT_GROWTH) if month < lookback_start},
    )
    covered_regions = (
        recent_rows.groupBy("region_id").count().filter(col("count") >= GROWTH_LAG)
    )
    sparse_regions = regions.rows.join(covered_regions, "region_id", "left_anti")
    return recent_rows.unionByName(
        lookup_join(
            older_rows,
            sparse_regions,
            ["region_id"],
            "left_semi",
            hot=regions.hot_regions,
        )
    )


def _find_changed_months(before: DataFrame, after: DataFrame) -> set[int]:
    signed_rows = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    net_counts = signed_rows.groupBy(*before.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    return Batch.of(net_counts.filter("_balance != 0")).months


def _record_load_if_new(draft: Warehouse, consumer: str) -> bool:
    """Return whether both raw tables exist and differ from the load recorded for `consumer`, and record them if so."""
    raw_folders = [
        draft.tables.get(metric.raw_table, {}).get("folders") for metric in METRICS
    ]
    is_new = (
        None not in raw_folders
        and draft.notes.get(_load_metadata_key(consumer)) != raw_folders
    )
    if is_new:
        draft.commit(notes={_load_metadata_key(consumer): raw_folders})
    return is_new


def _initialize_mart(
    warehouse: Warehouse,
    mart: str,
    rows: DataFrame,
    hot_regions: HotKeys,
    derive_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Overwrite a mart, reset its ledger and record its hot regions.

    An update leaves one row per key, so no region becomes hot later and batches don't need to recount them.
    """
    with warehouse.draft() as draft:
        draft.drop(_ledger(mart))
        draft.commit(
            notes={_hot_regions_metadata_key(mart): list(hot_regions.slices.items())}
        )
        return replace_by_month(draft, mart, rows, derive_columns)


@contextmanager
def _upsert_into_ledger(
    draft: Warehouse, mart: str, updates: DataFrame
) -> Iterator[Batch]:
    """Upsert updates into a mart's ledger and yield a batch of those that took effect."""
    versions = valid_updates(updates).select(
        *VALUE_KEY, *PRECEDENCE, "state_name", "amount"
    )
    hot_regions = HotKeys(
        ["region_id"],
        {
            tuple(key): slices
            for key, slices in draft.notes[_hot_regions_metadata_key(mart)]
        },
    )
    with winning_versions(draft, _ledger(mart), versions) as batch:
        upsert_latest_versions(draft, _ledger(mart), batch)
        yield replace(batch, hot_regions=hot_regions)


def _ledger(mart: str) -> str:
    return f"{mart}_ledger"


def _hot_regions_metadata_key(mart: str) -> str:
    return f"{mart}.hot_regions"


def _load_metadata_key(consumer: str) -> str:
    return f"{consumer}.started_from"


def _to_staged_rows(values: DataFrame, metric: Metric) -> DataFrame:
    """Convert one metric's values to staged rows. Updates have no region name, so the incremental marts omit it."""
    complete_rows = filter_complete_rows(
        values.filter(values.metric == metric.name), "amount"
    )
    return complete_rows.select(
        "region_id",
        col("state_name").alias("state"),
        "date",
        col("amount").alias(metric.value_column),
    )

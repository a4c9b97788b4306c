"""Merge rows by key into tables partitioned by month, rewriting only the partitions that change."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, lit

from rooftree.functions.months import month_end, month_number
from rooftree.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join
from rooftree.operators.versions import VALUE_KEY, latest_versions
from rooftree.runtime.scratch import materialized
from rooftree.runtime.session import BROADCAST_ROWS
from rooftree.sources.warehouse import BY_MONTH, Warehouse, repartition_for_write


@dataclass(frozen=True)
class Batch:
    """A batch of changes to a target table, each row with a region and a date.

    `months` is used for partition pruning. `most_rows` is an upper bound on the row count and determines whether
    the join keys are broadcast. If they aren't, the target's `hot_regions` are salted. Only tables that allow
    duplicate region and date pairs have hot regions.
    """

    rows: DataFrame
    months: set[int]
    most_rows: int
    hot_regions: HotKeys = NO_HOT_KEYS

    @classmethod
    def of(cls, rows: DataFrame) -> "Batch":
        counts_by_month = dict(rows.groupBy(month_number("date")).count().collect())
        return cls(rows, set(counts_by_month), sum(counts_by_month.values()))

    def touched(self, target: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the target rows that match the batch on `keys` (left semi join)."""
        return self._join(target, keys, "left_semi")

    def untouched(self, target: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the target rows with no match in the batch, including those with null keys (left anti join)."""
        return self._join(target, keys, "left_anti")

    def _join(self, target: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        batch_keys = self.rows.select(*keys)
        if self.most_rows > BROADCAST_ROWS.of(target.sparkSession):
            batch_keys = batch_keys.distinct()
        return lookup_join(
            target, batch_keys, keys, how, self.most_rows, self.hot_regions
        ).select(*target.columns)


def filter_to_month_range(history: DataFrame, months: Collection[int]) -> DataFrame:
    """Filter a history to the inclusive range spanned by `months`, using a predicate that can be pushed down."""
    if not months:
        return history.filter(lit(False))
    start_exclusive, end_inclusive = (
        month_end(lit(month)) for month in (min(months) - 1, max(months))
    )
    return history.filter(
        (history.date > start_exclusive) & (history.date <= end_inclusive)
    )


def replace_by_month(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    derive_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Overwrite a whole table partitioned by month, repartitioning to control file size. Dates must be non-null.

    `derive_columns` is applied after the repartition, so the derived columns aren't shuffled.
    """
    repartitioned = repartition_for_write(rows, [BY_MONTH])
    return warehouse.replace(
        name,
        derive_columns(repartitioned) if derive_columns else repartitioned,
        [BY_MONTH],
    )


def replace_affected_rows(
    warehouse: Warehouse, name: str, batch: Batch, keys: Sequence[str], rows: DataFrame
) -> None:
    """In the batch's month partitions, delete rows matching its keys and insert `rows`. Other rows aren't shuffled."""
    if name not in warehouse.tables:
        replace_by_month(warehouse, name, rows)
    elif batch.months:
        unmatched_rows = batch.untouched(warehouse.read(name, batch.months), keys)
        warehouse.replace_partitions(
            name,
            unmatched_rows.unionByName(repartition_for_write(rows, [BY_MONTH])),
            BY_MONTH,
            batch.months,
        )


@contextmanager
def winning_versions(
    warehouse: Warehouse,
    name: str,
    versions: DataFrame,
    keys: Sequence[str] = VALUE_KEY,
) -> Iterator[Batch]:
    """Yield the latest incoming version per key, where the key is new or the version supersedes the stored one.

    The batch is materialized only for the duration of the `with` block.
    """
    # `_stored` is the first column so that a stored version takes precedence over an incoming duplicate.
    candidates = versions.select(lit(False).alias("_stored"), "*")
    if name in warehouse.tables:
        incoming = Batch.of(versions)
        stored_versions = incoming.touched(warehouse.read(name, incoming.months), keys)
        candidates = candidates.unionByName(
            stored_versions.withColumn("_stored", lit(True))
        )
    new_versions = (
        latest_versions(candidates, keys).filter("NOT _stored").drop("_stored")
    )
    observation = Observation()
    months = collect_set(month_number("date")).alias("months")
    with materialized(
        new_versions.observe(observation, months, count("*").alias("rows"))
    ) as rows:
        yield Batch(rows, set(observation.get["months"]), observation.get["rows"])


def upsert_latest_versions(
    warehouse: Warehouse, name: str, batch: Batch, keys: Sequence[str] = VALUE_KEY
) -> None:
    """Upsert a batch from `winning_versions` into a table of the latest version per key. An empty batch writes no rows.

    Withdrawals are kept as tombstones (null amounts), so a late-arriving older update can't restore a value. This
    makes the merge idempotent and independent of ordering and batch boundaries.
    """
    replace_affected_rows(warehouse, name, batch, keys, batch.rows)


def select_new_rows(
    warehouse: Warehouse, name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `rows` by key and return those whose key isn't already in the stored table."""
    rows = rows.dropDuplicates(list(keys))
    if name not in warehouse.tables:
        return rows
    return rows.join(warehouse.read(name), list(keys), "left_anti").select(
        *rows.columns
    )

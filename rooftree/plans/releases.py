"""Replay archived releases through the publish checks in chronological order to see which would be published."""

import datetime as dt
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from rooftree.metrics import METRICS
from rooftree.operators.reshape import RAW_ID_TYPES
from rooftree.plans import layers, publish
from rooftree.quality.suites import RAW_RULES
from rooftree.runtime.session import run_concurrently, create_small_dataframe
from rooftree.sources.layout import replace_raw
from rooftree.sources.warehouse import Warehouse

_MAX_CONCURRENT_BUILDS = 4


def replay_with_drift_limit(
    live: Warehouse,
    archive: DataFrame,
    limit: publish.DriftLimit = publish.DriftLimit(),
) -> DataFrame:
    """Report candidate and live coverage, the decision and the resulting live release per release and metric."""
    release_dates = _build_candidates(live, archive)
    rows = []
    for candidate, release_date in release_dates.items():
        decision = publish.offer(live, candidate, drift=limit)
        live_state = release_dates.get(
            publish.live_candidate(live)
        ), publish.live_mart_rows(live)
        for metric, coverage in decision.coverage.items():
            baseline_coverage = decision.live_coverage.get(metric, (None, None))
            rows.append(
                (
                    release_date,
                    metric,
                    *coverage,
                    *baseline_coverage,
                    decision.outcome,
                    *live_state,
                )
            )
    schema = (
        "released_on date, metric string, region_count bigint, month_count int, live_regions bigint, "
        "live_months int, decision string, live_release date, live_rows bigint"
    )
    return create_small_dataframe(live.spark, rows, schema)


def replay_with_revision_limit(
    live: Warehouse,
    archive: DataFrame,
    limit: publish.RevisionLimit = publish.RevisionLimit(),
) -> DataFrame:
    """Report revision counts, the decision and the resulting live release per release and metric.

    The counts are the values shared with the live release and those revised beyond the threshold.
    """
    release_dates = _build_candidates(live, archive)
    rows = []
    for candidate, release_date in release_dates.items():
        decision = publish.offer(live, candidate, revision=limit)
        publish_result = decision.outcome, release_dates.get(
            publish.live_candidate(live)
        )
        rows += [
            (release_date, metric, *counts, *publish_result)
            for metric, counts in decision.revisions.items()
        ]
    schema = "released_on date, metric string, shared_values bigint, moved_values bigint, decision string, live_release date"
    return create_small_dataframe(live.spark, rows, schema)


def replay_with_raw_rules(live: Warehouse, archive: DataFrame) -> DataFrame:
    """Report each release's raw table key and length violations, and the resulting live release."""
    release_dates = _build_candidates(live, archive)
    rows = []
    rules = list(dict.fromkeys(check.name for check in RAW_RULES))
    for candidate, release_date in release_dates.items():
        decision, violations = publish.offer(live, candidate, RAW_RULES), Counter()
        for check in decision.failed_checks:
            violations[check.check_name] += check.observed
        status_flags = violations.keys() <= set(rules), decision.outcome == "published"
        rows.append(
            (
                release_date,
                *(violations[rule] for rule in rules),
                *status_flags,
                release_dates.get(publish.live_candidate(live)),
            )
        )
    schema = (
        "released_on date, null_keys bigint, repeated_keys bigint, overlong_rows bigint, suite_passed boolean, "
        "published boolean, live_release date"
    )
    return create_small_dataframe(live.spark, rows, schema)


def _build_candidates(live: Warehouse, archive: DataFrame) -> dict[int, dt.date]:
    """Build each release's layers as a candidate with a yyyyMMdd ID, scanning the archive only once."""
    scratch_warehouse = Warehouse.scratch(live.spark)
    releases = archive.withColumn(
        "candidate", date_format("released_on", "yyyyMMdd").cast("int")
    )
    scratch_warehouse.replace("releases", releases, ["candidate"])

    def build(candidate: int) -> None:
        release = scratch_warehouse.read("releases", [candidate])
        warehouse = publish.candidate_warehouse(live, candidate)
        for metric in METRICS:
            values = release.filter(release.metric == metric.name).withColumnRenamed(
                "amount", metric.value_column
            )
            replace_raw(
                warehouse,
                metric.raw_table,
                values.select(*RAW_ID_TYPES, "date", metric.value_column),
            )
        layers.rebuild_from_raw(warehouse)

    candidates = sorted(scratch_warehouse.partitions("releases"))
    for start in range(0, len(candidates), _MAX_CONCURRENT_BUILDS):
        run_concurrently(
            live.spark,
            *[
                partial(build, candidate)
                for candidate in candidates[start : start + _MAX_CONCURRENT_BUILDS]
            ],
        )
    return {
        candidate: dt.date.fromisoformat(f"{candidate:08}") for candidate in candidates
    }

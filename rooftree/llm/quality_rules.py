"""Interpretable quality rules, learned from labeled documents by sequential covering.

Each rule is a conjunction of thresholds on text statistics. It is grown on two thirds of the examples by information
gain and pruned on the rest, as in Cohen, "Fast Effective Rule Induction" (1995). The examples it covers are then
removed before the next rule is learned. The final decision list compiles to a single CASE expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from rooftree.llm.frames import sample_by_hash
from rooftree.llm.text_statistics import compute_text_statistics
from rooftree.runtime.scratch import materialize

# Rejects documents that are too short or too repetitive, regardless of the labels.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Features available to learned rules, as SQL expressions over the text statistics.
FEATURES = (
    "n_symbols / greatest(word_chars, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_non_letters / greatest(word_chars, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_distinct_words / greatest(n_words, 1)",
    "word_chars / greatest(n_words, 1)",
    "n_words / greatest(n_lines, 1)",
    "n_words",
)

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = Sequence[Condition]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Documents that match no rule are kept."""

    rules: Sequence[Rule]

    def sql(self) -> str:
        """Build a CASE expression for the index of the first matching rule: 0 for the base rule, null if none match."""
        predicates = [BASE_RULE, *(" AND ".join(map(str, rule)) for rule in self.rules)]
        return "\n".join(
            [
                "CASE",
                *(
                    f"  WHEN {predicate} THEN {i}"
                    for i, predicate in enumerate(predicates)
                ),
                "END",
            ]
        )

    def apply(self, statistics: DataFrame) -> DataFrame:
        """Add the `base_failed` and `kept` flags and the index of the `rule` that rejected the document."""
        rule = expr(self.sql())
        return statistics.withColumns(
            {"base_failed": expr(BASE_RULE), "kept": rule.isNull(), "rule": rule}
        )


@dataclass(frozen=True)
class RuleLearner:
    """Learns a decision list from at most `max_examples` labeled documents, sampled by a hash of their ids.

    A rule must cover at least `least_support` bad examples and reach `least_precision` on the holdout set.
    """

    max_examples: int = 50_000
    max_rules: int = 16
    max_conditions: int = 4
    least_support: int = 3
    least_precision: float = 0.75

    def fit(self, statistics: DataFrame, labels: DataFrame) -> DecisionList:
        """Fit a decision list to `labels`, which has `doc_id` and `quality` columns (0 means bad).

        Null labels are ignored. If a document has several labels, the highest is used.
        """
        binary_labels = (
            labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("bad")).dropna()
        )
        features = array(*(expr(feature).cast("double") for feature in FEATURES)).alias(
            "features"
        )
        labeled = (
            statistics.filter(~expr(BASE_RULE))
            .select("doc_id", features)
            .join(binary_labels, "doc_id")
        )
        sample = sample_by_hash(labeled, self.max_examples).collect()
        feature_matrix = np.array([row.features for row in sample]).reshape(
            -1, len(FEATURES)
        )
        return self.cover(
            dict(zip(FEATURES, feature_matrix.T)),
            np.array([row.bad for row in sample], dtype=bool),
        )

    def cover(self, examples: Examples, is_bad: np.ndarray) -> DecisionList:
        rules, remaining = [], np.ones_like(is_bad)
        while len(rules) < self.max_rules:
            # Stratified split: hold out every third example of each class for pruning.
            rank_in_class = np.where(
                is_bad, np.cumsum(remaining & is_bad), np.cumsum(remaining & ~is_bad)
            )
            holdout = remaining & (rank_in_class % 3 == 0)
            rule = _prune(
                self._grow(examples, is_bad, remaining & ~holdout),
                examples,
                is_bad,
                holdout,
            )
            covered = remaining & _coverage_mask(rule, examples)
            holdout_labels = is_bad[covered & holdout]
            has_support = (
                rule
                and holdout_labels.size
                and is_bad[covered].sum() >= self.least_support
            )
            if not has_support or holdout_labels.mean() < self.least_precision:
                break
            rules.append(rule)
            remaining &= ~covered
        return DecisionList(rules)

    def _grow(
        self, examples: Examples, is_bad: np.ndarray, covered: np.ndarray
    ) -> Rule:
        rule = []
        while (
            len(rule) < self.max_conditions
            and is_bad[covered].any()
            and not is_bad[covered].all()
        ):
            splits = [
                split
                for name in examples
                for split in _find_best_splits(
                    name, examples[name][covered], is_bad[covered]
                )
            ]
            gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
            if gain <= 0:
                break
            rule.append(condition)
            covered = covered & condition.holds(examples)
        return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the split with the highest information gain in each direction, using midpoints as thresholds."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.bincount(value_idx).cumsum()[:-1]
    n_bad_below = np.bincount(value_idx, is_bad).cumsum()[:-1]
    splits = []
    for above, n_bad, n_covered in (
        (True, is_bad.sum() - n_bad_below, len(is_bad) - n_below),
        (False, n_bad_below, n_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(feature, above, float(unique_values[best : best + 2].mean())),
            )
        )
    return splits


def _prune(
    rule: Rule, examples: Examples, is_bad: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the best smoothed precision on the holdout set."""

    def compute_precision(prefix: Rule) -> float:
        holdout_labels = is_bad[holdout & _coverage_mask(prefix, examples)]
        return (holdout_labels.sum() + 1) / (holdout_labels.size + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=compute_precision,
        default=rule,
    )


def _coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def classify_quality(
    docs: DataFrame, labels: DataFrame, learner: RuleLearner = RuleLearner()
) -> DataFrame:
    """Compute each row's text statistics and classify it using rules learned from the labeled documents.

    Duplicate rows and rows with a null id are classified like any other. Null and empty texts fail the base rule.
    If there are no usable labels, only the base rule is applied.
    """
    statistics = materialize(compute_text_statistics(docs))
    return learner.fit(statistics, labels).apply(statistics)

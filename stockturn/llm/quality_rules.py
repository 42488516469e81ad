"""Learn an ordered list of interpretable rules that reject low-quality documents.

Rules are learned by sequential covering with incremental reduced-error pruning (Fuernkranz and
Widmer 1994; Cohen 1995): grow a conjunction of threshold conditions on two thirds of the uncovered
examples, prune it on the other third, remove the examples it covers, and repeat until a rule's
precision no longer exceeds 50%.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from stockturn.llm.text_statistics import (
    FEATURE_EXPRESSIONS,
    sample_quality_examples,
    compute_text_statistics,
)
from stockturn.sources.scratch import materialize

# Reject very short or highly repetitive texts regardless of the labels.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Condition(NamedTuple):
    """A threshold predicate on the column at index `feature`: `>` if `above`, otherwise `<=`."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature matrix rows that satisfy the condition."""
        return (features[:, self.feature] > self.threshold) == self.above

    def sql(self, feature_names: Sequence[str]) -> str:
        """Render the condition as a Spark SQL expression."""
        return f"{feature_names[self.feature]} {'>' if self.above else '<='} {self.threshold!r}"


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rule: str = BASE_RULE,
    max_examples: int = 50_000,
) -> DataFrame:
    """Return each row's text statistics, `base_failed`, first violated `rule`, and `kept` flag.

    Rules are learned from at most `max_examples` documents that pass `base_rule` and have a
    `quality` in `labels`. With no low-quality examples, no rules are learned and only the base
    rule applies. Null text is treated as empty, duplicate rows get identical results, extra
    columns are ignored, and empty input produces empty output.
    """
    stats_df = materialize(compute_text_statistics(docs)).withColumn(
        "base_failed", expr(base_rule)
    )
    features, is_good = sample_quality_examples(
        stats_df.where("NOT base_failed"), labels, max_examples
    )
    rules = learn_rules(features, ~is_good, list(FEATURE_EXPRESSIONS))
    return stats_df.withColumn("rule", first_violated_rule(rules)).withColumn(
        "kept", expr("NOT base_failed AND rule IS NULL")
    )


def first_violated_rule(rules: Sequence[str]) -> Column:
    """Build a CASE expression that returns the first matching rule, or null if none matches."""
    cases = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in rules)
    return expr(f"CASE {cases} END") if rules else lit(None).cast("string")


def learn_rules(
    features: np.ndarray,
    is_bad: np.ndarray,
    feature_names: Sequence[str],
    min_coverage: int = 2,
    seed: int = 0,
) -> list[str]:
    """Learn SQL predicates that each cover at least `min_coverage` additional `is_bad` rows.

    Ties between thresholds go to the earlier feature, and ties between rules go to the shorter
    rule.
    """
    rng, rules = np.random.default_rng(seed), []
    while is_bad.sum() >= min_coverage:
        # Stratified split: hold out a third of each class as the pruning set.
        prune_mask = np.zeros(len(is_bad), bool)
        prune_mask[np.lexsort([rng.random(len(is_bad)), ~is_bad])[2::3]] = True
        unpruned_rule = _grow_rule(features[~prune_mask], is_bad[~prune_mask])
        rule = _prune_rule(unpruned_rule, features[prune_mask], is_bad[prune_mask])
        covered = _coverage_mask(rule, features)
        true_pos = covered & is_bad
        false_pos = covered & ~is_bad
        if not rule or true_pos.sum() < max(min_coverage, false_pos.sum() + 1):
            break
        if (
            is_bad[prune_mask].any()
            and true_pos[prune_mask].sum() <= false_pos[prune_mask].sum()
        ):
            break
        rules.append(" AND ".join(condition.sql(feature_names) for condition in rule))
        features = features[~covered]
        is_bad = is_bad[~covered]
    return rules


def _coverage_mask(rule: Sequence[Condition], features: np.ndarray) -> np.ndarray:
    covered = np.ones(len(features), bool)
    for condition in rule:
        covered &= condition.holds(features)
    return covered


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> list[Condition]:
    """Greedily add conditions until no good row is covered or no condition has positive gain."""
    rule = []
    while not is_bad.all() and (condition := _find_best_condition(features, is_bad)):
        rule.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain across all features and split points."""
    best, best_gain = None, 1e-9
    for feature, column in enumerate(features.T):
        values, inverse = np.unique(column, return_inverse=True)
        cum_rows = np.cumsum(np.bincount(inverse))[:-1]
        cum_bad = np.cumsum(np.bincount(inverse, is_bad))[:-1]
        sides = (False, cum_rows, cum_bad), (
            True,
            len(is_bad) - cum_rows,
            is_bad.sum() - cum_bad,
        )
        for above, n_covered, n_true_pos in sides:
            gain = n_true_pos * np.log(
                np.maximum(n_true_pos, 1) / n_covered / is_bad.mean()
            )
            if gain.max(initial=0) > best_gain:
                split_idx, best_gain = gain.argmax(), gain.max()
                best = Condition(
                    feature,
                    above,
                    _pick_round_threshold(values[split_idx], values[split_idx + 1]),
                )
    return best


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of `[low, high]`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        value for value in rounded if abs(value - midpoint) <= (high - low) / 4
    )
    return next((value for value in candidates if value < high), float(low))


def _prune_rule(
    rule: list[Condition], features: np.ndarray, is_bad: np.ndarray
) -> list[Condition]:
    """Keep the best-scoring prefix on the pruning set and drop conditions implied by later ones."""

    def score_prefix(length: int) -> int:
        covered_labels = is_bad[_coverage_mask(rule[:length], features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best_prefix = rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
    return list(
        {
            (condition.feature, condition.above): condition for condition in best_prefix
        }.values()
    )

"""Ordered lists of threshold rules, learned by sequential covering.

As in incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995), each rule is
grown on two thirds of the examples that are still uncovered and pruned on the other third.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``verdict`` to the rows matching all of its conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Mapping[str, Values]) -> Values:
        """Return whether each row matches all conditions."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that applies the first matching rule and falls back to ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression for a struct of ``verdict`` and ``rule`` (null if no match)."""

        def build_result(verdict: bool, rule: str | None) -> Column:
            rule_col = lit(rule).cast("string")
            return struct(lit(verdict).alias("verdict"), rule_col.alias("rule"))

        fallback = build_result(self.default, None)
        case_expr = when(lit(False), fallback)
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.covers(features), build_result(rule.verdict, str(rule))
            )
        return case_expr.otherwise(fallback)


def learn_decision_list(
    features: Examples,
    labels: np.ndarray,
    default: bool = True,
    min_support: int = 2,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules for the examples whose boolean label is not ``default``, strongest first.

    Training stops at the first rule with fewer than ``min_support`` true positives or a precision
    below ``min_precision``. The result is deterministic.
    """
    is_target = labels != default
    rules = []
    while is_target.sum() >= min_support:
        rank_in_class = np.where(is_target, is_target.cumsum(), (~is_target).cumsum())
        prune_mask = rank_in_class % 3 == 0
        conditions = _grow_rule(_rows(features, ~prune_mask), is_target[~prune_mask])
        if not conditions:
            break
        prefixes = [
            Rule(conditions[:length], not default)
            for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda rule: _pruning_score(
                rule.covers(features), is_target, prune_mask
            ),
        )
        covered = rule.covers(features)
        true_positives = is_target[covered].sum()
        fails_validation = _pruning_score(covered, is_target, prune_mask) < 0
        if fails_validation or true_positives < max(
            min_support, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        features, is_target = _rows(features, ~covered), is_target[~covered]
    return DecisionList(tuple(rules), default)


def _rows(features: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in features.items()}


def _pruning_score(
    covered: np.ndarray, is_target: np.ndarray, prune_mask: np.ndarray
) -> int:
    """Return true minus false positives on the pruning set. Ties go to the shortest rule."""
    is_correct = is_target[covered & prune_mask]
    return 2 * int(is_correct.sum()) - len(is_correct)


def _grow_rule(features: Examples, is_target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only targets remain or no gain is positive."""
    conditions = []
    while not is_target.all():
        candidates = [
            _best_threshold(name, values, is_target, above)
            for name, values in features.items()
            for above in (True, False)
        ]
        best = max(
            filter(None, candidates), key=lambda candidate: candidate[0], default=None
        )
        if best is None:
            break
        conditions.append(best[1])
        covered = best[1].holds(features)
        features, is_target = _rows(features, covered), is_target[covered]
    return tuple(conditions)


def _best_threshold(
    feature: str, values: np.ndarray, is_target: np.ndarray, above: bool
) -> tuple[tuple[float, float], Condition] | None:
    """Find the split with the highest FOIL gain, scored by that gain and then by its margin."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    n_targets = is_target[order].cumsum()
    splits = np.flatnonzero(
        (sorted_values[:-1] != sorted_values[1:]) & (n_targets[:-1] > 0)
    )
    gains = n_targets[splits] * np.log2(
        n_targets[splits] / (splits + 1) / is_target.mean()
    )
    if not (gains > 0).any():
        return None
    best_split = splits[gains.argmax()]
    low, high = sorted(sorted_values[best_split : best_split + 2])
    midpoint = (low + high) / 2
    condition = Condition(feature, above, float(midpoint if midpoint < high else low))
    return (gains.max(), (high - low) / values.std()), condition

"""Decision lists of threshold rules, learned by sequential covering (Cohen, "Fast effective rule induction", 1995).

A rule is grown on two thirds of the examples that no earlier rule covers, pruned on the other third, and kept if it
meets the minimum precision. The list compiles to a ``CASE`` expression, so applying it needs no Python UDF.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)

_GROW_FRACTION = 2 / 3

# Try the widest margins first. A threshold close to the good examples may cover more of the sample, but would reject
# good documents that are only mild outliers.
_MARGINS = (10.0, 3.0, 1.0, 0.0)

# A rule can fail because of an unlucky grow/prune split, so move to the next margin only after this many failures.
_MAX_FAILURES = 5


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A row that meets all conditions of a rule is rejected."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first rule that rejects a row, formatted as a SQL condition, or null if no rule matches."""
        case = when(lit(False), "")
        for rule in self.rules:
            case = case.when(_covers(rule, features), _format_rule(rule))
        return case

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "keep the rest",
            ]
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.9,
) -> DecisionList:
    """Learn rules for the bad examples by sequential covering. The list is empty unless both classes are present.

    Args:
        min_support: the minimum number of previously uncovered bad examples that a rule must cover.
        min_precision: the minimum fraction of bad examples among those that a rule newly covers.
    """
    rng = np.random.default_rng(0)
    rules: list[Rule] = []
    uncovered = np.ones(len(is_bad), bool)
    for margin in _MARGINS:
        failures = 0
        while failures < _MAX_FAILURES:
            grow_mask = rng.random(len(is_bad)) < _GROW_FRACTION
            rule = _prune_rule(
                _grow_rule(features, is_bad, uncovered & grow_mask, margin),
                features,
                is_bad,
                uncovered & ~grow_mask,
            )
            newly_covered = (
                uncovered & _covers(rule, features)
                if rule
                else np.zeros_like(uncovered)
            )
            has_holdout_support = is_bad[newly_covered & ~grow_mask].any()
            if has_holdout_support and is_bad[newly_covered].sum() >= max(
                min_support, min_precision * newly_covered.sum()
            ):
                rules.append(rule)
                uncovered &= ~newly_covered
            else:
                failures += 1
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    mask: np.ndarray,
    margin: float,
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good example or no condition improves it."""
    rule: Rule = ()
    while is_bad[mask].any() and not is_bad[mask].all():
        candidates = (
            candidate
            for name in features
            for candidate in _candidate_conditions(
                name, features[name][mask], is_bad[mask], margin
            )
        )
        refinements = [
            (score, condition)
            for score, condition in candidates
            if not condition.holds(features)[mask].all()
        ]
        if not refinements:
            break
        _, condition = max(refinements, key=operator.itemgetter(0))
        rule, mask = (*rule, condition), mask & condition.holds(features)
    return rule


def _candidate_conditions(
    name: str, values: np.ndarray, is_bad: np.ndarray, margin: float
) -> Iterator[tuple[tuple, Condition]]:
    """Yield a feature's best condition in each direction, scored by FOIL gain, then by the gap around its threshold.

    Every example is first shifted toward the wrong side by ``margin`` standard deviations of the good examples.
    """
    offsets = margin * values[~is_bad].std() * np.where(is_bad, -1, 1)
    for above in (True, False):
        unique_values, inverse = np.unique(
            values + offsets if above else values - offsets, return_inverse=True
        )
        covered_counts, bad_counts = (
            np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
        )
        if above:
            covered_counts = len(values) - covered_counts
            bad_counts = is_bad.sum() - bad_counts
        gains = bad_counts * np.log(
            np.maximum(bad_counts, 1) / covered_counts / is_bad.mean()
        )
        if gains.max(initial=0) > 1e-9:
            low, high = unique_values[gains.argmax() :][:2].tolist()
            yield (gains.max(), (high - low) / np.ptp(unique_values)), Condition(
                name, above, _choose_threshold(low, high)
            )


def _choose_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if value < high and abs(value - midpoint) <= (high - low) / 4
        ),
        low,
    )


def _prune_rule(
    rule: Rule, features: Mapping[str, np.ndarray], is_bad: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of a rule that minimizes errors on the held-out examples."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return min(
        prefixes,
        key=lambda prefix: (_covers(prefix, features) != is_bad)[mask].sum(),
        default=(),
    )


def _covers(rule: Sequence[Condition], features: Mapping[str, Values]) -> Values:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))

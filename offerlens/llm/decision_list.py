"""Ordered if-then rules over numeric statistics, learned by sequential covering.

As in incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995), a rule is grown
on two thirds of the examples and pruned on the other third. What it covers is set aside, and the
next rule is learned from the rest. Each rule rejects; what no rule covers is accepted.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}


class Condition(NamedTuple):
    """A statistic compared with a threshold."""

    statistic: str
    sign: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """The outcome for an array of values, or the expression for a column of them."""
        return _COMPARISONS[self.sign](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.sign} {self.threshold:g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions of conditions, of which the first that holds rejects a row."""

    rules: tuple[Rule, ...]

    def first_match(self, statistics: Column) -> Column:
        """The text of the first rule that holds for a struct of statistics; null if none does."""
        chain = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            tests = (
                condition.holds(statistics[condition.statistic]) for condition in rule
            )
            chain = chain.when(
                reduce(operator.and_, tests), " and ".join(map(str, rule))
            )
        return chain


@dataclass(frozen=True)
class SequentialCovering:
    """The settings of the learner.

    Attributes:
        max_rules: The longest list.
        max_conditions: The longest rule.
        min_precision: The least share of bad examples among those that a rule covers, after adding
            one good and one bad example. That also turns down rules that rest on a few examples.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_precision: float = 0.75

    def fit(self, statistics: Statistics, is_bad: np.ndarray) -> DecisionList:
        """Learn from examples in random order. Without both kinds of them the list is empty."""
        rules, is_left = [], np.ones(len(is_bad), bool)
        for_pruning = np.arange(len(is_bad)) % 3 == 2
        while len(rules) < self.max_rules:
            grown = self._grow(statistics, is_bad, is_left & ~for_pruning)
            if not grown:
                break
            rule = self._prune(grown, statistics, is_bad, is_left & for_pruning)
            covered = is_left & _covers(rule, statistics)
            if _laplace_precision(is_bad[covered]) < self.min_precision:
                break
            rules.append(rule)
            is_left &= ~covered
        return DecisionList(tuple(rules))

    def _grow(
        self, statistics: Statistics, is_bad: np.ndarray, covered: np.ndarray
    ) -> Rule:
        """Add the condition with the highest FOIL gain until no good example is covered."""
        rule = ()
        while (
            len(rule) < self.max_conditions
            and 0 < is_bad[covered].sum() < covered.sum()
        ):
            choices = [
                _best_condition(name, sign, values[covered], is_bad[covered])
                for name, values in statistics.items()
                for sign in _COMPARISONS
            ]
            gain, _, condition = max(choices, key=lambda choice: choice[:2])
            if gain <= 0:
                break
            rule += (condition,)
            covered = covered & _covers(rule, statistics)
        return rule

    def _prune(
        self,
        rule: Rule,
        statistics: Statistics,
        is_bad: np.ndarray,
        held_out: np.ndarray,
    ) -> Rule:
        """The start of the rule that is worth most on held-out examples; the shortest at a tie.

        Covering more examples pays as long as they are bad more often than ``min_precision``.
        """
        worth = (is_bad - self.min_precision) * held_out
        starts = (rule[:length] for length in range(1, len(rule) + 1))
        return max(starts, key=lambda start: worth[_covers(start, statistics)].sum())


def _best_condition(
    name: str, sign: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """The gain, the relative width of the gap that breaks ties, and the condition itself."""
    order = np.argsort(-values if sign == ">" else values, kind="stable")
    values = values[order]
    n_bad = np.cumsum(is_bad[order])
    cuts = np.flatnonzero((values[1:] != values[:-1]) & (n_bad[:-1] > 0))
    if not len(cuts):
        return 0, 0, None
    gains = n_bad[cuts] * np.log2(n_bad[cuts] / (cuts + 1) / is_bad.mean())
    cut = cuts[gains.argmax()]
    low, high = sorted(values[cut : cut + 2].tolist())
    return (
        gains.max(),
        (high - low) / np.ptp(values),
        Condition(name, sign, _pick_threshold(low, high)),
    )


def _pick_threshold(low: float, high: float) -> float:
    """A short number in the middle half of a gap."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{n_digits}g}") for n_digits in range(1, 18))
    return next(value for value in rounded if abs(value - middle) <= (high - low) / 4)


def _covers(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.all(
        [condition.holds(statistics[condition.statistic]) for condition in rule], axis=0
    )


def _laplace_precision(is_bad: np.ndarray) -> float:
    return (is_bad.sum() + 1) / (len(is_bad) + 2)

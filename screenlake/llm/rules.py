"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a sample and run as columns."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHRINKAGE = 0.3


class Condition(NamedTuple):
    """That a statistic lies above a threshold, or that it does not."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Test the statistics, which may be a struct column or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of a row are the intercept plus the weights of the rules that apply to it."""

    intercept: float
    weights: dict[Rule, float]

    @property
    def statistics(self) -> list[str]:
        """The statistics that some rule needs."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def probability(self, statistics: Column) -> Column:
        """The model as a plain expression over a struct of statistics."""
        terms = [F.lit(self.intercept)] + [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """A sum whose expression stays shallow however many terms it has."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 30,
    depth: int = 3,
    min_penalty: float = 0.1,
    seed: int = 0,
) -> RuleEnsemble:
    """Take every path of some boosted trees as a rule, and keep those that the lasso weighs.

    The L1 penalty on the summed log-loss is the root of the number of rows times the noise that
    the trees leave, or times ``min_penalty``: about what a useless rule gains by chance. If the
    0/1 ``labels`` are all alike, or there are none, the model is their smoothed mean.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    paths, noise = _fit_boosted_trees(
        statistics, labels, prior, trees, depth, np.random.default_rng(seed)
    )
    by_rows: dict[bytes, Rule] = {}
    for rule in sorted(paths, key=len):
        by_rows.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(by_rows.values())
    design = np.array(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, statistics) for r in rules)]
    )
    penalty = max(noise, min_penalty) * len(labels) ** 0.5
    intercept, *weights = _fit_logistic_lasso(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _fit_boosted_trees(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    random: np.random.Generator,
) -> tuple[list[Rule], float]:
    """The path to each node of the trees, and the spread of the residuals that they leave.

    Each tree sees half of the rows and half of the statistics.
    """
    paths, log_odds = [], np.full(len(labels), prior)
    for _ in range(trees):
        odds = _sigmoid(log_odds)
        residuals = labels - odds
        curvatures = odds * (1 - odds)
        names = random.permutation(list(statistics))[
            : (len(statistics) + 1) // 2
        ].tolist()
        nodes = [((), np.flatnonzero(random.random(len(labels)) < 0.5))]
        while nodes:
            path, rows = nodes.pop()
            seen = {name: statistics[name][rows] for name in names}
            if len(path) < depth and (
                split := _find_best_split(seen, residuals[rows], curvatures[rows])
            ):
                for side in (split, split._replace(above=False)):
                    paths.append((*path, side))
                    nodes.append(((*path, side), rows[side.holds(seen)]))
            elif path:
                step = residuals[rows].sum() / (curvatures[rows].sum() + 1)
                log_odds[_evaluate_rule(path, statistics)] += _SHRINKAGE * step
    return paths, float(np.std(labels - _sigmoid(log_odds)))


def _find_best_split(
    statistics: dict[str, np.ndarray], residuals: np.ndarray, curvatures: np.ndarray
) -> Condition | None:
    """The threshold that lowers the loss most, halfway between two values; none if none does."""
    total, weight = residuals.sum(), curvatures.sum()
    best, best_gain = None, total**2 / (weight + 1)
    for name, values in statistics.items():
        levels, places = np.unique(values, return_inverse=True)
        below = np.bincount(places, residuals).cumsum()[:-1]
        below_weight = np.bincount(places, curvatures).cumsum()[:-1]
        gains = below**2 / (below_weight + 1) + (total - below) ** 2 / (
            weight - below_weight + 1
        )
        if gains.max(initial=0) > best_gain:
            cut = gains.argmax()
            best = Condition(name, True, float(levels[cut : cut + 2].mean()))
            best_gain = gains[cut]
    return best


def _fit_logistic_lasso(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Logistic weights under an L1 penalty, by coordinate descent; the first is not penalised.

    ``design`` has a row of flags per weight. Sweeps go over the weights that are off their
    optimum, until no slope is further from it than a hundredth of the penalty.
    """
    # Rows to which the same rules apply are fitted as one.
    patterns, groups = np.unique(
        np.packbits(design, axis=0), axis=1, return_inverse=True
    )
    sizes = np.bincount(groups)
    positives = np.bincount(groups, labels)
    members = [
        np.flatnonzero(flags) for flags in np.unpackbits(patterns, 0, len(design))
    ]
    weights = np.zeros(len(design))
    log_odds = np.zeros(len(sizes))
    penalties = np.append(0, np.full(len(design) - 1, penalty))
    while True:
        residuals = positives - sizes * _sigmoid(log_odds)
        slopes = np.array([residuals[rows].sum() for rows in members])
        excess = np.where(
            weights, abs(slopes - penalties * np.sign(weights)), abs(slopes) - penalties
        )
        if excess.max() <= 0.01 * penalty:
            return weights
        for index in np.tile(
            np.union1d(np.flatnonzero(weights), np.argsort(-excess)[:3]), 10
        ):
            rows = members[index]
            odds = _sigmoid(log_odds[rows])
            curvature = sizes[rows] @ (odds * (1 - odds)) + 1e-9
            free = (
                weights[index]
                + (positives[rows].sum() - sizes[rows] @ odds) / curvature
            )
            shrunk = np.sign(free) * max(abs(free) - penalties[index] / curvature, 0)
            # A Newton step on the log-loss is sure to lower it only if it is short.
            change = min(max(shrunk - weights[index], -1.0), 1.0)
            weights[index] += change
            log_odds[rows] += change

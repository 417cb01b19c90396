"""Sparse rule ensemble (RuleFit; Friedman and Popescu, 2008), fitted on a sample and evaluated as a Column.

Shallow gradient-boosted trees generate the candidate rules, one conjunction per root-to-node path. A logistic
regression with an L1 (lasso) penalty then fits their weights, shrinking most to zero.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHRINKAGE = 0.2
_MIN_LEAF_ROWS = 3
_NEWTON_STEPS = 12
_MAX_SWEEPS = 200
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above`` is set, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray] | Column):
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model whose log-odds are the intercept plus the weights of all matching rules. ``str`` lists the rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for a struct of features, using only built-in expressions."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.1,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, with an L1 strength of ``penalty / sqrt(n_rows)`` on the mean loss.

    If either class is missing, the model has no rules and predicts the smoothed positive rate (0.5 for empty input).
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that split the sample identically, keeping the shortest.
    unique_rules = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, prior, n_trees, max_depth, seed),
        key=len,
    ):
        mask = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(unique_rules.values())
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = lasso_logistic(
        design, labels, penalty / np.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, l1_strength: float
) -> np.ndarray:
    """Minimise mean log loss plus an L1 penalty by proximal Newton. The first weight (intercept) is not penalised."""
    design = design.astype(np.float32)
    penalties = np.append(0, np.full(design.shape[1] - 1, l1_strength))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights.astype(np.float32)
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights.astype(np.float32))
        gradient = (probs - labels).astype(np.float32) @ design / len(labels)
        hessian = (
            (design.T * np.maximum(probs * (1 - probs), 1e-4)) @ design / len(labels)
        )
        direction = (
            _run_coordinate_descent(
                weights, gradient.astype(float), hessian.astype(float), penalties
            )
            - weights
        )
        weights = min(
            (weights + step_size * direction for step_size in (1, 0.5, 0.1, 0)),
            key=objective,
        )
    return weights


def _run_coordinate_descent(
    initial: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on the penalised quadratic approximation around the ``initial`` weights."""
    weights = initial.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[index] * hessian[index, index] - gradient[index]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0)
                / hessian[index, index]
            )
            gradient = gradient + hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield candidate rules from boosted trees, each fitted to the residuals on a subsample of rows and features."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.permutation(list(features))[
            : -(-2 * len(features) // 3)
        ].tolist()
        nodes = [((), rng.permutation(len(labels))[: max(len(labels) // 2, 100)])]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _find_best_split(features, feature_names, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split:
                for condition in (split, split._replace(above=False)):
                    yield (*path, condition)
                    nodes.append(
                        ((*path, condition), rows[condition.holds(features)[rows]])
                    )
            elif path:
                logits[_evaluate_rule(path, features)] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_best_split(
    features: Mapping[str, np.ndarray],
    feature_names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the midpoint split with the highest second-order gain, or None if no split improves the loss."""
    best_split, best_gain = None, 1e-6
    for name in feature_names:
        order = rows[np.argsort(features[name][rows])]
        values = features[name][order]
        cum_resid = residuals[order].cumsum()
        cum_hess = hessians[order].cumsum()
        gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        cuts = np.flatnonzero(values[:-1] < values[1:])
        cuts = cuts[(cuts >= _MIN_LEAF_ROWS - 1) & (cuts < len(rows) - _MIN_LEAF_ROWS)]
        if (
            len(cuts)
            and gains[cut := cuts[gains[cuts].argmax()]] - gains[-1] > best_gain
        ):
            best_split = Condition(name, True, float(values[cut : cut + 2].mean()))
            best_gain = gains[cut] - gains[-1]
    return best_split


def _evaluate_rule(rule: Rule, features: Mapping[str, np.ndarray] | Column):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

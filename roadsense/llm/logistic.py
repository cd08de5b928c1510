"""Logistic regression on sets of hashed features, implemented with DataFrame expressions.

Spark sums the loss and its gradient over the examples. Only those sums, one per feature slot, are collected.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.expressions import nested_literal
from roadsense.primitives.frames import aggregate

# Reserved slots for summing the loss and the bias gradient in the same pass as the feature gradients.
_LOSS, _BIAS = -2, -1
_SCALE = "1 / sqrt(greatest(size(features), 1))"


@dataclass(frozen=True)
class LogisticModel:
    """Scores rows whose ``features`` are distinct indices into ``weights``, treated as an L2-normalized vector."""

    weights: Sequence[float]
    bias: float

    def margin(self) -> Column:
        def sum_weights(weights: Column) -> Column:
            return F.aggregate(
                "features", F.lit(0.0), lambda acc, feature: acc + weights[feature]
            )

        # Spark evaluates an in-memory table before constant folding, so the weights must be bound outside the loop.
        weight_sum = F.transform(
            nested_literal([list(self.weights)], "ARRAY<ARRAY<DOUBLE>>"), sum_weights
        )[0]
        return weight_sum * F.expr(_SCALE) + self.bias

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.margin()))


def fit_logistic(
    examples: DataFrame, n_features: int, l2_penalty: float, max_passes: int
) -> LogisticModel:
    """Fit a model by minimizing the mean log loss plus ``l2_penalty / 2`` times the squared norm of the parameters.

    ``examples`` is a materialized table of ``features`` and a 0/1 ``label``. If it is empty, all parameters are 0.
    """
    n_examples = max(examples.count(), 1)

    def build_model(parameters: np.ndarray) -> LogisticModel:
        return LogisticModel(parameters[:_BIAS].tolist(), float(parameters[_BIAS]))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        errors = examples.withColumn(
            "margin", build_model(parameters).margin()
        ).selectExpr(
            "features",
            f"{_SCALE} AS scale",
            "1 / (1 + exp(-margin)) - label AS error",
            "greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin AS loss",
        )
        terms = errors.selectExpr(
            "*", f"explode(concat(features, array({_LOSS}, {_BIAS}))) AS slot"
        )
        term_expr = f"CASE slot WHEN {_LOSS} THEN loss WHEN {_BIAS} THEN error ELSE error * scale END"
        # Decimal sums are order-independent, so the model does not depend on the partitioning.
        sums = dict(
            aggregate(
                terms, ["slot"], f"double(sum(CAST({term_expr} AS DECIMAL(18, 10))))"
            ).collect()
        )
        loss = sums.pop(_LOSS, 0.0)
        gradient = np.zeros(n_features + 1)
        gradient[list(sums)] = list(sums.values())
        return (
            loss / n_examples + l2_penalty / 2 * parameters @ parameters,
            gradient / n_examples + l2_penalty * parameters,
        )

    return build_model(
        minimize(loss_and_gradient, np.zeros(n_features + 1), max_passes)
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_evals: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a strictly convex ``objective`` using L-BFGS with backtracking, in at most ``max_evals`` evaluations."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    step_size = 1.0
    for _ in range(max_evals - 1):
        if np.linalg.norm(gradient) <= tolerance:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        if new_value > value + 1e-4 * gradient @ step:
            step_size /= 2
            continue
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step_size = 1.0
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply by the approximate inverse Hessian using the L-BFGS two-loop recursion (Nocedal, 1980)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector

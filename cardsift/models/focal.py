"""Linear fraud model that minimises the class-weighted focal loss (Lin et al., 2017).

Spark ML has no focal loss, so this module uses Newton's method. Each step is a single aggregation
that returns the loss, gradient and Hessian: a few dozen numbers regardless of the data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, least, lit, log1p, when

from cardsift.operators.ranking import FOCAL_GAMMA
from cardsift.operators.scoring import linear_margin
from cardsift.sources.scratch import materialize, scratch_scope

MAX_STEPS = 200
# Stop when a step's predicted improvement is below this fraction of the loss.
TOLERANCE = 1e-8
# With linearly separable classes the loss decreases indefinitely, so stop at this floor.
MIN_LOSS = 1e-12


@dataclass(frozen=True)
class FocalFit:
    """Fit result. ``weights`` has ``intercept`` and each feature, or is None if a class is absent."""

    n_rows: int
    weights: dict[str, float] | None = None
    loss: float | None = None
    n_steps: int | None = None


class _LossEvaluation(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def _weights_to_dict(weights: np.ndarray, features: Sequence[str]) -> dict[str, float]:
    return dict(zip(["intercept", *features], weights.tolist()))


def _build_objective(
    cells: DataFrame, features: Sequence[str], gamma: float
) -> Callable[[np.ndarray], _LossEvaluation]:
    """Build the loss function. ``cells`` needs a ``weight`` and a ``sign`` (1 for fraud, else -1)."""
    inputs = ["1", *features]
    margin, log_p, p, q = map(col, ("margin", "log_p", "p", "q"))
    # p is the predicted probability of the true class and q is 1 - p; both avoid overflow.
    stable_log_p = least(margin, lit(0.0)) - log1p(exp(-F.abs(margin)))
    probabilities = {"p": exp(log_p), "q": exp(log_p - margin)}
    focal_weight = col("weight") * F.pow(q, gamma)
    loss_and_derivatives = {
        "loss": -focal_weight * log_p,
        "slope": focal_weight * (gamma * p * log_p - q),
        "bend": focal_weight
        * p
        * (gamma * log_p * (q - gamma * p) + (2 * gamma + 1) * q),
    }
    upper_indices = np.triu_indices(len(inputs))
    agg_exprs = [
        F.sum("loss"),
        array(*(expr(f"sum(slope * sign * {value})") for value in inputs)),
        array(
            *(
                expr(f"sum(bend * {inputs[i]} * {inputs[j]})")
                for i, j in zip(*upper_indices)
            )
        ),
    ]

    def evaluate(weights: np.ndarray) -> _LossEvaluation:
        loss, gradient, upper_triangle = (
            cells.withColumn(
                "margin",
                col("sign") * linear_margin(_weights_to_dict(weights, features)),
            )
            .withColumn("log_p", stable_log_p)
            .withColumns(probabilities)
            .withColumns(loss_and_derivatives)
            .agg(*agg_exprs)
            .first()
        )
        hessian = np.empty((len(inputs), len(inputs)))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        return _LossEvaluation(loss, np.array(gradient), hessian)

    return evaluate


def _newton_step(current: _LossEvaluation) -> np.ndarray:
    """Compute a Newton step that is a descent direction even where the loss is flat or non-convex."""
    eigvals, eigvecs = np.linalg.eigh(current.curvature)
    eigvals = np.maximum(
        np.abs(eigvals), max(np.abs(eigvals).max() * 1e-12, np.finfo(float).tiny)
    )
    return -eigvecs @ (eigvecs.T @ current.gradient / eigvals)


def _should_continue(step: np.ndarray, current: _LossEvaluation) -> bool:
    return (
        current.loss > MIN_LOSS and -step @ current.gradient > TOLERANCE * current.loss
    )


def _minimize(
    objective: Callable[[np.ndarray], _LossEvaluation], size: int
) -> tuple[np.ndarray, float, int]:
    weights = np.zeros(size)
    current = objective(weights)
    step = _newton_step(current)
    n_steps = 0
    while _should_continue(step, current):
        if n_steps == MAX_STEPS:
            raise ArithmeticError(
                f"the focal loss has not converged after {n_steps} steps"
            )
        n_steps += 1
        proposed = objective(weights + step)
        if proposed.loss < current.loss:
            weights = weights + step
            current = proposed
            step = _newton_step(proposed)
        else:
            step = step / 2
    return weights, current.loss, n_steps


@scratch_scope()
def fit_focal(
    examples: DataFrame, features: Sequence[str], gamma: float = FOCAL_GAMMA
) -> FocalFit:
    """Fit a linear model to rows with a ``label`` and non-null features.

    Each class is weighted by the other class's frequency. Duplicate examples are aggregated first,
    so each step scans only distinct rows. Raises ``ArithmeticError`` if the fit does not converge.
    """
    example_counts = materialize(examples.groupBy("label", *features).count())
    count = col("count")
    is_fraud = col("label") == 1
    n_rows, n_frauds = example_counts.agg(
        F.sum(count), F.sum(when(is_fraud, count))
    ).first()
    if not n_frauds or n_frauds == n_rows:
        return FocalFit(n_rows or 0)
    class_weight = when(is_fraud, 1 - n_frauds / n_rows).otherwise(n_frauds / n_rows)
    weighted = example_counts.withColumns(
        {
            "weight": class_weight * count / n_rows,
            "sign": when(is_fraud, 1.0).otherwise(-1.0),
        }
    )
    weights, loss, n_steps = _minimize(
        _build_objective(weighted, features, gamma), len(features) + 1
    )
    return FocalFit(n_rows, _weights_to_dict(weights, features), loss, n_steps)

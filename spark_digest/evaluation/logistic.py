"""Exact logistic regression for a small number of features, detecting when no fit exists.

Spark ML stops near the optimum, and returns coefficients even where the likelihood has no unique
finite maximum. That is fine for prediction, but not for interpreting or reporting the coefficients.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-8

# Above this condition number the Hessian is treated as singular.
_MAX_CONDITION_NUMBER = 1e12


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    separates: bool


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str]
) -> list[float] | None:
    """Return the maximum likelihood intercept and coefficients for the boolean ``label``.

    Uses Newton's method with one aggregation per iteration, so ``examples`` should be checkpointed.
    It must not be empty. Returns None if the features are collinear or separate the labels, as the
    Hessian then becomes singular. Raises ``ArithmeticError`` if the iteration limit is reached.
    """
    coefficients = np.zeros(len(feature_cols) + 1)
    step = np.zeros_like(coefficients)
    best_value = -np.inf
    for _ in range(_MAX_ITERATIONS):
        likelihood = _compute_likelihood(examples, feature_cols, coefficients + step)
        if likelihood.value < best_value and not np.isclose(
            likelihood.value, best_value, rtol=1e-10
        ):
            step = step / 2
            continue
        if (
            likelihood.separates
            or np.linalg.cond(likelihood.curvature) > _MAX_CONDITION_NUMBER
        ):
            return None
        coefficients = coefficients + step
        best_value = likelihood.value
        step = np.linalg.solve(likelihood.curvature, likelihood.gradient)
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(coefficients))):
            return (coefficients + step).tolist()
    raise ArithmeticError(
        f"The logistic fit did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_likelihood(
    examples: DataFrame, feature_cols: Sequence[str], coefficients: np.ndarray
) -> _Likelihood:
    inputs = [F.lit(1.0), *(F.col(name) for name in feature_cols)]
    log_odds = sum(x * weight for x, weight in zip(inputs, coefficients.tolist()))
    sign = F.when(F.col("label"), 1.0).otherwise(-1.0)
    margin = F.col("margin")
    error_prob = 1 / (1 + F.exp(margin))
    variance = 1 / (2 + 2 * F.cosh(margin))
    [row] = (
        examples.withColumn("margin", sign * log_odds)
        .agg(
            F.sum(F.least(margin, F.lit(0.0)) - F.log1p(F.exp(-F.abs(margin)))).alias(
                "value"
            ),
            F.array(*(F.sum(sign * error_prob * x) for x in inputs)).alias("gradient"),
            F.array(*(F.sum(variance * x * y) for x in inputs for y in inputs)).alias(
                "curvature"
            ),
            (F.min(margin) > 0).alias("separates"),
        )
        .collect()
    )
    curvature = np.reshape(row.curvature, (len(inputs), len(inputs)))
    return _Likelihood(row.value, np.array(row.gradient), curvature, row.separates)

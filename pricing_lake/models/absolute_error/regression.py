"""Median regression by iteratively reweighted least squares (Schlossmacher, 1973)."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricing_lake.functions.values import double_sql, is_finite
from pricing_lake.models.preparation import Preprocessor
from pricing_lake.models.scoring import prepared_sql
from pricing_lake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Absolute residuals are floored at this fraction of the MAE to keep the weights finite.
_SMOOTHING = 1e-4
# IRLS takes small steps. Scaling them by a factor below 2 still reduces the loss, in fewer passes.
_OVER_RELAXATION = 1.7


@dataclass(frozen=True)
class MedianFit:
    """A linear fit in the original input units, with its MAE over ``num_rows`` rows."""

    intercept: float
    weights: dict[str, float]
    num_rows: int
    mae: float


def fit_median_regression(
    df: DataFrame,
    inputs: Sequence[str],
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> MedianFit:
    """Regress price on numeric ``inputs`` by minimizing absolute error.

    Missing values are imputed with the mean, and duplicate rows are aggregated into counts up
    front. Each iteration then runs one aggregation that builds the normal equations, weighted by
    the inverse of the previous iteration's absolute residuals. Iteration stops when the relative
    improvement in MAE falls below ``tolerance``.
    """
    priced_df = df.filter(is_finite("price"))
    model_inputs = Preprocessor.fit(priced_df, inputs).inputs
    terms = [
        f"{term} AS x{n}"
        for n, term in enumerate(["1D", *map(prepared_sql, model_inputs)])
    ]
    counts_df = (
        priced_df.groupBy(*inputs, "price").count().selectExpr(*terms, "price", "count")
    )
    points_df = materialize(counts_df, "median-points")
    best = _run_irls(points_df, 1 + len(model_inputs), tolerance, max_iterations)

    intercept, *scaled_weights = best.coefficients.tolist()
    weights = {
        item.feature: weight / item.spread
        for item, weight in zip(model_inputs, scaled_weights)
    }
    intercept -= sum(weights[item.feature] * item.centre for item in model_inputs)
    return MedianFit(
        intercept, dict.fromkeys(inputs, 0.0) | weights, best.num_rows, best.mae
    )


class _IterationResult(NamedTuple):
    """The evaluated coefficients, their MAE, and the coefficients proposed for the next step."""

    coefficients: np.ndarray
    num_rows: int
    mae: float
    proposal: np.ndarray


def _run_irls(
    points_df: DataFrame, num_terms: int, tolerance: float, max_iterations: int
) -> _IterationResult:
    """Start from the least-squares fit and reweight until the MAE converges."""
    least_squares = _irls_step(points_df, np.zeros(num_terms), floor=None)
    if least_squares.mae == 0:
        return least_squares
    best = _irls_step(points_df, least_squares.proposal, _SMOOTHING * least_squares.mae)
    for _ in range(max_iterations):
        if best.mae == 0:
            return best
        over_relaxed = best.coefficients + _OVER_RELAXATION * (
            best.proposal - best.coefficients
        )
        result = _irls_step(points_df, over_relaxed, _SMOOTHING * best.mae)
        if result.mae > best.mae * (1 - tolerance):
            return result if result.mae < best.mae else best
        best = result
    logger.warning(
        "the median regression had not settled after %d steps", max_iterations
    )
    return best


def _irls_step(
    points_df: DataFrame, coefficients: np.ndarray, floor: float | None
) -> _IterationResult:
    """Run one IRLS iteration. If the residual ``floor`` is None, all rows are weighted equally."""
    num_terms = len(coefficients)
    *betas, floor_sql = _parameters_sql([*coefficients, floor or 0.0])
    fitted_sql = " + ".join(f"{beta} * x{n}" for n, beta in enumerate(betas))
    weight_sql = "count" if floor is None else f"count / greatest(error, {floor_sql})"
    upper_indices = np.triu_indices(num_terms)
    gram_sql = ", ".join(f"sum(weight * x{i} * x{j})" for i, j in zip(*upper_indices))
    target_sql = ", ".join(f"sum(weight * x{i} * price)" for i in range(num_terms))
    num_rows, total_error, gram_sums, target_sums = (
        points_df.selectExpr(
            "*", f"abs(price - ({fitted_sql})) AS error", f"{weight_sql} AS weight"
        )
        .selectExpr(
            "sum(count)",
            "sum(count * error)",
            f"array({gram_sql})",
            f"array({target_sql})",
        )
        .first()
    )
    if not num_rows:
        raise ValueError("there are no rows with a price")
    gram = np.zeros((num_terms, num_terms))
    gram[upper_indices] = gram.T[upper_indices] = gram_sums
    proposal = np.linalg.lstsq(gram, target_sums)[0]
    return _IterationResult(coefficients, num_rows, total_error / num_rows, proposal)


def _parameters_sql(values: Sequence[float]) -> list[str]:
    """Build SQL for per-iteration values so that Spark can reuse its generated code.

    Codegen inlines numeric literals but passes array literals as data. The index references x0,
    which is always 1, to prevent the optimizer from constant-folding the lookup.
    """
    array_sql = f"array({', '.join(map(double_sql, values))})"
    return [
        f"element_at({array_sql}, int(x0) + {position})"
        for position in range(len(values))
    ]

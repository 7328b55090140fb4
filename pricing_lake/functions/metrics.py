"""Regression metrics as aggregate expressions, computable in a single pass for any grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("mse", "rmse", "mae", "r2_score")


def regression_metrics(
    label_col: str = "price", prediction_col: str = "prediction"
) -> list[Column]:
    """Return ``num_rows`` and the ``METRIC_NAMES`` metrics; r2_score is null for constant labels."""
    error = F.col(label_col) - F.col(prediction_col)
    mse = F.avg(error * error)
    labels_vary = F.min(label_col) < F.max(label_col)
    return [
        F.count("*").alias("num_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(labels_vary, 1 - F.try_divide(mse, F.var_pop(label_col))).alias(
            "r2_score"
        ),
    ]


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x = F.expr(f"nvl2({y_col}, {x_col}, NULL)")
    y = F.expr(f"nvl2({x_col}, {y_col}, NULL)")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )

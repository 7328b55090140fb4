"""Exact Shapley values for a model's raw features.

The value of a feature coalition is the mean prediction over the background rows, with the
coalition's features set to the example's values (Lundberg and Lee, 2017). Trees and linear terms
have a closed-form solution (Lundberg et al., 2020), so there is no sampling and no cross join of
examples with background rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricing_lake.functions.metrics import correlation
from pricing_lake.functions.values import (
    array_with_zero_tolerance,
    double_sql,
    finite_sql,
)
from pricing_lake.models.price_model import LEAF, Columns, PriceModel, Tree, preprocess
from pricing_lake.models.scoring import (
    to_list_array,
    linear_term_sql,
    apply_arrow_udf,
    require_features,
)
from pricing_lake.schemas import FEATURES
from pricing_lake.sources.scratch import materialize

# Cap the background sample because it is serialized with every task.
MAX_BACKGROUND_ROWS = 10_000

EXAMPLES_PER_TASK = 20_000


def shapley_values(
    model: PriceModel,
    examples_df: DataFrame,
    background_df: DataFrame,
    key: str = "id",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per example and feature, with shapley_value, prediction and base_value.

    An example's Shapley values sum to its prediction minus the base value, which is the mean
    prediction over the background sample. The number of examples is not limited.
    """
    return _shapley_with_feature_values(
        model, examples_df, background_df, key, features
    ).drop("feature_value")


def summarize_effects(
    model: PriceModel,
    examples_df: DataFrame,
    background_df: DataFrame,
    key: str = "id",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return each feature's importance, rank, effect range and effect direction.

    ``value_correlation`` is positive if higher values of the feature raise the prediction. It is
    null for string features, and when the feature values or their effects are constant.
    """
    return rank_features(
        _shapley_with_feature_values(model, examples_df, background_df, key, features),
        F.min("shapley_value").alias("min_effect"),
        F.max("shapley_value").alias("max_effect"),
        correlation("feature_value", "shapley_value").alias("value_correlation"),
    )


def rank_features(shapley_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Rank features by mean absolute Shapley value, where rank 1 is the most important."""
    mean_abs_shapley = F.avg(F.abs("shapley_value")).alias("importance")
    importance_df = shapley_df.groupBy("feature").agg(mean_abs_shapley, *aggregates)
    # An unpartitioned window is safe here because there is only one row per feature.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return importance_df.withColumn("importance_rank", rank.cast("bigint"))


def linear_shapley_values(
    model: PriceModel,
    df: DataFrame,
    key: str = "id",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute a linear model's Shapley values for each row, as ``phi_<feature>`` columns.

    All of ``df`` is used as the background. A feature's Shapley value is its linear term minus
    that term's mean, so a single aggregation summarizes a background of any size.
    """
    if model.trees:
        raise ValueError(
            "the model has trees; use shapley_values with a background sample"
        )
    require_features(model.inputs, df)
    terms_df = df.selectExpr(
        key, *(f"{linear_term_sql(model, n)} AS {n}" for n in features)
    )
    means = terms_df.selectExpr(*(f"nvl(avg({name}), 0D)" for name in features)).first()
    centered_exprs = (
        f"{name} - {double_sql(mean)}" for name, mean in zip(features, means)
    )
    return terms_df.withColumn(
        "_values", array_with_zero_tolerance(centered_exprs)
    ).selectExpr(
        key,
        f"{' + '.join([double_sql(model.intercept), *features])} AS prediction",
        f"{double_sql(model.intercept + sum(means))} AS base_value",
        *(f"_values[{i}] AS phi_{name}" for i, name in enumerate(features)),
    )


def _shapley_with_feature_values(
    model: PriceModel,
    examples_df: DataFrame,
    background_df: DataFrame,
    key: str,
    features: Sequence[str],
) -> DataFrame:
    """Return :func:`shapley_values` rows plus ``feature_value`` for numeric and boolean features."""
    require_features(model.inputs, examples_df)
    require_features(model.inputs, background_df)
    model = model.pruned()
    sample = background_df.select(*features).limit(MAX_BACKGROUND_ROWS + 1).toArrow()
    if not 0 < sample.num_rows <= MAX_BACKGROUND_ROWS:
        raise ValueError(f"the background must have 1 to {MAX_BACKGROUND_ROWS} rows")
    background_columns = {name: sample[name].combine_chunks() for name in features}
    feature_indices = np.array(
        [features.index(model_input.feature) for model_input in model.inputs]
    )

    def explain_batch(columns: Columns) -> pa.Array:
        x_examples = preprocess(model.inputs, columns)
        x_background = preprocess(model.inputs, background_columns)
        phi = np.zeros((len(features), x_examples.shape[1]))
        for tree in model.trees:
            _add_tree_shapley_values(
                phi, tree, feature_indices, x_examples, x_background
            )
        phi /= max(len(model.trees), 1)
        for model_input, feature_idx, x, z in zip(
            model.inputs, feature_indices, x_examples, x_background
        ):
            if model_input.weight:
                phi[feature_idx] += model_input.weight * (x - z.mean())
        return to_list_array(np.column_stack([model.predict(columns), phi.T]))

    # Explaining a row costs far more than materializing and shuffling it, so use all cores.
    materialized_df = materialize(examples_df.select(key, *features), "examples")
    num_examples = materialized_df.count()
    num_cores = examples_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1, min(num_examples, num_cores), math.ceil(num_examples / EXAMPLES_PER_TASK)
    )
    repartitioned_df = materialized_df.repartition(num_tasks, key)
    dtypes = dict(repartitioned_df.dtypes)
    numeric_exprs = [
        "double(NULL)" if dtypes[name] == "string" else finite_sql(name)
        for name in features
    ]
    return (
        repartitioned_df.withColumn(
            "result", apply_arrow_udf(explain_batch, "array<double>", model.features)
        )
        .withColumn("numbers", F.expr(f"array({', '.join(numeric_exprs)})"))
        .select("*", F.posexplode(F.lit(list(features))).alias("position", "feature"))
        .selectExpr(
            key,
            "feature",
            "result[position + 1] AS shapley_value",
            "result[0] AS prediction",
            f"{double_sql(model.predict(background_columns).mean())} AS base_value",
            "numbers[position] AS feature_value",
        )
    )


class _PathGroups(NamedTuple):
    """Rows grouped by the features on which they fail a tree path's split conditions."""

    of_row: np.ndarray
    blocked_by: np.ndarray
    sizes: np.ndarray

    @classmethod
    def at_root(cls, num_rows: int, num_features: int) -> _PathGroups:
        return cls(
            np.zeros(num_rows, np.intp),
            np.zeros((1, num_features)),
            np.array([num_rows]),
        )

    def split(
        self, feature_idx: int, goes_right: np.ndarray
    ) -> tuple[_PathGroups, _PathGroups]:
        """Return the row groups for the paths to a node's left and right children."""
        subgroup_ids = 2 * self.of_row + goes_right
        sizes = np.bincount(subgroup_ids)
        nonempty = np.flatnonzero(sizes)
        group_ids = (np.cumsum(sizes > 0) - 1).take(subgroup_ids)
        left = self.blocked_by[nonempty // 2]
        right = self.blocked_by[nonempty // 2]
        left[nonempty % 2 == 1, feature_idx] = 1
        right[nonempty % 2 == 0, feature_idx] = 1
        return _PathGroups(group_ids, left, sizes[nonempty]), _PathGroups(
            group_ids, right, sizes[nonempty]
        )


def _add_tree_shapley_values(
    phi: np.ndarray,
    tree: Tree,
    feature_indices: np.ndarray,
    x_examples: np.ndarray,
    x_background: np.ndarray,
) -> None:
    """Add one tree's Shapley values to ``phi`` in place, given preprocessed input matrices.

    A hybrid of an example and a background row reaches a leaf if it takes from the example all
    ``a`` features on which the background row fails the path's splits, and none of the ``b`` on
    which the example fails them. Each of the former contributes ``(a-1)! b! / (a+b)!`` of the
    leaf's value; the latter contribute negatively, with ``a`` and ``b`` swapped.
    """
    num_features = len(phi)
    counts = range(num_features + 1)
    weights = np.array(
        [[a and 1 / (a * math.comb(a + b, a)) for b in counts] for a in counts]
    )
    root_groups = (
        _PathGroups.at_root(x.shape[1], num_features)
        for x in (x_examples, x_background)
    )
    stack = [(0, set(), *root_groups)]
    while stack:
        node, path, example_groups, background_groups = stack.pop()
        input_pos = tree.input_pos[node]
        if input_pos != LEAF:
            feature_idx = feature_indices[input_pos]
            threshold = tree.threshold[node]
            stack += zip(
                tree.children[node],
                [path | {feature_idx}] * 2,
                example_groups.split(feature_idx, x_examples[input_pos] > threshold),
                background_groups.split(
                    feature_idx, x_background[input_pos] > threshold
                ),
            )
            continue
        path_features = sorted(path)
        neg_mask = example_groups.blocked_by[:, path_features]
        pos_mask = background_groups.blocked_by[:, path_features]
        a, b = (
            pos_mask.sum(axis=1).astype(int),
            neg_mask.sum(axis=1).astype(int)[:, None],
        )
        pair_values = (
            (neg_mask @ pos_mask.T == 0)
            * background_groups.sizes
            * (tree.value[node] / x_background.shape[1])
        )
        pos_contribs = (pair_values * weights[a, b]) @ pos_mask
        neg_contribs = (pair_values * weights[b, a]).sum(
            axis=1, keepdims=True
        ) * neg_mask
        for feature_idx, group_contribs in zip(
            path_features, (pos_contribs - neg_contribs).T
        ):
            phi[feature_idx] += group_contribs.take(example_groups.of_row)

"""Model families. Each is trained on the cluster with MLlib and converted to a PriceModel."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from typing import ClassVar, Protocol

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.models.preparation import Preprocessor
from pricing_lake.models.price_model import PriceModel, Tree

# Tuned hyperparameters for the random forest price model.
FEATURE_FRACTION = 0.5592881260127998
MIN_LEAF_ROWS = 5
MODEL_SEED = 56176716

_TREE_LINE = re.compile(
    r"(?P<tree>Tree \d+)|If \(feature (?P<input>\d+) <= (?P<threshold>\S+)\)"
    r"|(?P<otherwise>Else)|Predict: (?P<value>\S+)"
)


class Learner(Protocol):
    """A model family and its hyperparameters."""

    run_name: ClassVar[str]

    def params(self) -> dict[str, object]:
        """Return the parameters that must be logged to reproduce a run."""

    def fit(self, train_df: DataFrame, preprocessor: Preprocessor) -> PriceModel:
        """Train on the ``label`` column and the ``features`` vector built by ``preprocessor``."""


@dataclass(frozen=True)
class RandomForest:
    """A random forest without bootstrapping; trees differ through per-split feature sampling."""

    run_name: ClassVar[str] = "random_forest_regressor"

    num_trees: int = 20
    max_depth: int = 10
    max_features: float = FEATURE_FRACTION
    min_samples_leaf: int = MIN_LEAF_ROWS
    max_bins: int = 32
    seed: int = MODEL_SEED

    def params(self) -> dict[str, object]:
        derived = {"min_samples_split": 2 * self.min_samples_leaf}
        return {
            "criterion": "squared_error",
            "bootstrap": False,
            **derived,
            **asdict(self),
        }

    def fit(self, train_df: DataFrame, preprocessor: Preprocessor) -> PriceModel:
        rf_model = RandomForestRegressor(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=repr(float(self.max_features)),
            minInstancesPerNode=self.min_samples_leaf,
            maxBins=self.max_bins,
            bootstrap=False,
            seed=self.seed,
        ).fit(train_df)
        return PriceModel(preprocessor.inputs, extract_trees(rf_model))


PRICE_FOREST = RandomForest()


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees with squared error loss."""

    run_name: ClassVar[str] = "boosted_trees_regressor"

    num_trees: int = 12
    max_depth: int = 4
    step_size: float = 0.4
    min_samples_leaf: int = MIN_LEAF_ROWS
    seed: int = MODEL_SEED

    def params(self) -> dict[str, object]:
        return {"loss": "squared_error", **asdict(self)}

    def fit(self, train_df: DataFrame, preprocessor: Preprocessor) -> PriceModel:
        gbt_model = GBTRegressor(
            maxIter=self.num_trees,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            minInstancesPerNode=self.min_samples_leaf,
            seed=self.seed,
        ).fit(train_df)
        # PriceModel averages its trees, so rescale the leaf values to get the weighted sum.
        trees = extract_trees(gbt_model)
        weighted_trees = [
            replace(tree, value=tree.value * weight * len(trees))
            for tree, weight in zip(trees, gbt_model.treeWeights)
        ]
        return PriceModel(preprocessor.inputs, weighted_trees)


@dataclass(frozen=True)
class Ridge:
    """Ridge regression, minimizing mean squared error plus ``penalty * sum(weight ** 2)``.

    The "normal" solver is exact but supports at most 4,096 inputs; "l-bfgs" has no such limit.
    """

    run_name: ClassVar[str] = "ridge_regressor"

    penalty: float = 0.1
    solver: str = "normal"

    def params(self) -> dict[str, object]:
        return asdict(self)

    def fit(self, train_df: DataFrame, preprocessor: Preprocessor) -> PriceModel:
        # MLlib divides its L2 penalty by the label's standard deviation, so multiply to compensate.
        label_stddev = train_df.agg(F.stddev_pop("label")).first()[0]
        lr_model = LinearRegression(
            regParam=self.penalty * label_stddev,
            standardization=False,
            solver=self.solver,
        ).fit(train_df)
        weights = lr_model.coefficients.toArray().tolist()
        inputs = [
            replace(item, weight=w) for item, w in zip(preprocessor.inputs, weights)
        ]
        return PriceModel(inputs, intercept=lr_model.intercept)


def learner_from_params(run_name: str, params: Mapping[str, str]) -> Learner:
    """Rebuild a learner from its ``run_name`` and the parameters that a run logged as strings."""
    cls = {cls.run_name: cls for cls in (RandomForest, BoostedTrees, Ridge)}[run_name]
    return cls(
        **{field.name: type(field.default)(params[field.name]) for field in fields(cls)}
    )


def extract_trees(
    ensemble: RandomForestRegressionModel | GBTRegressionModel,
) -> list[Tree]:
    """Parse the trees of an MLlib ensemble from its debug string.

    PySpark exposes the nodes only in this string, which lists them depth-first at full precision.
    """
    trees, parent_stack = [], []
    for match in _TREE_LINE.finditer(ensemble.toDebugString):
        if match["tree"]:
            trees.append(nodes := [])
        elif match["input"]:
            split = {
                "input_pos": int(match["input"]),
                "threshold": float(match["threshold"]),
            }
            nodes.append({**split, "left_pos": len(nodes) + 1})
            parent_stack.append(nodes[-1])
        elif match["otherwise"]:
            parent_stack.pop()["right_pos"] = len(nodes)
        else:
            nodes.append({"leaf_value": float(match["value"])})
    if sum(map(len, trees)) != ensemble.totalNumNodes:
        raise RuntimeError("this Spark version describes its trees in an unknown form")
    return [Tree.from_nodes(nodes) for nodes in trees]

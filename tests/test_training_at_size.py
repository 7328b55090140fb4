"""Training at scale: identical models with lower memory use, regardless of task order."""

import threading

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pricing_lake.models import trials
from pricing_lake.models.learners import RandomForest, Ridge
from pricing_lake.models.preparation import Preprocessor
from pricing_lake.models.price_model import PriceModel

FEATURES = ("beds", "area", "kind")
FOREST = RandomForest(num_trees=2, max_depth=4)


@pytest.fixture(scope="module")
def homes(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "double(nullif(id % 7, 0)) AS beds",
        "pmod(hash(id), 9973) / 7D AS area",
        "nullif(string(id % 5), '0') AS kind",
    )
    price = F.expr("rint(nvl(beds, 2) * 30 + area / 10 + id % 5 * 9 + id % 13)")
    return trials.labelled(df.withColumn("price", price))


def test_grouping_similar_rows_does_not_change_forest(homes, monkeypatch):
    monkeypatch.setattr(trials, "MIN_GROUPED_ROWS", 0)
    with trials.training_data(homes, features=FEATURES, num_partitions=3) as data:
        baseline_df = data.preparation.with_vector(
            trials.filter_train_split(data.rows), "inputs"
        ).select(
            array_to_vector("inputs").alias("features"), F.col("price").alias("label")
        )
        for actual, expected in zip(
            data.matrix.take(100), baseline_df.take(100), strict=True
        ):
            assert np.array_equal(actual.features.values, expected.features.values)
        assert (
            data.fit(FOREST).to_record()
            == FOREST.fit(baseline_df, data.preparation).to_record()
        )


def test_large_cross_validation_fits_folds_sequentially_without_caching_vectors(
    homes, monkeypatch
):
    monkeypatch.setattr(trials, "ROWS_PER_PARTITION", 1000)
    fit_calls = []

    class SpyRidge(Ridge):
        def fit(self, matrix, preparation):
            fit_calls.append((threading.get_ident(), matrix.is_cached))
            return PriceModel([])

    trials.cross_validate(homes, SpyRidge(), features=FEATURES)
    assert fit_calls == [(fit_calls[0][0], False)] * 4


def test_preprocessor_is_independent_of_partition_order(spark):
    def fit_preprocessor(values):
        df = spark.range(0, 3, 1, 3).select(
            F.lit(values)[F.col("id").cast("int")].alias("x")
        )
        return Preprocessor.fit(df, ["x"])

    assert fit_preprocessor([0.1, 0.2, 0.3]) == fit_preprocessor([0.3, 0.2, 0.1])


@pytest.mark.parametrize("divisor", [100, 7])
def test_forest_is_independent_of_price_summation_order(spark, divisor):
    def fit_forest(*range_args):
        df = spark.range(*range_args, 2).selectExpr(
            "id % 3 = 0 AS instant",
            "string(id % 5) AS kind",
            f"pmod(hash(id), 30000) / {divisor}D AS price",
            "'train' AS split",
        )
        return (
            trials.TrainingData.of(df, ("instant", "kind"), 2).fit(FOREST).to_record()
        )

    assert fit_forest(0, 600, 1) == fit_forest(599, -1, -1)

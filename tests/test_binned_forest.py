"""Tests that a forest trained on binned rows matches the MLlib fit on their feature vectors."""

import pytest

from pricing_lake.models import trials
from pricing_lake.models.forest import bins, growth
from pricing_lake.models.learners import RandomForest

FEATURES = ("instant", "beds", "area", "floors", "kind")


@pytest.mark.parametrize(
    ("num_rows", "forest"),
    [
        (
            16_000,
            RandomForest(
                num_trees=6, max_depth=4, max_features=0.3, min_samples_leaf=20
            ),
        ),
        (
            30,
            RandomForest(
                num_trees=2, max_depth=3, max_features=1.0, min_samples_leaf=1
            ),
        ),
    ],
)
def test_binned_forest_matches_mllib_without_building_vectors(
    spark, monkeypatch, num_rows, forest
):
    listings_df = spark.range(num_rows).selectExpr(
        "id",
        "nullif(id % 3, 2) = 0 AS instant",
        "double(nullif(id % 7, 0)) AS beds",
        "if(id % 11 = 0, double('NaN'), pmod(hash(id), 9973) / 7D) AS area",
        "1D AS floors",
        "nullif(string(id % 5), '0') AS kind",
        "id % 7 * 30 + id % 5 * 9 + id % 3 * 20 + id % 13 / 4D - 50 AS price",
    )
    with trials.training_data(
        trials.labelled(listings_df), features=FEATURES, num_partitions=2
    ) as data:
        expected = data.fit(forest).to_record()
        monkeypatch.setattr(trials, "MIN_GROUPED_ROWS", 0)
        monkeypatch.setattr(bins, "BLOCK_ROWS", 1000)
        monkeypatch.setattr(growth, "MAX_SUMS_PER_JOB", 1500)
        monkeypatch.setattr(growth, "MAX_NODES_PER_TREE", 5)
        monkeypatch.delattr(trials, "matrix_of")
        assert data.fit(forest).to_record() == expected

"""Running multiple trials on the same training data."""

import pytest

from pricing_lake.models import trials
from pricing_lake.models.learners import RandomForest


def test_single_scoring_pass_matches_individual_trial_metrics(spark, monkeypatch):
    homes = spark.range(200).selectExpr(
        "id", "double(id % 9) AS beds", "id % 9 * 10D AS price"
    )
    forests = [RandomForest(num_trees=1, max_depth=depth) for depth in (1, 2)]
    with trials.training_data(
        trials.labelled(homes), features=["beds"], num_partitions=2
    ) as data:
        expected_metrics = [
            pytest.approx(data.trial(forest).metrics) for forest in forests
        ]
        monkeypatch.delattr(trials, "prediction")
        assert [run.metrics for run in data.trials(forests)] == expected_metrics

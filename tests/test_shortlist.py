"""Prefiltering in a single pass leaves an explanation's example and background samples unchanged."""

import pytest

from pricing_lake.models.tracking import Experiment, Run
from pricing_lake.models.trials import labelled
from pricing_lake.operators.sampling import draw, prefilter_sample_candidates
from pricing_lake.plans import training
from pricing_lake.plans.silver import to_silver
from pricing_lake.sources.commits import utc_now
from tests.builders import make_guest_count_model, listing, listings


def test_explain_run_ranks_only_prefiltered_candidates(spark, lake, monkeypatch):
    records = (listing(key, accommodates=float(key % 9)) for key in range(8000))
    df = labelled(to_silver(listings(spark, *records)))
    samples = training.sample_examples(df), training.sample_background(df)
    expected = training.shapley_values(make_guest_count_model(), *samples).collect()
    candidate_counts = []

    def spy_draw(candidates_df, size):
        candidate_counts.append(candidates_df.count())
        return draw(candidates_df, size)

    monkeypatch.setattr(training, "draw", spy_draw)
    run = Run(
        name="guests", params={}, started_at=utc_now(), model=make_guest_count_model()
    )
    shapley_df = training.explain_run(Experiment(lake), run, df)
    assert sorted(shapley_df.collect()) == sorted(expected)
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 4000


@pytest.mark.parametrize(("every", "is_whole"), [(4, False), (1000, True)])
def test_prefilter_preserves_samples_with_null_keys_and_rare_groups(
    spark, every, is_whole
):
    group_expr = f"if(id % {every} = 0, 'few', 'many') AS side"
    full_df = spark.range(5000).selectExpr("nullif(id, 7) AS id", group_expr)
    sizes = {"few": 4, "many": 6}
    candidates_df = prefilter_sample_candidates(full_df, "side", sizes)
    assert (candidates_df.count() == 5000) == is_whole
    for group, size in sizes.items():
        actual_df, expected_df = (
            draw(df.filter(df.side == group), size) for df in (candidates_df, full_df)
        )
        assert actual_df.collect() == expected_df.collect()

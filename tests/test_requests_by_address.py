"""Requests with an unresolvable model URI do not trigger a separate lookup."""

import pytest

from pricing_lake.models.registry import ModelCatalog
from pricing_lake.plans.evaluation import score_by_model_uri
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import MODEL_VERSIONS, SAVED_MODELS
from pricing_lake.sources.inputs import from_records
from pricing_lake.sources.scratch import materialize
from tests.builders import make_df, make_guest_count_model, listing, listings
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(("saved", "answer"), [("a", ("a", 50.0)), ("b", (None, None))])
def test_reading_predictions_does_not_rescan_listings_or_requests(spark, saved, answer):
    models_df = from_records(
        spark, [{"run_id": saved, **make_guest_count_model().to_record()}], SAVED_MODELS
    )
    catalog = ModelCatalog(from_records(spark, [], MODEL_VERSIONS), models_df)
    silver_df = materialize(to_silver(listings(spark, listing(1))), "silver")
    request_rows = [*[(1, 1, "runs:/a/model")] * 2, (2, 1, "nowhere"), (3, None, None)]
    schema = "request_id bigint, listing_id bigint, model_uri string"
    requests_df = materialize(make_df(spark, schema, *request_rows), "requests")
    scored_df = score_by_model_uri(catalog, silver_df, requests_df)
    assert not set(scored_df.inputFiles()) & {
        *silver_df.inputFiles(),
        *requests_df.inputFiles(),
    }
    expected = [(1, True, *answer), (2, True, None, None), (3, False, None, None)]
    assert_same_rows(
        scored_df.select("request_id", "found", "run_id", "prediction"), expected
    )

"""Tests for the model registry and the feature store."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest

from pricing_lake.models import registry as registry_module
from pricing_lake.models.feature_store import FeatureLookup, FeatureStore, make_lookups
from pricing_lake.models.learners import Ridge
from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.registry import ModelNotFoundError, ModelRegistry
from pricing_lake.models.tracking import Experiment, Run
from pricing_lake.operators.keys import KeyViolationError
from pricing_lake.plans import registrations
from pricing_lake.plans.evaluation import score_by_model_uri
from pricing_lake.plans.features import score_keys
from pricing_lake.plans.silver import to_silver
from pricing_lake.plans.training import register_and_promote, retrain_and_promote
from pricing_lake.schemas import PRICE_LABELS, REGISTRY_EVENTS
from pricing_lake.sources.lake import Lake
from tests.builders import (
    day,
    make_df,
    make_guest_count_model,
    listing,
    listings,
    physical_plan,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def registry(lake):
    return ModelRegistry(lake)


def log_runs(lake, *models, **run_kwargs):
    runs = [Run("by_hand", {}, day(1), model=model, **run_kwargs) for model in models]
    Experiment(lake).log(*runs)
    return runs


def constant(price):
    return PriceModel([], intercept=float(price))


def log_models_for_runs(lake, *run_ids):
    runs = [
        Run("by_hand", {}, day(1), model=constant(1), run_id=run_id)
        for run_id in run_ids
    ]
    Experiment(lake).log(*runs)


def test_stage_uri_resolves_to_latest_version_in_stage(lake, registry):
    runs = log_runs(lake, *map(constant, (1, 2, 3)))
    assert [register_and_promote(registry, "prices", run) for run in runs] == [1, 2, 3]
    registry.transition("prices", 3, "ARCHIVED")
    expected = {
        "models:/prices/Production": 2,
        "models:/prices/001": 1,
        runs[2].model_uri: 3,
    }
    assert {uri: registry.load(uri).model.intercept for uri in expected} == expected
    for bad_uri in (
        "models:/prices/staging",
        "models:/Prices/1",
        "runs:/x/model",
        "prices",
        "",
    ):
        with pytest.raises(ModelNotFoundError):
            registry.load(bad_uri)


def test_invalid_calls_leave_registry_unchanged(lake, registry):
    with pytest.raises(ModelNotFoundError):
        registry.load("models:/prices/1")
    log_models_for_runs(lake, "some-run")
    registry.register("prices", "some-run")
    versions_before = registry.versions.versions()
    for run_id_without_model in ("unknown-run", log_runs(lake, None)[0].run_id):
        with pytest.raises(ModelNotFoundError, match="no saved model"):
            registry.register("prices", run_id_without_model)
    with pytest.raises(ModelNotFoundError):
        registry.transition("prices", 2, "staging")
    with pytest.raises(ValueError, match="stage"):
        registry.transition("prices", 1, "canary")
    with pytest.raises(ValueError, match="address"):
        registry.register("a/b", "some-run")
    assert registry.versions.versions() == versions_before


def test_concurrent_registrations_get_unique_versions(lake):
    log_models_for_runs(lake, *"abc")
    with ThreadPoolExecutor(3) as pool:
        versions = pool.map(
            lambda run_id: ModelRegistry(lake).register("prices", run_id), "abc"
        )
    assert sorted(versions) == [1, 2, 3]
    assert_same_rows(ModelRegistry(lake).versions.read().select("run_id"), zip("abc"))


def test_register_runs_is_idempotent(spark, lake, registry):
    log_models_for_runs(lake, "old")
    registry.register("prices", "old")
    runs = make_df(
        spark, "run_id string, experiment string", ("x", "b"), ("old", "c"), ("y", "a")
    )
    first_df = registrations.register_runs(registry, "prices", runs, "experiment")
    second_df = registrations.register_runs(registry, "prices", runs, "experiment")
    assert_same_rows(first_df.select("model_version", "run_id"), [(2, "y"), (3, "x")])
    assert second_df.count() == 0


def test_each_event_is_applied_or_rejected_exactly_once(
    spark, lake, registry, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("the storage went away")

    log_models_for_runs(lake, "old")
    registry.register("prices", "old")
    events = [
        (1, day(2), "register", "prices", "new", None, None),
        (2, day(1), "transition", "prices", None, 2, "Staging"),
        (3, day(2), "transition", "prices", None, 2, "PRODUCTION"),
        (4, day(3), "transition", "prices", None, 1, "canary"),
        (5, day(3), "transition", "other", None, 1, "Staging"),
        (6, day(3), "register", "prices", None, None, None),
        (7, day(3), "delete", "prices", None, 1, None),
    ]
    events_df = make_df(spark, REGISTRY_EVENTS.toDDL(), *events, *events)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(registry.versions, "commit_changes", raise_storage_error)
        registrations.apply_events(registry, events_df.filter("event_id < 5"))
    for _ in range(2):
        assert registrations.apply_events(registry, events_df).count() == 2
        assert registry.versions.versions() == [0, 1, 2]
    assert_same_rows(
        registry.versions.read().drop("note"),
        [("prices", 1, "None", "old"), ("prices", 2, "Production", "new")],
    )
    reasons = (
        registrations.rejected_events_table(lake)
        .read()
        .select("event_id", "reason")
        .collect()
    )
    assert sorted(map(tuple, reasons)) == [
        (2, "version not registered yet"),
        (4, "unknown stage"),
        (5, "unknown version"),
        (6, "no run_id"),
        (7, "unknown event type"),
    ]


def test_requests_are_routed_to_models_across_scoring_passes(
    spark, lake, monkeypatch, capsys
):
    monkeypatch.setattr(registry_module, "MODELS_PER_PASS", 2)
    runs = log_runs(lake, *map(constant, range(5)))
    rows = [(request_id, 1, run.model_uri) for request_id, run in enumerate(runs)]
    requests_df = make_df(
        spark, "request_id bigint, listing_id bigint, model_uri string", *rows
    )
    silver_df = to_silver(listings(spark, listing(1)))
    scored_df = score_by_model_uri(
        ModelRegistry(lake).catalog(), silver_df, requests_df
    )
    assert "Python" not in physical_plan(scored_df, capsys)
    assert_same_rows(
        scored_df.select("request_id", "prediction"), [(n, float(n)) for n in range(5)]
    )


@pytest.mark.parametrize(("offset", "winner"), [(0.0, 1), (40.0, 2)])
def test_candidate_is_promoted_only_if_it_beats_production(
    spark, lake, registry, offset, winner
):
    register_and_promote(
        registry,
        "prices",
        *log_runs(lake, replace(make_guest_count_model(), intercept=offset))
    )
    silver_df = to_silver(listings(spark, listing(0), listing(1, accommodates=4.0)))
    labels = [(n, n % 2, 50.0 + 100 * (n % 2), day(n + 1)) for n in range(20)]
    labels_df = make_df(spark, PRICE_LABELS.toDDL(), *labels)
    result = retrain_and_promote(
        registry, silver_df, labels_df, day(15), Ridge(), "prices"
    )
    assert (result.num_train, result.num_val, result.candidate_version) == (14, 6, 2)
    assert (
        result.production_version
        == registry.load("models:/prices/production").version
        == winner
    )


@pytest.fixture
def store(spark, lake):
    store = FeatureStore(lake)
    schema = "id bigint, accommodates double, beds double, price double"
    store.write_table(
        "homes", make_df(spark, schema, (1, 4.0, None, 9.0)), "id", "Homes"
    )
    return store


def test_feature_table_persists_key_and_description(store):
    layout = store.table("homes").commit_of().layout
    assert (list(layout.key), layout.description) == (["id"], "Homes")
    assert store.feature_names("homes") == ["accommodates", "beds"]


@pytest.mark.parametrize(
    ("keys", "violation"),
    [((1, None), (None, 1, 1, "null_key")), ((1, 1), (1, 2, 1, "repeated_row"))],
)
def test_write_table_rejects_null_or_duplicate_keys(spark, lake, keys, violation):
    store = FeatureStore(lake)
    with pytest.raises(KeyViolationError) as exc_info:
        store.write_table("bad", make_df(spark, "id bigint", *zip(keys)), "id", "")
    assert_same_rows(exc_info.value.violations, [violation])
    assert not store.table("bad").exists()


def test_lookups_on_same_table_share_one_scan_and_preserve_all_rows(
    spark, store, capsys
):
    base_df = make_df(
        spark, "home bigint, price double", (1, 5.0), (1, 6.0), (2, 7.0), (None, 8.0)
    )
    lookups = make_lookups("homes", ["accommodates", "beds"], "home")
    train_df = store.training_set(base_df, lookups, "price", exclude=["home"])
    assert physical_plan(train_df, capsys).count("FileScan") == 1
    assert_same_rows(
        train_df.drop("beds"), [(5.0, 4.0), (6.0, 4.0), (7.0, None), (8.0, None)]
    )


@pytest.mark.parametrize("feature", ["price", "predicted_price", "beds"])
def test_feature_lookup_rejects_labels_and_column_name_collisions(
    spark, store, feature
):
    df = make_df(spark, "home bigint, beds int")
    with pytest.raises(ValueError, match=feature):
        store.look_up(df, [FeatureLookup("homes", feature, "home")])


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_scoring_uses_feature_lookups_logged_with_model(
    request, lake, registry, store, session
):
    spark = request.getfixturevalue(session)
    store = FeatureStore(Lake(spark, lake.location, lake.database))
    (run,) = log_runs(
        lake,
        make_guest_count_model(),
        lookups=make_lookups("homes", ["accommodates"], "home"),
    )
    keys_df = make_df(spark, "home bigint", (1,), (None,))
    scored_df = score_keys(store, registry.load(run.model_uri), keys_df, found="found")
    assert_same_rows(scored_df, [(1, 4.0, True, 150.0), (None, None, False, 50.0)])


def test_score_batch_scores_each_distinct_key_once(spark, store):
    num_scored = spark.sparkContext.accumulator(0)

    class CountingModel(PriceModel):
        def pruned(self):
            return self

        def predict(self, columns):
            num_scored.add(len(columns["accommodates"]))
            return np.ones(len(columns["accommodates"]))

    model = CountingModel(**vars(make_guest_count_model()))
    keys_df = make_df(spark, "home bigint", *[(1,)] * 500, *[(None,)] * 50)
    scored_df = store.score_batch(
        model, keys_df, make_lookups("homes", ["accommodates"], "home")
    )
    assert [row.prediction for row in scored_df.collect()] == [1.0] * 550
    assert num_scored.value == 2

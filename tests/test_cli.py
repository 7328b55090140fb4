"""End-to-end tests of operator workflows through the CLI."""

import json

import pytest
from pyspark.sql import SparkSession

from pricing_lake import cli, session
from pricing_lake.models.registry import PRODUCTION, ModelRegistry
from pricing_lake.queries.scoring_sql import CURRENT_GOLD
from pricing_lake.schemas import FEATURES
from tests.comparison import assert_same_rows, assert_same_table, run_sql

SMALL_FOREST_ARGS = ("--trees", "2", "--depth", "3")


@pytest.fixture
def run(lake, capsys):
    def run_command(*args):
        cli.main(
            ["--lake", lake.location, "--database", lake.database, *args], lake.spark
        )
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def updates(data_dir):
    return "--updates", f"{data_dir}/listing_updates.parquet"


@pytest.fixture
def inputs(data_dir, updates):
    return "--listings", f"{data_dir}/listings.parquet", *updates


@pytest.fixture
def labels(data_dir):
    return "--labels", f"{data_dir}/price_labels.parquet"


def test_end_to_end_workflow(lake, run, inputs, labels, tmp_path):
    assert "mergeable" in run("check", *inputs)
    run("all", *inputs, *SMALL_FOREST_ARGS)
    run("ingest", *inputs)
    model_uri = run("train", *SMALL_FOREST_ARGS)
    assert model_uri in run("runs")
    assert run("reproduce", model_uri.split("/")[1]).startswith("runs:/")
    run("transition", run("register", model_uri), "production")
    retrained = ModelRegistry(lake).load(PRODUCTION)
    assert (retrained.version, set(retrained.model.features)) == (2, set(FEATURES))
    run("score")
    assert "size_score" in run("explain")
    assert "REPLACE" in run("inspect", "listings_gold", "history")
    assert "predicted_price" not in run("show", "listings_silver", "--version", "0")

    run("features", *SMALL_FOREST_ARGS)
    keys_path = str(tmp_path / "keys")
    output_path = str(tmp_path / "scores")
    lake.silver.read().selectExpr("id AS listing_id").write.parquet(keys_path)
    run("score-keys", keys_path, output_path)
    assert (
        lake.spark.read.parquet(output_path).count() == lake.silver.commit_of().num_rows
    )

    gold_before = lake.gold.read()
    run("stream", "gold", *inputs)
    assert_same_rows(lake.gold.read(), gold_before)

    retrain_result = json.loads(
        run("retrain", *labels, "--validate-from", "2021-07-05", *SMALL_FOREST_ARGS)
    )
    assert (
        retrain_result["incumbent_version"],
        retrain_result["candidate_version"],
    ) == (2, 3)


def test_catch_up_builds_gold_with_imported_models(lake, run, inputs, data_dir):
    run("import-models", data_dir)
    run("catch-up", *inputs, "--batches", f"{data_dir}/update_batches.parquet")
    assert_same_table(lake.gold.read().toArrow(), run_sql(data_dir, CURRENT_GOLD))
    run("withdraw", str(lake.journal.read().first().batch_id))
    assert "WITHDRAW BATCH" in run("inspect", "listings_bronze", "history")
    run("compact", "listings_silver")
    assert len(lake.silver.commit_of().segments) == 1
    total = run("sql", f"SELECT sum(num_listings) FROM {lake.database}.listings_gold")
    assert str(lake.silver.commit_of().num_rows) in total


def test_each_stream_populates_its_target_table(
    lake, run, inputs, updates, labels, data_dir
):
    run("import-models", data_dir)
    run("ingest", *inputs)
    bronze_before = lake.bronze.read()
    run("stream", "bronze", *inputs)
    assert_same_rows(lake.bronze.read().select(bronze_before.columns), bronze_before)
    run("stream", "features", *inputs)
    run("stream", "answers", "--requests", f"{data_dir}/score_requests.parquet")
    run("stream", "activity", *updates)
    run("stream", "errors", *labels)
    populated_tables = {
        table.name for table in lake.tables() if table.commit_of().num_rows
    }
    assert populated_tables >= {"score_answers", "update_activity", "model_error_sums"}
    assert "size_score" in run("inspect", "listings_features", "columns")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["score"], "there is no model"),
        (["train"], "there is no table"),
        (["inspect", "../elsewhere", "history"], "has no table"),
    ],
)
def test_failed_command_prints_error_and_exits_nonzero(run, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 1
    assert message in capsys.readouterr().err


def test_cluster_config_overrides_tuned_defaults(spark, monkeypatch):
    cluster_session = spark.newSession()
    cluster_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    monkeypatch.setattr(
        SparkSession.Builder, "getOrCreate", lambda builder: cluster_session
    )
    conf = session.create_spark_session().conf
    assert conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"

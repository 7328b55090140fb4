"""Test predictions and Shapley values against row-by-row and brute-force references."""

import math
from dataclasses import replace
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricing_lake.models import scoring
from pricing_lake.models.price_model import ModelInput, PriceModel, Tree
from pricing_lake.models.shapley import (
    linear_shapley_values,
    rank_features,
    shapley_values,
    summarize_effects,
)
from pricing_lake.queries import explanation
from pricing_lake.schemas import FEATURES, SchemaMismatchError
from pricing_lake.sources.scratch import materialize
from tests.builders import (
    NAN,
    make_df,
    leaf,
    physical_plan,
    reference_predict,
    split_node,
)

NAMES = ("flag", "size", "kind", "rating", "unused")
INPUTS = [
    ModelInput("flag", None, 1.0, 0.5, 0.5, weight=2.0),
    ModelInput("size", None, 2.5, 2.0, 2.0, weight=-3.0),
    ModelInput("kind", "", None, 0.25, 0.5, weight=1.5),
    ModelInput("kind", "it's \\ é", None, 0.25, 0.5, weight=4.0),
    ModelInput("rating", None, 9.0, 0.0, 1.0),
]
# The first tree splits twice on size along one path and twice on kind along another.
TREES = [
    [
        split_node(1, 0.5, 1, 2),
        split_node(2, 0.0, 3, 4),
        leaf(90),
        split_node(3, 0.0, 5, 6),
        split_node(1, -0.5, 7, 8),
        *map(leaf, (10, 35, -20, 60)),
    ],
    [split_node(0, 0.0, 2, 1), split_node(4, 8.0, 3, 4), *map(leaf, (5, 70, 20))],
    [leaf(11)],
]
LINEAR_MODEL = PriceModel(INPUTS, intercept=7.0)
MIXED_MODEL = replace(LINEAR_MODEL, trees=[Tree.from_nodes(nodes) for nodes in TREES])
FEATURE_COMBINATIONS = product(
    (True, False, None),
    (1.0, 3.0, 4.0, NAN, None),
    (None, "it's \\ é", "new"),
    (7.0, None),
    (0.0,),
)
ROWS = [
    {"id": key, **dict(zip(NAMES, values))}
    for key, values in enumerate(FEATURE_COMBINATIONS)
]


@pytest.fixture(scope="module")
def rows(spark):
    schema = "id bigint, flag boolean, size double, kind string, rating double, unused double"
    return make_df(spark, schema, *map(dict.values, ROWS))


def column(df, expr):
    return [value for _, value in sorted(df.select("id", expr).collect())]


def by_hand(model):
    return pytest.approx([reference_predict(model, row) for row in ROWS])


def shapley_by_enumeration(model, example, background, feature):
    def coalition_value(coalition):
        overrides = {name: example[name] for name in coalition}
        return fmean(reference_predict(model, row | overrides) for row in background)

    other_features = [name for name in NAMES if name != feature]
    return fmean(
        fmean(
            coalition_value((*subset, feature)) - coalition_value(subset)
            for subset in combinations(other_features, size)
        )
        for size in range(len(NAMES))
    )


@pytest.mark.parametrize(
    "model", [LINEAR_MODEL, MIXED_MODEL, PriceModel([], MIXED_MODEL.trees[2:], 1.0)]
)
def test_reloaded_model_matches_reference_in_any_column_order(rows, model):
    reordered_df = rows.select(*reversed(rows.columns))
    reloaded = PriceModel.from_record(model.to_record())
    assert column(reordered_df, scoring.prediction(reloaded, reordered_df)) == by_hand(
        model
    )


def test_linear_model_scores_without_python_udf(rows, capsys):
    scored_df = rows.repartition(2).select(scoring.prediction(LINEAR_MODEL, rows))
    assert "Python" not in physical_plan(scored_df, capsys)


def test_unused_features_are_pruned_from_scan(rows, capsys):
    zero_weight_inputs = [replace(item, weight=0.0) for item in INPUTS]
    model = PriceModel(zero_weight_inputs, MIXED_MODEL.trees[1:])
    assert model.pruned().features == ["flag", "rating"]
    assert column(rows, scoring.prediction(model, rows)) == by_hand(model)
    materialized_df = materialize(rows, "rows")
    plan = physical_plan(
        materialized_df.select(scoring.prediction(model, materialized_df)), capsys
    )
    assert "ReadSchema: struct<flag:boolean,rating:double>" in plan


def test_scores_multiple_models_in_one_pass(rows):
    linear, mixed = zip(
        *column(rows, scoring.predictions([LINEAR_MODEL, MIXED_MODEL], rows))
    )
    assert (list(linear), list(mixed)) == (by_hand(LINEAR_MODEL), by_hand(MIXED_MODEL))


def test_selects_model_per_row(rows):
    models = {0: LINEAR_MODEL, 1: MIXED_MODEL}
    input_df = rows.withColumn("choice", F.expr("nullif(id % 4, 3)"))
    expected = [
        reference_predict(models[row["id"] % 4], row) if row["id"] % 4 < 2 else None
        for row in ROWS
    ]
    actual = column(
        input_df, scoring.predict_with_selected_model("choice", models, input_df)
    )
    assert actual == pytest.approx(expected)


def test_sql_model_udf_scores_row_structs(spark, rows):
    scoring.register_model_udf(spark, "price_of", MIXED_MODEL)
    scored_df = spark.sql(
        "SELECT id, price_of(struct(*)) AS price FROM {rows}", rows=rows
    )
    assert scored_df.dtypes[1] == ("price", "float")
    assert column(scored_df, "price") == by_hand(MIXED_MODEL)
    with pytest.raises(PythonException, match="lacks size"):
        rows.drop("size").selectExpr("price_of(struct(*))").collect()


@pytest.mark.parametrize("model", [LINEAR_MODEL, MIXED_MODEL])
def test_rejects_missing_or_mistyped_features(rows, model):
    with pytest.raises(SchemaMismatchError, match="size, kind"):
        scoring.prediction(model, rows.drop("size").withColumn("kind", F.lit(1)))


def test_shapley_values_are_exact(rows):
    values = shapley_values(
        MIXED_MODEL, rows, rows.where("id % 11 = 0"), features=NAMES
    ).collect()
    assert len(values) == len(ROWS) * len(NAMES)
    background = ROWS[::11]
    base_value = fmean(reference_predict(MIXED_MODEL, row) for row in background)
    for key, feature, *actual in values:
        exact = shapley_by_enumeration(MIXED_MODEL, ROWS[key], background, feature)
        assert actual == pytest.approx(
            [exact, reference_predict(MIXED_MODEL, ROWS[key]), base_value]
        )


def test_linear_shapley_values_match_general_algorithm(rows):
    linear_by_id = {
        row.id: row
        for row in linear_shapley_values(LINEAR_MODEL, rows, features=NAMES).collect()
    }
    for key, feature, *actual in shapley_values(
        LINEAR_MODEL, rows, rows, features=NAMES
    ).collect():
        row = linear_by_id[key]
        assert actual == pytest.approx(
            [row[f"phi_{feature}"], row.prediction, row.base_value]
        )
    with pytest.raises(ValueError, match="has trees"):
        linear_shapley_values(MIXED_MODEL, rows, features=NAMES)


def test_effect_summary_aggregates_per_row_shapley_values(rows):
    summary_rows = summarize_effects(MIXED_MODEL, rows, rows, features=NAMES).collect()
    summary = {row.feature: row for row in summary_rows}
    shapley_pdf = shapley_values(MIXED_MODEL, rows, rows, features=NAMES).toPandas()
    effects_pdf = shapley_pdf.pivot(
        index="id", columns="feature", values="shapley_value"
    )
    features_pdf = rows.toPandas().set_index("id")
    for name, row in summary.items():
        expected = (
            effects_pdf[name].abs().mean(),
            effects_pdf[name].min(),
            effects_pdf[name].max(),
        )
        assert (row.importance, row.min_effect, row.max_effect) == pytest.approx(
            expected
        )
    for name in ("flag", "size"):
        expected = effects_pdf[name].corr(features_pdf[name].astype(float))
        assert summary[name].value_correlation == pytest.approx(expected)
    # Correlation is undefined: kind is a string, and the other two each have one non-null value.
    assert [
        summary[name].value_correlation for name in ("kind", "rating", "unused")
    ] == [None] * 3


def test_larger_homes_increase_production_model_prediction(spark, data_dir):
    effects_pdf = (
        explanation.feature_effect_summary(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(effects_pdf.index) == sorted(FEATURES)
    assert effects_pdf.value_correlation["size_score"] > 0.5


def test_shapley_values_reject_empty_background(rows):
    with pytest.raises(ValueError, match="background"):
        shapley_values(MIXED_MODEL, rows, rows.limit(0), features=NAMES)


def test_features_rank_by_mean_magnitude_then_name(spark):
    values = [("c", 3.0), ("c", -1.0), ("b", 0.0), ("a", 0.0)]
    ranked_df = rank_features(
        make_df(spark, "feature string, shapley_value double", *values)
    )
    assert sorted(map(tuple, ranked_df.collect())) == [
        ("a", 0.0, 2),
        ("b", 0.0, 3),
        ("c", 2.0, 1),
    ]


@pytest.mark.parametrize(
    "query", [explanation.shapley_values_forest, explanation.explain_trained_forest]
)
def test_shapley_values_sum_to_prediction_minus_base_value(spark, dirty_dir, query):
    shapley_pdf = query(spark, dirty_dir).toPandas()
    assert len(shapley_pdf) == 50 * len(FEATURES)
    for _, group in shapley_pdf.groupby("id"):
        assert sorted(group.feature) == sorted(FEATURES)
        assert np.allclose(
            group.shapley_value.sum(), group.prediction - group.base_value
        )


def test_global_feature_importance_correlates_with_sample(spark, data_dir):
    overall = explanation.feature_importance_ranking(spark, data_dir).collect()
    sampled = rank_features(
        explanation.shapley_values_forest(spark, data_dir)
    ).collect()
    assert sorted(row.importance_rank for row in overall) == list(
        range(1, len(FEATURES) + 1)
    )
    pairs = [
        (a.importance, b.importance) for a, b in zip(sorted(overall), sorted(sampled))
    ]
    assert math.isclose(np.corrcoef(np.transpose(pairs))[0, 1], 1, abs_tol=0.02)


def test_few_examples_use_few_partitions_regardless_of_file_count(spark):
    many_files_df = materialize(
        spark.range(60, numPartitions=60).selectExpr("id", "id size"), "files"
    )
    model = PriceModel([INPUTS[1]])
    examples_df = many_files_df.where("id < 3")
    shapley_df = shapley_values(model, examples_df, examples_df, features=["size"])
    assert shapley_df.rdd.getNumPartitions() <= shapley_df.count() == 3

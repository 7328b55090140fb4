"""Tests for imputation, encoding and scaling on datasets small enough to verify by hand."""

import re

import numpy as np
import pytest

from pricing_lake.models import preparation as preparation_module
from pricing_lake.models.preparation import Preprocessor
from pricing_lake.models.price_model import preprocess
from pricing_lake.models.vocabulary import CategoryVocabulary
from pricing_lake.plans.silver import to_silver
from pricing_lake.sources.inputs import InputTables
from tests.builders import NAN, make_df
from tests.comparison import assert_same_rows

SCHEMA = "tied boolean, number double, text string, constant double, void double"
TRAIN_ROWS = [
    (True, 1.0, "a", 0.1, None),
    (False, 3.0, None, 0.1, NAN),
    (None, NAN, "", None, None),
    (None, None, "B", 0.1, None),
]


@pytest.fixture(scope="module")
def train(spark):
    return make_df(spark, SCHEMA, *TRAIN_ROWS)


@pytest.fixture(scope="module")
def fitted(train):
    return Preprocessor.fit(train, train.columns)


def collect_vectors(preprocessor, df):
    return np.array(
        [row.inputs for row in preprocessor.with_vector(df, "inputs").collect()]
    )


def test_feature_vector_is_one_hot_encoded_and_standardized(train, fitted):
    # Vector order: false, true, number, "", "B", "a", constant. The all-missing column is dropped.
    encoded = np.array(
        [
            [0, 1, 1, 0, 0, 1, 0],
            [1, 0, 3, 1, 0, 0, 0],
            [1, 0, 2, 1, 0, 0, 0],
            [1, 0, 2, 0, 1, 0, 0],
        ]
    )
    scale = np.where(encoded.std(axis=0) > 0, encoded.std(axis=0), 1)
    assert collect_vectors(fitted, train) == pytest.approx(
        (encoded - encoded.mean(axis=0)) / scale
    )


def test_unseen_category_sets_no_indicator(spark, fitted):
    (vector,) = collect_vectors(
        fitted, make_df(spark, SCHEMA, (None, None, "b", 2.1, 5.0))
    )
    assert vector[3:] == pytest.approx([-1, -(3**-0.5), -(3**-0.5), 2])


def test_spark_and_numpy_preprocessing_match_exactly(train, fitted):
    table = train.toArrow()
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    assert (
        preprocess(fitted.inputs, columns).T == collect_vectors(fitted, train)
    ).all()


def test_boolean_value_unseen_in_training_has_no_indicator(spark):
    preprocessor = Preprocessor.fit(
        make_df(spark, "b boolean, c boolean", (True, None)), ["b", "c"]
    )
    df = make_df(spark, "b boolean, c boolean", (False, True), (None, None))
    indicators = [
        preprocessor.indicator(name, value) for name in "bc" for value in (False, True)
    ]
    assert_same_rows(
        df.select(*indicators), [(0.0, 0.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0)]
    )
    imputed_df = df.select(
        preprocessor.filled_boolean("b"), preprocessor.filled_boolean("c")
    )
    assert_same_rows(imputed_df, [(False, True), (True, None)])


def test_preprocessor_save_load_round_trip(spark, fitted, tmp_path):
    fitted.save(spark, str(tmp_path))
    assert Preprocessor.load(spark, str(tmp_path)) == fitted


def test_fit_rejects_label_as_feature(spark):
    with pytest.raises(ValueError, match="label"):
        Preprocessor.fit(
            make_df(spark, "predicted_price double", (1.0,)), ["predicted_price"]
        )


def test_fit_rejects_too_many_categories_instead_of_truncating(train, monkeypatch):
    monkeypatch.setattr(preparation_module, "MAX_INPUTS", 2)
    with pytest.raises(ValueError, match="more than 2"):
        Preprocessor.fit(train, ["text"])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_category_indices_follow_code_point_order_across_features(
    spark, max_broadcast_bytes
):
    train_df = make_df(
        spark, "b string, a string", ("\U0001f3d5", None), ("Ａ", "x"), ("Z", "")
    )
    incoming_df = make_df(
        spark, "b string, a string", ("\U0001f3d5", ""), ("z", "x"), ("Z", None)
    )
    vocabulary = CategoryVocabulary.fit(train_df, ["b", "a"])
    encoded_df = vocabulary.encode(incoming_df, ["a", "b"], max_broadcast_bytes)
    assert_same_rows(encoded_df, [(0, 4, 5), (1, None, 5), (0, 2, 5)])


def test_wide_vector_codegen_stays_within_jit_method_size_limit(
    spark, data_dir, capsys
):
    df = to_silver(InputTables(spark, data_dir).listings)
    Preprocessor.fit(df).with_vector(df, "inputs", drop_residue=True).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_categories_can_contain_special_characters(spark):
    # These edge-case strings are synthetic.
    values = ["${spark.master}", "\\u0024", "'); --", "''", "a\\", "%\\_"]
    values += ["\0", "\r\n", "\U0001f3d5"]
    df = make_df(spark, "text string", *zip(values))
    one_hot = collect_vectors(Preprocessor.fit(df, ["text"]), df) > 0
    assert one_hot.tolist() == [
        [value == other for other in sorted(values)] for value in values
    ]

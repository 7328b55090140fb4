"""Prediction columns. Features are selected by name; extra columns and column order are ignored.

Linear models compile to a Spark expression. Tree models run in an Arrow UDF, which is several
times faster than the equivalent CASE expression with thousands of branches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from pricing_lake.functions.values import double_sql, finite_sql, text_sql
from pricing_lake.models.price_model import (
    Columns,
    ModelInput,
    PriceModel,
    get_feature_names,
)
from pricing_lake.schemas import SchemaMismatchError


def prediction(model: PriceModel, df: DataFrame) -> Column:
    """Return the model's prediction for each row of ``df`` as a non-null double."""
    model = _validate_and_prune(model, df)
    if model.trees:
        return apply_arrow_udf(
            lambda columns: pa.array(model.predict(columns)), "double", model.features
        )
    terms = [linear_term_sql(model, name) for name in model.features]
    return F.expr(" + ".join([double_sql(model.intercept), *terms]))


def predicted_price(model: PriceModel, df: DataFrame) -> Column:
    """Return the prediction as stored in the lake: rounded to float32, then cast to double."""
    return prediction(model, df).cast("float").cast("double")


def predictions(models: Sequence[PriceModel], df: DataFrame) -> Column:
    """Return an array with one prediction per model, serializing features to Python only once."""
    models = [_validate_and_prune(model, df) for model in models]

    def predict_all(columns: Columns) -> pa.Array:
        return to_list_array(
            np.column_stack([model.predict(columns) for model in models])
        )

    return apply_arrow_udf(predict_all, "array<double>", _all_features(models))


def predict_with_selected_model(
    key_col: str, models: Mapping[str | int, PriceModel], df: DataFrame
) -> Column:
    """Score each row with the model selected by ``key_col``; null if no model matches."""
    models = {key: _validate_and_prune(model, df) for key, model in models.items()}

    def predict_selected(columns: Columns) -> pa.Array:
        result = np.full(len(columns[key_col]), np.nan)
        for key, model in models.items():
            row_indices = pc.indices_nonzero(pc.equal(columns[key_col], key))
            if len(row_indices):
                batch = {
                    column: values.take(row_indices)
                    for column, values in columns.items()
                }
                result[row_indices.to_numpy()] = model.predict(batch)
        return pa.array(result, mask=np.isnan(result))

    return apply_arrow_udf(
        predict_selected, "double", [key_col, *_all_features(models.values())]
    )


def register_model_udf(
    spark: SparkSession, name: str, model: PriceModel
) -> Callable[..., Column]:
    """Register the model as a SQL UDF, called as in ``SELECT name(struct(*)) FROM any_table``.

    The UDF produces a 32-bit float. It is also returned for use with the DataFrame API.
    """
    required_features = model.features
    pruned_model = model.pruned()

    @F.arrow_udf("float")
    def predict_row(row: pa.Array) -> pa.Array:
        columns = dict(zip(row.type.names, row.flatten()))
        if missing := [
            feature for feature in required_features if feature not in columns
        ]:
            raise ValueError(f"the row passed to {name} lacks {', '.join(missing)}")
        return pa.array(pruned_model.predict(columns).astype(np.float32))

    return spark.udf.register(name, predict_row)


def apply_arrow_udf(
    batch_fn: Callable[[Columns], pa.Array], return_type: str, columns: Sequence[str]
) -> Column:
    """Return a column computed by applying ``batch_fn`` to Arrow batches of the named columns."""

    @F.arrow_udf(return_type)
    def apply_model(*arrays: pa.Array) -> pa.Array:
        return batch_fn(dict(zip(columns or ["_row"], arrays)))

    # A model without inputs still needs a placeholder column to determine the batch size.
    return apply_model(*(columns or [F.lit(True)]))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def require_features(inputs: Sequence[ModelInput], df: DataFrame) -> None:
    """Raise SchemaMismatchError if a feature is missing from ``df`` or has an incompatible type."""
    dtypes = {field.name: field.dataType for field in df.schema}
    expected = {
        item.feature: (NumericType, BooleanType) if item.is_numeric else StringType
        for item in inputs
    }
    invalid = [
        name
        for name, types in expected.items()
        if not isinstance(dtypes.get(name), types)
    ]
    if invalid:
        raise SchemaMismatchError(f"absent or mistyped features: {', '.join(invalid)}")


def imputed_sql(item: ModelInput) -> str:
    """Build SQL that imputes the missing values of a numeric or boolean input."""
    return f"coalesce({finite_sql(item.feature)}, {double_sql(item.fill)})"


def prepared_sql(item: ModelInput) -> str:
    """Build SQL that imputes and standardizes a numeric or boolean input."""
    return f"(({imputed_sql(item)} - {double_sql(item.centre)}) / {double_sql(item.spread)})"


def linear_term_sql(model: PriceModel, feature: str) -> str:
    """Build SQL for the weighted sum of one feature's inputs, or 0 if it has none.

    For a string feature, the sum over its indicators is precomputed as one constant per category.
    """
    inputs = [item for item in model.inputs if item.feature == feature]
    categories = list(
        dict.fromkeys(item.category for item in inputs if not item.is_numeric)
    )
    if not categories:
        terms = [f"{double_sql(item.weight)} * {prepared_sql(item)}" for item in inputs]
        return f"({' + '.join(terms) or '0D'})"

    def compute_term(category: str | None) -> float:
        return sum(
            item.weight * item.scale(float(item.category == category))
            for item in inputs
        )

    terms = [double_sql(compute_term(category)) for category in (None, *categories)]
    return f"array({', '.join(terms)})[{category_index_sql(feature, categories)}]"


def category_index_sql(feature: str, categories: Iterable[str]) -> str:
    """Build SQL for the 1-based index of the feature value in ``categories``, or 0 if not found."""
    literals = ", ".join(map(text_sql, categories))
    return f"int(array_position(array({literals}), coalesce(`{feature}`, '')))"


def _validate_and_prune(model: PriceModel, df: DataFrame) -> PriceModel:
    """Validate the input schema, then prune the model so that unused columns are not read."""
    require_features(model.inputs, df)
    return model.pruned()


def _all_features(models: Iterable[PriceModel]) -> list[str]:
    return get_feature_names([item for model in models for item in model.inputs])

"""Imputation, one-hot encoding and standardization, fitted on the training data in one pass."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricing_lake import schemas
from pricing_lake.functions.codegen import wide_array_sql
from pricing_lake.functions.values import (
    ZERO_TOLERANCE,
    array_with_zero_tolerance,
    double_sql,
    without_residue_sql,
)
from pricing_lake.models.price_model import ModelInput, get_feature_names
from pricing_lake.models.scoring import category_index_sql, imputed_sql, prepared_sql
from pricing_lake.operators.profiling import stack_columns
from pricing_lake.sources.files import Folder

# Feature order in the input vector.
VECTOR_FEATURES = (
    *schemas.BOOLEAN_FEATURES,
    *sorted(schemas.MISSING_FLAGS),
    *sorted((*schemas.MEASURES, "size_score")),
    *sorted(schemas.TEXT_FEATURES),
)

# Inputs are serialized with the model, and each is an element of a dense vector. String features
# with higher cardinality should use a CategoryVocabulary, which is stored as a table.
MAX_INPUTS = 50_000

_FILE_NAME = "preparation.json"


@dataclass(frozen=True)
class Preprocessor:
    """Transforms raw features into model inputs.

    * Booleans are imputed with the mode (false on a tie) and one-hot encoded.
    * Numeric features are imputed with the mean.
    * Strings are one-hot encoded, treating null as an empty string. Unseen values encode as zeros.

    Every input is then centred and divided by its population standard deviation, or by 1 if it is
    constant. A boolean or numeric feature with no training values produces no input.
    """

    inputs: Sequence[ModelInput]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = VECTOR_FEATURES
    ) -> Preprocessor:
        """Fit a preprocessor for ``features`` on the training data."""
        leaking_features = [name for name in features if name in schemas.LABEL_COLUMNS]
        if leaking_features:
            raise ValueError(f"{', '.join(leaking_features)} would give the label away")
        statistics = (
            stack_columns(train_df, features)
            .withColumns(
                {"category": F.expr("nvl(text, '')"), "part": F.spark_partition_id()}
            )
            .groupBy("column_name", "category", "part")
            .agg(
                F.expr("count(*) AS num_rows"),
                F.expr("count(number) AS num_values"),
                F.expr("sum(number) AS total"),
                F.expr("var_pop(number) AS variance"),
                F.expr("min(number) AS lowest"),
                F.expr("max(number) AS highest"),
            )
            .withColumn("sums", F.expr("struct(num_values, total, variance)"))
            .groupBy("column_name", "category")
            .agg(
                F.expr("sum(num_rows) AS num_rows"),
                F.expr("sum(num_values) AS num_values"),
                # Merge on the driver: Spark sums in arrival order, so rounding would vary by run.
                F.expr("collect_list(sums) FILTER (WHERE num_values > 0) AS parts"),
                F.expr("if(min(lowest) = max(highest), min(lowest), NULL) AS constant"),
            )
            .orderBy("category")
            .take(MAX_INPUTS + 1)
        )
        if len(statistics) > MAX_INPUTS:
            raise ValueError(f"the features have more than {MAX_INPUTS} categories")
        feature_stats = defaultdict(list)
        for row in statistics:
            feature_stats[row.column_name].append(row)
        builders = {"boolean": _boolean_inputs, "string": _text_inputs}
        dtypes = dict(train_df.dtypes)
        inputs = []
        for name in features:
            if feature_stats[name]:
                inputs += builders.get(dtypes[name], _numeric_inputs)(
                    name, *feature_stats[name]
                )
        return cls(tuple(inputs))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the preprocessor to a directory that does not already contain one."""
        Folder(spark, location).create(
            _FILE_NAME, json.dumps(self.inputs, default=asdict)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Preprocessor:
        """Load a saved preprocessor from a directory."""
        records = json.loads(Folder(spark, location).read(_FILE_NAME))
        return cls(tuple(ModelInput(**record) for record in records))

    def filled(self, feature: str) -> Column:
        """Impute a numeric or boolean feature as a double; null if it had no training values."""
        inputs = self._inputs_of(feature)
        return F.expr(imputed_sql(inputs[0]) if inputs else "double(NULL)")

    def filled_boolean(self, feature: str) -> Column:
        """Impute a boolean feature, leaving it unchanged if it had no training values."""
        return F.coalesce(feature, self.filled(feature).cast("boolean"))

    def standardize(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Impute and standardize numeric features in place; null if one had no training values."""
        exprs = {
            item.feature: prepared_sql(item) for item in self.inputs if item.is_numeric
        }
        scaled = array_with_zero_tolerance(
            exprs.get(name, "double(NULL)") for name in features
        )
        columns = {
            name: F.expr(f"_scaled[{index}]") for index, name in enumerate(features)
        }
        return rows.withColumn("_scaled", scaled).withColumns(columns).drop("_scaled")

    def indicator(self, feature: str, value: bool) -> Column:
        """Return 1 where the imputed boolean equals ``value``, if seen in training, else 0."""
        if not any((item.spread > 0) == value for item in self._inputs_of(feature)):
            return F.lit(0.0)
        return (self.filled(feature) == float(value)).cast("double")

    def with_vector(
        self, rows: DataFrame, name: str, drop_residue: bool = False
    ) -> DataFrame:
        """Add all inputs as one ``array<double>``; ``drop_residue`` sets near-zero values to 0."""
        index_cols, exprs = {}, []
        for feature in get_feature_names(self.inputs):
            inputs = self._inputs_of(feature)
            if inputs[0].is_numeric:
                scaled_exprs = map(prepared_sql, inputs)
                exprs += (
                    map(without_residue_sql, scaled_exprs)
                    if drop_residue
                    else scaled_exprs
                )
            else:
                index_col = f"_category_{len(index_cols)}"
                categories = (item.category for item in inputs)
                index_cols[index_col] = F.expr(category_index_sql(feature, categories))
                exprs += _indicators_sql(inputs, index_col, drop_residue)
        vector = F.expr(wide_array_sql(exprs)).cast("array<double>")
        return rows.withColumns(index_cols).withColumn(name, vector).drop(*index_cols)

    def _inputs_of(self, feature: str) -> list[ModelInput]:
        return [item for item in self.inputs if item.feature == feature]


def _indicators_sql(
    inputs: Sequence[ModelInput], number: str, drop_residue: bool
) -> list[str]:
    """Build SQL for scaled one-hot indicators from the category index column ``number``."""

    def scaled_sql(item: ModelInput, x: float) -> str:
        return double_sql(
            0 if drop_residue and abs(item.scale(x)) < ZERO_TOLERANCE else item.scale(x)
        )

    return [
        f"if({number} = {category_index}, {scaled_sql(item, 1)}, {scaled_sql(item, 0)})"
        for category_index, item in enumerate(inputs, start=1)
    ]


def _indicator_stddev(frequency: float) -> float:
    return math.sqrt(frequency * (1 - frequency)) or 1.0


def _boolean_inputs(feature: str, stats: Row) -> list[ModelInput]:
    if not stats.num_values:
        return []
    true_count = math.fsum(part.total for part in stats.parts)
    mode = float(2 * true_count > stats.num_values)
    true_fraction = (
        true_count + mode * (stats.num_rows - stats.num_values)
    ) / stats.num_rows
    stddev = _indicator_stddev(true_fraction)
    # After standardization, the false indicator is the negative of the true indicator.
    scales = [-stddev] * (true_fraction < 1) + [stddev] * (true_fraction > 0)
    return [ModelInput(feature, None, mode, true_fraction, scale) for scale in scales]


def _numeric_inputs(feature: str, stats: Row) -> list[ModelInput]:
    if not stats.num_values:
        return []
    if stats.constant is not None:
        return [ModelInput(feature, None, stats.constant, stats.constant, 1.0)]
    mean = math.fsum(part.total for part in stats.parts) / stats.num_values
    sum_squares = math.fsum(
        n * (var + (total / n - mean) ** 2) for n, total, var in stats.parts
    )
    # Imputed values equal the mean, so they add to the row count but not to the sum of squares.
    stddev = math.sqrt(sum_squares / stats.num_rows)
    return [ModelInput(feature, None, mean, mean, stddev or 1.0)]


def _text_inputs(feature: str, *categories: Row) -> list[ModelInput]:
    num_rows = sum(row.num_rows for row in categories)
    frequencies = {row.category: row.num_rows / num_rows for row in categories}
    return [
        ModelInput(feature, category, None, frequency, _indicator_stddev(frequency))
        for category, frequency in frequencies.items()
    ]

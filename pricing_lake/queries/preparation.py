"""Queries for train/validation splits and feature preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.models.preparation import Preprocessor
from pricing_lake.models.trials import filter_train_split
from pricing_lake.models.vocabulary import CategoryVocabulary
from pricing_lake.operators.sampling import exact_split
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import BOOLEAN_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.scratch import new_scratch_path


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings randomly but reproducibly, holding out exactly a quarter for validation."""
    return exact_split(InputTables(spark, data_dir).listings.select("id", "price"))


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current listing a split that is stable across updates, and flag new listings."""
    tables = InputTables(spark, data_dir)
    return (
        tables.listings.selectExpr("id", "false AS is_new")
        .union(tables.listing_updates.filter("id IS NOT NULL").selectExpr("id", "true"))
        .groupBy("id")
        .agg(F.bool_and("is_new").alias("is_new"))
        .select("id", holdout.split().alias("split"), "is_new")
    )


def impute_encode_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute boolean features with the training set mode and one-hot encode them."""
    df = _split_listings(spark, data_dir)
    preprocessor = Preprocessor.fit(filter_train_split(df), BOOLEAN_FEATURES)
    imputed_columns = [
        preprocessor.filled_boolean(name).alias(name) for name in BOOLEAN_FEATURES
    ]
    indicator_columns = [
        preprocessor.indicator(name, value).alias(f"{name}_{str(value).lower()}")
        for name in BOOLEAN_FEATURES
        for value in (False, True)
    ]
    return df.select("id", *imputed_columns, *indicator_columns)


def impute_numeric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the training set means from a saved preprocessor."""
    df = _split_listings(spark, data_dir)
    preprocessor = _save_and_reload(
        spark, Preprocessor.fit(filter_train_split(df), NUMERIC_FEATURES)
    )
    return df.select(
        "id", *(preprocessor.filled(name).alias(name) for name in NUMERIC_FEATURES)
    )


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, centre and scale numeric features to unit variance using training set statistics."""
    df = _split_listings(spark, data_dir)
    preprocessor = Preprocessor.fit(filter_train_split(df), NUMERIC_FEATURES)
    return preprocessor.standardize(
        df.selectExpr("id", *NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def prepared_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's dense, standardized feature vector with a saved preprocessor."""
    df = _split_listings(spark, data_dir)
    preprocessor = _save_and_reload(spark, Preprocessor.fit(filter_train_split(df)))
    vectors = preprocessor.with_vector(df, "features", drop_residue=True)
    return vectors.select("id", "split", "features")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot categories of the text features with their indices and training counts."""
    return CategoryVocabulary.fit(
        filter_train_split(_split_listings(spark, data_dir))
    ).positions()


def onehot_encode_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each listing update with a saved vocabulary fitted on the initial listings."""
    tables = InputTables(spark, data_dir)
    path = new_scratch_path(spark, "vocabulary")
    CategoryVocabulary.fit(tables.listings).save(path)
    updates = tables.listing_updates.select("update_id", *TEXT_FEATURES).distinct()
    return CategoryVocabulary.load(spark, path).encode(updates)


def _split_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(InputTables(spark, data_dir).listings).withColumn(
        "split", holdout.split()
    )


def _save_and_reload(spark: SparkSession, preprocessor: Preprocessor) -> Preprocessor:
    path = new_scratch_path(spark, "preparation")
    preprocessor.save(spark, path)
    return Preprocessor.load(spark, path)

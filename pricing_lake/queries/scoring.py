"""Queries that score listings with registered models and write the results to silver and gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pricing_lake.models.registry import PRICE_MODEL, PRODUCTION, ModelCatalog
from pricing_lake.models.scoring import prediction, register_model_udf
from pricing_lake.plans import gold, jobs, silver
from pricing_lake.plans.bronze import current_listings, last_arrivals
from pricing_lake.plans.evaluation import score_by_model_uri
from pricing_lake.plans.silver import to_silver
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake


def score_silver_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the production model's predictions into silver and return the table."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    current_df = current_listings(tables.listings, tables.listing_updates)
    lake.silver.create_if_absent(to_silver(current_df))
    silver.score_silver(lake, model)
    return lake.silver.read()


def score_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring job (score silver, write back, rebuild gold) and return gold."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    current_df = current_listings(tables.listings, tables.listing_updates)
    lake.silver.create_if_absent(to_silver(current_df))
    jobs.score(lake, PRODUCTION, ModelCatalog.of(tables))
    return spark.table(lake.sql_name(lake.gold))


def silver_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver's three versions: initial, with a null prediction column, and scored."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.silver.create_if_absent(to_silver(tables.listings))
    silver.score_silver(lake, ModelCatalog.of(tables).load(PRODUCTION).model)

    def summarize_version(version: int) -> DataFrame:
        df = lake.silver.read(version)
        agg_exprs = [
            f"{version}L version",
            f"{len(df.columns)}L num_columns",
            "count(*) num_rows",
        ]
        if "predicted_price" in df.columns:
            agg_exprs.append("count(predicted_price) num_predicted")
            agg_exprs.append("sum(predicted_price) sum_predicted_price")
        return df.selectExpr(*agg_exprs)

    summaries = map(summarize_version, lake.silver.versions())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)


def silver_incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score silver with the first model version, then rescore only new and changed listings."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    catalog = ModelCatalog.of(tables)
    first_version = catalog.load_first(PRICE_MODEL)
    lake.silver.create_if_absent(
        silver.score_with_model_version(tables.listings, first_version)
    )
    silver.merge_and_rescore(
        lake, last_arrivals(tables.listing_updates), catalog.load(PRODUCTION)
    )
    columns = ("id", "price", "size_score", "predicted_price", "model_version")
    return lake.silver.read().select(*columns)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold after a silver merge and return the groups that were rewritten or deleted."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    lake.silver.create_if_absent(to_silver(tables.listings, model))
    gold.rebuild_gold(lake)
    silver.merge_into_silver(
        lake, to_silver(last_arrivals(tables.listing_updates), model)
    )
    gold.refresh_gold(lake)
    return gold.get_refreshed_groups(lake, lake.gold.commit_of().version)


def gold_rebuild_partly_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return gold before the newly merged listings have been scored."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    lake.silver.create_if_absent(to_silver(tables.listings, model))
    gold.rebuild_gold(lake)
    silver.merge_into_silver(lake, to_silver(last_arrivals(tables.listing_updates)))
    gold.rebuild_gold(lake)
    return lake.gold.read()


def score_new_arrivals(
    spark: SparkSession, data_dir: str, version: int = 3
) -> DataFrame:
    """Score each listing update on its own feature values with a pinned model version."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(f"models:/{PRICE_MODEL}/{version}").model
    updates_df = to_silver(tables.listing_updates)
    predicted_price = (
        prediction(model, updates_df).cast("float").alias("predicted_price")
    )
    return updates_df.select("update_id", "id", predicted_price)


def score_rows_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listing in Spark SQL, using the production model as a UDF on the row struct."""
    tables = InputTables(spark, data_dir)
    register_model_udf(
        spark, "predict_price", ModelCatalog.of(tables).load(PRODUCTION).model
    )
    query = (
        "SELECT id, price, predict_price(struct(*)) AS predicted_price FROM {silver}"
    )
    return spark.sql(query, silver=to_silver(tables.listings))


def score_requests_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model referenced by its model URI."""
    tables = InputTables(spark, data_dir)
    catalog = ModelCatalog.of(tables)
    return score_by_model_uri(
        catalog, to_silver(tables.listings), tables.score_requests
    )

"""Silver layer: bronze rows with ``size_score`` and, once scored, ``predicted_price``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.values import differing_columns_sql, size_score
from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.registry import LoadedModel
from pricing_lake.models.scoring import predicted_price, predict_with_selected_model
from pricing_lake.operators import merge
from pricing_lake.schemas import DOUBLE, FEATURES
from pricing_lake.sources.commits import (
    CHANGE,
    DEFAULT_COMMIT_METADATA,
    Commit,
    CommitMetadata,
)
from pricing_lake.sources.lake import Lake

# Progress marker for the last bronze version applied to silver.
BRONZE_VERSION = "bronze_version"
# Progress marker for the last silver version that a refresh left with exactly bronze's ids.
MIRROR_VERSION = "mirror_version"

UNSCORED = "predicted_price IS NULL"


def to_silver(listings: DataFrame, model: PriceModel | None = None) -> DataFrame:
    """Add ``size_score`` and, if a model is given, ``predicted_price``. No cleaning is applied."""
    df = listings.withColumn("size_score", size_score())
    return df.withColumn("predicted_price", predicted_price(model, df)) if model else df


def merge_into_silver(
    lake: Lake,
    df: DataFrame,
    metadata: CommitMetadata = DEFAULT_COMMIT_METADATA,
    known_matches: merge.KnownMatches | None = None,
) -> Commit:
    """Upsert one row per id into silver. Columns missing from ``df``, e.g. scores, become null."""
    is_delete = F.col(CHANGE) == "delete" if CHANGE in df.columns else None
    aligned_df = merge.add_missing_columns(lake.silver, df)
    return merge.upsert_unique(
        lake.silver, aligned_df, metadata, delete_when=is_delete, known=known_matches
    )


def refresh_silver(
    lake: Lake,
    model: PriceModel | None = None,
    metadata: CommitMetadata = DEFAULT_COMMIT_METADATA,
    bronze_matches: merge.KnownMatches | None = None,
) -> None:
    """Incrementally refresh silver with the bronze changes since the last refresh.

    Changed rows are scored if a model is given. Nothing is committed if bronze has no new version.
    While silver and bronze have the same ids, the keys matched by a bronze merge are reused to
    skip a second lookup. For non-merge changes, ``bronze_matches`` can supply the matched keys.
    """
    bronze_version = lake.bronze.commit_of().version
    applied_version = lake.silver.progress(BRONZE_VERSION)
    if applied_version == bronze_version:
        return
    metadata = metadata.reaching(BRONZE_VERSION, bronze_version)
    changes = (
        None
        if applied_version is None
        else lake.bronze.changes_between(applied_version, bronze_version)
    )
    silver_version = lake.silver.commit_of().version if lake.silver.exists() else -1
    ids_in_sync = changes is None or _has_bronze_ids(lake, silver_version)
    if ids_in_sync:
        metadata = metadata.reaching(MIRROR_VERSION, silver_version + 1)
    if changes is None:
        lake.silver.create_or_replace(
            to_silver(lake.bronze.read(bronze_version), model), metadata
        )
        return
    # Across multiple commits, an update may refer to a row that was never in silver.
    if (
        bronze_version == applied_version + 1
        and lake.bronze.commit_of(bronze_version).operation == "MERGE"
    ):
        bronze_matches = merge.KnownMatches(
            applied_version, changes.filter(f"{CHANGE} != 'insert'")
        )
    known_matches = None
    if ids_in_sync and bronze_matches and bronze_matches.version == applied_version:
        known_matches = merge.KnownMatches(silver_version, bronze_matches.keys)
    merge_into_silver(lake, to_silver(changes, model), metadata, known_matches)


def score_silver(lake: Lake, model: PriceModel, where: str | None = None) -> Commit:
    """Score silver, optionally filtered by ``where``, and merge the scores back by id."""
    lake.silver.add_column_if_absent("predicted_price", DOUBLE)
    scores = {"predicted_price": predicted_price(model, lake.silver.read())}
    return merge.update_from_self(lake.silver, scores, where)


def score_unscored(lake: Lake, model: PriceModel) -> None:
    """Backfill missing predictions in silver, for jobs that then score only changed rows.

    Nothing is committed if every row is already scored.
    """
    if not lake.silver.exists():
        return
    lake.silver.add_column_if_absent("predicted_price", DOUBLE)
    if not lake.silver.read().filter(UNSCORED).isEmpty():
        score_silver(lake, model, UNSCORED)


def score_with_model_version(
    listings: DataFrame, loaded_model: LoadedModel
) -> DataFrame:
    """Return silver rows with ``predicted_price`` and the ``model_version`` that produced it."""
    version = F.lit(loaded_model.version).cast("bigint")
    return to_silver(listings, loaded_model.model).withColumn("model_version", version)


def merge_and_rescore(
    lake: Lake, changes: DataFrame, loaded_model: LoadedModel
) -> Commit:
    """Upsert one listing row per id, scoring only unscored rows and those with changed features.

    Other rows keep their existing score and ``model_version``, even if their price changed.
    """
    base_commit = lake.silver.commit_of()
    existing_df = lake.silver.rows_of(base_commit).join(
        changes.select("id"), "id", "left_semi"
    )
    changed_features_sql = differing_columns_sql("old", "new", FEATURES)
    joined_df = (
        to_silver(changes)
        .alias("new")
        .join(existing_df.alias("old"), F.expr("new.id = old.id"), "left")
        .selectExpr(
            "new.*",
            "old.predicted_price",
            "old.model_version",
            f"nvl2(old.id, 'update', 'insert') AS {CHANGE}",
            f"old.predicted_price IS NULL OR size({changed_features_sql}) > 0 AS needs_score",
        )
    )
    rescored_columns = {
        "predicted_price": predict_with_selected_model(
            "needs_score", {True: loaded_model.model}, joined_df
        ).cast("float"),
        "model_version": F.lit(loaded_model.version),
    }
    score_columns = {
        name: F.when(F.col("needs_score"), new_value).otherwise(F.col(name))
        for name, new_value in rescored_columns.items()
    }
    return lake.silver.commit_changes(base_commit, joined_df.withColumns(score_columns))


def _has_bronze_ids(lake: Lake, version: int) -> bool:
    """Return whether only refreshes have inserted or deleted silver rows up to ``version``."""
    mirror_version = lake.silver.progress(MIRROR_VERSION)
    return mirror_version is not None and not any(
        commit.operation == "REPLACE"
        or (commit.written and commit.written.num_updated < commit.written.num_rows)
        for commit in map(lake.silver.commit_of, range(mirror_version + 1, version + 1))
    )

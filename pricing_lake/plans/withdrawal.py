"""Roll back a merged batch across the bronze, silver and gold tables."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.models.price_model import PriceModel
from pricing_lake.operators.merge import KnownMatches
from pricing_lake.operators.sizes import is_small
from pricing_lake.plans.bronze import current_listings
from pricing_lake.plans.gold import refresh_gold
from pricing_lake.plans.journal import (
    LAST_BATCH,
    STEP,
    ROLLED_BACK_BATCH_PREFIX,
    exclude_rolled_back_batches,
    get_rolled_back_batches,
)
from pricing_lake.plans.silver import refresh_silver, score_unscored
from pricing_lake.sources.commits import (
    CHANGE,
    DEFAULT_COMMIT_METADATA,
    Commit,
    CommitMetadata,
)
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.limits import prefer_adaptive_broadcasts, limit_task_size
from pricing_lake.sources.scratch import cached

OPERATION = "WITHDRAW BATCH"


class RollbackNotAllowedError(ValueError):
    """Raised when the batch is not in the journal, or bronze has writes that bypassed it."""


def roll_back_batch(lake: Lake, batch_id: int, model: PriceModel) -> None:
    """Commit bronze, silver and gold versions that exclude a batch. Earlier versions stay readable.

    Only listings last updated by the batch are written: each reverts to its latest remaining
    update or to the initial export, or is deleted if it has neither. Late-arriving rows for the
    batch are not merged. Idempotent: a rerun completes an interrupted rollback or is a no-op.
    """
    metadata = DEFAULT_COMMIT_METADATA.reaching(
        f"{ROLLED_BACK_BATCH_PREFIX}{batch_id}", batch_id
    )
    bronze_matches = None
    if batch_id not in get_rolled_back_batches(lake):
        bronze_matches = _roll_back_bronze(lake, batch_id, metadata)
    score_unscored(lake, model)
    refresh_silver(lake, model, metadata, bronze_matches)
    refresh_gold(lake, metadata)


def build_rollback_report(lake: Lake, from_version: int, to_version: int) -> DataFrame:
    """Report whether each listing was kept, reverted or removed between two silver versions."""
    before_df = lake.silver.read(from_version).selectExpr(
        "id", "struct(price, size_score, predicted_price) AS old"
    )
    changes = lake.silver.changes_between(from_version, to_version).selectExpr(
        "id", CHANGE, "struct(price, size_score, predicted_price) AS new"
    )

    def change_case_sql(if_updated: str, if_deleted: str, if_unchanged: str) -> str:
        cases = f"WHEN 'update' THEN {if_updated} WHEN 'delete' THEN {if_deleted} ELSE {if_unchanged}"
        return f"CASE {CHANGE} {cases} END"

    return (
        before_df.join(changes, "id", "left")
        .withColumn("now", F.expr(change_case_sql("new", "NULL", "old")))
        .selectExpr(
            "id",
            change_case_sql("'reverted'", "'removed'", "'kept'") + " AS outcome",
            "old.price AS old_price",
            "old.predicted_price AS old_predicted_price",
            "now.*",
        )
    )


def _roll_back_bronze(
    lake: Lake, batch_id: int, metadata: CommitMetadata
) -> KnownMatches | None:
    """Roll back a batch in bronze. Return the ids its merge wrote if they cover every change."""
    merge_commit = _find_first_merge_commit(lake, batch_id)
    _require_rollback_allowed(lake, batch_id, merge_commit)
    base_commit = lake.bronze.commit_of()
    updates = exclude_rolled_back_batches(lake, lake.journal.read())
    initial_listings = lake.bronze.read(0)
    # The affected ids appear in no later batch, so only earlier batches are scanned, and only once.
    earlier_updates = updates.filter(F.col("batch_id") < batch_id)
    with (
        prefer_adaptive_broadcasts(lake.spark),
        limit_task_size(initial_listings, updates),
        cached(_get_ids_last_updated_by(updates, batch_id)) as affected_ids,
        cached(_filter_by_ids(earlier_updates, affected_ids)) as history,
    ):
        restored_df = current_listings(
            _filter_by_ids(initial_listings, affected_ids), history
        )
        restore_updates = restored_df.withColumn(CHANGE, F.lit("update"))
        changes = affected_ids.join(restore_updates, "id", "left").fillna(
            {CHANGE: "delete"}
        )
        lake.bronze.commit_changes(
            base_commit, changes, metadata, f"{OPERATION} {batch_id}"
        )
        if merge_commit is None:
            return None
        merged_ids = lake.bronze.changes_between(
            merge_commit.version - 1, merge_commit.version
        ).select("id")
        # The merged ids exclude the batch's late-arriving rows and rows superseded by another batch.
        covers_all_ids = affected_ids.join(merged_ids, "id", "left_anti").isEmpty()
        return KnownMatches(base_commit.version, merged_ids) if covers_all_ids else None


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to cached ids. The ids are the build side, so the wide rows are streamed."""
    return df.join(
        ids if is_small(ids) else ids.hint("shuffle_hash"), "id", "left_semi"
    )


def _find_first_merge_commit(lake: Lake, batch_id: int) -> Commit | None:
    """Return the first bronze commit that merged the batch, or None if it is missing or empty."""
    commits = lake.bronze.commits()
    first_commit = next(
        (c for c in commits if c.progress.get(LAST_BATCH) == batch_id), None
    )
    return first_commit if first_commit and first_commit.written else None


def _get_ids_last_updated_by(updates: DataFrame, batch_id: int) -> DataFrame:
    """Return the ids that appear in the given batch and in no later batch."""
    return (
        updates.filter(F.col("id").isNotNull() & (F.col("batch_id") >= batch_id))
        .groupBy("id")
        .agg(F.max("batch_id").alias("last_batch"))
        .filter(F.col("last_batch") == batch_id)
        .select("id")
    )


def _require_rollback_allowed(
    lake: Lake, batch_id: int, merge_commit: Commit | None
) -> None:
    if not lake.journal.exists() or (
        merge_commit is None
        and lake.journal.read().filter(f"batch_id = {batch_id}").isEmpty()
    ):
        raise RollbackNotAllowedError(f"the lake's journal has no batch {batch_id}")
    for previous_commit, commit in pairwise(lake.bronze.commits()):
        is_journaled = commit.progress.get(STEP) != previous_commit.progress.get(STEP)
        if (
            commit.written
            and not is_journaled
            and not commit.operation.startswith(OPERATION)
        ):
            raise RollbackNotAllowedError(
                f"bronze version {commit.version} is not from the journal"
            )

"""Process each batch through bronze, silver and gold, resuming from the last checkpoint."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.models.price_model import PriceModel
from pricing_lake.operators.merge import KnownMatches, find_matches_per_batch
from pricing_lake.plans import bronze
from pricing_lake.plans.gold import SILVER_VERSION, refresh_gold
from pricing_lake.plans.journal import STEP, PendingUpdates, Delivery, ingest_updates
from pricing_lake.plans.silver import BRONZE_VERSION, refresh_silver, score_unscored
from pricing_lake.sources.commits import (
    DEFAULT_COMMIT_METADATA,
    VERSION,
    Commit,
    CommitMetadata,
)
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.limits import prefer_adaptive_broadcasts, limit_task_size
from pricing_lake.sources.scratch import TempWorkspace
from pricing_lake.sources.snapshots import HIDDEN_BY, extends_commit, is_live_in
from pricing_lake.sources.versioned_table import VersionedTable


def run_medallion(
    lake: Lake,
    listings: DataFrame,
    updates: DataFrame,
    delivered: Sequence[Delivery],
    model: PriceModel,
    stop_after: tuple[str, int] | None = None,
) -> list[tuple[str, int]]:
    """Run the pending pipeline steps, and return the (layer, step) pairs that were committed.

    Step 0 loads the export, and each later step merges one batch or its late-arriving rows. Each
    layer records its step in the same commit as its data, so a restart needs no state outside the
    tables. ``stop_after`` ends the run early, once the given (layer, step) is committed.
    """
    committed = []
    with (
        lake.bronze.rewriting_rarely(),
        lake.silver.rewriting_rarely(),
        lake.gold.rewriting_rarely(),
        closing(_commit_steps(lake, listings, updates, delivered, model)) as steps,
    ):
        for layer_and_step in steps:
            committed.append(layer_and_step)
            if layer_and_step == stop_after:
                break
    return committed


def compute_step_totals(lake: Lake) -> DataFrame:
    """Compute row counts and price totals per layer and step from the stored table versions."""
    layers = {
        "bronze": (lake.bronze, "price", "double(NULL)"),
        "silver": (lake.silver, "price", "predicted_price"),
        "gold": (lake.gold, "sum_price", "sum_predicted_price"),
    }
    totals = [
        _compute_step_group_totals(
            table, step_commits, price_sql, predicted_price_sql
        ).select(F.lit(layer).alias("layer"), "*")
        for layer, (table, price_sql, predicted_price_sql) in layers.items()
        for step_commits in _group_steps_by_shared_files(_first_commit_per_step(table))
    ]
    return reduce(DataFrame.union, totals)


def _group_steps_by_shared_files(
    step_commits: dict[int, Commit],
) -> Iterator[dict[int, Commit]]:
    """Yield groups of steps in which the latest commit extends all the others."""
    while step_commits:
        latest_commit = max(step_commits.values(), key=attrgetter("version"))
        group = {
            step: commit
            for step, commit in step_commits.items()
            if extends_commit(latest_commit, commit)
        }
        yield group
        step_commits = {
            step: commit for step, commit in step_commits.items() if step not in group
        }


def _compute_step_group_totals(
    table: VersionedTable,
    step_commits: dict[int, Commit],
    price_sql: str,
    predicted_price_sql: str,
) -> DataFrame:
    """Compute the totals for a group of steps in a single scan of their shared files."""
    interval_totals = (
        table.lifespans_of(max(step_commits.values(), key=attrgetter("version")))
        .groupBy(VERSION, HIDDEN_BY)
        .agg(
            F.expr("count(*) AS num_rows"),
            F.expr(f"sum({price_sql}) AS sum_price"),
            F.expr(f"sum({predicted_price_sql}) AS sum_predicted_price"),
        )
    )

    def sum_as_of(name: str, commit: Commit) -> Column:
        return F.sum(F.when(is_live_in(commit.version), F.col(name)))

    step_structs = [
        F.struct(
            F.lit(step).cast("bigint").alias("step"),
            F.coalesce(sum_as_of("num_rows", commit), F.lit(0)).alias("num_rows"),
            *(
                sum_as_of(name, commit).alias(name)
                for name in ("sum_price", "sum_predicted_price")
            ),
        )
        for step, commit in step_commits.items()
    ]
    return interval_totals.agg(F.array(step_structs).alias("steps")).select(
        F.inline("steps")
    )


def _commit_steps(
    lake: Lake,
    listings: DataFrame,
    updates: DataFrame,
    delivered: Sequence[Delivery],
    model: PriceModel,
) -> Iterator[tuple[str, int]]:
    """Commit the pending steps one at a time, yielding (layer, step) after each commit."""
    if not lake.bronze.exists():
        lake.bronze.create_if_absent(
            listings, DEFAULT_COMMIT_METADATA.reaching(STEP, 0)
        )
        yield "bronze", 0
    score_unscored(lake, model)
    yield from _refresh_downstream_layers(lake, model)

    for pending in ingest_updates(lake, updates, delivered):
        bronze.quarantine_null_ids(lake, pending.rows)
        with TempWorkspace(lake.spark, "matches") as workspace:
            matches_by_batch = _precompute_matches(lake.bronze, pending, workspace)
            for batch_id, metadata in pending.stamps.items():
                rows, matches = pending.newest_of(batch_id), matches_by_batch.get(
                    batch_id
                )
                bronze.merge_updates(
                    lake, rows, CommitMetadata(progress=metadata.progress), matches
                )
                yield "bronze", metadata.progress[STEP]
                yield from _refresh_downstream_layers(lake, model)


def _precompute_matches(
    table: VersionedTable, pending: PendingUpdates, workspace: TempWorkspace
) -> dict[int, KnownMatches]:
    """Precompute each pending batch's merge matches, if multiple batches can share the lookup."""
    if len(pending.filled) < 2:
        return {}
    base_commit = table.commit_of()
    matches = find_matches_per_batch(table, base_commit, pending.newest, "batch_id")
    with prefer_adaptive_broadcasts(matches.sparkSession), limit_task_size(matches):
        materialized = workspace.store(matches)
    return {
        batch_id: KnownMatches(
            version, materialized.filter(F.col("batch_id") == batch_id)
        )
        for version, batch_id in enumerate(pending.stamps, base_commit.version)
    }


def _refresh_downstream_layers(
    lake: Lake, model: PriceModel
) -> Iterator[tuple[str, int]]:
    """Refresh silver and then gold to bronze's step, skipping layers that are up to date."""
    bronze_commit = lake.bronze.commit_of()
    step = bronze_commit.progress.get(STEP, 0)
    if not lake.silver.has_reached(BRONZE_VERSION, bronze_commit.version):
        refresh_silver(lake, model, DEFAULT_COMMIT_METADATA.reaching(STEP, step))
        yield "silver", step
    if not lake.gold.has_reached(SILVER_VERSION, lake.silver.commit_of().version):
        refresh_gold(lake, DEFAULT_COMMIT_METADATA.reaching(STEP, step))
        yield "gold", step


def _first_commit_per_step(table: VersionedTable) -> dict[int, Commit]:
    """Map each step to its first commit. Later commits by other jobs only inherit the marker."""
    commits_with_step = [
        commit for commit in table.commits() if STEP in commit.progress
    ]
    return {commit.progress[STEP]: commit for commit in reversed(commits_with_step)}

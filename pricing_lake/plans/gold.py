"""Gold layer: actual and predicted price totals per group of comparable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.schemas import GOLD_KEY
from pricing_lake.sources.commits import (
    CHANGE,
    DEFAULT_COMMIT_METADATA,
    Commit,
    CommitMetadata,
)
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.limits import prefer_adaptive_broadcasts, limit_task_size
from pricing_lake.sources.scratch import cached
from pricing_lake.sources.snapshots import extends_commit, is_live_in

# Progress marker for the last silver version processed into gold.
SILVER_VERSION = "silver_version"

# Above this many changed rows, too many groups are affected to be worth filtering silver by them.
MAX_FILTERING_CHANGES = 25_000

_GROUP_CHANGE_TYPE_SQL = (
    "if(num_listings IS NULL, 'delete', if(was_stored, 'update', 'insert'))"
)


def to_gold(scored_listings: DataFrame) -> DataFrame:
    """Aggregate scored listings by the gold key. Null keys form groups; sums ignore null values."""
    return scored_listings.groupBy(*GOLD_KEY).agg(
        F.sum("price").alias("sum_price"),
        F.sum("predicted_price").alias("sum_predicted_price"),
        F.count("*").alias("num_listings"),
    )


def rebuild_gold(lake: Lake, stamp: CommitMetadata = DEFAULT_COMMIT_METADATA) -> Commit:
    """Overwrite gold with a full aggregation of silver."""
    silver_commit = lake.silver.commit_of()
    totals = to_gold(lake.silver.rows_of(silver_commit))
    return lake.gold.create_or_replace(
        totals, stamp.reaching(SILVER_VERSION, silver_commit.version)
    )


def refresh_gold(lake: Lake, stamp: CommitMetadata = DEFAULT_COMMIT_METADATA) -> None:
    """Incrementally refresh gold, writing only the groups affected by changes in silver.

    A group is affected if a changed row was or is in it. Affected groups are recomputed rather
    than adjusted by a delta, since a NaN cannot be subtracted back out of a sum. Groups that
    become empty are deleted. If silver has no new version, nothing is committed.
    """
    version = lake.silver.commit_of().version
    processed_version = lake.gold.progress(SILVER_VERSION)
    if processed_version == version:
        return
    silver_changes = (
        None
        if processed_version is None
        else lake.silver.changes_between(processed_version, version)
    )
    if silver_changes is None:
        rebuild_gold(lake, stamp)
        return

    base_commit = lake.gold.commit_of()
    stamp = stamp.reaching(SILVER_VERSION, version)
    old_commit = lake.silver.commit_of(processed_version)
    new_commit = lake.silver.commit_of(version)
    if list(new_commit.segments) == list(old_commit.segments):
        no_changes = (
            lake.gold.rows_of(base_commit).limit(0).withColumn(CHANGE, F.lit("update"))
        )
        lake.gold.commit_changes(base_commit, no_changes, stamp)
        return
    num_changes = sum(
        segment.num_rows for segment in new_commit.segments[len(old_commit.segments) :]
    )
    if extends_commit(new_commit, old_commit) and num_changes > MAX_FILTERING_CHANGES:
        gold_changes = _compute_gold_changes(
            lake.silver.lifespans_of(new_commit), processed_version, version
        )
        lake.gold.commit_changes(base_commit, gold_changes, stamp)
        return

    previous_rows = lake.silver.read(processed_version).join(
        silver_changes.select("id"), "id", "left_semi"
    )
    group_keys = (
        previous_rows.select(*GOLD_KEY)
        .union(silver_changes.select(*GOLD_KEY))
        .distinct()
    )
    join_condition = F.expr(base_commit.layout.key_match("gold", "touched"))
    # Caching tells Spark the size of the group keys. It filters silver before aggregating if they
    # are small enough to broadcast, and afterwards if not, so a hot key never skews the join.
    with prefer_adaptive_broadcasts(lake.spark), limit_task_size(group_keys), cached(
        group_keys
    ) as affected_keys:
        before, after = (
            totals.alias("gold").join(
                affected_keys.alias("touched"), join_condition, "left_semi"
            )
            for totals in (
                lake.gold.rows_of(base_commit),
                to_gold(lake.silver.read(version)),
            )
        )
        gold_changes = _group_changes(before, after)
        lake.gold.commit_changes(base_commit, gold_changes, stamp)


def get_refreshed_groups(lake: Lake, version: int) -> DataFrame:
    """Return the groups written by an incremental refresh, with old and new listing counts."""
    changes = lake.gold.changes_between(version - 1, version)
    if changes is None:
        raise ValueError(f"gold version {version} is a rebuild, not a refresh")
    join_condition = F.expr(lake.gold.commit_of(version).layout.key_match("new", "old"))
    return (
        changes.alias("new")
        .join(lake.gold.read(version - 1).alias("old"), join_condition, "left")
        .selectExpr(
            *(f"new.{name}" for name in GOLD_KEY),
            "nvl(old.num_listings, 0) AS old_num_listings",
            "nvl(new.num_listings, 0) AS num_listings",
            "new.sum_price",
            "new.sum_predicted_price",
        )
    )


def _compute_gold_changes(
    row_history: DataFrame, old_version: int, new_version: int
) -> DataFrame:
    """Compute the changes to gold between two silver versions in a single aggregation."""
    return (
        row_history.withColumns(
            {"in_old": is_live_in(old_version), "in_new": is_live_in(new_version)}
        )
        .groupBy(*GOLD_KEY)
        .agg(
            F.expr("sum(if(in_new, price, NULL)) AS sum_price"),
            F.expr("sum(if(in_new, predicted_price, NULL)) AS sum_predicted_price"),
            F.expr("sum(if(in_new, 1L, NULL)) AS num_listings"),
            F.expr("any(in_old) AS was_stored"),
            F.expr("any(in_old != in_new) AS is_touched"),
        )
        .filter("is_touched")
        .withColumn(CHANGE, F.expr(_GROUP_CHANGE_TYPE_SQL))
    )


def _group_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that bring stored groups to their new totals."""
    value_columns = ("sum_price", "sum_predicted_price", "num_listings", "was_stored")
    return (
        before.select(*GOLD_KEY, F.lit(True).alias("was_stored"))
        .unionByName(after, allowMissingColumns=True)
        .groupBy(*GOLD_KEY)
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .withColumn(CHANGE, F.expr(_GROUP_CHANGE_TYPE_SQL))
    )

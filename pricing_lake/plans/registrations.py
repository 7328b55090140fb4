"""Jobs that update the model registry in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.addresses import normalize_stage
from pricing_lake.models.registry import STAGES, ModelRegistry
from pricing_lake.operators.lookup import lookup_join
from pricing_lake.operators.merge import append_new_rows
from pricing_lake.operators.ordering import with_row_number
from pricing_lake.sources.commits import CHANGE, DEFAULT_COMMIT_METADATA, TableLayout
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.scratch import materialize
from pricing_lake.sources.versioned_table import VersionedTable

_VERSION_KEY = ["model_name", "model_version"]
_EVENT_LAYOUT = TableLayout(key=("event_id",))

# Progress marker for the last event log version applied to the registry.
EVENT_LOG_VERSION = "event_log_version"


def register_runs(
    registry: ModelRegistry, model_name: str, runs: DataFrame, order_by: str
) -> DataFrame:
    """Register, in order, the runs not yet under ``model_name``; return the new versions."""
    base_commit = registry.versions.commit_of()
    existing_versions = registry.versions.rows_of(base_commit).filter(
        F.col("model_name") == model_name
    )
    max_version = existing_versions.agg(F.max("model_version")).first()[0] or 0
    new_runs = with_row_number(
        runs.join(existing_versions, "run_id", "left_anti"), "number", [], [order_by]
    )
    new_versions = new_runs.withColumns(
        {
            "model_name": F.lit(model_name),
            "model_version": F.col("number") + max_version,
            "stage": F.lit("None"),
            "note": F.lit(None),
            CHANGE: F.lit("insert"),
        }
    )
    commit = registry.versions.commit_changes(base_commit, new_versions)
    return registry.versions.changes_between(base_commit.version, commit.version).drop(
        CHANGE
    )


def rejected_events_table(lake: Lake) -> VersionedTable:
    """Return the table of rejected registry events, each with its rejection ``reason``."""
    return lake.table("registry_events_rejected", _EVENT_LAYOUT)


def apply_events(registry: ModelRegistry, events: DataFrame) -> DataFrame:
    """Apply register and transition requests in event-time order, as a single commit.

    No loop over the events is needed: a version number comes from the registration's rank within
    its model, and a version's stage from its last valid transition. Returns every version with
    the ``num_transitions`` applied by this call. Stages set by an event are normalized to their
    spelling in ``STAGES``.

    Idempotent per ``event_id``: new events are first appended to a log, and the registry
    checkpoints the log version in the same commit as the resulting changes.
    """
    event_log = registry.lake.table("registry_events", _EVENT_LAYOUT)
    append_new_rows(event_log, events.distinct())
    base_commit = registry.versions.commit_of()
    existing_versions = registry.versions.rows_of(base_commit)
    checkpoint = base_commit.progress.get(EVENT_LOG_VERSION, -1)
    log_version = event_log.commit_of().version
    if checkpoint == log_version:
        return existing_versions.selectExpr(
            *_VERSION_KEY, "run_id", "stage", "note", "0L AS num_transitions"
        )
    pending_events = event_log.changes_between(checkpoint, log_version).drop(CHANGE)
    requests = pending_events.withColumn("moment", F.struct("event_at", "event_id"))
    versions = existing_versions.unionByName(
        _build_new_versions(existing_versions, requests), allowMissingColumns=True
    )

    registrations = versions.selectExpr(*_VERSION_KEY, "true AS known", "registered")
    canonical_stages = F.lit(list(STAGES))
    stage_position = F.array_position(
        F.lit([s.lower() for s in STAGES]), normalize_stage(F.col("stage"))
    )
    rejection_reason_sql = """
        CASE WHEN event_type = 'register' THEN if(run_id IS NULL, 'no run_id', NULL)
             WHEN event_type != 'transition' THEN 'unknown event type'
             WHEN new_stage IS NULL THEN 'unknown stage'
             WHEN known IS NULL THEN 'unknown version'
             WHEN registered > moment THEN 'version not registered yet' END"""
    validation_results = materialize(
        lookup_join(requests, registrations, dict(zip(_VERSION_KEY, _VERSION_KEY)))
        .withColumn(
            "new_stage", F.get(canonical_stages, (stage_position - 1).cast("int"))
        )
        .withColumn("reason", F.expr(rejection_reason_sql)),
        "registry-events",
    )
    transitions = (
        validation_results.filter("event_type = 'transition' AND reason IS NULL")
        .groupBy(*_VERSION_KEY)
        .agg(
            F.count("*").alias("moves"),
            F.max_by("new_stage", "moment").alias("last_stage"),
        )
    )
    result = versions.join(transitions, _VERSION_KEY, "left").selectExpr(
        *_VERSION_KEY,
        "run_id",
        "nvl(last_stage, stage) AS stage",
        "note",
        "nvl(moves, 0) AS num_transitions",
        f"nvl2(registered, 'insert', nvl2(moves, 'update', NULL)) AS {CHANGE}",
    )
    rejected_events = validation_results.filter("reason IS NOT NULL").select(
        *events.columns, "reason"
    )
    append_new_rows(rejected_events_table(registry.lake), rejected_events)
    changes = result.filter(F.col(CHANGE).isNotNull())
    registry.versions.commit_changes(
        base_commit,
        changes,
        DEFAULT_COMMIT_METADATA.reaching(EVENT_LOG_VERSION, log_version),
    )
    return result.drop(CHANGE)


def mark_latest_in_stage(versions: DataFrame) -> DataFrame:
    """Normalize stages to lower case, and flag the latest version per model and stage."""
    normalized = versions.withColumn("stage", normalize_stage(F.col("stage")))
    latest_versions = (
        normalized.groupBy("model_name", "stage")
        .agg(F.max("model_version").alias("model_version"))
        .selectExpr(*_VERSION_KEY, "true AS is_latest_in_stage")
    )
    return normalized.join(latest_versions, _VERSION_KEY, "left").fillna(
        {"is_latest_in_stage": False}
    )


def _build_new_versions(existing_versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a version per valid register request, with its event time and id in ``registered``."""
    valid_requests = requests.filter("event_type = 'register' AND run_id IS NOT NULL")
    numbered_requests = with_row_number(
        valid_requests.select("model_name", "run_id", "moment"),
        "number",
        ["model_name"],
        ["moment"],
    )
    max_versions = existing_versions.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    return lookup_join(
        numbered_requests, max_versions, {"model_name": "model_name"}
    ).selectExpr(
        "model_name",
        "nvl(highest, 0) + number AS model_version",
        "'None' AS stage",
        "run_id",
        "moment AS registered",
    )

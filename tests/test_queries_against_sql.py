"""Tests that every query expressible in SQL matches an independent DuckDB reference result."""

import pytest

from pricing_lake.queries import (
    explanation,
    explanation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    versions,
    versions_sql,
    workflows,
    workflows_sql,
)
from tests.comparison import assert_same_table, run_sql

REFERENCE_SQL = {
    ingest.bronze_initial_load: ingest_sql.INITIAL_LISTINGS,
    ingest.bronze_counts_by_superhost: ingest_sql.LISTINGS_PER_PARTITION,
    ingest.bronze_merge_updates: ingest_sql.MERGED_LISTINGS,
    ingest.bronze_merge_strict: ingest_sql.STRICTLY_MERGED_LISTINGS,
    ingest.bronze_merge_newest_change: ingest_sql.NEWEST_CHANGE_LISTINGS,
    ingest.merge_price_only: ingest_sql.LISTINGS_AT_OBSERVED_PRICES,
    ingest.ingest_to_silver: ingest_sql.MERGED_SILVER,
    ingest.preview_listings: ingest_sql.FIRST_SILVER_ROWS,
    ingest.update_batch_validation: ingest_sql.BATCH_CHECKS,
    ingest.listing_value_checks: ingest_sql.BROKEN_VALUE_RULES,
    versions.bronze_table_history: versions_sql.BRONZE_HISTORY,
    versions.bronze_as_of_version: versions_sql.BRONZE_BEFORE_LAST_COMMIT,
    versions.bronze_as_of_timestamp: versions_sql.BRONZE_AS_OF_TIMESTAMP,
    versions.bronze_version_counts: versions_sql.FIRST_AND_LAST_COUNTS,
    versions.bronze_version_changes: versions_sql.CHANGED_LISTINGS,
    versions.merge_partition_moves: versions_sql.PARTITION_MOVES,
    versions.listing_price_history: versions_sql.PRICE_HISTORY,
    workflows.medallion_resume_after_stop: workflows_sql.LAYER_TOTALS_PER_STEP,
    workflows.withdraw_bad_batch: workflows_sql.LISTINGS_WITHOUT_LARGEST_BATCH,
    scoring.score_silver_write_back: scoring_sql.SCORED_SILVER,
    scoring.score_to_gold: scoring_sql.CURRENT_GOLD,
    scoring.silver_add_column: scoring_sql.SILVER_VERSION_TOTALS,
    scoring.silver_incremental_rescore: scoring_sql.RESCORED_SILVER,
    scoring.gold_incremental_refresh: scoring_sql.REFRESHED_GOLD_GROUPS,
    scoring.gold_rebuild_partly_scored: scoring_sql.PARTLY_SCORED_GOLD,
    scoring.score_new_arrivals: scoring_sql.SCORED_UPDATES,
    scoring.score_rows_in_sql: scoring_sql.SCORED_LISTINGS,
    scoring.score_requests_by_uri: scoring_sql.REQUESTS_SCORED_BY_MODEL_URI,
    market.gold_neighbourhood_price_gap: market_sql.NEIGHBOURHOOD_PRICE_GAPS,
    market.gold_price_rollup: market_sql.PRICE_ROLLUP,
    market.gold_superhost_premium: market_sql.SUPERHOST_PREMIUMS,
    market.top_underpriced_listings: market_sql.MOST_UNDERPRICED,
    preparation.stable_holdout_split: preparation_sql.STABLE_SPLIT,
    preparation.impute_encode_booleans: preparation_sql.ENCODED_BOOLEANS,
    preparation.impute_numeric_mean: preparation_sql.IMPUTED_NUMBERS,
    preparation.standardize_numeric_features: preparation_sql.STANDARDIZED_NUMBERS,
    preparation.prepared_feature_matrix: preparation_sql.INPUT_VECTORS,
    preparation.category_vocabulary: preparation_sql.TRAINING_CATEGORIES,
    preparation.onehot_encode_arrivals: preparation_sql.UPDATE_CATEGORY_INDICES,
    profiles.listing_column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.feature_drift_by_batch: profiles_sql.BATCH_DRIFT,
    explanation.explanation_samples: explanation_sql.EXPLANATION_SAMPLES,
    explanation.shapley_values_linear: explanation_sql.LINEAR_SHAPLEY_VALUES,
    registry.trial_leaderboard: registry_sql.RANKED_RUNS,
    registry.parameter_effect_summary: registry_sql.SCORES_BY_PARAMETER,
    registry.register_best_runs: registry_sql.REGISTRY_WITH_BEST_RUNS,
    registry.registry_apply_events: registry_sql.REGISTRY_AFTER_EVENTS,
    registry.resolve_model_uris: registry_sql.RESOLVED_MODEL_URIS,
    registry.production_model_metrics: registry_sql.PRODUCTION_METRICS,
    registry.compare_registered_versions: registry_sql.RANKED_VERSIONS,
    registry.staging_price_impact: registry_sql.STAGING_IMPACT,
    features.feature_table_create: ingest_sql.MERGED_SILVER,
    features.feature_table_key_violations: features_sql.KEY_VIOLATIONS,
    features.training_set_from_lookups: features_sql.PRICES_WITH_FEATURES,
    features.training_set_from_labels: features_sql.LABELS_WITH_CURRENT_FEATURES,
    features.training_set_two_feature_tables: features_sql.LABELS_WITH_AREA_FEATURES,
    features.training_set_point_in_time: features_sql.LABELS_WITH_PAST_FEATURES,
    features.score_batch_by_key: features_sql.REQUESTS_SCORED_BY_KEY,
    features.lookup_coverage_daily: features_sql.DAILY_LOOKUP_COVERAGE,
    streams.stream_bronze_upsert: streams_sql.LISTINGS_WITH_LATEST_UPDATE,
    streams.stream_silver_scoring: streams_sql.CURRENT_PREDICTED_PRICES,
    streams.stream_gold_refresh: scoring_sql.CURRENT_GOLD,
    streams.stream_feature_table_refresh: streams_sql.NEWEST_FEATURES,
    streams.stream_score_requests: streams_sql.SCORED_REQUESTS,
    streams.stream_update_activity: streams_sql.DAILY_UPDATE_ACTIVITY,
    streams.stream_model_error_daily: streams_sql.DAILY_MODEL_ERRORS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, dirty_dir, query):
    assert_same_table(
        query(spark, dirty_dir).toArrow(), run_sql(dirty_dir, REFERENCE_SQL[query])
    )

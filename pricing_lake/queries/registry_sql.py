"""DuckDB reference SQL for the experiment run and model registry queries."""

from pricing_lake.queries.shared_sql import (
    MODEL_URI_TARGETS,
    INITIAL_SILVER,
    SPLIT,
    format_each,
    latest_in_stage_sql,
    scoring_ctes,
)

_METRICS = ("val_r2_score", "val_rmse", "val_mae", "training_r2_score")

_RUN_SCORES = f"""
WITH final_values AS (
    SELECT DISTINCT ON (run_id, metric_name) * FROM run_metrics WHERE isfinite(metric_value)
    ORDER BY logged_at DESC, metric_value DESC),
run_scores AS (
    SELECT run_id, experiment, run_name, run_status,
           {format_each("max(metric_value) FILTER (metric_name = '{0}') AS {0}", _METRICS)}
    FROM experiment_runs LEFT JOIN final_values USING (run_id) GROUP BY ALL),
finished AS (FROM run_scores WHERE run_status = 'FINISHED' AND val_r2_score IS NOT NULL)"""

_ERROR_METRICS = """
    sqrt(avg((price - prediction) ^ 2)) AS rmse, avg(abs(price - prediction)) AS mae,
    1 - avg((price - prediction) ^ 2) / nullif(var_pop(price), 0) AS r2_score"""

RANKED_RUNS = f"""{_RUN_SCORES}
SELECT *, 'runs:/' || run_id || '/model' AS model_uri,
       row_number() OVER (PARTITION BY experiment ORDER BY val_r2_score DESC NULLS LAST, run_id)
           AS trial_rank
FROM run_scores"""

SCORES_BY_PARAMETER = f"""{_RUN_SCORES}
SELECT experiment, param_name, param_value, count(*) AS num_runs, avg(val_r2_score) AS mean_r2,
       min(val_r2_score) AS min_r2, max(val_r2_score) AS max_r2,
       first(run_id ORDER BY val_r2_score DESC, run_id) AS best_run_id
FROM finished JOIN run_params USING (run_id) GROUP BY ALL"""

REGISTRY_WITH_BEST_RUNS = f"""{_RUN_SCORES},
own AS (FROM model_versions WHERE model_name = 'listing_pricing'),
best AS (SELECT DISTINCT ON (experiment) * FROM finished ORDER BY val_r2_score DESC, run_id)
SELECT model_name, model_version, run_id, stage, 'runs:/' || run_id || '/model' AS model_uri,
       false AS is_new
FROM model_versions
UNION ALL
SELECT 'listing_pricing',
       (SELECT coalesce(max(model_version), 0) FROM own) + row_number() OVER (ORDER BY experiment),
       run_id, 'None', 'runs:/' || run_id || '/model', true
FROM best ANTI JOIN own USING (run_id)"""

REGISTRY_AFTER_EVENTS = """
WITH requests AS (
    SELECT *, coalesce(highest, 0) + count(run_id) FILTER (event_type = 'register')
                  OVER (PARTITION BY model_name ORDER BY event_at, event_id) AS highest_so_far
    FROM (SELECT DISTINCT * FROM registry_events)
    LEFT JOIN (SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY ALL)
        USING (model_name)),
versions AS (
    SELECT model_name, model_version, run_id, stage FROM model_versions
    UNION ALL
    SELECT model_name, highest_so_far, run_id, 'none' FROM requests
    WHERE event_type = 'register' AND run_id IS NOT NULL),
moves AS (
    SELECT model_name, model_version, count(*) AS num_moves,
           last(stage ORDER BY event_at, event_id) AS last_stage
    FROM requests
    WHERE event_type = 'transition' AND model_version <= highest_so_far
      AND lower(stage) IN ('none', 'staging', 'production', 'archived')
    GROUP BY ALL)
SELECT *, model_version = max(model_version) OVER (PARTITION BY model_name, stage)
          AS is_latest_in_stage
FROM (SELECT model_name, model_version, run_id, lower(coalesce(last_stage, stage)) AS stage,
             coalesce(num_moves, 0) AS num_transitions
      FROM versions LEFT JOIN moves USING (model_name, model_version))"""

RESOLVED_MODEL_URIS = f"""
WITH {MODEL_URI_TARGETS}
SELECT a.model_uri, count(DISTINCT request_id) AS num_requests,
       if(well_formed, if(run_id IS NULL, 'not_found', 'resolved'), 'malformed') AS outcome,
       run_id, model_version
FROM addresses a
JOIN score_requests r ON r.model_uri IS NOT DISTINCT FROM a.model_uri
LEFT JOIN address_targets t ON t.model_uri = a.model_uri
GROUP BY ALL"""

PRODUCTION_METRICS = f"""
WITH RECURSIVE {INITIAL_SILVER}, {scoring_ctes("scores", "initial_silver")}
SELECT {SPLIT}, count(*) AS num_rows, avg((price - prediction) ^ 2) AS mse, {_ERROR_METRICS}
FROM scores WHERE isfinite(price) GROUP BY split"""

RANKED_VERSIONS = f"""
WITH RECURSIVE {INITIAL_SILVER},
observed AS (SELECT DISTINCT label_id, listing_id AS id, price FROM price_labels
             WHERE isfinite(price)),
seen AS (SELECT * EXCLUDE (price) FROM initial_silver SEMI JOIN observed USING (id)),
{scoring_ctes("scores", "seen", "FROM model_versions")},
measured AS (
    SELECT model_name, model_version, stage, model_kind, count(price) AS num_rows, {_ERROR_METRICS}
    FROM model_versions
    JOIN (SELECT run_id, model_kind FROM saved_models) USING (run_id)
    LEFT JOIN (FROM scores JOIN observed USING (id)) USING (run_id)
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY model_name
                             ORDER BY r2_score DESC NULLS LAST, model_version DESC) AS version_rank
FROM measured"""

STAGING_IMPACT = f"""
WITH RECURSIVE {INITIAL_SILVER},
{scoring_ctes("production", "initial_silver")},
{scoring_ctes("staging", "initial_silver", latest_in_stage_sql("staging"))}
SELECT p.neighbourhood_cleansed, count(*) AS num_listings,
       avg(p.predicted_price) AS mean_production, avg(s.predicted_price) AS mean_staging,
       avg(abs(s.predicted_price - p.predicted_price)) AS mean_abs_change,
       max(abs(s.predicted_price - p.predicted_price)) AS max_abs_change,
       count(*) FILTER (s.predicted_price > p.predicted_price) AS num_raised
FROM production p JOIN staging s USING (id) GROUP BY ALL"""

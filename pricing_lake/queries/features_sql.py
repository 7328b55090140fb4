"""DuckDB reference SQL for the feature store queries."""

from pricing_lake.queries.shared_sql import (
    CURRENT_SILVER,
    FEATURES,
    INITIAL_SILVER,
    LISTING_COLUMNS,
    SIZE_SCORE,
    nan_to_null_sql,
    latest_in_stage_sql,
    request_scoring_ctes,
)

_OBSERVED_CTE = "observed AS (SELECT DISTINCT * FROM price_labels)"

KEY_VIOLATIONS = f"""
SELECT id, count(*) AS num_rows, count(DISTINCT ({LISTING_COLUMNS})) AS num_variants,
       CASE WHEN id IS NULL THEN 'null_key'
            WHEN num_variants = 1 THEN 'repeated_row'
            ELSE 'conflicting_rows' END AS violation
FROM (FROM listings UNION ALL BY NAME FROM listing_updates)
GROUP BY id HAVING id IS NULL OR num_rows > 1"""

PRICES_WITH_FEATURES = (
    f"WITH {INITIAL_SILVER} SELECT price, {FEATURES} FROM initial_silver"
)

LABELS_WITH_CURRENT_FEATURES = f"""
WITH {CURRENT_SILVER}, {_OBSERVED_CTE}
SELECT label_id, listing_id, observed.price, id IS NOT NULL AS found, {FEATURES}
FROM observed LEFT JOIN current_silver ON id = listing_id"""

LABELS_WITH_AREA_FEATURES = f"""
WITH {INITIAL_SILVER}, {_OBSERVED_CTE},
areas AS (
    SELECT neighbourhood_cleansed, count(*) AS area_listings,
           avg({nan_to_null_sql("size_score")}) AS area_mean_size_score,
           avg({nan_to_null_sql("review_scores_rating")}) AS area_mean_rating
    FROM initial_silver GROUP BY ALL)
SELECT label_id, listing_id, observed.price, neighbourhood_cleansed, room_type, size_score,
       area_listings, area_mean_size_score, area_mean_rating
FROM observed
LEFT JOIN initial_silver ON id = listing_id
LEFT JOIN areas USING (neighbourhood_cleansed)"""

LABELS_WITH_PAST_FEATURES = f"""
WITH {_OBSERVED_CTE},
states AS (SELECT *, {SIZE_SCORE} FROM (FROM listings UNION ALL BY NAME FROM listing_updates))
SELECT DISTINCT ON (label_id)
       label_id, listing_id, observed_at, observed.price, update_id, id IS NOT NULL AS found,
       {FEATURES}
FROM observed
LEFT JOIN states ON id = listing_id AND (update_id IS NULL OR changed_at <= observed_at)
ORDER BY changed_at DESC NULLS LAST, update_id DESC"""

REQUESTS_SCORED_BY_KEY = f"""
WITH RECURSIVE {request_scoring_ctes(latest_in_stage_sql(name="listing_pricing_fs"))}
SELECT request_id, listing_id, {FEATURES}, prediction::FLOAT AS prediction FROM answers"""

DAILY_LOOKUP_COVERAGE = """
WITH first_landings AS (
    SELECT id AS listing_id, min(landed_at) AS landed_at
    FROM listing_updates JOIN update_batches USING (batch_id) GROUP BY id),
judged AS (
    SELECT *, CASE WHEN listing_id IS NULL THEN 'null key'
                   WHEN listing_id IN (SELECT id FROM listings) THEN 'found'
                   WHEN landed_at <= requested_at THEN 'found'
                   WHEN landed_at IS NULL THEN 'unknown'
                   ELSE 'too early' END AS outcome
    FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN first_landings USING (listing_id))
SELECT requested_at::DATE AS request_date, count(*) AS num_requests,
       count(*) FILTER (outcome = 'found') AS num_found,
       count(*) FILTER (outcome = 'too early') AS num_too_early,
       count(*) FILTER (outcome = 'unknown') AS num_unknown,
       count(*) FILTER (outcome = 'null key') AS num_null_keys,
       count(DISTINCT listing_id) AS num_listings
FROM judged GROUP BY ALL"""

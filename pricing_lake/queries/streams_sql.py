"""DuckDB reference SQL for each streaming job's sink table after all input is processed."""

from pricing_lake.queries.shared_sql import (
    CURRENT_SILVER,
    FEATURES,
    INITIAL_SILVER,
    NEWEST_CHANGES,
    SIZE_SCORE,
    nan_to_null_sql,
    latest_in_stage_sql,
    scoring_ctes,
    request_scoring_ctes,
)

LISTINGS_WITH_LATEST_UPDATE = f"""
WITH {CURRENT_SILVER}
SELECT current_listings.*, batch_id, update_id
FROM current_listings LEFT JOIN last_arrivals USING (id)"""

CURRENT_PREDICTED_PRICES = f"""
WITH RECURSIVE {CURRENT_SILVER}, {scoring_ctes("scores", "current_silver")}
SELECT id, host_is_superhost, price, size_score, predicted_price FROM scores"""

NEWEST_FEATURES = f"""
WITH {NEWEST_CHANGES}
SELECT id, {FEATURES}, changed_at FROM (SELECT *, {SIZE_SCORE} FROM newest_changes)"""

SCORED_REQUESTS = f"""
WITH RECURSIVE {request_scoring_ctes(latest_in_stage_sql(name="listing_pricing_fs"))}
SELECT request_id, listing_id, requested_at, found, prediction::FLOAT AS prediction FROM answers"""

DAILY_UPDATE_ACTIVITY = f"""
SELECT changed_at::DATE AS change_date, neighbourhood_cleansed, count(*) AS num_updates,
       count(price) AS num_priced, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price
FROM (SELECT DISTINCT * REPLACE ({nan_to_null_sql("price")} AS price) FROM listing_updates)
GROUP BY ALL"""

DAILY_MODEL_ERRORS = f"""
WITH RECURSIVE {INITIAL_SILVER}, {scoring_ctes("scores", "initial_silver")}
SELECT observed_at::DATE AS observed_date, count(*) AS num_labels, avg(price) AS mean_price,
       avg(prediction) AS mean_prediction, avg(abs(price - prediction)) AS mae,
       sqrt(avg((price - prediction) ^ 2)) AS rmse
FROM (SELECT DISTINCT * FROM price_labels)
JOIN (SELECT id, prediction FROM scores) ON id = listing_id
WHERE isfinite(price) AND observed_at IS NOT NULL GROUP BY ALL"""

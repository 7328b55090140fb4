"""DuckDB reference SQL for per-step layer totals and silver with its largest batch rolled back."""

from pricing_lake.queries.shared_sql import (
    BRONZE_VERSIONS,
    GOLD_KEY,
    SIZE_SCORE,
    scoring_ctes,
)

LAYER_TOTALS_PER_STEP = f"""
WITH RECURSIVE {BRONZE_VERSIONS},
keyed AS (SELECT *, concat_ws('/', written_in, update_id, id) AS row_key FROM bronze_versions),
written AS (SELECT * EXCLUDE (version), {SIZE_SCORE} FROM keyed WHERE written_in = version),
{scoring_ctes("scores", "written", key="row_key")},
totals AS (
    SELECT version AS step, count(*) AS num_listings, count(DISTINCT ({GOLD_KEY})) AS num_groups,
           sum(price) AS sum_price, sum(predicted_price) AS sum_predicted_price
    FROM (SELECT version, row_key FROM keyed) JOIN scores USING (row_key) GROUP BY version)
SELECT 'silver' AS layer, step, num_listings AS num_rows, sum_price, sum_predicted_price FROM totals
UNION ALL SELECT 'bronze', step, num_listings, sum_price, NULL FROM totals
UNION ALL SELECT 'gold', step, num_groups, sum_price, sum_predicted_price FROM totals"""

LISTINGS_WITHOUT_LARGEST_BATCH = f"""
WITH RECURSIVE largest AS (
    SELECT batch_id FROM listing_updates GROUP BY batch_id
    ORDER BY count(DISTINCT update_id) DESC, batch_id LIMIT 1),
history AS (
    SELECT *, coalesce(batch_id = (FROM largest), false) AS is_withdrawn
    FROM (FROM listings UNION ALL BY NAME FROM listing_updates) WHERE id IS NOT NULL),
states AS (
    SELECT DISTINCT ON (moment, id) *, moment || id AS row_key, {SIZE_SCORE}
    FROM (SELECT 'old' AS moment, * FROM history
          UNION ALL SELECT 'new', * FROM history WHERE NOT is_withdrawn)
    ORDER BY batch_id DESC NULLS LAST, update_id DESC),
{scoring_ctes("scores", "states", key="row_key")}
SELECT id, CASE WHEN NOT was.is_withdrawn THEN 'kept' WHEN now.moment = 'new' THEN 'reverted'
                ELSE 'removed' END AS outcome,
       was.price AS old_price, was.predicted_price AS old_predicted_price,
       now.price, now.size_score, now.predicted_price
FROM (FROM scores WHERE moment = 'old') was
LEFT JOIN (FROM scores WHERE moment = 'new') now USING (id)"""

"""DuckDB reference SQL for the scoring queries."""

from pricing_lake import schemas
from pricing_lake.queries.shared_sql import (
    MODEL_URI_TARGETS,
    CURRENT_SILVER,
    GOLD_KEY,
    GOLD_TOTALS,
    INITIAL_SILVER,
    SIZE_SCORE,
    format_each,
    latest_in_stage_sql,
    scoring_ctes,
    request_scoring_ctes,
)

_PRICE_VERSIONS = "FROM model_versions WHERE model_name = 'listing_pricing'"
_FIRST_VERSION = f"{_PRICE_VERSIONS} ORDER BY model_version LIMIT 1"

SCORED_SILVER = f"""
WITH RECURSIVE {CURRENT_SILVER}, {scoring_ctes("scores", "current_silver")}
SELECT * EXCLUDE (run_id, prediction) FROM scores"""

CURRENT_GOLD = f"""
WITH RECURSIVE {CURRENT_SILVER}, {scoring_ctes("scores", "current_silver")}
SELECT {GOLD_KEY}, {GOLD_TOTALS} FROM scores GROUP BY ALL"""

SILVER_VERSION_TOTALS = f"""
WITH RECURSIVE {INITIAL_SILVER}, {scoring_ctes("scores", "initial_silver")}
SELECT 0::BIGINT AS version, 36::BIGINT AS num_columns, count(*) AS num_rows,
       NULL::BIGINT AS num_predicted, NULL::DOUBLE AS sum_predicted_price FROM listings
UNION ALL SELECT 1, 37, count(*), 0, NULL FROM listings
UNION ALL SELECT 2, 37, count(*), count(*), sum(predicted_price) FROM scores"""

RESCORED_SILVER = f"""
WITH RECURSIVE {INITIAL_SILVER}, {CURRENT_SILVER},
unchanged AS (
    SELECT n.* FROM current_silver n JOIN initial_silver o USING (id)
    WHERE {format_each("n.{0} IS NOT DISTINCT FROM o.{0}", schemas.FEATURES, " AND ")}),
changed AS (FROM current_silver ANTI JOIN unchanged USING (id)),
{scoring_ctes("old_scores", "unchanged", _FIRST_VERSION)},
{scoring_ctes("new_scores", "changed")}
SELECT id, price, size_score, predicted_price, model_version FROM old_scores, ({_FIRST_VERSION})
UNION ALL
SELECT id, price, size_score, predicted_price, model_version FROM new_scores, ({latest_in_stage_sql()})"""

REFRESHED_GOLD_GROUPS = f"""
WITH RECURSIVE {CURRENT_SILVER}, {scoring_ctes("scores", "current_silver")},
members AS (
    SELECT id, {GOLD_KEY}, true AS is_current, price, predicted_price FROM scores
    UNION ALL
    SELECT id, {GOLD_KEY}, false, NULL, NULL FROM listings)
SELECT {GOLD_KEY}, count(*) FILTER (NOT is_current) AS old_num_listings,
       count(*) FILTER (is_current) AS num_listings,
       sum(price) AS sum_price, sum(predicted_price) AS sum_predicted_price
FROM members GROUP BY ALL HAVING bool_or(id IN (SELECT id FROM last_arrivals))"""

PARTLY_SCORED_GOLD = f"""
WITH RECURSIVE {CURRENT_SILVER},
untouched AS (FROM current_silver ANTI JOIN last_arrivals USING (id)),
{scoring_ctes("scores", "untouched")}
SELECT {GOLD_KEY}, {GOLD_TOTALS}
FROM (FROM scores UNION ALL BY NAME FROM last_arrivals) GROUP BY ALL"""

SCORED_LISTINGS = f"""
WITH RECURSIVE {INITIAL_SILVER}, {scoring_ctes("scores", "initial_silver")}
SELECT id, price, prediction::FLOAT AS predicted_price FROM scores"""

SCORED_UPDATES = f"""
WITH RECURSIVE arrivals AS (SELECT DISTINCT *, {SIZE_SCORE} FROM listing_updates),
{scoring_ctes("scores", "arrivals", f"{_PRICE_VERSIONS} AND model_version = 3", key="update_id")}
SELECT update_id, listing_updates.id, prediction::FLOAT AS predicted_price
FROM listing_updates JOIN scores USING (update_id)"""

REQUESTS_SCORED_BY_MODEL_URI = f"""
WITH RECURSIVE {MODEL_URI_TARGETS}, {request_scoring_ctes("FROM address_targets")}
SELECT request_id, listing_id, run_id, found, prediction::FLOAT AS prediction
FROM requests
LEFT JOIN address_targets USING (model_uri)
LEFT JOIN (SELECT request_id, run_id, prediction FROM answers) USING (request_id, run_id)"""

"""DuckDB reference SQL for the ingest queries."""

from pricing_lake import schemas
from pricing_lake.queries.shared_sql import (
    CURRENT_SILVER,
    INITIAL_SILVER,
    LISTING_COLUMNS,
    NEWEST_CHANGES,
    format_each,
)

INITIAL_LISTINGS = f"SELECT {LISTING_COLUMNS} FROM listings"

LISTINGS_PER_PARTITION = """
SELECT host_is_superhost, count(*) AS num_listings FROM listings GROUP BY ALL"""

MERGED_LISTINGS = f"WITH {CURRENT_SILVER} FROM current_listings"

MERGED_SILVER = f"WITH {CURRENT_SILVER} FROM current_silver"

NEWEST_CHANGE_LISTINGS = f"WITH {NEWEST_CHANGES} FROM newest_changes"

STRICTLY_MERGED_LISTINGS = f"""
WITH RECURSIVE
arrivals AS (SELECT dense_rank() OVER (ORDER BY batch_id) AS step, * FROM listing_updates),
states AS (
    SELECT 0::BIGINT AS step, id, NULL::BIGINT AS update_id FROM listings
    UNION ALL (
        WITH stored AS (FROM states WHERE step < (SELECT max(step) FROM arrivals)),
        batch AS (FROM arrivals WHERE step = (SELECT max(step) + 1 FROM stored)),
        ambiguous AS (
            SELECT id FROM batch SEMI JOIN stored USING (id) GROUP BY id HAVING count(*) > 1),
        accepted AS (FROM batch WHERE NOT EXISTS (FROM ambiguous))
        SELECT stored.step + 1, stored.id, coalesce(accepted.update_id, stored.update_id)
        FROM stored LEFT JOIN accepted USING (id)
        UNION ALL
        SELECT step, id, update_id FROM accepted ANTI JOIN stored USING (id))),
last_state AS (FROM states WHERE step = (SELECT max(step) FROM states))
SELECT {LISTING_COLUMNS} FROM last_state JOIN listings USING (id) WHERE update_id IS NULL
UNION ALL
SELECT {LISTING_COLUMNS}
FROM (SELECT update_id FROM last_state)
JOIN (SELECT DISTINCT * FROM listing_updates) USING (update_id)"""

LISTINGS_AT_OBSERVED_PRICES = """
WITH latest AS (
    SELECT DISTINCT ON (listing_id) * FROM price_labels
    ORDER BY observed_at DESC NULLS LAST, label_id DESC)
SELECT listings.* REPLACE (if(listing_id IS NULL, listings.price, latest.price) AS price)
FROM listings LEFT JOIN latest ON listing_id = id"""

FIRST_SILVER_ROWS = f"WITH {INITIAL_SILVER} FROM initial_silver ORDER BY id LIMIT 5"

BATCH_CHECKS = """
WITH judged AS (
    SELECT *,
           EXISTS (FROM listings l WHERE l.id = u.id)
           OR EXISTS (FROM listing_updates e WHERE e.id = u.id AND e.batch_id < u.batch_id)
               AS known,
           EXISTS (FROM listing_updates e WHERE e.id = u.id AND e.batch_id < u.batch_id
                   AND e.changed_at > u.changed_at) AS stale,
           count(*) OVER (PARTITION BY batch_id, id) AS id_rows
    FROM listing_updates u)
SELECT batch_id, count(*) AS num_rows,
       count(*) - count(DISTINCT update_id) AS num_exact_repeats,
       count(*) - count(id) AS num_null_ids,
       count(DISTINCT id) AS num_ids,
       count(DISTINCT id) FILTER (known) AS num_known_ids,
       count(DISTINCT id) FILTER (known AND id_rows > 1) AS num_ambiguous_ids,
       count(*) FILTER (stale) AS num_stale_rows,
       num_ambiguous_ids = 0 AS mergeable
FROM judged GROUP BY batch_id"""

BROKEN_VALUE_RULES = f"""
SELECT id, 'price' AS rule FROM listings WHERE price IS NULL OR NOT isfinite(price) OR price <= 0
UNION ALL
SELECT id, 'size' FROM listings WHERE {format_each("{0} < 0", schemas.SIZE_COLUMNS, " OR ")}
UNION ALL
SELECT id, 'position' FROM listings
WHERE (isfinite(latitude) AND latitude NOT BETWEEN -90 AND 90)
   OR (isfinite(longitude) AND longitude NOT BETWEEN -180 AND 180)
UNION ALL
SELECT id, 'flag_value' FROM listings
WHERE {format_each("coalesce({0}, -1) NOT IN (0, 1)", schemas.MISSING_FLAGS, " OR ")}
UNION ALL
SELECT id, 'unflagged_gap' FROM listings
WHERE {format_each("(isfinite({0}) IS NOT TRUE AND {0}_na = 0)", schemas.FLAGGED_COLUMNS, " OR ")}"""

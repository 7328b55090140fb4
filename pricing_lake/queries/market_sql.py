"""DuckDB reference SQL for the market queries, computed from listings rather than gold."""

from pricing_lake.queries.shared_sql import CURRENT_SILVER, INITIAL_SILVER, scoring_ctes

_PRICED_SCORES = f"""
WITH RECURSIVE {INITIAL_SILVER}, priced AS (FROM initial_silver WHERE isfinite(price)),
{scoring_ctes("scores", "priced")}"""

NEIGHBOURHOOD_PRICE_GAPS = f"""{_PRICED_SCORES}
SELECT *, row_number() OVER (ORDER BY price_ratio NULLS LAST, neighbourhood_cleansed NULLS FIRST)
          AS gap_rank
FROM (SELECT neighbourhood_cleansed, count(*) AS num_listings, avg(price) AS mean_price,
             avg(predicted_price) AS mean_predicted_price,
             mean_price / nullif(mean_predicted_price, 0) AS price_ratio
      FROM scores GROUP BY neighbourhood_cleansed)"""

PRICE_ROLLUP = f"""{_PRICED_SCORES}
SELECT 3 - grouping(neighbourhood_cleansed) - grouping(property_type) - grouping(room_type)
           AS depth,
       neighbourhood_cleansed, property_type, room_type, count(*) AS num_listings,
       sum(price) AS sum_price, sum(predicted_price) AS sum_predicted_price,
       avg(price) AS mean_price
FROM scores GROUP BY ROLLUP (neighbourhood_cleansed, property_type, room_type)
HAVING count(*) > 0"""

SUPERHOST_PREMIUMS = f"""{_PRICED_SCORES}
SELECT neighbourhood_cleansed, room_type, bedrooms,
       count(*) FILTER (host_is_superhost) AS num_superhost,
       count(*) FILTER (NOT host_is_superhost) AS num_other,
       avg(price) FILTER (host_is_superhost)
           / nullif(avg(price) FILTER (NOT host_is_superhost), 0) AS price_ratio,
       avg(predicted_price) FILTER (host_is_superhost)
           / nullif(avg(predicted_price) FILTER (NOT host_is_superhost), 0) AS predicted_ratio
FROM scores GROUP BY ALL HAVING num_superhost > 0 AND num_other > 0"""

MOST_UNDERPRICED = f"""
WITH RECURSIVE {CURRENT_SILVER}, {scoring_ctes("scores", "current_silver")}
SELECT neighbourhood_cleansed,
       row_number() OVER (PARTITION BY neighbourhood_cleansed
                          ORDER BY predicted_price - price DESC, id) AS gap_rank,
       id, price, predicted_price, predicted_price - price AS price_gap
FROM scores WHERE isfinite(price) AND price > 0 AND predicted_price > price
QUALIFY gap_rank <= 10"""

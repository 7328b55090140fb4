"""DuckDB reference SQL for the table version queries."""

from pricing_lake import schemas
from pricing_lake.queries.shared_sql import (
    BRONZE_VERSIONS,
    CURRENT_SILVER,
    LISTING_COLUMNS,
    format_each,
)

BRONZE_HISTORY = f"""
WITH {BRONZE_VERSIONS},
aged AS (SELECT *, min(version) OVER (PARTITION BY id) AS first_version FROM bronze_versions)
SELECT version, committed_at, if(version = 0, 'CREATE', 'MERGE') AS operation,
       count(id) FILTER (first_version = version) AS num_inserted,
       count(id) FILTER (first_version < version AND written_in = version) AS num_updated,
       count(id) AS num_rows
FROM commits LEFT JOIN aged USING (version) GROUP BY version, committed_at"""

BRONZE_BEFORE_LAST_COMMIT = f"""
WITH {BRONZE_VERSIONS}
SELECT {LISTING_COLUMNS} FROM bronze_versions
WHERE version = (SELECT max(version) - 1 FROM commits)"""

BRONZE_AS_OF_TIMESTAMP = f"""
WITH {BRONZE_VERSIONS},
in_force AS (SELECT max(version) AS version FROM commits WHERE committed_at <= '2021-07-05 15:10')
SELECT '2021-07-05 15:10' AS as_of, version, count(id) AS num_records,
       sum(price) FILTER (isfinite(price)) AS sum_price
FROM in_force LEFT JOIN bronze_versions USING (version) GROUP BY version"""

FIRST_AND_LAST_COUNTS = f"""
WITH {CURRENT_SILVER}
SELECT 'last_version' AS version, count(*) AS num_records FROM current_listings
UNION ALL
SELECT '0', count(*) FROM listings"""

_CHANGED_COLUMNS = format_each(
    "if(o.{0} IS DISTINCT FROM n.{0}, '{0}', NULL)", sorted(schemas.LISTING_COLUMNS)
)

CHANGED_LISTINGS = f"""
WITH {CURRENT_SILVER}
SELECT n.id, if(o.id IS NULL, 'inserted', 'updated') AS change_type,
       if(o.id IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns,
       o.price AS old_price, n.price AS new_price
FROM current_listings n LEFT JOIN listings o ON o.id = n.id
WHERE o.id IS NULL OR changed_columns != ''"""

PARTITION_MOVES = f"""
WITH {CURRENT_SILVER}
SELECT CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN u.id IS NULL THEN 'untouched'
            WHEN o.host_is_superhost IS DISTINCT FROM n.host_is_superhost THEN 'moved'
            ELSE 'updated' END AS outcome,
       o.host_is_superhost AS old_superhost, n.host_is_superhost AS new_superhost,
       count(*) AS num_listings
FROM current_listings n LEFT JOIN listings o ON o.id = n.id LEFT JOIN last_arrivals u ON u.id = n.id
GROUP BY ALL"""

PRICE_HISTORY = f"""
WITH {BRONZE_VERSIONS},
islands AS (
    SELECT id, version, price,
           version - row_number() OVER (PARTITION BY id, price ORDER BY version) AS island
    FROM bronze_versions)
SELECT id, min(version) AS from_version,
       nullif(max(version), (SELECT max(version) FROM commits)) AS to_version, price
FROM islands GROUP BY id, price, island"""

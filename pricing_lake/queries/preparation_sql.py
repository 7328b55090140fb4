"""DuckDB reference SQL for the feature preparation queries."""

from pricing_lake import schemas
from pricing_lake.queries.shared_sql import (
    CURRENT_SILVER,
    INITIAL_SILVER,
    SPLIT,
    format_each,
    unpivot_sql,
)
from pricing_lake.schemas import BOOLEAN_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_SPLIT_CTES = f"WITH {INITIAL_SILVER}, sides AS (SELECT *, {SPLIT} FROM initial_silver)"
_OVER_TRAIN_SPLIT = "FILTER (split = 'train') OVER (PARTITION BY feature, category)"
_PIVOT_COLUMNS = format_each("max(x) FILTER (feature = '{0}') AS {0}", NUMERIC_FEATURES)

_IMPUTED_NUMBERS_CTE = f"""
filled_numbers AS (
    SELECT id, split, feature, category,
           CASE WHEN min(number) {_OVER_TRAIN_SPLIT} = max(number) {_OVER_TRAIN_SPLIT}
                THEN coalesce(number, min(number) {_OVER_TRAIN_SPLIT})
                WHEN count(number) {_OVER_TRAIN_SPLIT} > 0
                THEN coalesce(number, avg(number) {_OVER_TRAIN_SPLIT}) END AS x
    FROM ({unpivot_sql("sides", NUMERIC_FEATURES, "id, split, '' AS category")}))"""

_IMPUTED_BOOLEANS_CTE = f"""
filled_booleans AS (
    SELECT id, split, feature, coalesce(number = 1, avg(number) {_OVER_TRAIN_SPLIT} > 0.5) AS value
    FROM ({unpivot_sql("sides", BOOLEAN_FEATURES, "id, split, '' AS category")}))"""


def _standardize_sql(relation: str) -> str:
    return f"""
    SELECT * REPLACE (if(abs(z) < 1e-6, 0, z) AS x) FROM (
        SELECT *, (x - avg(x) {_OVER_TRAIN_SPLIT})
                  / if(min(x) {_OVER_TRAIN_SPLIT} = max(x) {_OVER_TRAIN_SPLIT},
                       1, stddev_pop(x) {_OVER_TRAIN_SPLIT}) AS z
        FROM {relation})"""


STABLE_SPLIT = f"""
WITH {CURRENT_SILVER}
SELECT id, {SPLIT}, id NOT IN (SELECT id FROM listings) AS is_new FROM current_listings"""

_INDICATORS = """
    count(*) FILTER (feature = '{0}' AND seen AND NOT value)::DOUBLE AS {0}_false,
    count(*) FILTER (feature = '{0}' AND seen AND value)::DOUBLE AS {0}_true"""

ENCODED_BOOLEANS = f"""{_SPLIT_CTES}, {_IMPUTED_BOOLEANS_CTE}
SELECT id, {format_each("max(value) FILTER (feature = '{0}') AS {0}", BOOLEAN_FEATURES)},
       {format_each(_INDICATORS, BOOLEAN_FEATURES)}
FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY feature, value) AS seen
      FROM filled_booleans)
GROUP BY id"""

IMPUTED_NUMBERS = f"""{_SPLIT_CTES}, {_IMPUTED_NUMBERS_CTE}
SELECT id, {_PIVOT_COLUMNS} FROM filled_numbers GROUP BY id"""

STANDARDIZED_NUMBERS = f"""{_SPLIT_CTES}, {_IMPUTED_NUMBERS_CTE}
SELECT id, {_PIVOT_COLUMNS} FROM ({_standardize_sql("filled_numbers")}) GROUP BY id"""

INPUT_VECTORS = f"""{_SPLIT_CTES}, {_IMPUTED_NUMBERS_CTE}, {_IMPUTED_BOOLEANS_CTE},
texts AS (
    SELECT id, split, feature, coalesce(text, '') AS text
    FROM ({unpivot_sql("sides", TEXT_FEATURES, "id, split")})
    UNION ALL
    SELECT id, split, feature, value::VARCHAR FROM filled_booleans WHERE value IS NOT NULL),
entries AS (
    SELECT id, split, feature, category, (text = category)::DOUBLE AS x
    FROM texts
    JOIN (SELECT DISTINCT feature, text AS category FROM texts WHERE split = 'train')
        USING (feature)
    UNION ALL
    FROM filled_numbers WHERE x IS NOT NULL)
SELECT id, split,
       list(x ORDER BY feature NOT IN {BOOLEAN_FEATURES}, feature IN {TEXT_FEATURES},
                       feature NOT IN {schemas.MISSING_FLAGS}, feature, category) AS features
FROM ({_standardize_sql("entries")}) GROUP BY id, split"""

TRAINING_CATEGORIES = f"""{_SPLIT_CTES}
SELECT feature, coalesce(text, '') AS category,
       row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS position,
       count(*) AS num_rows
FROM ({unpivot_sql("sides", TEXT_FEATURES, "split")})
WHERE split = 'train' GROUP BY feature, category"""

UPDATE_CATEGORY_INDICES = f"""
WITH slots AS (
    SELECT feature, coalesce(text, '') AS category,
           row_number() OVER (ORDER BY feature, category) - 1 AS slot
    FROM ({unpivot_sql("listings", TEXT_FEATURES, "id")}) GROUP BY feature, category),
arrived AS (
    SELECT update_id, feature, coalesce(text, '') AS category
    FROM ({unpivot_sql("listing_updates", TEXT_FEATURES, "update_id")}))
SELECT update_id, {format_each("max(slot) FILTER (feature = '{0}') AS {0}_slot", TEXT_FEATURES)},
       (SELECT count(*) FROM slots) AS width
FROM arrived LEFT JOIN slots USING (feature, category) GROUP BY update_id"""

"""DuckDB reference SQL for the exact profiling queries."""

from pricing_lake.queries.shared_sql import (
    INITIAL_SILVER,
    SIZE_SCORE,
    nan_to_null_sql,
    unpivot_sql,
)
from pricing_lake.schemas import (
    BOOLEAN_FEATURES,
    FEATURES,
    LISTING_COLUMNS,
    TEXT_FEATURES,
)

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, if(feature IN {BOOLEAN_FEATURES}, NULL, number) AS x
    FROM ({unpivot_sql("listings", LISTING_COLUMNS[1:], nan_to_null_sql("price") + " AS y")}))
SELECT feature AS column_name, count(*) - count(number) - count(text) AS num_missing,
       count(DISTINCT number) + count(DISTINCT text) AS num_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
       nullif(corr(x, y), 'NaN') AS price_correlation
FROM cells GROUP BY feature"""

BATCH_DRIFT = f"""
WITH {INITIAL_SILVER},
arrivals AS (SELECT DISTINCT *, {SIZE_SCORE} FROM listing_updates),
known AS ({unpivot_sql("initial_silver", FEATURES, "id")}),
scales AS (SELECT feature, avg(number) AS mean, stddev_pop(number) AS std FROM known GROUP BY ALL),
categories AS (SELECT DISTINCT feature AS known_feature, coalesce(text, '') AS category FROM known),
batches AS (
    SELECT batch_id, feature, count(*) AS num_rows,
           count(*) - count(number) - count(text) AS num_missing,
           if(feature IN {TEXT_FEATURES}, count(*) - count(category), NULL) AS num_unseen,
           avg(number) AS batch_mean
    FROM ({unpivot_sql("arrivals", FEATURES, "batch_id")})
    LEFT JOIN categories ON known_feature = feature AND category = coalesce(text, '')
    GROUP BY batch_id, feature)
SELECT * EXCLUDE (mean, std, shift), if(abs(shift) < 1e-6, 0, shift) AS mean_shift
FROM (SELECT *, (batch_mean - mean) / nullif(std, 0) AS shift
      FROM batches LEFT JOIN scales USING (feature))"""

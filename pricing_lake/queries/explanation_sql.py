"""DuckDB reference SQL for the explanation samples and a linear model's Shapley values."""

from pricing_lake import schemas
from pricing_lake.queries.shared_sql import (
    DIGEST,
    FEATURES,
    INITIAL_SILVER,
    SPLIT,
    format_each,
    scoring_ctes,
)

EXPLANATION_SAMPLES = f"""
WITH {INITIAL_SILVER}
SELECT id, if(split = 'train', 'background', 'example') AS sample_role,
       row_number() OVER (PARTITION BY split ORDER BY {DIGEST}, id) AS draw_order, {FEATURES}
FROM (SELECT *, {SPLIT} FROM initial_silver)
QUALIFY draw_order <= if(split = 'train', 100, 50)"""

_LATEST_LINEAR_MODEL = """
    FROM model_versions JOIN saved_models USING (run_id)
    WHERE model_name = 'listing_pricing' AND model_kind = 'linear'
    ORDER BY model_version DESC LIMIT 1"""
_PHI = "coalesce(max(phi) FILTER (feature = '{0}' AND abs(phi) >= 1e-6), 0) AS phi_{0}"

LINEAR_SHAPLEY_VALUES = f"""
WITH RECURSIVE {INITIAL_SILVER}, {scoring_ctes("scores", "initial_silver", _LATEST_LINEAR_MODEL)},
centred AS (
    SELECT id, feature, sum(weight * z) - avg(sum(weight * z)) OVER (PARTITION BY feature) AS phi
    FROM scores_prepared GROUP BY id, feature)
SELECT id, prediction, (SELECT avg(prediction) FROM scores) AS base_value,
       {format_each(_PHI, schemas.FEATURES)}
FROM scores JOIN centred USING (id) GROUP BY id, prediction"""

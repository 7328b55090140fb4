"""Shared CTEs and SQL fragments used to build this package's DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from pricing_lake import schemas

LISTING_COLUMNS = ", ".join(schemas.LISTING_COLUMNS)
FEATURES = ", ".join(schemas.FEATURES)
GOLD_KEY = ", ".join(schemas.GOLD_KEY)

SIZE_SCORE = "accommodates + bathrooms + bedrooms + beds AS size_score"
DIGEST = "md5('105547341:' || id)"
SPLIT = f"if({DIGEST}[8] IN ('0', '4', '8', 'c'), 'validation', 'train') AS split"
GOLD_TOTALS = """
    sum(price) AS sum_price, sum(predicted_price) AS sum_predicted_price,
    count(*) AS num_listings"""

INITIAL_SILVER = f"initial_silver AS (SELECT *, {SIZE_SCORE} FROM listings)"

CURRENT_SILVER = f"""
last_arrivals AS (
    SELECT DISTINCT ON (id) * FROM listing_updates WHERE id IS NOT NULL
    ORDER BY batch_id DESC, update_id DESC),
current_listings AS (
    SELECT {LISTING_COLUMNS} FROM last_arrivals
    UNION ALL
    SELECT {LISTING_COLUMNS} FROM listings WHERE id NOT IN (SELECT id FROM last_arrivals)),
current_silver AS (SELECT *, {SIZE_SCORE} FROM current_listings)"""

NEWEST_CHANGES = f"""
newest_changes AS (
    SELECT DISTINCT ON (id) {LISTING_COLUMNS}, changed_at, update_id
    FROM (FROM listings UNION ALL BY NAME FROM listing_updates) WHERE id IS NOT NULL
    ORDER BY changed_at DESC NULLS LAST, update_id DESC)"""

BRONZE_VERSIONS = f"""
commits AS (
    SELECT 0::BIGINT AS version, NULL::BIGINT AS batch_id, TIMESTAMP '2021-06-07' AS committed_at
    UNION ALL
    SELECT row_number() OVER (ORDER BY batch_id), batch_id, landed_at FROM update_batches),
writes AS (
    SELECT 0::BIGINT AS written_in, 0::BIGINT AS update_id, {LISTING_COLUMNS} FROM listings
    UNION ALL
    SELECT version, update_id, {LISTING_COLUMNS}
    FROM listing_updates JOIN commits USING (batch_id) WHERE id IS NOT NULL),
bronze_versions AS (
    SELECT DISTINCT ON (version, id) version, writes.*
    FROM commits JOIN writes ON written_in <= version
    ORDER BY written_in DESC, update_id DESC)"""


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to DOUBLE and replaces NaN and infinity with NULL.

    DuckDB optimises ``isnan`` and ``= 'NaN'`` away based on Parquet statistics, which omit NaN.
    """
    return f"if(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def unpivot_sql(relation: str, columns: Iterable[str], id_cols: str) -> str:
    """Build SQL that unpivots ``columns`` into rows of ``id_cols``, feature, number and text."""
    selects = [
        (
            f"SELECT {id_cols}, '{name}' AS feature, NULL::DOUBLE AS number, {name} AS text FROM {relation}"
            if name in schemas.TEXT_FEATURES
            else f"SELECT {id_cols}, '{name}' AS feature, {nan_to_null_sql(name)} AS number, "
            f"NULL::VARCHAR AS text FROM {relation}"
        )
        for name in columns
    ]
    return "\nUNION ALL ".join(selects)


def latest_in_stage_sql(
    stage: str = "production", name: str = "listing_pricing"
) -> str:
    """Build SQL that selects the latest version of model ``name`` in ``stage``."""
    return f"""
        SELECT * FROM model_versions WHERE model_name = '{name}' AND lower(stage) = '{stage}'
        ORDER BY model_version DESC LIMIT 1"""


def scoring_ctes(
    name: str, relation: str, runs_sql: str = latest_in_stage_sql(), key: str = "id"
) -> str:
    """Build recursive CTEs that score ``relation`` with each model selected by ``runs_sql``.

    The final CTE is called ``name`` and has one row per input row and model.
    ``prediction`` has full precision, and ``predicted_price`` is rounded to a 32-bit float.
    """
    return f"""
{name}_models AS (FROM saved_models WHERE run_id IN (SELECT run_id FROM ({runs_sql}))),
{name}_inputs AS (
    SELECT run_id, generate_subscripts(inputs, 1) - 1 AS input_pos, unnest(inputs, max_depth := 2)
    FROM {name}_models),
{name}_nodes AS (
    SELECT run_id, tree, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
    FROM (SELECT run_id, generate_subscripts(trees, 1) AS tree, unnest(trees) AS nodes
          FROM {name}_models)),
{name}_prepared AS MATERIALIZED (
    SELECT {key}, run_id, input_pos, feature, weight,
           (if(category IS NULL, coalesce(number, fill), (coalesce(text, '') = category)::DOUBLE)
            - centre) / spread AS z
    FROM ({unpivot_sql(relation, schemas.FEATURES, key)}) JOIN {name}_inputs USING (feature)),
{name}_paths AS (
    SELECT {key}, run_id, tree, node FROM {relation}, {name}_nodes WHERE node = 0
    UNION ALL
    SELECT {key}, run_id, tree, if(z <= threshold, left_pos, right_pos)
    FROM {name}_paths
    JOIN {name}_nodes USING (run_id, tree, node)
    JOIN {name}_prepared USING ({key}, run_id, input_pos)),
{name} AS (
    SELECT {relation}.*, run_id, intercept + weighted + coalesce(voted, 0) AS prediction,
           prediction::FLOAT::DOUBLE AS predicted_price
    FROM {relation}
    JOIN (SELECT {key}, run_id, sum(weight * z) AS weighted FROM {name}_prepared GROUP BY ALL)
        USING ({key})
    JOIN (SELECT run_id, intercept FROM {name}_models) USING (run_id)
    LEFT JOIN (SELECT {key}, run_id, avg(leaf_value) AS voted
               FROM {name}_paths JOIN {name}_nodes USING (run_id, tree, node)
               WHERE input_pos IS NULL GROUP BY ALL) USING ({key}, run_id))"""


def request_scoring_ctes(runs_sql: str) -> str:
    """Build CTEs that score each distinct request with each model selected by ``runs_sql``.

    The final CTE, ``answers``, holds the requests with their features and predictions.
    """
    return f"""
{INITIAL_SILVER},
known_or_blank AS (
    SELECT id::VARCHAR AS lookup, * FROM initial_silver UNION ALL BY NAME SELECT 'blank' AS lookup),
{scoring_ctes("scores", "known_or_blank", runs_sql, key="lookup")},
requests AS (
    SELECT DISTINCT *, coalesce(listing_id IN (SELECT id FROM listings), false) AS found
    FROM score_requests),
answers AS (FROM requests JOIN scores ON lookup = if(found, listing_id::VARCHAR, 'blank'))"""


MODEL_URI_TARGETS = """
addresses AS (
    SELECT DISTINCT model_uri, string_split(model_uri, '/') AS parts,
           coalesce(len(parts) = 3 AND parts[2] != '' AND parts[3] != ''
                    AND (parts[1] = 'models:' OR (parts[1] = 'runs:' AND parts[3] = 'model')),
                    false) AS well_formed
    FROM score_requests),
address_targets AS (
    FROM (
        SELECT model_uri, arg_max(run_id, model_version) AS run_id,
               max(model_version) AS model_version
        FROM addresses JOIN model_versions ON model_name = parts[2]
        WHERE well_formed AND parts[1] = 'models:'
          AND if(regexp_full_match(parts[3], '[0-9]+'),
                 TRY_CAST(parts[3] AS BIGINT) = model_version, lower(parts[3]) = lower(stage))
        GROUP BY model_uri
        UNION ALL
        SELECT model_uri, parts[2], NULL FROM addresses WHERE well_formed AND parts[1] = 'runs:')
    WHERE run_id IN (SELECT run_id FROM saved_models))"""

"""Data quality checks to run before merging updates and before training on listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricing_lake.functions.values import finite_sql
from pricing_lake.operators.lookup import lookup_join
from pricing_lake.schemas import (
    FLAGGED_COLUMNS,
    MISSING_FLAGS,
    SIZE_COLUMNS,
    require_columns,
)
from pricing_lake.sources.lake import LISTING_LAYOUT, Lake
from pricing_lake.sources.versioned_table import VersionedTable

# Maps each rule name to a SQL predicate that is true when a listing violates the rule.
VALUE_RULES = {
    "price": f"nvl({finite_sql('price')}, 0) <= 0",
    "size": " OR ".join(f"{name} < 0" for name in SIZE_COLUMNS),
    "position": f"abs({finite_sql('latitude')}) > 90 OR abs({finite_sql('longitude')}) > 180",
    "flag_value": " OR ".join(
        f"({flag} IN (0, 1)) IS NOT TRUE" for flag in MISSING_FLAGS
    ),
    "unflagged_gap": " OR ".join(
        f"({finite_sql(name)} IS NULL AND {flag} = 0)"
        for name, flag in zip(FLAGGED_COLUMNS, MISSING_FLAGS)
    ),
}


def quarantine_invalid_listings(
    lake: Lake, listings: DataFrame
) -> tuple[VersionedTable, VersionedTable]:
    """Split the listings into an accepted table and a quarantine table, and return both.

    The quarantine table's ``rules`` column lists the ``VALUE_RULES`` that each listing violates.
    """
    violations_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in VALUE_RULES.items()
    )
    is_invalid = F.expr(f"coalesce({violations_sql}) IS NOT NULL")
    accepted = lake.table("listings_accepted", LISTING_LAYOUT)
    quarantine = lake.table("listings_quarantine")
    quarantine.create_or_replace(
        listings.filter(is_invalid).withColumn(
            "rules", F.expr(f"array_compact(array({violations_sql}))")
        )
    )
    accepted.create_or_replace(listings.filter(~is_invalid))
    return accepted, quarantine


def validate_batches(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the duplicates, null ids, ambiguous ids and stale rows in each batch.

    A row is stale if an earlier batch has a newer change for its id. An id is known if it is in
    bronze or an earlier batch, and ambiguous if it is known and has multiple rows in the batch;
    a plain SQL MERGE fails on those. Raises SchemaMismatchError if a bronze column is missing
    from the updates or has a different type.
    """
    require_columns(updates.schema, bronze.schema, "the updates do not fit bronze")
    update_counts = updates.groupBy("batch_id", "update_id", "id", "changed_at").agg(
        F.count("*").alias("copies")
    )
    id_window = Window.partitionBy("id").orderBy("batch_id")
    prior_batches_window = id_window.rowsBetween(Window.unboundedPreceding, -1)
    id_stats = (
        updates.filter("id IS NOT NULL")
        .groupBy("batch_id", "id")
        .agg(
            F.count("*").alias("id_rows"),
            F.min("update_id").alias("first_update"),
            F.max("changed_at").alias("newest"),
        )
        .withColumn("newest_before", F.max("newest").over(prior_batches_window))
        .join(bronze.selectExpr("id", "true AS in_bronze"), "id", "left")
        .withColumn("known", F.expr("in_bronze OR newest_before IS NOT NULL"))
    )
    # Count each id once per batch, on its first update.
    is_first_update = "update_id = first_update"
    return (
        lookup_join(update_counts, id_stats, {"batch_id": "batch_id", "id": "id"})
        .groupBy("batch_id")
        .agg(
            F.expr("sum(copies) AS num_rows"),
            F.expr("sum(copies - 1) AS num_exact_repeats"),
            F.expr("sum(if(id IS NULL, copies, 0)) AS num_null_ids"),
            F.expr(f"count_if({is_first_update}) AS num_ids"),
            F.expr(f"count_if({is_first_update} AND known) AS num_known_ids"),
            F.expr(
                f"count_if({is_first_update} AND known AND id_rows > 1) AS num_ambiguous_ids"
            ),
            F.expr("sum(if(changed_at < newest_before, copies, 0)) AS num_stale_rows"),
        )
        .withColumn("mergeable", F.col("num_ambiguous_ids") == 0)
    )

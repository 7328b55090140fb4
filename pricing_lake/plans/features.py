"""The service's feature tables, and the training sets and reports built on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.values import finite
from pricing_lake.models.feature_store import FeatureLookup, FeatureStore, make_lookups
from pricing_lake.models.registry import LoadedModel
from pricing_lake.operators.lookup import as_of_lookup, lookup_join
from pricing_lake.operators.ordering import hot_key_filter
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import CHANGE_ORDER, FEATURES
from pricing_lake.sources.limits import estimate_shuffle_partitions, limit_task_size
from pricing_lake.sources.scratch import materialize

LISTING_FEATURES = "listings_features"
AREA_FEATURES = "neighbourhood_features"


def publish_listing_features(
    store: FeatureStore,
    silver: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Write silver, optionally transformed, as a feature table keyed by id; return its SQL name."""
    features = silver.transform(transform) if transform else silver
    return store.write_table(
        LISTING_FEATURES, features, "id", "Features of each current listing"
    )


def publish_area_features(store: FeatureStore) -> str:
    """Aggregate listing features into a per-neighbourhood feature table; return its SQL name."""
    key = "neighbourhood_cleansed"
    area_features = (
        store.read_table(LISTING_FEATURES)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("area_listings"),
            F.avg(finite("size_score")).alias("area_mean_size_score"),
            F.avg(finite("review_scores_rating")).alias("area_mean_rating"),
        )
    )
    return store.write_table(
        AREA_FEATURES, area_features, key, "Size and rating of each neighbourhood"
    )


def build_listing_lookups(
    store: FeatureStore, lookup_key: str = "listing_id"
) -> list[FeatureLookup]:
    """Return a lookup for each listing feature, joining on the ``lookup_key`` column."""
    return make_lookups(
        LISTING_FEATURES, store.feature_names(LISTING_FEATURES), lookup_key
    )


def score_keys(
    store: FeatureStore,
    loaded_model: LoadedModel,
    keys: DataFrame,
    found: str | None = None,
) -> DataFrame:
    """Score ``keys`` using the model's saved lookups, falling back to the listing features."""
    return store.score_batch(
        loaded_model.model,
        keys,
        loaded_model.lookups or build_listing_lookups(store),
        found,
    )


def join_point_in_time_features(
    labels: DataFrame, listings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each label to its listing's features as of the time the price was observed.

    ``update_id`` identifies the update in effect at that time. If it is null, the features come
    from the initial export, and ``found`` is false if the listing is not there either. The as-of
    lookup sorts only keys and timestamps; the wide rows are joined once.
    """
    labels_with_change = as_of_lookup(
        labels,
        updates,
        on={"listing_id": "id"},
        at="observed_at",
        event_order=CHANGE_ORDER,
        name="change",
    )
    # The join key is the update id, falling back to the listing id in the initial export.
    keyed_labels = labels_with_change.selectExpr(
        *labels.columns,
        "change.update_id",
        "change IS NOT NULL AS is_update",
        "nvl(change.update_id, listing_id) AS state_id",
    )
    # Materialize because the lookup reads these rows more than once and would repeat the sort.
    with limit_task_size(keyed_labels):
        keyed_labels = materialize(keyed_labels, "dated-labels")
    update_features = to_silver(updates).selectExpr(
        "true AS is_update", "update_id AS state_id", *FEATURES
    )
    initial_features = to_silver(listings).selectExpr("false", "id", *FEATURES)
    states = (
        _get_referenced_updates(update_features, keyed_labels)
        .union(initial_features)
        .withColumn("found", F.lit(True))
    )
    joined = lookup_join(
        keyed_labels, states, {"is_update": "is_update", "state_id": "state_id"}
    )
    return joined.selectExpr(
        *labels.columns, "update_id", "found IS NOT NULL AS found", *FEATURES
    )


def compute_daily_lookup_coverage(
    requests: DataFrame, listings: DataFrame, updates: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count daily requests by whether the listing was available, not yet available or unknown.

    Listings in the initial export are always available; others once their first batch lands.
    """
    landed_updates = updates.filter("id IS NOT NULL").join(batches, "batch_id")
    availability = (
        landed_updates.selectExpr("id", "false AS exported", "landed_at")
        .union(listings.selectExpr("id", "true", "NULL"))
        .groupBy("id")
        .agg(F.max("exported").alias("exported"), F.min("landed_at").alias("landed_at"))
    )
    distinct_requests = requests.select(
        "request_id", "listing_id", "requested_at"
    ).distinct()
    return (
        lookup_join(distinct_requests, availability, {"listing_id": "id"})
        .groupBy(F.col("requested_at").cast("date").alias("request_date"))
        .agg(
            F.expr("count(*) AS num_requests"),
            F.expr("count_if(exported OR landed_at <= requested_at) AS num_found"),
            F.expr(
                "count_if(NOT exported AND landed_at > requested_at) AS num_too_early"
            ),
            F.expr(
                "count_if(listing_id IS NOT NULL AND exported IS NULL) AS num_unknown"
            ),
            F.expr("count_if(listing_id IS NULL) AS num_null_keys"),
            F.expr("count(DISTINCT listing_id) AS num_listings"),
        )
    )


def _get_referenced_updates(updates: DataFrame, keyed_labels: DataFrame) -> DataFrame:
    """Filter to the updates that labels reference and deduplicate them, sharing one shuffle."""
    if hot_key_filter(updates, ["state_id"]) is not None:
        # Deduplicate map-side first, so a hot key's duplicates are not all shuffled to one task.
        updates = updates.distinct()
    referenced_ids = (
        keyed_labels.select("is_update", "state_id")
        .distinct()
        .filter("is_update")
        .select("state_id")
    )
    partitioned_ids = referenced_ids.repartition(
        estimate_shuffle_partitions(updates), "state_id"
    )
    return (
        updates.join(partitioned_ids.hint("shuffle_hash"), "state_id")
        .select(updates.columns)
        .distinct()
    )

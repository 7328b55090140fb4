"""Listing column groups and the declared schemas of all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Listing columns, grouped by role.
BOOLEAN_FEATURES = ("host_is_superhost", "instant_bookable")
TEXT_FEATURES = (
    "bed_type",
    "cancellation_policy",
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
)
SIZE_COLUMNS = ("accommodates", "bathrooms", "bedrooms", "beds")
REVIEW_SCORES = (
    "review_scores_accuracy",
    "review_scores_checkin",
    "review_scores_cleanliness",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_rating",
    "review_scores_value",
)
MEASURES = (
    *SIZE_COLUMNS,
    "host_total_listings_count",
    "latitude",
    "longitude",
    "minimum_nights",
    "number_of_reviews",
    *REVIEW_SCORES,
)
# Each of these columns has an indicator that is 1 when the value was missing upstream.
FLAGGED_COLUMNS = ("bathrooms", "bedrooms", "beds", *REVIEW_SCORES)
MISSING_FLAGS = tuple(f"{name}_na" for name in FLAGGED_COLUMNS)

LISTING_COLUMNS = (
    "id",
    *BOOLEAN_FEATURES,
    *TEXT_FEATURES,
    *MEASURES,
    *MISSING_FLAGS,
    "price",
)
SILVER_COLUMNS = (*LISTING_COLUMNS, "size_score")
NUMERIC_FEATURES = (*MEASURES, *MISSING_FLAGS, "size_score")
FEATURES = (*BOOLEAN_FEATURES, *TEXT_FEATURES, *NUMERIC_FEATURES)

# The label and columns derived from it. Using any as a feature would cause target leakage.
LABEL_COLUMNS = ("price", "predicted_price", "prediction")

# Grouping key of the gold table.
GOLD_KEY = (
    "host_is_superhost",
    "cancellation_policy",
    "instant_bookable",
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
    "accommodates",
    "bathrooms",
    "bedrooms",
)

# Sort keys for ordering a listing's updates by arrival or by event time.
ARRIVAL_ORDER = ("batch_id", "update_id")
CHANGE_ORDER = ("changed_at", "update_id")

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_LISTING_FIELDS = {
    "id": BIGINT,
    **dict.fromkeys(BOOLEAN_FEATURES, BOOLEAN),
    **dict.fromkeys(TEXT_FEATURES, STRING),
    **dict.fromkeys((*MEASURES, *MISSING_FLAGS, "price"), DOUBLE),
}

LISTINGS = struct_of(**_LISTING_FIELDS)
LISTING_UPDATES = struct_of(
    update_id=BIGINT, batch_id=BIGINT, changed_at=TIMESTAMP, **_LISTING_FIELDS
)
UPDATE_BATCHES = struct_of(batch_id=BIGINT, landed_at=TIMESTAMP, sender=STRING)
PRICE_LABELS = struct_of(
    label_id=BIGINT, listing_id=BIGINT, price=DOUBLE, observed_at=TIMESTAMP
)
SCORE_REQUESTS = struct_of(
    request_id=BIGINT, listing_id=BIGINT, model_uri=STRING, requested_at=TIMESTAMP
)
EXPERIMENT_RUNS = struct_of(
    run_id=STRING,
    experiment=STRING,
    run_name=STRING,
    run_status=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    note=STRING,
)
RUN_PARAMS = struct_of(run_id=STRING, param_name=STRING, param_value=STRING)
RUN_METRICS = struct_of(
    run_id=STRING, metric_name=STRING, metric_value=DOUBLE, logged_at=TIMESTAMP
)
MODEL_VERSIONS = struct_of(
    model_name=STRING, model_version=BIGINT, stage=STRING, run_id=STRING, note=STRING
)
REGISTRY_EVENTS = struct_of(
    event_id=BIGINT,
    event_at=TIMESTAMP,
    event_type=STRING,
    model_name=STRING,
    run_id=STRING,
    model_version=BIGINT,
    stage=STRING,
)
_MODEL_INPUT = struct_of(
    feature=STRING,
    category=STRING,
    fill=DOUBLE,
    centre=DOUBLE,
    spread=DOUBLE,
    weight=DOUBLE,
)
_TREE_NODE = struct_of(
    input_pos=INT, threshold=DOUBLE, left_pos=INT, right_pos=INT, leaf_value=DOUBLE
)
SAVED_MODELS = struct_of(
    run_id=STRING,
    model_kind=STRING,
    intercept=DOUBLE,
    inputs=ArrayType(_MODEL_INPUT),
    trees=ArrayType(ArrayType(_TREE_NODE)),
)


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType, context: str) -> None:
    """Validate that ``actual`` has every expected column and type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{context}: {'; '.join(errors)}")

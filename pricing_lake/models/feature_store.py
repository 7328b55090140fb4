"""Feature tables with primary keys, and lookups that join their columns onto DataFrames."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.scoring import prediction
from pricing_lake.operators.keys import require_primary_key
from pricing_lake.operators.lookup import lookup_join, compute_per_distinct_key
from pricing_lake.schemas import LABEL_COLUMNS
from pricing_lake.sources.commits import TableLayout
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable


@dataclass(frozen=True)
class FeatureLookup:
    """A ``feature`` to fetch from ``table`` by joining the ``key`` column to its primary key."""

    table: str
    feature: str
    key: str


def make_lookups(table: str, features: Iterable[str], key: str) -> list[FeatureLookup]:
    """Create one lookup per feature, all with the same table and join key."""
    return [FeatureLookup(table, feature, key) for feature in features]


class FeatureStore:
    """A lake's feature tables, stored in a dedicated directory and SQL database."""

    def __init__(self, lake: Lake):
        self.lake = Lake(
            lake.spark, f"{lake.location}/features", f"{lake.database}_features"
        )

    def write_table(self, name: str, df: DataFrame, key: str, description: str) -> str:
        """Write ``df`` as a new table or a new version of an existing one; return its SQL name.

        Raises KeyViolationError without writing if ``key`` contains nulls or duplicates.
        """
        table = self.lake.table(name, TableLayout(key=(key,), description=description))
        if table.exists() and list(table.commit_of().layout.key) != [key]:
            raise ValueError(
                f"the feature table {name} has another primary key than {key}"
            )
        require_primary_key(df, [key])
        table.create_or_replace(df)
        return self.lake.publish(table)

    def table(self, name: str) -> VersionedTable:
        """Return the named table. Its commits record the primary key, schema and description."""
        return self.lake.table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.table(name).read()

    def feature_names(self, name: str) -> list[str]:
        """Return the table's column names, excluding the primary key, label and predictions."""
        commit = self.table(name).commit_of()
        excluded = {*commit.layout.key, *LABEL_COLUMNS}
        return [column for column in commit.schema.names if column not in excluded]

    def look_up(
        self, df: DataFrame, lookups: Sequence[FeatureLookup], found: str | None = None
    ) -> DataFrame:
        """Join features onto ``df`` without dropping or duplicating rows; unmatched keys get nulls.

        Lookups with the same table and key share one join. A join key may be a feature added by an
        earlier lookup. ``found`` names an optional boolean column that is true when every lookup
        matched.
        """
        _require_new_columns(df, lookups)
        joins = defaultdict(list)
        for lookup in lookups:
            joins[lookup.table, lookup.key].append(f"`{lookup.feature}`")
        match_cols = []
        for (name, join_key), features in joins.items():
            table = self.table(name)
            commit = table.commit_of()
            (primary_key,) = commit.layout.key
            match_cols.append(f"_matched_{len(match_cols)}")
            features_df = table.rows_of(commit).selectExpr(
                f"`{primary_key}` AS _primary_key",
                f"true AS {match_cols[-1]}",
                *features,
            )
            df = lookup_join(df, features_df, {join_key: "_primary_key"})
        if found:
            all_matched = " AND ".join(f"{column} IS NOT NULL" for column in match_cols)
            df = df.withColumn(found, F.expr(all_matched or "true"))
        return df.drop(*match_cols)

    def training_set(
        self,
        base_df: DataFrame,
        lookups: Sequence[FeatureLookup],
        label: str,
        exclude: Sequence[str] = (),
    ) -> DataFrame:
        """Join features onto ``base_df``, which must contain ``label``, and drop ``exclude``."""
        if label not in base_df.columns or label in exclude:
            raise ValueError(f"a training set needs its label {label}")
        return self.look_up(base_df, lookups).drop(*exclude)

    def score_batch(
        self,
        model: PriceModel,
        keys_df: DataFrame,
        lookups: Sequence[FeatureLookup],
        found: str | None = None,
    ) -> DataFrame:
        """Return ``keys_df`` with its features and the model's ``prediction`` as a 32-bit float.

        Each distinct key is looked up and scored once.
        """
        _require_new_columns(keys_df, lookups)

        def score(distinct_df: DataFrame) -> DataFrame:
            features_df = self.look_up(distinct_df, lookups, found)
            return features_df.withColumn(
                "prediction", prediction(model, features_df).cast("float")
            )

        join_keys = [
            name
            for name in keys_df.columns
            if any(lookup.key == name for lookup in lookups)
        ]
        provided_features = [
            name
            for name in model.features
            if name in keys_df.columns and name not in join_keys
        ]
        return compute_per_distinct_key(
            keys_df.drop(found or "prediction", "prediction"),
            join_keys + provided_features,
            score,
        )


def _require_new_columns(df: DataFrame, lookups: Sequence[FeatureLookup]) -> None:
    seen_cols = set(df.columns)
    for lookup in lookups:
        if lookup.feature in LABEL_COLUMNS:
            raise ValueError(f"{lookup.feature} would give the label away")
        if lookup.feature in seen_cols:
            raise ValueError(f"the frame would get the column {lookup.feature} twice")
        seen_cols.add(lookup.feature)

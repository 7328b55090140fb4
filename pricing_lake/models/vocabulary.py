"""A one-hot encoding vocabulary, stored as a table to support high-cardinality features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.operators.lookup import lookup_join
from pricing_lake.operators.ordering import with_row_number
from pricing_lake.operators.profiling import stack_columns
from pricing_lake.schemas import TEXT_FEATURES

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class CategoryVocabulary:
    """The distinct categories of text features, as rows of feature, category and num_rows.

    Nulls are treated as empty strings, with no other normalization. Categories sort by code point.
    """

    counts: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = TEXT_FEATURES
    ) -> CategoryVocabulary:
        """Build a vocabulary by counting the rows per feature and category in ``df``."""
        group_cols = [
            F.expr("column_name AS feature"),
            F.expr("nvl(text, '') AS category"),
        ]
        return cls(
            stack_columns(df, features)
            .groupBy(group_cols)
            .agg(F.expr("count(*) num_rows"))
        )

    def save(self, location: str) -> None:
        """Write the vocabulary as Parquet to a new directory."""
        self.counts.write.parquet(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> CategoryVocabulary:
        """Load a saved vocabulary from a directory."""
        return cls(spark.read.parquet(location))

    def positions(self) -> DataFrame:
        """Return each category with its zero-based ``position`` within its feature."""
        numbered_df = with_row_number(self.counts, "number", ["feature"], ["category"])
        return numbered_df.selectExpr(
            "feature", "category", "number - 1 AS position", "num_rows"
        )

    def encode(
        self,
        df: DataFrame,
        features: Sequence[str] = TEXT_FEATURES,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Replace each feature with ``<feature>_slot``, its index in a one-hot vector.

        The added ``width`` column holds the vector size. Indices are assigned across features in
        alphabetical order. Unseen categories get a null index.
        """
        index_df = with_row_number(self.counts, "number", [], ["feature", "category"])
        width, text_bytes = self.counts.selectExpr(
            "count(*)", "nvl(sum(octet_length(category)), 0)"
        ).first()
        can_broadcast = text_bytes + width * _BYTES_PER_ROW <= max_broadcast_bytes
        index_df = index_df.selectExpr(
            "feature AS _feature", "category AS _text", "number - 1 AS _slot"
        )
        join_keys = ["_feature", "_text"]
        for name in features:
            df = df.withColumns(
                {"_feature": F.lit(name), "_text": F.nvl(name, F.lit(""))}
            )
            if can_broadcast:
                df = df.join(F.broadcast(index_df), join_keys, "left")
            else:
                df = lookup_join(df, index_df, dict(zip(join_keys, join_keys)))
            df = df.withColumnRenamed("_slot", f"{name}_slot").drop(name, *join_keys)
        return df.withColumn("width", F.lit(width).cast("bigint"))

"""Candidate splits and feature binning for random forest training.

All one-hot indicators of a categorical feature share one bin index, so a row takes about one byte
per feature regardless of the length of its feature vector.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricing_lake.models.price_model import (
    Columns,
    ModelInput,
    get_feature_names,
    preprocess,
)

# Approximate sample size for computing thresholds; max_bins squared is used if it is larger.
SPLIT_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 200_000

# A split sends a column's bins in [start, stop) to the left child if ``to_left``, else the right.
SPLIT = np.dtype(
    [
        ("input", int),
        ("threshold", float),
        ("column", int),
        ("start", int),
        ("stop", int),
        ("to_left", bool),
    ]
)


@dataclass(frozen=True, eq=False)
class BinnedColumn:
    """A numeric input binned by ``thresholds``, or a categorical feature with a bin per category.

    ``usual`` is the most frequent bin. No split's bin range includes it, so its rows can be
    skipped when building histograms.
    """

    item: ModelInput
    usual: int
    thresholds: Sequence[float] = ()
    categories: Sequence[str] = ()

    @property
    def num_bins(self) -> int:
        """The number of bins."""
        return len(self.categories) or len(self.thresholds) + 1

    def bins_of(self, columns: Columns) -> np.ndarray:
        """Return the bin index of each training row in a batch."""
        if self.item.is_numeric:
            return np.searchsorted(self.thresholds, preprocess([self.item], columns)[0])
        values = columns[self.item.feature].fill_null("")
        return pc.index_in(values, pa.array(self.categories, values.type)).to_numpy()


@dataclass(frozen=True, eq=False)
class Binning:
    """The binned columns, candidate ``SPLIT`` records, and number of thresholds per input."""

    columns: Sequence[BinnedColumn]
    splits: np.ndarray
    num_thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inputs: Sequence[ModelInput],
        num_rows: int,
        max_bins: int,
        seed: int,
    ) -> Binning:
        """Compute the candidate thresholds that MLlib would use for the same data and seed."""
        max_bins = min(max_bins, num_rows)
        fraction = min(max(max_bins**2, SPLIT_SAMPLE_ROWS) / num_rows, 1.0)
        sample = _sample_rows(
            train_df.select(*(f"`{name}`" for name in get_feature_names(inputs))),
            fraction,
            seed,
        )
        thresholds = [
            _compute_thresholds(
                preprocess([i], sample)[0], fraction * num_rows, max_bins
            )
            for i in inputs
        ]
        columns, splits = [], []
        for key, group in groupby(
            enumerate(inputs),
            lambda pair: pair[0] if pair[1].is_numeric else pair[1].feature,
        ):
            if isinstance(key, int):
                column, column_splits = _bin_numeric_column(
                    key, inputs[key], thresholds[key], sample
                )
            else:
                column, column_splits = _bin_categorical_column(dict(group), thresholds)
            splits += [
                (position, threshold, len(columns), *bins)
                for position, threshold, *bins in column_splits
            ]
            columns.append(column)
        return cls(
            columns, np.array(splits, SPLIT), np.array(list(map(len, thresholds)))
        )

    @property
    def offsets(self) -> np.ndarray:
        """Each column's start offset in the flattened bins, followed by the total bin count."""
        return np.cumsum([0, *(column.num_bins for column in self.columns)])

    def blocks(self, train_df: DataFrame) -> DataFrame:
        """Serialize all rows' bins and prices into binary blocks for :func:`unpack_block`."""
        dtype = np.min_scalar_type(max(column.num_bins for column in self.columns))

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins, prices = [], []
            for batch in batches:
                values = dict(zip(batch.column_names, batch.columns))
                bins.append(
                    np.array([column.bins_of(values) for column in self.columns], dtype)
                )
                prices.append(batch["price"].to_numpy().copy())
                if sum(map(len, prices)) >= BLOCK_ROWS:
                    yield _packed(bins, prices)
                    bins, prices = [], []
            if prices:
                yield _packed(bins, prices)

        features = get_feature_names([column.item for column in self.columns])
        projected_df = train_df.select(*(f"`{name}`" for name in features), "price")
        return projected_df.mapInArrow(pack_batches, "block binary")


def unpack_block(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block into its bin matrix (one row per binned column) and its prices."""
    stream = io.BytesIO(block.as_py())
    return np.load(stream), np.load(stream)


def _packed(bins: Sequence[np.ndarray], prices: Sequence[np.ndarray]) -> pa.RecordBatch:
    stream = io.BytesIO()
    np.save(stream, np.hstack(bins))
    np.save(stream, np.hstack(prices))
    return pa.record_batch({"block": [stream.getvalue()]})


def _sample_rows(rows: DataFrame, fraction: float, seed: int) -> Columns:
    """Collect the sample that MLlib would use to compute thresholds for this seed."""
    spark = rows.sparkSession
    if fraction < 1:
        rows = rows.selectExpr("*", "monotonically_increasing_id() AS _place")
        row_ids = rows.select("_place")._jdf
        rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
        # Sample on the JVM because PySpark's sampler would select different rows.
        sampled_ids = row_ids.javaRDD().sample(False, fraction, rng.nextInt())
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_ids, row_ids.schema()), spark
        )
        rows = rows.join(sample_df.hint("broadcast"), "_place", "left_semi")
    table = rows.toArrow()
    return {name: table[name].combine_chunks() for name in table.column_names}


def _compute_thresholds(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints between sampled values that form approximately equal-frequency bins.

    As in MLlib, a sample smaller than its expected size is treated as padded with zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    num_zeros = expected_rows - counts.sum()
    if num_zeros > np.finfo(float).eps * counts.sum() * 100:
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = stride = expected_rows / max_bins
    for midpoint, prev_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(prev_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _bin_numeric_column(
    position: int, item: ModelInput, thresholds: np.ndarray, sample: Columns
) -> tuple[BinnedColumn, list[tuple]]:
    mode_bin = np.bincount(
        np.searchsorted(thresholds, preprocess([item], sample)[0])
    ).argmax()
    splits = [
        (
            (position, threshold, 0, i, True)
            if i <= mode_bin
            else (position, threshold, i, len(thresholds) + 1, False)
        )
        for i, threshold in enumerate(thresholds, start=1)
    ]
    return BinnedColumn(item, int(mode_bin), thresholds=thresholds), splits


def _bin_categorical_column(
    items: dict[int, ModelInput], thresholds: Sequence[np.ndarray]
) -> tuple[BinnedColumn, list[tuple]]:
    # An indicator's centre is its category's frequency, so the most frequent category gets bin 0.
    order = sorted(items, key=lambda position: -items[position].centre)
    splits = [
        (
            (position, threshold, i, i + 1, False)
            if i
            else (position, threshold, 1, len(order), True)
        )
        for i, position in enumerate(order)
        for threshold in thresholds[position]
        if items[position].scale(0.0) <= threshold < items[position].scale(1.0)
    ]
    categories = [items[position].category for position in order]
    return BinnedColumn(items[order[0]], 0, categories=categories), splits

"""Training trials: preprocess the features, fit a learner, and evaluate it on a holdout set."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.functions.metrics import METRIC_NAMES, regression_metrics
from pricing_lake.functions.values import is_finite
from pricing_lake.models.forest.growth import grow_forest
from pricing_lake.models.learners import Learner, RandomForest
from pricing_lake.models.preparation import VECTOR_FEATURES, Preprocessor
from pricing_lake.models.price_model import PriceModel, get_feature_names
from pricing_lake.models.scoring import (
    prediction,
    predict_with_selected_model,
    predictions,
)
from pricing_lake.models.tracking import Run
from pricing_lake.models.vectors import matrix_of
from pricing_lake.sources.commits import utc_now
from pricing_lake.sources.limits import limit_codegen_method_size
from pricing_lake.sources.scratch import cached

# MLlib's binned copy of a partition of this size takes about 100-200 MB.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 8

# Below this many training rows, binning them for a forest costs more time than it saves.
MIN_GROUPED_ROWS = 50_000
_PRICE_SCALES = (1.0, 100.0)

CONCURRENT_FITS = 4
# Number of training rows logged as a run's input example.
EXAMPLE_ROWS = 5


def labelled(listings: DataFrame, key: str = "id") -> DataFrame:
    """Filter to rows with a finite price and assign each a train or validation ``split``."""
    return listings.filter(is_finite("price")).withColumn("split", holdout.split(key))


def filter_train_split(rows: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'train'."""
    return rows.filter(F.col("split") == holdout.TRAIN)


def compute_split_metrics(scored_df: DataFrame) -> dict[str, float]:
    """Compute per-split row counts and the ``training_`` and ``val_`` metrics of scored rows."""
    names_by_split = {
        holdout.TRAIN: ("num_train", "training_"),
        holdout.VALIDATION: ("num_val", "val_"),
    }
    metrics = {"num_train": 0.0, "num_val": 0.0}
    for row in scored_df.groupBy("split").agg(*regression_metrics()).collect():
        count_key, prefix = names_by_split[row["split"]]
        metrics[count_key] = float(row.num_rows)
        metrics |= {
            prefix + name: row[name] for name in METRIC_NAMES if row[name] is not None
        }
    return metrics


def choose_num_partitions(rows: DataFrame) -> int:
    """Choose the number of partitions based on the row count."""
    return max(MIN_PARTITIONS, math.ceil(rows.count() / ROWS_PER_PARTITION))


def choose_fit_parallelism(num_partitions: int) -> int:
    """Choose how many fits run concurrently: fewer on large data, as each caches a binned copy."""
    return max(
        1, CONCURRENT_FITS * MIN_PARTITIONS // max(num_partitions, MIN_PARTITIONS)
    )


def repartition_deterministically(
    rows: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Repartition and sort so the layout depends only on the unique ``key`` and ``num_partitions``.

    MLlib samples split candidates per partition, so a seed alone does not make a forest
    reproducible.
    """
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


@dataclass(frozen=True)
class TrainingData:
    """Rows with a price and a ``split``, plus the preprocessor fitted on their training split."""

    rows: DataFrame
    features: Sequence[str]
    preparation: Preprocessor
    matrix: DataFrame
    num_partitions: int

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], num_partitions: int
    ) -> TrainingData:
        """Build from already partitioned rows, fitting the preprocessor on the training split."""
        train_df = filter_train_split(rows)
        preprocessor = Preprocessor.fit(train_df, features)
        if not preprocessor.inputs:
            raise ValueError("there are no training rows with a price")
        matrix_df = matrix_of(train_df, preprocessor.inputs)
        return cls(rows, features, preprocessor, matrix_df, num_partitions)

    def fit(self, learner: Learner) -> PriceModel:
        """Fit a model on the training split."""
        if isinstance(learner, RandomForest):
            return self._fit_forest(learner)
        return learner.fit(self.matrix, self.preparation)

    def _fit_forest(self, forest: RandomForest) -> PriceModel:
        """Fit a forest on prices scaled to integers, binning the rows of large training sets.

        MLlib merges partial sums in arrival order. With floating-point rounding, that order would
        break ties between equally good splits, so the same seed would give different forests.
        """
        train_df = filter_train_split(self.rows)
        inputs = self.preparation.inputs
        num_rows, min_price, max_price, scale = _compute_price_scale(train_df)
        train_df = train_df.withColumn("price", F.rint(F.col("price") * scale))
        if num_rows < MIN_GROUPED_ROWS:
            model = forest.fit(matrix_of(train_df, inputs), self.preparation)
        else:
            model = PriceModel(inputs, grow_forest(train_df, inputs, forest))
        trees = [
            replace(t, value=(t.value / scale).clip(min_price, max_price))
            for t in model.trees
        ]
        return replace(model, trees=trees)

    def trial(self, learner: Learner) -> Run:
        """Fit and evaluate a model, returning a run that is ready to be logged."""
        started_at = utc_now()
        model = self.fit(learner)
        scored_df = self.rows.withColumn("prediction", prediction(model, self.rows))
        return self._run(learner, started_at, model, scored_df)

    def trials(self, learners: Sequence[Learner]) -> list[Run]:
        """Run one trial per learner, fitting concurrently on small data and scoring in one pass."""

        def timed_fit(learner: Learner) -> tuple[Learner, datetime, PriceModel]:
            return learner, utc_now(), self.fit(learner)

        if not learners:
            return []
        parallelism = choose_fit_parallelism(self.num_partitions)
        fit_results = fit_concurrently(
            self.rows.sparkSession, timed_fit, learners, parallelism
        )
        scores = predictions([model for *_, model in fit_results], self.rows).alias(
            "scores"
        )
        with cached(self.rows.select("split", "price", scores)) as scored_df:
            return [
                self._run(
                    *fit_result, scored_df.withColumn("prediction", F.col("scores")[i])
                )
                for i, fit_result in enumerate(fit_results)
            ]

    def _run(
        self,
        learner: Learner,
        started_at: datetime,
        model: PriceModel,
        scored_df: DataFrame,
    ) -> Run:
        features_df = filter_train_split(self.rows).selectExpr(*self.features)
        unused_features = sorted(
            set(self.features) - set(get_feature_names(self.preparation.inputs))
        )
        return Run(
            name=learner.run_name,
            params={
                **learner.params(),
                "learner": learner.run_name,
                "num_partitions": self.num_partitions,
                "features": ",".join(self.features),
                "features_without_values": ",".join(unused_features),
            },
            started_at=started_at,
            metrics=compute_split_metrics(scored_df),
            model=model,
            input_example=json.dumps(
                [row.asDict() for row in features_df.take(EXAMPLE_ROWS)]
            ),
            input_schema=features_df.schema.json(),
        )


@contextmanager
def training_data(
    rows: DataFrame,
    key: str = "id",
    features: Sequence[str] = VECTOR_FEATURES,
    num_partitions: int | None = None,
) -> Iterator[TrainingData]:
    """Repartition, cache and preprocess rows with a price and a ``split`` for reuse in trials."""
    columns = dict.fromkeys((key, *features, "price", "split"))
    num_partitions = num_partitions or choose_num_partitions(rows)
    with _repartition_and_cache(
        rows.selectExpr(*columns), key, num_partitions
    ) as cached_df:
        yield TrainingData.of(cached_df, features, num_partitions)


def cross_validate(
    rows: DataFrame,
    learner: Learner,
    key: str = "id",
    features: Sequence[str] = VECTOR_FEATURES,
) -> DataFrame:
    """Return the rows with a finite price, adding ``fold`` and an out-of-fold ``prediction``."""
    folds_df = rows.filter(is_finite("price")).withColumn("fold", holdout.fold(key))
    num_partitions = choose_num_partitions(folds_df)
    with _repartition_and_cache(folds_df, key, num_partitions) as cached_df:

        def fit_excluding_fold(fold: int) -> PriceModel:
            split_df = cached_df.withColumn(
                "split", holdout.side(F.col("fold") == fold)
            )
            return TrainingData.of(split_df, features, num_partitions).fit(learner)

        parallelism = choose_fit_parallelism(num_partitions)
        models = fit_concurrently(
            rows.sparkSession, fit_excluding_fold, range(holdout.NUM_FOLDS), parallelism
        )
    return folds_df.withColumn(
        "prediction",
        predict_with_selected_model("fold", dict(enumerate(models)), folds_df),
    )


def fit_concurrently(
    spark: SparkSession, fit: Callable, arguments: Iterable, at_once: int
) -> list:
    """Run fits in a thread pool to keep executors busy between any one fit's Spark jobs."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), arg) for arg in arguments
        ]
        return [future.result() for future in futures]


@contextmanager
def _repartition_and_cache(
    rows: DataFrame, key: str, num_partitions: int
) -> Iterator[DataFrame]:
    """Repartition deterministically and cache the result for the duration of the context.

    The codegen method size is limited only while building the cache: small methods speed up the
    full-row shuffle, but not later scans of the cached data.
    """
    with ExitStack() as stack:
        with limit_codegen_method_size(rows.sparkSession):
            cached_df = stack.enter_context(
                cached(repartition_deterministically(rows, key, num_partitions))
            )
        yield cached_df


def _compute_price_scale(train_df: DataFrame) -> tuple[int, float, float, float]:
    """Return the row count, the min and max price, and a factor for scaling prices to integers.

    The sum of the squared scaled prices must stay exact in a double. Whole units or cents are
    preferred if they are lossless and meet that bound. Otherwise prices are rounded, each by less
    than sqrt(count) / 2**26 of their root mean square.
    """
    count, min_price, max_price, sum_squares, *lossless_flags = (
        train_df.selectExpr("double(price) AS x")
        .selectExpr(
            *("count(*)", "min(x)", "max(x)", "sum(x * x)"),
            *(f"every(x = rint(x * {scale}) / {scale})" for scale in _PRICE_SCALES),
        )
        .first()
    )
    max_scale = math.sqrt(2**52 / (sum_squares or 1))
    exact_scales = (
        scale
        for scale, lossless in zip(_PRICE_SCALES, lossless_flags)
        if lossless and scale <= max_scale
    )
    return (
        count,
        min_price,
        max_price,
        next(exact_scales, 2.0 ** (math.frexp(max_scale)[1] - 1)),
    )

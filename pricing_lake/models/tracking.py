"""Experiment tracking: training runs, models and artifacts stored as lake tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from pricing_lake.models.feature_store import FeatureLookup
from pricing_lake.models.price_model import PriceModel
from pricing_lake.schemas import (
    DOUBLE,
    EXPERIMENT_RUNS,
    SAVED_MODELS,
    STRING,
    struct_of,
)
from pricing_lake.sources.commits import TableLayout, utc_now
from pricing_lake.sources.inputs import from_records
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable, retry_on_conflict

DEFAULT_EXPERIMENT = "/pricing/listings_silver"

_RUN_DETAILS_SCHEMA = struct_of(
    model_uri=STRING,
    params=MapType(STRING, STRING),
    metrics=MapType(STRING, DOUBLE),
    input_example=STRING,
    input_schema=STRING,
)
_LOOKUPS_SCHEMA = struct_of(
    lookups=ArrayType(struct_of(table=STRING, feature=STRING, key=STRING))
)
RUN_RECORD_SCHEMA = StructType([*EXPERIMENT_RUNS, *_RUN_DETAILS_SCHEMA])
MODEL_RECORD_SCHEMA = StructType([*SAVED_MODELS, *_LOOKUPS_SCHEMA])


@dataclass(frozen=True)
class Run:
    """A single training run. A failed run has no model and stores its error in ``note``."""

    name: str
    params: Mapping[str, object]
    started_at: datetime
    metrics: Mapping[str, float] = field(default_factory=dict)
    model: PriceModel | None = None
    lookups: Sequence[FeatureLookup] = ()
    input_example: str | None = None
    input_schema: str | None = None
    status: str = "FINISHED"
    note: str | None = None
    ended_at: datetime = field(default_factory=utc_now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def model_uri(self) -> str | None:
        """The URI from which the model can be loaded once the run is logged."""
        return f"runs:/{self.run_id}/model" if self.model else None


def saved_models_table(lake: Lake) -> VersionedTable:
    """Return the table of saved models, keyed by run ID."""
    return lake.table("saved_models", TableLayout(key=("run_id",)))


def runs_table(lake: Lake) -> VersionedTable:
    """Return the table of runs for all experiments in the lake."""
    return lake.table("runs", TableLayout(key=("run_id",)))


class Experiment:
    """A named collection of runs. Logging is append-only."""

    def __init__(self, lake: Lake, name: str = DEFAULT_EXPERIMENT):
        self.lake = lake
        self.name = name
        self._runs = runs_table(lake)

    def log(self, *runs: Run) -> None:
        """Log runs. Models are saved first, so a run is never visible before its model."""
        spark = self.lake.spark
        append_with_retry = retry_on_conflict(VersionedTable.append)
        model_records = [_to_model_record(run) for run in runs if run.model]
        if model_records:
            append_with_retry(
                saved_models_table(self.lake),
                from_records(spark, model_records, MODEL_RECORD_SCHEMA),
            )
        append_with_retry(
            self._runs,
            from_records(spark, list(map(self._run_record, runs)), RUN_RECORD_SCHEMA),
        )

    def runs(self) -> DataFrame:
        """Return one row per run, with its parameters and metrics as map columns."""
        return self._runs.read().filter(F.col("experiment") == self.name)

    def run_params(self) -> DataFrame:
        """Return one row per run and parameter."""
        return self.runs().selectExpr(
            "run_id", "explode(params) AS (param_name, param_value)"
        )

    def run_metrics(self) -> DataFrame:
        """Return one row per run and metric."""
        return self.runs().selectExpr(
            "run_id",
            "explode(metrics) AS (metric_name, metric_value)",
            "ended_at AS logged_at",
        )

    def artifact_location(self, run_id: str, name: str) -> str:
        """Return the directory for a run artifact (any output other than the model)."""
        return f"{self.lake.location}/artifacts/{run_id}/{name}"

    def save_artifact(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet run artifact and return a DataFrame that reads it back."""
        location = self.artifact_location(run_id, name)
        df.write.parquet(location)
        return self.lake.spark.read.schema(df.schema).parquet(location)

    def _run_record(self, run: Run) -> dict:
        return {
            "run_id": run.run_id,
            "experiment": self.name,
            "run_name": run.name,
            "run_status": run.status,
            "started_at": run.started_at,
            "ended_at": run.ended_at,
            "note": run.note,
            "model_uri": run.model_uri,
            "params": {name: str(value) for name, value in run.params.items()},
            "metrics": dict(run.metrics),
            "input_example": run.input_example,
            "input_schema": run.input_schema,
        }


def _to_model_record(run: Run) -> dict:
    lookups = [asdict(lookup) for lookup in run.lookups]
    return {"run_id": run.run_id, **run.model.to_record(), "lookups": lookups}

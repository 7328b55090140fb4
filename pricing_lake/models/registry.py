"""Model registry: versions, stage transitions and loading models by URI."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.addresses import (
    model_uri_key,
    run_key,
    stage_key,
    version_key,
)
from pricing_lake.models.feature_store import FeatureLookup
from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.tracking import MODEL_RECORD_SCHEMA, saved_models_table
from pricing_lake.operators.lookup import lookup_join
from pricing_lake.operators.merge import filter_new_rows
from pricing_lake.schemas import MODEL_VERSIONS
from pricing_lake.sources.commits import CHANGE, TableLayout
from pricing_lake.sources.inputs import InputTables, from_records
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import retry_on_conflict

PRICE_MODEL = "listing_pricing"
PRICE_MODEL_BY_KEY = "listing_pricing_fs"
PRODUCTION = f"models:/{PRICE_MODEL}/production"
PRODUCTION_BY_KEY = f"models:/{PRICE_MODEL_BY_KEY}/production"

STAGES = ("None", "Staging", "Production", "Archived")

# Maximum number of models serialized with the tasks of one scoring pass.
MODELS_PER_PASS = 64


class ModelNotFoundError(LookupError):
    """An address, a version or a run leads to no saved model."""


@dataclass(frozen=True)
class LoadedModel:
    """A model and its lineage. ``version`` is None if it was loaded by run URI."""

    model: PriceModel
    run_id: str
    version: int | None
    lookups: Sequence[FeatureLookup]


@dataclass(frozen=True)
class ModelCatalog:
    """A read-only view of a registry's versions and the saved models they reference."""

    versions: DataFrame
    saved_models: DataFrame

    @classmethod
    def of(cls, tables: InputTables) -> ModelCatalog:
        """Create a catalog from the input tables."""
        return cls(tables.model_versions, tables.saved_models)

    def load(self, model_uri: str) -> LoadedModel:
        """Load a model by URI. A stage URI resolves to the highest version in that stage."""
        key = model_uri_key(F.lit(model_uri))
        name = F.col("model_name")
        uri_keys = [
            version_key(name, F.col("model_version")),
            stage_key(name, F.col("stage")),
        ]
        version = (
            self.versions.filter(key.isin(uri_keys))
            .orderBy(F.desc("model_version"))
            .first()
        )
        run_id = F.col("run_id")
        condition = run_id == version.run_id if version else run_key(run_id) == key
        records = self.saved_models.filter(condition).toArrow().to_pylist()
        if not records:
            raise ModelNotFoundError(f"there is no model at {model_uri!r}")
        return LoadedModel(
            model=PriceModel.from_record(records[0]),
            run_id=records[0]["run_id"],
            version=version.model_version if version else None,
            lookups=[
                FeatureLookup(**lookup) for lookup in records[0].get("lookups") or ()
            ],
        )

    def load_first(self, name: str) -> LoadedModel:
        """Load the lowest version of a registered model."""
        return self._load_version(name, self.versions, F.min)

    def load_last(self, name: str, kind: str) -> LoadedModel:
        """Load the highest version of a registered model whose ``model_kind`` is ``kind``."""
        models_df = self.saved_models.filter(F.col("model_kind") == kind)
        return self._load_version(
            name, self.versions.join(models_df, "run_id", "left_semi"), F.max
        )

    def load_runs(self, runs_df: DataFrame) -> Iterator[dict[str, PriceModel]]:
        """Yield the models for the run IDs in ``runs_df``, in batches of ``MODELS_PER_PASS``."""
        models_df = self.saved_models.join(
            runs_df.select("run_id").distinct(), "run_id", "left_semi"
        )
        while True:
            records = (
                models_df.orderBy("run_id").limit(MODELS_PER_PASS).toArrow().to_pylist()
            )
            if records:
                yield {row["run_id"]: PriceModel.from_record(row) for row in records}
            if len(records) < MODELS_PER_PASS:
                return
            models_df = models_df.filter(F.col("run_id") > records[-1]["run_id"])

    def resolve(self, rows: DataFrame, uri_col: str = "model_uri") -> DataFrame:
        """Resolve each row's model URI, adding ``run_id``, ``model_version`` and ``outcome``.

        The outcome is 'resolved', 'not_found' or 'malformed'. A few URIs usually account for most
        of the rows; the lookup join handles this skew.
        """
        name = F.col("model_name")
        version = F.col("model_version")
        uri_keys = F.array(version_key(name, version), stage_key(name, F.col("stage")))
        registered_df = (
            self.versions.withColumn("_address", F.explode(uri_keys))
            .groupBy("_address")
            .agg(
                F.max_by("run_id", version).alias("run_id"),
                F.max(version).alias("model_version"),
            )
            .join(self.saved_models, "run_id", "left_semi")
        )
        runs_df = self.saved_models.select(
            run_key(F.col("run_id")).alias("_address"), "run_id"
        )
        lookup_df = registered_df.unionByName(runs_df, allowMissingColumns=True)
        outcome = (
            F.when(F.col("_address").isNull(), "malformed")
            .when(F.col("run_id").isNull(), "not_found")
            .otherwise("resolved")
        )
        keyed_df = rows.withColumn("_address", model_uri_key(F.col(uri_col)))
        resolved_df = lookup_join(keyed_df, lookup_df, {"_address": "_address"})
        return resolved_df.withColumn("outcome", outcome).drop("_address")

    def _load_version(
        self, name: str, versions_df: DataFrame, agg_fn: Callable[[str], Column]
    ) -> LoadedModel:
        (version,) = (
            versions_df.filter(F.col("model_name") == name)
            .agg(agg_fn("model_version"))
            .first()
        )
        if version is None:
            raise ModelNotFoundError(f"{name} has no such version")
        return self.load(f"models:/{name}/{version}")


class ModelRegistry:
    """A model registry stored in the lake. Every change commits a new table version."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.versions = lake.table(
            "model_versions", TableLayout(key=("model_name", "model_version"))
        )
        self._saved_models = saved_models_table(lake)

    def adopt(self, versions_df: DataFrame, models_df: DataFrame | None = None) -> None:
        """Import the versions, and optionally the saved models, not already in this registry."""
        if models_df is not None:
            new_models_df = filter_new_rows(
                self._saved_models, models_df.to(MODEL_RECORD_SCHEMA)
            )
            self._saved_models.append(new_models_df)
        self.versions.append(
            filter_new_rows(self.versions, versions_df.to(MODEL_VERSIONS))
        )

    def catalog(self) -> ModelCatalog:
        """Return a snapshot of the current registry."""
        tables = (
            (self.versions, MODEL_VERSIONS),
            (self._saved_models, MODEL_RECORD_SCHEMA),
        )
        versions_df, models_df = (
            (
                table.read()
                if table.exists()
                else from_records(self.lake.spark, [], schema)
            )
            for table, schema in tables
        )
        return ModelCatalog(versions_df, models_df)

    def load(self, model_uri: str) -> LoadedModel:
        """Load a model from storage by URI."""
        return self.catalog().load(model_uri)

    @retry_on_conflict
    def register(self, name: str, run_id: str) -> int:
        """Register a run's model as the next version of ``name``, with no stage; return its number.

        Raises ModelNotFoundError if the run has no saved model.
        """
        if not name or "/" in name:
            raise ValueError(f"no address could name a model called {name!r}")
        if self.catalog().saved_models.filter(F.col("run_id") == run_id).isEmpty():
            raise ModelNotFoundError(f"the run {run_id!r} has no saved model")
        base_commit = self.versions.create_empty_if_absent(MODEL_VERSIONS)
        existing_df = self.versions.rows_of(base_commit).filter(
            F.col("model_name") == name
        )
        version = (existing_df.agg(F.max("model_version")).first()[0] or 0) + 1
        record = {
            "model_name": name,
            "model_version": version,
            "stage": "None",
            "run_id": run_id,
        }
        version_df = from_records(self.lake.spark, [record], MODEL_VERSIONS)
        # Commit against the snapshot that was read so concurrent callers cannot share a version.
        self.versions.commit_changes(
            base_commit, version_df.withColumn(CHANGE, F.lit("insert"))
        )
        return version

    @retry_on_conflict
    def transition(self, name: str, version: int, stage: str) -> None:
        """Transition one version to a stage (case-insensitive). Other versions are unchanged."""
        stage = stage.capitalize()
        if stage not in STAGES:
            raise ValueError(f"the stage must be one of {', '.join(STAGES)}")
        base_commit = self.versions.commit_of()
        version_df = self.versions.rows_of(base_commit).filter(
            (F.col("model_name") == name) & (F.col("model_version") == version)
        )
        if version_df.isEmpty():
            raise ModelNotFoundError(f"{name} has no version {version}")
        updates = {"stage": F.lit(stage), CHANGE: F.lit("update")}
        self.versions.commit_changes(base_commit, version_df.withColumns(updates))

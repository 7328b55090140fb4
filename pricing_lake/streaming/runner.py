"""Stream files into versioned tables, applying each micro-batch exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricing_lake.sources.commits import CommitMetadata
from pricing_lake.sources.files import Folder
from pricing_lake.sources.inputs import stream_parquet
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.scratch import cached, short_lived
from pricing_lake.sources.versioned_table import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamSource:
    """A Parquet file source with its trigger interval and per-batch file limit.

    Without an ``interval`` such as "1 minute", the stream processes all available files and stops.
    """

    path: str
    interval: str | None = None
    files_per_increment: int | None = 1000

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return stream_parquet(spark, self.path, schema, self.files_per_increment)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. ``number`` is its batch id within the checkpoint identified by ``stream``."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def stamp(self) -> CommitMetadata:
        """The commit metadata that marks this micro-batch as applied to a table."""
        return CommitMetadata(progress={self.stream: self.number})

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return False if Spark is replaying a micro-batch already committed to the table."""
        return not table.has_reached(self.stream, self.number)

    def require_sole_writer_of(self, table: VersionedTable) -> None:
        """Refuse totals that another checkpoint gathered, as only it knew which rows they hold."""
        latest = table.commit_of()
        if latest.num_rows and self.stream not in latest.progress:
            raise RuntimeError(
                f"{table.name} was filled under another checkpoint; restore that checkpoint, "
                "or empty the table to count the feed afresh"
            )

    def computed(self) -> AbstractContextManager[DataFrame]:
        """Cache the micro-batch of a stateful stream so that it is fully evaluated only once.

        Spark updates the state store as a side effect of evaluation, so this is required even for
        a replayed micro-batch.
        """
        return cached(self.rows)


def start_stream(
    lake: Lake,
    name: str,
    source: StreamSource,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``process_batch``.

    The checkpoint is stored in the lake under the stream's name, next to the tables that record
    its progress. Progress is keyed by the checkpoint's query id, so if the checkpoint is lost, new
    micro-batches are not mistaken for replays. Rows may arrive arbitrarily late, so state never
    expires; it is kept on disk in RocksDB unless the session configures another state store.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{lake.location}/checkpoints/{name}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(Folder(spark, checkpoint).read("metadata"))["id"]
        with short_lived(spark):
            process_batch(MicroBatch(batch_df, f"stream:{name}:{query_id}", batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **(
                {"processingTime": source.interval}
                if source.interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(run_batch)
    )
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)

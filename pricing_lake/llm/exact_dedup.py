"""Exact duplicate detection by sorting the corpus on its normalised content."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.documents import WHITE_SPACE, steps, text_or_empty
from pricing_lake.sources.scratch import materialize

# Spark collects sampled range partition keys on the driver, so use a prefix, not the full text.
SPLITTER_BYTES = 16

_RUN_SCHEMA = "text_sha256 string, n_chars int, doc_ids array<long>, edge binary"


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def group_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Rows with byte-identical normalised text form a group; null text is treated as empty. The row
    with the most code points in its original text is kept, with ties broken by the smallest id,
    nulls last. Exactly one row per group is marked ``kept``, even if rows are identical.

    Rows are range-partitioned on (prefix, digest, priority). Spark's external sort then makes
    duplicates adjacent, and adjacent rows are compared in full. Partition boundaries can fall
    inside a large group, so it is spread across tasks and does not cause skew.
    """
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.length(text).alias("n_chars"),
        normalise(text).cast("binary").alias("content"),
    ).withColumns(
        {
            "lead": F.substring("content", 1, SPLITTER_BYTES),
            "text_sha256": F.sha2("content", 256),
        }
    )
    priority_order = [F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    runs = (
        rows.repartitionByRange("lead", "text_sha256", *priority_order)
        .sortWithinPartitions("lead", "text_sha256", "content", *priority_order)
        .mapInArrow(_find_duplicate_runs, _RUN_SCHEMA)
        .withColumn("run", F.monotonically_increasing_id())
    )
    with steps(docs, "copies"):
        runs = materialize(runs, "runs-of-copies")
    return (
        _add_group_stats(runs)
        .select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
        .select(
            "doc_id",
            "best.keep_id",
            "group_size",
            ((F.col("run") == F.col("best.run")) & (F.col("place") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each sorted batch into one row per run of identical content.

    The first and last runs may span batches, so they keep their content in ``edge`` for merging.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        offsets = np.flatnonzero(np.r_[True, differs, True]).astype(np.int32)
        starts = offsets[:-1]
        is_interior = (starts > 0) & (offsets[1:] < len(batch))
        yield pa.record_batch(
            {
                "text_sha256": batch["text_sha256"].take(starts),
                "n_chars": batch["n_chars"].take(starts),
                "doc_ids": pa.ListArray.from_arrays(offsets, batch["doc_id"]),
                "edge": content.take(pa.array(starts, mask=is_interior)),
            }
        )


def _add_group_stats(runs: DataFrame) -> DataFrame:
    """Add each run's ``group_size`` and the ``best`` run of its group."""
    first_id = F.col("doc_ids")[0]
    size = F.size("doc_ids").cast("long")
    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"),
        first_id.isNull().alias("lacks_id"),
        first_id.alias("keep_id"),
        "run",
    )
    interior_runs = runs.filter(F.col("edge").isNull()).withColumns(
        {"group_size": size, "best": sort_key}
    )
    boundary_runs = runs.filter(F.col("edge").isNotNull())
    groups = boundary_runs.groupBy("edge").agg(
        F.sum(size).alias("group_size"), F.min(sort_key).alias("best")
    )
    return interior_runs.unionByName(boundary_runs.join(groups, "edge"))

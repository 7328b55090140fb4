"""Corpus-wide removal of exact and near-duplicate lines, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricing_lake.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    iter_chunks,
    iter_chunks_by_offsets,
    find_run_offsets,
)
from pricing_lake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges,
)
from pricing_lake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_with_keys,
    let,
    num_partitions_for,
    steps,
    text_or_empty,
    unpack_documents,
    join_document_attributes,
    join_group_aggregates,
)
from pricing_lake.llm.minhash import MinHashConfig
from pricing_lake.llm.tiles import slice_buckets, build_tiles
from pricing_lake.sources.scratch import TempWorkspace, materialize

DEFAULT_MINHASH_CONFIG = MinHashConfig()
BAND_KEYS_PER_CELL = 250_000
TILE_SIZE = 256

_CELLS_PER_TASK = 4
_LINES_PER_BATCH = 20_000
_VERIFY_BATCH_BYTES = 64 << 10

_LINE_POSITION_SCHEMA = "doc_key long, text_key long, number int, line long"


def remove_repeated_lines(
    docs: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and list their zero-based numbers in ``removed_lines``.

    Text is split on line feeds. Two lines match when they share a MinHash band and their exact
    Jaccard similarity meets the threshold; by default, candidate recall is 99.8% at the threshold
    and higher above it. In each connected component of matching lines, only the first by
    ``doc_id`` (nulls last) and line number is kept.

    Blank lines are always kept, null text stays null, and a document that loses every line is kept
    with empty text. Rows with the same id and text count as one document and get the same result.
    """
    with steps(docs, "lines") as workspace:
        texts = select_with_keys(docs, text_or_empty().alias("text"))
        positions = workspace.store(
            texts.mapInArrow(_extract_line_positions, _LINE_POSITION_SCHEMA)
        )
        n_cells = num_partitions_for(
            positions.count() * config.n_bands, BAND_KEYS_PER_CELL
        )
        candidates = workspace.store(_find_candidate_lines(texts, config, n_cells))
        lines = texts.select("text").mapInArrow(
            _distinct_lines, "line long, text string"
        )
        lines = workspace.store(lines.join(candidates, "line", "left_semi").distinct())
        edges = _verify_candidates(candidates, lines, config, tile_side, workspace)
        components = connected_components(edges, workspace)
        removals = materialize(
            _find_lines_to_remove(positions, components, workspace), "removed-lines"
        )

    removed = F.coalesce("removed", F.array().cast("array<int>"))

    def concat_remaining(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.concat_ws("\n", F.transform(indices, lambda index: lines[index]))

    text = F.col("document.text")
    deduped_text = F.when(
        F.size(removed) > 0, let(F.split(text, "\n"), concat_remaining)
    ).otherwise(text)
    return unpack_documents(
        join_document_attributes(docs, removals),
        text=deduped_text,
        removed_lines=removed,
    )


def _split_lines(texts: pa.Array) -> pa.RecordBatch:
    """Return the document index, line number, hash and text of each non-blank line."""
    split = pc.split_pattern(texts, "\n")
    is_blank = pc.or_(pc.ascii_is_space(split.values), pc.equal(split.values, ""))
    non_blank = pc.indices_nonzero(pc.invert(is_blank)).to_numpy().astype(np.int32)
    doc_indices = split.value_parent_indices().take(non_blank)
    lines = split.values.take(non_blank)
    line_bytes = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "owner": doc_indices,
            "number": non_blank - split.offsets.take(doc_indices).to_numpy(),
            "line": np.fromiter(map(xxh3_64_intdigest, line_bytes), np.uint64).view(
                np.int64
            ),
            "text": lines,
        }
    )


def _extract_line_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            lines = _split_lines(batch["text"][chunk])
            keys = {
                name: batch[name][chunk].take(lines["owner"])
                for name in DOCUMENT_KEY_COLUMNS
            }
            yield pa.record_batch(
                keys | {name: lines[name] for name in ("number", "line")}
            )


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate lines within each chunk so that common lines do not become hot keys later."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            lines = _split_lines(batch["text"][chunk]).select(["line", "text"])
            _, unique_indices = np.unique(lines["line"].to_numpy(), return_index=True)
            for start in range(0, len(unique_indices), _LINES_PER_BATCH):
                yield lines.take(unique_indices[start : start + _LINES_PER_BATCH])


def _find_candidate_lines(
    texts: DataFrame, config: MinHashConfig, n_cells: int
) -> DataFrame:
    """Return each ``line`` that shares an LSH bucket with a different line, and those ``buckets``.

    Band keys far outnumber lines, and nearly all are unique. They are therefore shuffled as packed
    bytes into logical partitions (cells), and only the shared keys are expanded into rows.
    """

    def pack_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _distinct_lines(batches):
            yield _partition_band_keys(
                config.band_keys(batch["text"]), batch["line"].to_numpy(), n_cells
            )

    return (
        texts.select("text")
        .mapInArrow(pack_band_keys, "cell int, bucket binary, line binary")
        .repartitionById(num_partitions_for(n_cells, _CELLS_PER_TASK), "cell")
        .groupBy("cell")
        .applyInArrow(_find_shared_buckets, "bucket long, line long")
        .groupBy("line")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _partition_band_keys(
    band_keys: np.ndarray, names: np.ndarray, n_cells: int
) -> pa.RecordBatch:
    """Pack the band keys and hashes (``names``) of distinct lines into one row per cell.

    Two lines are enough for any cell to detect a shared bucket. To avoid skew, a bucket with four
    or more lines keeps two in its own cell and sends the rest to one chosen by a per-batch salt.
    """
    order = np.argsort(band_keys, axis=None)
    buckets = band_keys.take(order)
    # Cell ids are monotonic in the key, so the second sort only moves the few salted entries.
    cells = ((buckets >> 32) + 2**31) * n_cells >> 32
    fourth_or_later = np.flatnonzero(buckets[3:] == buckets[:-3]) + 3
    overflow = np.union1d(fourth_or_later - 1, fourth_or_later)
    cells[overflow] = (cells[overflow] + names.sum() % n_cells) % n_cells
    cell_order = np.argsort(cells, kind="stable")
    offsets = find_run_offsets(cells[cell_order])
    line_indices = order[cell_order] // band_keys.shape[1]
    return pa.record_batch(
        {
            "cell": cells[cell_order[offsets[:-1]]].astype(np.int32),
            "bucket": from_byte_buffer(buckets[cell_order], offsets * buckets.itemsize),
            "line": from_byte_buffer(names[line_indices], offsets * names.itemsize),
        }
    )


def _find_shared_buckets(cell: pa.Table) -> pa.Table:
    """Return a cell's ``(bucket, line)`` pairs for buckets with more than one distinct line."""
    buckets, hashes = (
        np.frombuffer(b"".join(cell[column].to_pylist()), np.int64)
        for column in ("bucket", "line")
    )
    order = np.argsort(buckets)
    is_duplicate = np.diff(buckets[order]) == 0
    order = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    buckets, hashes = buckets[order], hashes[order]
    offsets = find_run_offsets(buckets)
    is_shared = np.minimum.reduceat(hashes, offsets[:-1]) < np.maximum.reduceat(
        hashes, offsets[:-1]
    )
    mask = np.repeat(is_shared, np.diff(offsets))
    return pa.table({"bucket": buckets[mask], "line": hashes[mask]})


def _verify_candidates(
    candidates: DataFrame,
    lines: DataFrame,
    config: MinHashConfig,
    tile_side: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Return edges with the same connectivity as an all-pairs comparison within each bucket.

    Every line is compared with its bucket's pivot, the member that shares the most bands with
    others. This resolves a group of near-duplicates in linear time. Only lines that do not match
    their pivot can add connections, so those are compared with the whole bucket, tile by tile.
    """

    def find_all_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _find_edges_in_tiles(batches, config):
            yield pa.record_batch([*edges], ["a", "b"])

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in _find_edges_in_tiles(batches, config):
            yield pa.record_batch([*spanning_edges(*edges)], ["a", "b"])

    details = lines.selectExpr("line AS item", "struct(line, text) AS detail")

    def to_slices(members: DataFrame) -> DataFrame:
        return slice_buckets(
            members.selectExpr("bucket", "line AS item"), tile_side, workspace, details
        )

    members = candidates.select(
        "line", F.size("buckets").alias("reach"), F.explode("buckets").alias("bucket")
    )
    # A packed long, unlike a struct, avoids a sort-based aggregate. Any member is a valid pivot.
    pivot_priority = F.shiftleft(
        F.col("reach").cast("long"), 40
    ) + F.shiftrightunsigned("line", 24)
    pivots = members.groupBy("bucket").agg(
        F.max_by("line", pivot_priority).alias("pivot"), F.count("*").alias("size")
    )
    non_pivots = workspace.store(
        join_group_aggregates(members, pivots, "bucket", workspace).filter(
            "line != pivot"
        )
    )
    pairs = workspace.store(non_pivots.selectExpr("pivot AS bucket", "line").distinct())
    pivot_tiles = to_slices(pairs).join(details, F.col("bucket") == F.col("item"))
    pivot_edges = workspace.store(
        pivot_tiles.selectExpr("array(detail) AS left", "items AS right").mapInArrow(
            find_all_edges, EDGE_SCHEMA
        )
    )
    unmatched = workspace.store(
        non_pivots.filter("size > 2").join(
            pivot_edges.toDF("pivot", "line"), ["pivot", "line"], "left_anti"
        )
    )
    unresolved_buckets = unmatched.select("bucket").distinct()
    unresolved_members = workspace.store(
        join_group_aggregates(non_pivots, unresolved_buckets, "bucket", workspace)
    )
    extra_edges = build_tiles(
        to_slices(unmatched), to_slices(unresolved_members)
    ).mapInArrow(find_spanning_edges, EDGE_SCHEMA)
    return pivot_edges.union(extra_edges)


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], config: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching line pairs. Tiles are verified in chunks, as most have two or three lines."""
    for batch in batches:
        sides = batch["left"], batch["right"]
        byte_offsets = sum(
            to_byte_buffer(side.values.field("text"))[1][side.offsets] for side in sides
        )
        for chunk in iter_chunks_by_offsets(byte_offsets, _VERIFY_BATCH_BYTES):
            left, right = (side[chunk].flatten() for side in sides)
            n_left, n_right = (side[chunk].value_lengths().to_numpy() for side in sides)
            offsets = sizes_to_offsets(n_right)
            a, b = config.matches(
                left.field("text").to_pylist(),
                right.field("text").to_pylist(),
                np.repeat(offsets[:-1], n_left),
                np.repeat(offsets[1:], n_left),
            )
            yield left.field("line").to_numpy()[a], right.field("line").to_numpy()[b]


def _find_lines_to_remove(
    positions: DataFrame, components: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Return, per document, the numbers of the lines that are not first in their component."""
    position = F.struct(*DOCUMENT_KEY_COLUMNS, "number")
    component = F.coalesce("component", "line").alias("component")
    joined = positions.join(components, F.col("line") == F.col("node"), "left")
    labelled = workspace.store(
        joined.select(*DOCUMENT_KEY_COLUMNS, "number", component)
    )
    first_occurrences = (
        labelled.groupBy("component")
        .agg(F.min(position).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        join_group_aggregates(labelled, first_occurrences, "component", workspace)
        .filter(position != F.col("first"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )

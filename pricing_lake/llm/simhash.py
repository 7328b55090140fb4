"""Near-duplicate detection by Hamming distance of SimHash fingerprints (Manku et al., 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricing_lake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges,
)
from pricing_lake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_with_keys,
    steps,
    text_or_empty,
    unpack_documents,
    document_struct,
    join_group_aggregates,
)
from pricing_lake.llm.tiles import slice_buckets, build_tiles
from pricing_lake.sources.scratch import TempWorkspace, materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Target average number of unrelated fingerprints per bucket, and the side length of a tile.
TARGET_COLLISIONS_PER_BUCKET = 64
TILE_SIZE = 1024


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` is a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.int32)
        )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("long")
    def simhash_udf(contents: pa.Array) -> pa.Array:
        packed = b"".join(compute_simhash(content.as_py()) for content in contents)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash_udf(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and
    empty texts have fingerprint zero, which is matched like any other fingerprint.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``group_near_duplicates`` component."""
    canonical_docs = _assign_components(docs, shingle_words, max_distance).filter(
        "doc_key = first.doc_key AND text_key = first.text_key"
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        F.col("document").cast("string")
    )
    return unpack_documents(
        select_with_keys(docs, document_struct())
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(
            canonical_docs.select(*DOCUMENT_KEY_COLUMNS).distinct(),
            DOCUMENT_KEY_COLUMNS,
            "left_semi",
        )
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    ``max_distance`` differing bits affect at most that many blocks, so each mask omits one
    combination of that many blocks. Larger inputs get more blocks, hence wider masks, which
    keeps the buckets small.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    for n_blocks in range(max_distance + 1, BITS + 1):
        n_matching = n_blocks - max_distance
        if n_fingerprints <= TARGET_COLLISIONS_PER_BUCKET * 2 ** (
            BITS * n_matching / n_blocks
        ):
            break
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return [sum(selected) for selected in combinations(blocks, n_matching)]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    masks: list[int],
    max_distance: int,
    workspace: TempWorkspace,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return spanning edges between distinct fingerprints.

    They give the same connected components as all pairs within ``max_distance`` would.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = []
            for tile in zip(batch["left"], batch["right"]):
                left, right = (side.values.to_numpy() for side in tile)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                rows, columns = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                edges.append(spanning_edges(left[rows], right[columns]))
            yield pa.record_batch(list(map(np.concatenate, zip(*edges))), ["a", "b"])

    item = F.col("fingerprint")
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), item.bitwiseAND(mask)) for mask in signed_masks)
    )
    members = fingerprints.select(
        F.explode(buckets).alias("bucket"), item.alias("item")
    )
    return build_tiles(slice_buckets(members, tile_side, workspace)).mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with its component's canonical row.

    The ``first`` column holds the key and id of that canonical row.
    """
    with steps(docs, "simhash") as workspace:
        fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias(
            "fingerprint"
        )
        hashed_docs = materialize(
            select_with_keys(docs, "doc_id", fingerprint_col), "fingerprints"
        )
        distinct_fingerprints = workspace.store(
            hashed_docs.groupBy("fingerprint").agg(
                F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
            )
        )
        masks = block_masks(distinct_fingerprints.count(), max_distance)
        edges = find_near_duplicate_edges(
            distinct_fingerprints, masks, max_distance, workspace
        )
        labelled = distinct_fingerprints.join(
            connected_components(edges, workspace),
            F.col("fingerprint") == F.col("node"),
            "left",
        ).withColumn("component", F.coalesce("component", "fingerprint"))
        canonical_docs = labelled.groupBy("component").agg(
            F.min("first").alias("first")
        )
        groups = join_group_aggregates(
            labelled.drop("first"), canonical_docs, "component", workspace
        )
        return hashed_docs.join(
            materialize(groups.select("fingerprint", "first"), "groups"), "fingerprint"
        )

"""Split tokenized documents into pieces and bin-pack them to minimize training sequences."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricing_lake.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    iter_chunks,
)
from pricing_lake.llm.bin_completion import complete_bins
from pricing_lake.llm.documents import (
    num_partitions_for,
    steps,
    text_or_empty,
    unpack_documents,
    document_struct,
)
from pricing_lake.llm.pretokens import character_classes, split_pretokens
from pricing_lake.llm.word_encoder import load_word_encoder
from pricing_lake.sources.scratch import materialize

CAPACITY = 1024
ID_TYPE = np.dtype("<u4")

PIECES_PER_SEARCH = 16_384
SEARCHES_PER_ZONE = 64
STEPS_PER_SEARCH = 20_000

_WORD_CACHE_SIZE = 500_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each text is encoded with a byte-level tokenizer and terminated with ``eos_id``, so a null or
    empty text yields a single one-token piece. Special token strings are encoded as ordinary text.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Duplicate rows each produce their own pieces.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    encoder = broadcast(load_word_encoder(tokenizer_path))
    char_classes = broadcast(character_classes())

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.value.encode_ordinary

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            ids = encode(word)
            return struct.pack(f"<{len(ids)}I", *ids)

        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words, doc_offsets = split_pretokens(
                    batch["text"][chunk], char_classes.value
                )
                data, word_offsets = to_byte_buffer(_encode_words(words, encode_word))
                token_offsets = word_offsets[doc_offsets] // ID_TYPE.itemsize
                ids = np.insert(data.view(ID_TYPE), token_offsets[1:], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][chunk], ids, np.diff(token_offsets) + 1, capacity
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_search: int = PIECES_PER_SEARCH,
    max_steps: int = STEPS_PER_SEARCH,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from zero.

    A ``length`` that is null or outside 1 to ``capacity`` raises an error. A full piece gets its
    own sequence. The rest are hash-partitioned into zones of bounded size, then assigned to
    searches round-robin in length order. Every search gets the same length distribution, so the
    result is close to that of a single global search. Only lengths are shuffled to the searches,
    not token IDs. A search that exhausts ``max_steps`` still places all its pieces, at least as
    well as best fit.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(
        F.format_string("a piece of length %s fits no sequence", length)
    )
    validated_length = (
        F.when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("length")
    )
    row_id = F.monotonically_increasing_id().alias("serial")

    def run_search(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, max_steps)

    with steps(pieces, "packing"):
        indexed_df = materialize(
            pieces.select(document_struct(), validated_length, row_id), "pieces"
        )
        short_pieces_df = indexed_df.filter(length < capacity).select(
            "serial", "length"
        )
        n_searches = num_partitions_for(short_pieces_df.count(), pieces_per_search)
        n_zones = num_partitions_for(n_searches, SEARCHES_PER_ZONE)
        length_rank = F.row_number().over(
            Window.partitionBy("zone").orderBy("length", "serial")
        )
        assignments_df = materialize(
            short_pieces_df.withColumn(
                "zone", F.pmod(F.xxhash64("serial"), F.lit(n_zones))
            ).withColumn(
                "search", length_rank % num_partitions_for(n_searches, n_zones)
            )
            # Rows are tiny but expensive to process, so AQE must not coalesce the partitions.
            .repartition(2 * n_searches, "zone", "search")
            .groupBy("zone", "search")
            .applyInArrow(run_search, "serial long, sequence_id long, offset long"),
            "places",
        )
    return unpack_documents(
        indexed_df.join(assignments_df, "serial", "left"),
        sequence_id=F.coalesce("sequence_id", "serial"),
        offset=F.coalesce("offset", F.lit(0)),
    )


def _encode_words(words: pa.Array, encode_word: Callable[[str], bytes]) -> pa.Array:
    """Return each word's token IDs as bytes, encoding each distinct word only once."""
    dict_array = words.dictionary_encode()
    distinct_words = dict_array.dictionary.cast(pa.string()).to_numpy(
        zero_copy_only=False
    )
    return pa.array(list(map(encode_word, distinct_words)), pa.binary()).take(
        dict_array.indices
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(n_pieces)[doc_idx]
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": from_byte_buffer(
                ids, sizes_to_offsets(end - start) * ID_TYPE.itemsize
            ),
        }
    )


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Bin-pack lengths, then map pieces to slots. A sequence's ID is its first piece's serial."""
    group = group.sort_by([("length", "ascending"), ("serial", "ascending")])
    bins = complete_bins(group["length"].to_numpy(), capacity, max_steps)
    slot_lengths = np.concatenate(bins)
    slots_per_bin = list(map(len, bins))
    row_ids = np.empty(len(slot_lengths), np.int64)
    row_ids[np.argsort(slot_lengths, kind="stable")] = group["serial"].to_numpy()
    first_slots = np.repeat(sizes_to_offsets(slots_per_bin)[:-1], slots_per_bin)
    starts = np.cumsum(slot_lengths) - slot_lengths
    return pa.table(
        {
            "serial": row_ids,
            "sequence_id": row_ids[first_slots],
            "offset": starts - starts[first_slots],
        }
    )

"""Byte-level BPE tokenization for a whole corpus, encoding each distinct word only once."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    lookup_indices,
    iter_chunks,
    iter_chunks_by_offsets,
)
from pricing_lake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_with_keys,
    steps,
    text_or_empty,
    unpack_documents,
    document_struct,
)
from pricing_lake.llm.pretokens import character_classes, split_pretokens
from pricing_lake.llm.vocabulary import (
    MAX_FREQUENT_WORDS,
    Splitter,
    count_words,
    frequent_words,
)
from pricing_lake.sources.scratch import materialize

MAX_RANK_FILE_BYTES = 32 << 20

_IDS_PER_CHUNK = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file in which each line holds a Base64 token and its rank (the token id).

    The ranks are broadcast, so files larger than ``MAX_RANK_FILE_BYTES`` are rejected.
    """
    if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_RANK_FILE_BYTES} bytes")
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) by merging adjacent pairs, lowest rank first, then leftmost."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Parts are indexed by start offset; an end of -1 marks a part that was merged into another.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    merges = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, -1, start
        if start > 0 and (rank := get_rank(word[previous[start] : end])) is not None:
            heapq.heappush(merges, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end > 0]


def encode(
    docs: DataFrame, ranks_path: str, n_frequent: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, empty for null or empty texts.

    Texts are split into words by ``pretokens.PATTERN``, and there are no special tokens. The
    distinct words of the corpus are encoded, joined back to their occurrences, and reassembled
    by position. The ``n_frequent`` most common words would skew that join, so they are
    broadcast instead. Duplicate rows are preserved and get the same ids.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    ranks = broadcast(read_ranks(ranks_path))
    char_classes = broadcast(character_classes())

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return split_pretokens(texts, char_classes.value)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        encoded = [encode_word(word, ranks.value) for word in words.to_pylist()]
        return pa.array(encoded, pa.list_(pa.int32()))

    with steps(docs, "bpe") as workspace:
        vocabulary = workspace.store(
            count_words(docs, split).withColumn("ids", encode_words("word"))
        )
        frequent = broadcast(
            frequent_words(vocabulary, n_frequent).select(["word", "ids"])
        )
        occurrences = select_with_keys(docs, text_or_empty().alias("text")).mapInArrow(
            partial(_extract_rare_words, split=split, frequent=frequent),
            "doc_key long, text_key long, position int, word binary",
        )
        # Materialize the join so its shuffle files are cleaned up before the groupBy shuffle.
        joined_df = workspace.store(
            occurrences.join(vocabulary, "word").drop("word", "count")
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        rare_ids_df = materialize(
            joined_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(ordered_ids.alias("rare_ids")),
            "rare-word-ids",
        )
    layouts = select_with_keys(
        docs,
        document_struct(),
        _layout(text_or_empty(), split, frequent).alias("layout"),
    )
    return unpack_documents(
        layouts.join(rare_ids_df, DOCUMENT_KEY_COLUMNS, "left"),
        ids=_assemble_token_ids("layout", "rare_ids", frequent),
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the ``ids`` column with a ``decoded`` column of bytes.

    Ids are looked up in a broadcast table of token bytes. The lookup runs on whole arrays, which
    preserves order without exploding to one row per token. Null or empty arrays decode to
    empty bytes, and an out-of-vocabulary id raises an error.
    """
    ranks = read_ranks(ranks_path)
    table = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
    )
    tokens = df.sparkSession.sparkContext.broadcast(table)

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        indices = pc.index_in(ids, tokens.value["id"])
        if indices.null_count:
            raise ValueError(f"no token has the id {ids.filter(indices.is_null())[0]}")
        data, offsets = to_byte_buffer(tokens.value["token"].take(indices))
        return from_byte_buffer(
            data, offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))]
        )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = iter_chunks_by_offsets(id_lists.offsets.to_numpy(), _IDS_PER_CHUNK)
        return pa.concat_arrays([decode_chunk(id_lists[chunk]) for chunk in chunks])

    return df.withColumn("decoded", decode_ids("ids")).drop("ids")


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], split: Splitter, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words, offsets = split(batch["text"][chunk])
            rare_indices = np.flatnonzero(
                lookup_indices(frequent.value["word"], words) < 0
            )
            row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            yield (
                batch[chunk]
                .select(DOCUMENT_KEY_COLUMNS)
                .take(row_indices)
                .append_column(
                    "position",
                    pa.array(rare_indices - offsets[row_indices], pa.int32()),
                )
                .append_column("word", words.take(rare_indices))
            )


def _layout(text: Column, split: Splitter, frequent: Broadcast) -> Column:
    """Return each word's index in ``frequent`` (-1 if rare), compressed to reduce shuffle size."""

    @F.arrow_udf("binary")
    def build_layouts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        layouts = []
        for chunk in iter_chunks(texts):
            words, offsets = split(texts[chunk])
            indices = lookup_indices(frequent.value["word"], words)
            layouts += (
                compress(text_indices.tobytes())
                for text_indices in np.split(indices, offsets[1:-1])
            )
        return pa.array(layouts, pa.binary())

    return build_layouts(text)


def _assemble_token_ids(
    layout_col: str, rare_ids_col: str, frequent: Broadcast
) -> Column:
    """Merge the token ids of a text's frequent and rare words in their original word order."""

    def assemble_chunk(layouts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        indices_by_text = [
            np.frombuffer(decompress(layout), np.int32)
            for layout in layouts.to_pylist()
        ]
        indices = np.concatenate(indices_by_text)
        offsets = sizes_to_offsets(list(map(len, indices_by_text)))
        frequent_ids = frequent.value["ids"].combine_chunks()
        indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
        ids_by_word = pa.concat_arrays(
            [frequent_ids, rare_ids.cast(frequent_ids.type)]
        ).take(indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    @F.arrow_udf("array<int>")
    def assemble_ids(layouts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        chunks = iter_chunks(layouts, 2 * _IDS_PER_CHUNK)
        return pa.concat_arrays(
            [
                assemble_chunk(layouts[chunk], rare_ids[chunk].flatten())
                for chunk in chunks
            ]
        )

    return assemble_ids(layout_col, rare_ids_col)

"""Exact substring deduplication: remove every occurrence of long, repeated word sequences.

Matching every document against an automaton for every part of the corpus would take quadratic
time. Instead, each window of words is assigned to a shard based only on its content, using its
anchor: the short n-gram with the smallest hash (a minimizer). Identical windows land in the same
shard, and windows with a unique anchor are skipped. Hashes are only used for sharding; the
automata compare the actual words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricing_lake.llm.arrays import sizes_to_offsets, iter_chunks, find_run_offsets
from pricing_lake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_with_keys,
    num_partitions_for,
    steps,
    text_or_empty,
    unpack_documents,
    join_document_attributes,
    join_group_aggregates,
)
from pricing_lake.llm.suffix_automaton import RepeatAutomaton, build_automaton
from pricing_lake.llm.word_index import WordIndex
from pricing_lake.sources.scratch import TempWorkspace, materialize

MIN_WORDS = 35
SHARD_WORDS = 50_000
BROADCAST_BYTES = 48 << 20

# An anchor with more occurrences than this would skew its shard.
HOT_ANCHOR_THRESHOLD = 64

# Anchors whose first occurrences fall in the same block of this many words share a shard.
_STRETCH_WORDS = 512

_CHUNK_BYTES = 512 << 10
_PARTITION_BYTES = 4 << 20

# A run is ``size`` consecutive sliding windows, starting at word index ``first``.
_RUN_SCHEMA = "doc_key long, text_key long, first int, size int"
_ANCHORED_RUN_SCHEMA = f"{_RUN_SCHEMA}, anchor long"
_PASSAGE_SCHEMA = f"{_RUN_SCHEMA}, shard int, is_reference boolean, text binary"
_SPAN_SCHEMA = "doc_key long, text_key long, start int, end int"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is in a window of ``min_words`` words that also occurs elsewhere in the
    input, including in the same document; no occurrence is kept. Duplicate rows count as repeats
    of each other. Spans are maximal ranges of zero-based word indices, with ``end`` exclusive.
    Whitespace after a span is removed with it, other whitespace is kept, and null texts stay null.

    The automata are broadcast if their total size is at most ``broadcast_bytes``. Otherwise, each
    is sent only to the tasks that need it, with the same result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_with_keys(docs, text_or_empty().cast("binary").alias("text"))
    with steps(docs, "substrings") as workspace:
        runs = _find_candidate_runs(texts, min_words, workspace)
        n_windows = runs.where("is_reference").agg(F.sum("size")).first()[0]
        shard = F.pmod(
            F.xxhash64("home"), F.lit(num_partitions_for(n_windows, shard_words))
        )
        passages = workspace.store(
            _build_passages(texts, runs.withColumn("shard", shard), min_words)
        )
        automata = workspace.store(
            passages.where("is_reference")
            .groupBy("shard", "text")
            .count()
            .groupBy("shard")
            .applyInArrow(
                _build_shard_automaton, "shard int, automaton binary, n_bytes long"
            )
        )
        if (automata.agg(F.sum("n_bytes")).first()[0] or 0) <= broadcast_bytes:
            spans = _match_with_broadcast(passages, automata, min_words)
        else:
            spans = _match_by_shard(passages, automata, min_words, workspace)
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
            "found"
        )
        spans_by_doc = materialize(
            spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(sorted_spans), "repeated-spans"
        )

    removal_result = _remove_spans(text_or_empty("document.text"), "found")
    return unpack_documents(
        join_document_attributes(docs, spans_by_doc).withColumn("cut", removal_result),
        text=F.when(F.col("document.text").isNotNull(), F.col("cut.text")),
        **{
            name: F.col("cut")[name]
            for name in ("n_words", "n_removed", "removed_spans")
        },
    )


def _find_candidate_runs(
    texts: DataFrame, min_words: int, workspace: TempWorkspace
) -> DataFrame:
    """Find runs that may repeat, each with its shard key ``home`` and an ``is_reference`` flag.

    Only reference runs are added to the automata. Windows with a hot anchor are re-anchored on a
    hash of all their words. The automaton needs only two occurrences of such a full-window anchor,
    however many there are.
    """
    anchor_words = max(1, min_words // 3)

    def anchor_by_minimizer(batch: pa.RecordBatch, words: WordIndex) -> pa.RecordBatch:
        hashes = words.sequence_hashes(anchor_words)
        n_windows = (np.diff(words.bounds) - min_words + 1).clip(0)
        windows = _concat_ranges(words.bounds[:-1], n_windows)
        min_indices = _sliding_argmin(hashes, min_words - anchor_words + 1)[windows]
        bounds = find_run_offsets(min_indices)
        run_starts = bounds[:-1]
        return _runs_to_batch(
            batch,
            words,
            windows[run_starts],
            np.diff(bounds),
            anchor=hashes[min_indices[run_starts]],
        )

    def anchor_by_window_hash(
        batch: pa.RecordBatch, words: WordIndex
    ) -> pa.RecordBatch:
        windows = _concat_ranges(*_flatten_runs(batch, words, n_fields=2))
        anchors = words.sequence_hashes(min_words)[windows]
        return _runs_to_batch(
            batch, words, windows, np.ones(len(windows)), anchor=anchors
        )

    def keep_repeated_anchors(runs: DataFrame) -> DataFrame:
        # Positions sort by document hash first, so all anchors of a duplicated passage pick the
        # same earliest document and the passage is not fragmented across shards.
        position = F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY_COLUMNS), 26), 24
        ) + F.col("first")
        occurrences = workspace.store(runs).withColumn("place", position)
        anchors = occurrences.groupBy("anchor").agg(
            F.count("*").alias("n"),
            F.min("place").alias("earliest"),
            F.max("place").alias("latest"),
        )
        return workspace.store(
            join_group_aggregates(
                occurrences, anchors.where("n > 1"), "anchor", workspace
            ).select(
                *DOCUMENT_KEY_COLUMNS,
                "first",
                "size",
                F.expr(f"earliest DIV {_STRETCH_WORDS}").alias("home"),
                (F.col("n") > HOT_ANCHOR_THRESHOLD).alias("is_crowded"),
                F.expr("place IN (earliest, latest)").alias("is_reference"),
            )
        )

    candidates = keep_repeated_anchors(
        _map_chunks(texts, anchor_by_minimizer, _ANCHORED_RUN_SCHEMA)
    )
    regular_runs = candidates.where("NOT is_crowded").withColumn(
        "is_reference", F.lit(True)
    )
    hot_runs = candidates.where("is_crowded")
    if hot_runs.isEmpty():
        return regular_runs
    reanchored_runs = keep_repeated_anchors(
        _map_chunks(
            _join_runs(texts, hot_runs), anchor_by_window_hash, _ANCHORED_RUN_SCHEMA
        )
    )
    return regular_runs.unionByName(reanchored_runs)


def _build_passages(texts: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent runs of the same shard into text passages. No two passages share a window."""

    def extract_passages(batch: pa.RecordBatch, words: WordIndex) -> pa.RecordBatch:
        starts, sizes, shards, is_reference = _flatten_runs(batch, words, n_fields=4)
        window_offsets = sizes_to_offsets(sizes)
        doc_indices = np.searchsorted(words.bounds, starts, "right")
        bounds = find_run_offsets(
            doc_indices, starts - window_offsets[:-1], shards, is_reference
        )
        first_runs = bounds[:-1]
        sizes = np.diff(window_offsets[bounds])
        byte_ranges = zip(
            words.starts[starts[first_runs]],
            words.ends[starts[first_runs] + sizes + min_words - 2],
        )
        return _runs_to_batch(
            batch,
            words,
            starts[first_runs],
            sizes,
            shard=shards[first_runs].astype(np.int32),
            is_reference=is_reference[first_runs] > 0,
            text=pa.array(
                [words.data[start:end].tobytes() for start, end in byte_ranges],
                pa.binary(),
            ),
        )

    texts_with_runs = _join_runs(
        texts, runs, "shard", F.col("is_reference").cast("int")
    )
    return _map_chunks(texts_with_runs, extract_passages, _PASSAGE_SCHEMA)


def _join_runs(texts: DataFrame, runs: DataFrame, *fields: Column | str) -> DataFrame:
    """Inner-join each text to a flat array of its runs' ``first``, ``size`` and ``fields``."""
    sorted_runs = F.sort_array(F.collect_set(F.array("first", "size", *fields)))
    return texts.join(
        runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(F.flatten(sorted_runs).alias("runs")),
        DOCUMENT_KEY_COLUMNS,
    )


def _flatten_runs(
    batch: pa.RecordBatch, words: WordIndex, n_fields: int
) -> list[np.ndarray]:
    """Return one array per ``_join_runs`` field, with ``first`` as a batch-wide word index."""
    starts, *other_fields = batch["runs"].flatten().to_numpy().reshape(-1, n_fields).T
    n_runs = batch["runs"].value_lengths().to_numpy() // n_fields
    return [starts + np.repeat(words.bounds[:-1], n_runs), *other_fields]


def _runs_to_batch(
    batch: pa.RecordBatch,
    words: WordIndex,
    starts: np.ndarray,
    sizes: np.ndarray,
    **fields,
) -> pa.RecordBatch:
    """Build one row per run, converting ``first`` back to an index within its own text."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    keys = {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS}
    run_columns = {
        "first": (starts - words.bounds[doc_indices]).astype("i4"),
        "size": sizes.astype("i4"),
    }
    return pa.record_batch(keys | run_columns | fields)


def _map_chunks(
    texts: DataFrame,
    transform: Callable[[pa.RecordBatch, WordIndex], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                yield transform(batch[chunk], WordIndex(batch["text"][chunk]))

    return texts.mapInArrow(transform_batches, schema)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``sizes``."""
    return np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _build_shard_automaton(passages: pa.Table) -> pa.Table:
    words = map(bytes.split, passages["text"].to_pylist())
    data = build_automaton(zip(words, passages["count"].to_pylist()))
    return pa.table(
        {"shard": passages["shard"][:1], "automaton": [data], "n_bytes": [len(data)]}
    )


def _match_spans(
    passages: pa.RecordBatch | pa.Table, serialized: bytes, min_words: int
) -> pa.Table:
    """Find each passage's maximal spans covered by matches of at least ``min_words`` words."""
    automaton = RepeatAutomaton(serialized)
    texts = passages["text"].to_pylist()
    spans_by_text = {}
    for text in set(texts):
        lengths = np.array(automaton.matching_statistics(text.split()), np.int32)
        ends = np.flatnonzero(lengths >= min_words).astype(np.int32) + 1
        spans_by_text[text] = np.column_stack(
            _merge_intervals(ends - lengths[ends - 1], ends)
        )
    passage_spans = [spans_by_text[text] for text in texts]
    passage_indices = np.repeat(
        np.arange(len(passage_spans)), list(map(len, passage_spans))
    )
    starts, ends = (
        np.concatenate(passage_spans).T + passages["first"].to_numpy()[passage_indices]
    )
    keys = {name: passages[name].take(passage_indices) for name in DOCUMENT_KEY_COLUMNS}
    return pa.table(keys | {"start": starts, "end": ends})


def _match_with_broadcast(
    passages: DataFrame, automata: DataFrame, min_words: int
) -> DataFrame:
    automata_by_shard = {row.shard: bytes(row.automaton) for row in automata.collect()}
    automata_bc = passages.sparkSession.sparkContext.broadcast(automata_by_shard)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(find_run_offsets(shard_ids)):
                spans = _match_spans(
                    batch[start:end], automata_bc.value[shard_ids[start]], min_words
                )
                yield from spans.to_batches()

    return passages.sortWithinPartitions("shard").mapInArrow(
        match_batches, _SPAN_SCHEMA
    )


def _match_by_shard(
    passages: DataFrame, automata: DataFrame, min_words: int, workspace: TempWorkspace
) -> DataFrame:
    """Match passages per shard, salting large shards and replicating the automaton per salt."""

    def match_group(group: pa.Table, automaton: pa.Table) -> pa.Table:
        return _match_spans(group, automaton["automaton"][0].as_py(), min_words)

    n_salts = F.ceil(F.sum(F.length("text")) / _PARTITION_BYTES).alias("n_shares")
    salt_counts = workspace.store(passages.groupBy("shard").agg(n_salts))
    salted = passages.join(salt_counts, "shard").withColumn(
        "share", F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS, "first"), "n_shares")
    )
    replicas = automata.join(salt_counts, "shard").select(
        "shard",
        "automaton",
        F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("share"),
    )
    group_keys = ["shard", "share"]
    salted, replicas = (
        df.repartition(*group_keys).groupBy(group_keys) for df in (salted, replicas)
    )
    return salted.cogroup(replicas).applyInArrow(match_group, _SPAN_SCHEMA)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, which must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]


def _remove_spans(text: Column, spans_column: str) -> Column:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed_spans": span_type,
        }
    )

    def remove_from_chunk(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
        words = WordIndex(texts)
        for doc_index, doc_spans in enumerate(spans.to_pylist()):
            doc_start, doc_end = words.byte_bounds[doc_index : doc_index + 2]
            offsets = words.starts[
                words.bounds[doc_index] : words.bounds[doc_index + 1]
            ]
            retained_ranges, removed = [(doc_start, doc_end)], []
            if doc_spans:
                starts, ends = _merge_intervals(
                    *np.array([[*span.values()] for span in doc_spans]).T
                )
                bounds = np.append(offsets, doc_end)
                retained_ranges = zip(
                    [doc_start, *bounds[ends]], [*bounds[starts], doc_end]
                )
                removed = list(zip(starts.tolist(), ends.tolist()))
            cleaned_text = b"".join(
                words.data[start:end] for start, end in retained_ranges
            )
            yield cleaned_text, len(offsets), sum(
                end - start for start, end in removed
            ), removed

    @F.arrow_udf(from_arrow_type(result_type))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            remove_from_chunk(texts[chunk], spans[chunk])
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays([pa.array(rows, result_type) for rows in results])

    return remove_spans_udf(text, spans_column)

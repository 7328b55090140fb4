"""Small Arrow and NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks.
CHUNK_BYTES = 4 << 20


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, dtype=np.int32, out=offsets[1:])
    return offsets


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary).astype(np.int32)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each under ``chunk_bytes`` excluding its last text."""
    return iter_chunks_by_offsets(
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), chunk_bytes
    )


def iter_chunks_by_offsets(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Like ``iter_chunks``, for any items delimited by ``offsets``."""
    return starmap(
        slice, pairwise(find_run_offsets(offsets[:-1] // chunk_size).tolist())
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and each text's offsets into them."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets``; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of words and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def lookup_indices(
    value_set: pa.Array, values: pa.Array, missing: int = -1
) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``missing`` if it is not found."""
    return pc.index_in(values, value_set).fill_null(missing).to_numpy()


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(segment_ids, values, len(offsets) - 1).astype(np.float64)

"""MinHash LSH band keys and exact Jaccard similarity over character shingles of short texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from pricing_lake.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    iter_chunks_by_offsets,
)

# Size chunks to fit in the CPU cache, allowing for a fixed overhead per line.
_CHUNK_BYTES = 256 << 10
_BYTES_PER_LINE = 256

# A MinHash value stores its round number in the high bits and a hash in the low _HASH_BITS bits.
_HASH_BITS = 18
_EMPTY = np.iinfo(np.uint32).max
_SEED = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for detecting near-duplicate lines.

    Shingles are n-grams of ``shingle_chars`` code points; a shorter line is a single shingle.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    n_bands: int = 20
    rows_per_band: int = 6

    def recall(self, jaccard: float) -> float:
        """Return the probability that two lines with this Jaccard similarity share a band."""
        return 1 - (1 - jaccard**self.rows_per_band) ** self.n_bands

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return ``n_bands`` 64-bit keys per line, each hashing one band of its signature."""
        shape = self.n_bands, self.rows_per_band
        weights = (
            np.random.default_rng(_SEED).integers(2**64, size=shape, dtype=np.uint64)
            | 1
        )
        offsets = to_byte_buffer(lines)[1] + _BYTES_PER_LINE * np.arange(len(lines) + 1)
        keys = [
            np.einsum(
                "lbr,br->lb",
                self._signatures(lines[chunk]).reshape(-1, *shape),
                weights,
            )
            for chunk in iter_chunks_by_offsets(offsets, _CHUNK_BYTES)
        ]
        return np.concatenate(keys).view(np.int64)

    def matches(
        self,
        left: Sequence[str],
        right: Sequence[str],
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices of pairs whose exact similarity meets the threshold.

        ``left[i]`` is compared with ``right[starts[i]:ends[i]]``, which must not be empty.
        """
        shingles, offsets = self._shingle_sets([*right, *left])
        last_seen_in = np.full(shingles.max() + 1, -1, np.int32)
        overlaps = []
        for line_id, (start, end) in enumerate(
            zip(starts.tolist(), ends.tolist()), len(right)
        ):
            last_seen_in[shingles[offsets[line_id] : offsets[line_id + 1]]] = line_id
            is_shared = (
                last_seen_in.take(shingles[offsets[start] : offsets[end]]) == line_id
            )
            overlaps.append(
                np.add.reduceat(
                    is_shared, offsets[start:end] - offsets[start], dtype="i4"
                )
            )
        overlaps = np.concatenate(overlaps)
        sizes = np.diff(offsets)
        left_idx = np.repeat(np.arange(len(left)), ends - starts)
        right_idx = (
            np.arange(len(left_idx))
            + (starts - sizes_to_offsets(ends - starts)[:-1])[left_idx]
        )
        is_match = (
            overlaps / (sizes[len(right) + left_idx] + sizes[right_idx] - overlaps)
            >= self.threshold
        )
        return left_idx[is_match], right_idx[is_match]

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute MinHash signatures with fast similarity sketching (Dahlgaard et al., 2017).

        This avoids one pass per signature value. Each round rehashes every shingle into one bin,
        and each bin keeps its minimum. Earlier rounds take precedence, so a line is complete once
        all its bins are filled. Each value comes from a uniformly random shingle, so two lines
        agree on it with probability equal to their Jaccard similarity.
        """
        n_bins = self.n_bands * self.rows_per_band
        shingles, sizes = self._shingles(
            lines.to_numpy(zero_copy_only=False), _window_hashes
        )
        signatures = np.full((len(lines), n_bins), _EMPTY, np.uint32)
        pending = np.arange(len(lines), dtype=np.uint32)
        next_round = 0
        while len(pending):
            rounds = np.arange(
                next_round,
                next_round := next_round + 1 + next_round // 3,
                dtype=np.uint32,
            )[:, None]
            hashes = shingles ^ _mix_bits(rounds + 1)
            hashes *= _mix_bits(rounds + 2) | 1
            bins = hashes >> 16
            hashes ^= bins
            bins *= n_bins
            bins >>= 16
            bins += np.repeat(pending * n_bins, sizes)
            hashes &= (1 << _HASH_BITS) - 1
            hashes |= rounds << _HASH_BITS
            np.minimum.at(
                signatures.ravel(), bins.ravel().astype(np.intp), hashes.ravel()
            )
            has_empty_bin = signatures[pending].max(1) == _EMPTY
            shingles = shingles[np.repeat(has_empty_bin, sizes)]
            pending = pending[has_empty_bin]
            sizes = sizes[has_empty_bin]
        return signatures

    def _shingle_sets(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct shingle IDs as a flat array, with per-line offsets."""
        line_id_bits = len(lines).bit_length()
        packed, sizes = self._shingles(
            lines, partial(_window_codes, bits=63 - line_id_bits)
        )
        packed <<= line_id_bits
        packed |= np.repeat(np.arange(len(lines)), sizes)
        packed.sort()
        packed = packed[np.append(True, packed[1:] != packed[:-1])]
        codes = packed >> line_id_bits
        packed = (packed & (1 << line_id_bits) - 1) << 32
        packed[1:] |= np.cumsum(codes[1:] != codes[:-1])
        packed.sort()
        return packed & 0xFFFFFFFF, np.searchsorted(
            packed, np.arange(len(lines) + 1) << 32
        )

    def _shingles(
        self,
        lines: Sequence[str],
        encode_windows: Callable[[np.ndarray, int], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with one encoded shingle per code point, and the count per line.

        A shingle that would cross the end of its line is replaced by the line's last valid one.
        Duplicates affect neither a set nor a minimum, and this is much cheaper than compacting.
        """
        # Lines never contain a newline, so padding with it cannot cause false matches.
        padded = [line.ljust(self.shingle_chars, "\n") for line in lines]
        sizes = np.fromiter(map(len, padded), np.int64)
        content = "".join([*padded, "\n" * (self.shingle_chars - 1)])
        shingles = encode_windows(
            np.frombuffer(content.encode("utf-32-le"), "<u4"), self.shingle_chars
        )
        last_idx = np.cumsum(sizes)[:, None] - self.shingle_chars
        shingles[last_idx + np.arange(1, self.shingle_chars)] = shingles[last_idx]
        return shingles, sizes


def _window_hashes(points: np.ndarray, size: int) -> np.ndarray:
    n_windows = len(points) - size + 1
    hashes = np.full(n_windows, _SEED, np.uint32)
    for offset in range(size):
        hashes += points[offset : offset + n_windows]
        hashes = _mix_bits(hashes)
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= np.uint32(0x9E3779B1)
    values ^= values >> 15
    return values


def _window_codes(points: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Encode each window as a collision-free integer of at most ``bits`` bits."""
    n_windows = len(points) - size + 1
    base = int(points.max()) + 1
    codes, limit = np.zeros(n_windows, np.int64), 1
    for offset in range(size):
        if limit * base > 2**bits:
            codes = np.unique_inverse(codes).inverse_indices
            limit = n_windows
        codes *= base
        codes += points[offset : offset + n_windows]
        limit *= base
    return codes

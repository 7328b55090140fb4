"""Index the words in a batch of texts by byte offset, avoiding a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from pricing_lake.llm.arrays import to_byte_buffer

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class WordIndex:
    """Byte offsets of the whitespace-delimited words in a batch of texts.

    Word n is ``data[starts[n]:ends[n]]``, and text t starts at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_byte_buffer(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        is_mid_word = np.zeros(len(is_word_byte) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_mid_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def sequence_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each ``size``-word n-gram, including those that span texts."""
        word_hashes = self._word_hashes()
        hashes = np.zeros(max(0, len(word_hashes) - size + 1), np.uint64)
        for offset in range(size):
            hashes += word_hashes[offset : offset + len(hashes)] * (
                xxh3_64_intdigest(b"", offset) | 1
            )
        return hashes.view(np.int64)

    def _word_hashes(self) -> np.ndarray:
        """Hash each word. Nearly all fit in two 64-bit integers and take a vectorized path."""
        sizes = self.ends - self.starts
        padded = np.append(self.data, np.zeros(16, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=[1])
        hashes = sizes.astype(np.uint64) * 0x9E3779B97F4A7C15
        for offset in (0, 8):
            masks = _BYTE_MASKS.take(sizes - offset, mode="clip")
            hashes ^= uint64_view[self.starts + offset] & masks
            # The multipliers of the SplitMix64 generator.
            for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                hashes *= multiplier
                hashes ^= hashes >> 31
        long_words = np.flatnonzero(sizes > 16)
        byte_ranges = zip(
            self.starts[long_words].tolist(), self.ends[long_words].tolist()
        )
        hashes[long_words] = [
            xxh3_64_intdigest(padded.data[start:end]) for start, end in byte_ranges
        ]
        return hashes

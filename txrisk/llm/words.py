"""Words of whole texts, found and hashed with array operations.

A word is a run of characters other than the blank and the control characters
from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = "[^ \\t-\\r]+"
BLANKS = " \t\n\v\f\r"
SLICE_BYTES = 250_000

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.Generator(np.random.PCG64(20_240_229)).integers(1 << 63, size=256, dtype=np.uint64)
_PERIOD = 1 << 16
_POWERS = np.full(_PERIOD, 0x9E37_79B9_7F4A_7C15, np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58_476D_1CE4_E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D0_49BB_1331_11EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of a quarter of a megabyte of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, done = 0, 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])


class Words:
    """The words of an array of texts without nulls, one after another."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        wide = texts.cast(pa.large_string())
        n = len(wide)
        ends = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + n + 1]
        held = wide.buffers()[2]
        data = np.frombuffer(held, np.uint8)[ends[0]:ends[-1]] if held is not None else np.zeros(0, np.uint8)
        self.texts, self.offsets = n, ends - ends[0]
        self.data = _LOWER[data] if lower else data
        self.inside = ~_IS_SPACE[data]
        first = np.zeros(len(data) + 1, bool)
        first[self.offsets] = True
        begins, finishes = self.inside.copy(), self.inside.copy()
        begins[1:] &= ~self.inside[:-1] | first[1:-1]
        finishes[:-1] &= ~self.inside[1:] | first[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        self.text = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.count = np.bincount(self.text, minlength=n)

    def sums(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes per text."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        data = self.data[self.inside]
        place = np.arange(len(data)) - np.repeat(first, sizes)
        codes = _BYTE_CODES[data] * _POWERS[place % _PERIOD]
        if sizes.max() > _PERIOD:
            codes = scramble(codes + (place // _PERIOD).astype(np.uint64))
        return scramble(np.add.reduceat(codes, first) + sizes.astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within a text."""
        words = self.hashes()
        last = len(words) - size + 1
        if last <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        mixed = words[:last]
        for k in range(1, size):
            mixed = scramble(mixed * np.uint64(0x9E37_79B9_7F4A_7C15)) + words[k:last + k]
        whole = self.text[:last] == self.text[size - 1:]
        return scramble(mixed)[whole], np.flatnonzero(whole)

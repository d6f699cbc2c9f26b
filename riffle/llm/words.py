"""Words of whole Arrow batches found and hashed with NumPy.

A word is a run of bytes other than the six ASCII white-space characters. All
positions are byte positions in the joined UTF-8 text of a batch slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once; NumPy needs about forty times as much memory

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODE = np.random.RandomState(20240101).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_powers: dict[int, np.ndarray] = {}


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column, and where each text starts (one more entry for the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RunHash:
    """Hash of any run ``values[start:end]`` in constant time, from prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(_BASE, n), out=self._sums[1:])
        self._inverse = powers(pow(_BASE, -1, 2**64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice: byte spans, and the index of each text's first word (one more entry for the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One hash per word: each byte is mixed with its place in the word, so no pattern of letters cancels out."""
        length = self.ends - self.starts
        edges = np.concatenate([[0], self.starts, [len(self.data)]])
        place = (np.arange(len(self.data)) - np.repeat(edges[:-1], np.diff(edges))).astype(np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(mixed(_BYTE_CODE[self.data] + place * np.uint64(_BASE)), out=sums[1:])
        return mixed(sums[self.ends] - sums[self.starts] + length.astype(np.uint64))

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    inside = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty(len(data), bool)
    before[1:] = space[:-1]
    before[inside] = True
    after = np.empty(len(data), bool)
    after[:-1] = space[1:]
    after[inside[1:] - 1] = True
    after[-1] = True
    starts = np.flatnonzero(~space & before)
    return Words(data, starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets))

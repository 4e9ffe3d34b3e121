"""Vectorised splitting and hashing of whole texts inside Arrow tasks.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D, so a
null, empty or blank text has no words. Hashes are fixed functions of the bytes and
agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that one round of array work covers; a longer text is taken whole.
SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_VALUES = np.where(_WHITE, np.uint64(0), _BYTE_VALUES)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 3
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for later calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base % 2**64, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` neighbouring values, by its first position."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(pow(_BASE, -1, 2**64), len(values) - width + 1))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(table: pa.Table | pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """The rows in pieces of about `size` bytes of text, so that work arrays stay small."""
    batches = [table] if isinstance(table, pa.RecordBatch) else table.to_batches()
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield pa.Table.from_batches([batch.slice(start, stop - start)])
            start = stop


def column(table: pa.Table, name: str) -> pa.Array:
    """One column as a single array."""
    return table[name].combine_chunks() if table[name].num_chunks != 1 else table[name].chunk(0)


@dataclass
class Words:
    """All words of some texts in order: hash, byte range in `data`, and each text's range of words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    text_bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of `width` words from each word on, and whether they lie within one text."""
        hashes = np.zeros(len(self.hashes), np.uint64)
        found = window_hashes(self.hashes, width)
        hashes[: len(found)] = found
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return hashes, np.arange(len(self.hashes)) + width <= last


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; with `lower`, A-Z count as a-z."""
    data, text_bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = text_bounds[:-1][text_bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(data, np.zeros(0, np.uint64), none, none, np.zeros(len(text_bounds), np.int64), text_bounds)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    sums = np.add.reduceat(_WORD_VALUES[data] * powers(_BASE, len(data)), starts)
    hashes = mix(sums * powers(pow(_BASE, -1, 2**64), len(data))[starts])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, text_bounds), text_bounds)

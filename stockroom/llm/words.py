"""Words of whole text columns as 64-bit hashes, computed over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All texts of a slice are hashed at once: a prefix sum
of position-weighted byte codes gives every word's polynomial hash, so the cost
is a few array passes per byte and nothing runs per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10  # text hashed at once; one longer text forms a slice alone
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# All ASCII but letters and digits; bytes of other scripts count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers whose output bits look independent."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary array and the n + 1 offsets of its values; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if "binary" in str(texts.type) else "")
    wide = str(texts.type).startswith("large")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, bytes, offsets) for consecutive slices of at most SLICE_BYTES, or one text."""
    data, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(len(texts), max(end, start + 1))
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of each text's words."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the offsets of each text's words; fold_case lower-cases A to Z."""
    first, last, bounds = word_bounds(data, offsets, separators)
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _CODES[_LOWER] if fold_case else _CODES
    np.cumsum(codes[data] * _power_table(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return mix64((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, len(data) + 1)[first]), bounds


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to before its end."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words)), dtype=np.uint64, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(words) + 1)[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each word; shorter runs at the end are left out."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return span_hashes(words, starts, starts + length)

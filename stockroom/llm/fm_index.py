"""A compressed full-text index: the Burrows-Wheeler transform of word codes in a wavelet matrix.

Backward search narrows the range of suffixes that start with a pattern, one
code to the left at a time. Many patterns are searched at once.
"""

from __future__ import annotations

import numpy as np

LEVELS = 4  # bits per code; 0 separates sequences
REACH = 64  # suffixes are sorted by this many codes, so patterns may be as long


class BitRanks:
    """A bit vector that counts its ones before any place, with one running count per 64 bits."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Counts occurrences of patterns of up to REACH codes in ``codes`` (1 to 15, 0 between sequences)."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        padded = np.concatenate([codes, np.zeros(REACH, np.uint8)]).astype(np.uint64)
        key = np.zeros(self.size + REACH - 16, np.uint64)  # sixteen codes from each place
        for i in range(16):
            key = key << np.uint64(LEVELS) | padded[i:i + len(key)]
        length = 16
        while True:
            _, rank = np.unique(key, return_inverse=True)
            if length == REACH:
                break
            rank = np.concatenate([rank, np.zeros(length, np.int64)]).astype(np.uint64)
            key = rank[:-length] << np.uint64(32) | rank[length:]
            length *= 2
        order = np.argsort(rank[:self.size], kind="stable")
        last = codes[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=1 << LEVELS))])
        self.levels = []
        for level in reversed(range(LEVELS)):
            bits = (last >> level & 1).astype(bool)
            self.levels.append(BitRanks(bits))
            last = np.concatenate([last[~bits], last[bits]])
        # Where each code's run starts after all levels.
        self.runs = np.array([self._down(np.array([code], np.uint8), np.zeros(1, np.int64))[0] for code in range(1 << LEVELS)])

    def _down(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, ranks in zip(reversed(range(LEVELS)), self.levels):
            ones = ranks.ones(places)
            places = np.where(codes >> level & 1, ranks.zeros + ones, places - ones)
        return places

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with one more code in front."""
        start = self.first[codes] - self.runs[codes]
        return start + self._down(codes, low), start + self._down(codes, high)


def repeated_windows(index: FMIndex, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """For every place of ``codes``: whether the window that starts there occurs twice or more in the index.

    The sequences from ``starts`` to ``ends`` are read backwards. A match is
    followed to the left as far as it goes and settles all windows inside it; the
    search then begins anew at the end of the next window to the left.
    """
    found = np.zeros(len(codes) + 1, np.int32)  # +1 where a run of repeated windows starts, -1 after it
    active = ends - starts >= window
    begin, end = starts[active].copy(), ends[active].copy()
    at, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), index.size, np.int64)
    while len(begin):
        new_low, new_high = index.extend(codes[at - 1], low, high)
        twice = new_high - new_low >= 2
        at = at - twice
        low, high = np.where(twice, new_low, low), np.where(twice, new_high, high)
        over = np.flatnonzero(~twice | (at == begin) | (end - at == REACH))
        if len(over):
            long = end[over] - at[over] >= window
            np.add.at(found, at[over][long], 1)
            np.subtract.at(found, end[over][long] - window + 1, 1)
            end[over] = np.where(long, at[over], end[over] - window) + window - 1
            at[over], low[over], high[over] = end[over], 0, index.size
            left = end - begin >= window
            begin, end, at, low, high = begin[left], end[left], at[left], low[left], high[left]
    return np.cumsum(found[:-1]) > 0

"""Periodic runs of words: stretches that repeat themselves, as menus, footers and broken scrapes do.

The words of many texts form one sequence with an enhanced suffix array (suffix
order, its inverse and common prefix lengths). Where two neighbours in suffix
order part after k words, the smaller side of the interval is searched for
suffixes whose neighbour k words away lies on the other side: these begin a
square, k words twice in a row, that ends where the repetition breaks off.
Rotating a square to the left gives its run; squares of one run are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.columns import add_columns
from stockroom.llm.words import mix64, slices, word_hashes

SUFFIXES = 2_000_000  # suffixes tested at once
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _reach(count: int, holds: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """How far each of ``count`` walks gets; ``holds(walks, done, level)`` tells which can go 2**level steps more."""
    done, passed = np.zeros(count, np.int64), [np.arange(count)]
    while len(passed[-1]):
        walks, level = passed[-1], len(passed) - 1
        walks = walks[holds(walks, done[walks], level)]
        done[walks] += 1 << level
        passed.append(walks)
    for level in range(len(passed) - 2, -1, -1):
        walks = passed[level + 1]
        done[walks[holds(walks, done[walks], level)]] += 1 << level
    return done


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a sequence in sorted order, and the place of each; only ties are sorted again by what follows."""
    n = len(ids)
    order, places = np.argsort(ids), np.arange(n)
    new = np.append(True, ids[order[1:]] != ids[order[:-1]])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    width = 1
    while not new.all():
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        at = order[tied]
        follows = np.where(at + width < n, rank[np.minimum(at + width, n - 1)], -1)
        key = rank[at] * (n + 1) + follows + 1
        again = np.argsort(key)
        at, key = at[again], key[again]
        order[tied], new[tied] = at, np.append(True, key[1:] != key[:-1])
        rank[at] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        width *= 2
    return order, rank


def _intervals(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From where and to where (exclusive) suffixes share common[at] words with the two that part at each place."""
    least = [common]  # minima of 2**level values from each place on

    def minimum(start: np.ndarray, level: int) -> np.ndarray:
        while len(least) <= level:
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1], np.append(least[-1][half:], np.zeros(min(half, len(common)), common.dtype))))
        inside = (start >= 0) & (start + (1 << level) <= len(common))
        return np.where(inside, least[level][np.clip(start, 0, len(common) - 1)], 0)

    depth = common[at]
    left = _reach(len(at), lambda i, done, level: minimum(at[i] - done - (1 << level), level) >= depth[i])
    right = _reach(len(at), lambda i, done, level: minimum(at[i] + done + 1, level) > depth[i])
    return at - left - 1, at + right + 1


def _squares(order: np.ndarray, rank: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that cannot be rotated to the right."""
    at = np.flatnonzero(common)
    low, high = _intervals(common, at)
    smaller = at - low <= high - at
    begin, end = np.where(smaller, low, at), np.where(smaller, at, high)
    other, until = np.where(smaller, at, low), np.where(smaller, high, at)
    total, n = np.cumsum(end - begin), len(order)
    starts, halves, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while first < len(at):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + SUFFIXES, "right")))
        sizes = (end - begin)[first:last]
        node = np.repeat(np.arange(first, last), sizes)
        suffix = order[begin[node] + np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        depth = common[at[node]]
        for step in (depth, -depth):
            to = suffix + step
            place = rank[np.clip(to, 0, n - 1)]
            found = (to >= 0) & (to < n) & (place >= other[node]) & (place < until[node])
            starts.append(np.minimum(suffix, to)[found])
            halves.append(depth[found])
        first = last
    return np.concatenate(starts), np.concatenate(halves)


def word_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all maximal runs of two periods or more, by start and period.

    ``words`` holds a number for each word of consecutive texts, ``bounds`` where each text begins.
    """
    none = np.zeros(0, np.int64)
    if len(words) < 2:
        return none, none, none
    # A word of another text is another word, so nothing reaches across texts.
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    _, ids = np.unique(mix64(words + owner * _BASE), return_inverse=True)
    order, rank = suffix_order(ids)
    n = len(ids)
    powers = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mix64(ids.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64))

    def same(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` words from a and from b on are equal, by their polynomial hashes."""
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + length <= n)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        reach = np.where(inside, length, 0)
        return inside & ((sums[a + reach] - sums[a]) * powers[b] == (sums[b + reach] - sums[b]) * powers[a])

    common = np.zeros(n, np.int64)
    near = np.flatnonzero(ids[order[1:]] == ids[order[:-1]]) + 1
    a, b = order[near - 1], order[near]
    common[near] = _reach(len(near), lambda i, done, level: same(a[i] + done, b[i] + done, 1 << level))
    start, period = _squares(order, rank, common)
    end = start + 2 * period
    turned = _reach(len(start), lambda i, done, level: same(
        start[i] - done - (1 << level), start[i] + period[i] - done - (1 << level), 1 << level))
    start = start - turned
    # A run of period p also shows up with periods 2p, 3p, ...: the smallest counts.
    by = np.lexsort([period, end, start])
    start, end, period = start[by], end[by], period[by]
    first = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort([period, start])
    return start[by], (end - start)[by], period[by]


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_words``, ``runs`` (start, length and period, by start and period) and ``collapsed_text``.

    A run is a stretch of at least ``least_words`` words and ``least_repeats``
    periods (2 or more) in which words a period apart are equal and that no
    neighbouring word continues. The collapsed text keeps the first period of
    each run; its words are joined by one space. Words are runs of anything but
    ASCII white space, unchanged. A null or blank text has no words, no runs and
    an empty collapsed text. Each row is judged alone, so repeated rows agree.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, texts, parts, ends = [], [], [], [0]
        for first, end, data, offsets in slices(batch.column("text")):
            words, bounds = word_hashes(data, offsets)
            start, length, period = word_runs(words, bounds)
            enough = length >= np.maximum(least_words, least_repeats * period)
            start, length, period = start[enough], length[enough], period[enough]
            owner = np.searchsorted(bounds, start, "right") - 1
            inside = np.zeros(len(words) + 1, np.int64)
            np.add.at(inside, start + period, 1)
            np.add.at(inside, start + length, -1)
            kept = np.cumsum(inside[:-1]) == 0
            runs = np.bincount(owner, minlength=end - first)
            for i in range(end - first):
                text = data[offsets[i]:offsets[i + 1]].tobytes().split()
                if runs[i]:
                    text = [w for w, keep_it in zip(text, kept[bounds[i]:bounds[i + 1]].tolist()) if keep_it]
                texts.append(b" ".join(text).decode())
            counts.append(np.diff(bounds))
            parts.append(np.stack([start - bounds[owner], length, period]))
            ends += (ends[-1] + np.cumsum(runs)).tolist()
        table = np.concatenate([np.zeros((3, 0), np.int64), *parts], 1)
        runs = pa.StructArray.from_arrays([pa.array(column) for column in table], ["start", "length", "period"])
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.ListArray.from_arrays(np.array(ends, np.int32), runs),
                pa.array(texts, pa.string())]

    return add_columns(docs, compute, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string", keep)

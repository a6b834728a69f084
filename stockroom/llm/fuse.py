"""Static binary fuse filters over 64-bit keys: about ten bits a key, one false positive in 256."""

from __future__ import annotations

import numpy as np

from stockroom.llm.words import mix64

SEGMENTS = 32  # windows of three neighbouring segments start in any but the last two


def _places(keys: np.ndarray, seed: int, segment: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and its fingerprint."""
    mixed = mix64(keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    start = (mixed >> np.uint64(40)) % np.uint64(SEGMENTS - 2)
    slots = []
    for i in range(3):
        mixed = mix64(mixed + np.uint64(1))
        slots.append((start + np.uint64(i)) * np.uint64(segment) + mixed % np.uint64(segment))
    return np.stack(slots).astype(np.int64), (mixed >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, bytes]:
    """(seed, table) of a filter that holds the distinct ``keys``."""
    segment = int(len(keys) * 1.3) // SEGMENTS + 8
    for seed in range(1000):
        slots, prints = _places(keys, seed, segment)
        size = segment * SEGMENTS
        count = np.bincount(slots.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)  # xor of the keys that use a slot
        for row in slots:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        layers, free = [], np.flatnonzero(count == 1)
        while len(free):  # take away keys that have a slot of their own, layer by layer
            taken, first = np.unique(owners[free], return_index=True)
            layers.append((taken, free[first]))
            for row in slots:
                np.subtract.at(count, row[taken], 1)
                np.bitwise_xor.at(owners, row[taken], taken)
            touched = np.unique(slots[:, taken])
            free = touched[count[touched] == 1]
        if sum(len(taken) for taken, _ in layers) == len(keys):
            table = np.zeros(size, np.uint8)
            for taken, own in reversed(layers):
                table[own] = 0
                table[own] = prints[taken] ^ np.bitwise_xor.reduce(table[slots[:, taken]], 0)
            return seed, table.tobytes()
    raise ValueError("keys repeat")


def contains(seed: int, table: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; False is certain."""
    table = np.frombuffer(table, np.uint8)
    slots, prints = _places(keys, seed, len(table) // SEGMENTS)
    return np.bitwise_xor.reduce(table[slots], 0) == prints

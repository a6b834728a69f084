"""Near duplicates by circulant MinHash, confirmed on the full shingle sets.

One permutation scatters the shingles, a second one, shifted circularly by k,
gives coordinate k of the signature. Documents that agree on a band of
coordinates become candidates. Texts with equal sets are one class and only
classes are compared: with two leaders of their bucket, and where that leaves
more than one component, block by block. A large group never yields all its
pairs as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.columns import add_columns
from stockroom.llm.words import mix64, run_hashes, slices, word_hashes
from stockroom.operators.graph import components, link_components
from stockroom.sources.warehouse import stage

SHINGLE = 5  # words
BLOCK = 1000  # documents; a task compares all pairs of two blocks
FEATURES = 1024  # shingles compared at once
BANDS, ROWS = 24, 5  # a pair of similarity 0.85 is missed once in a million, one of 0.8 once in 14,000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each whole text; a text of fewer words is one shingle, no word gives none."""
    sets = []
    for _, _, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, fold_case=True)
        runs = run_hashes(words, SHINGLE)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            sets.append(np.unique(runs[a:b - SHINGLE + 1]) if b - a >= SHINGLE else run_hashes(words[a:b], max(b - a, 1)))
    return sets


def _permute32(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS * ROWS coordinates of each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    scattered = mix64(np.concatenate(sets)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(_permute32(scattered + np.uint32(shift)), starts) for shift in range(BANDS * ROWS)], 1)


def _sketch(batch: pa.RecordBatch) -> list[pa.Array]:
    """Set size, two hashes that name the set, and a key for each band."""
    sets = shingle_sets(batch.column("text"))
    sizes = np.array([len(s) for s in sets], np.int64)
    names, keys, full = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64), sizes > 0
    if full.any():
        filled = [s for s in sets if len(s)]
        starts = np.cumsum([0, *map(len, filled[:-1])])
        together = np.concatenate(filled)
        names[0, full] = np.add.reduceat(mix64(together), starts)
        names[1, full] = np.add.reduceat(mix64(together ^ np.uint64(0x5851F42D4C957F2D)), starts)
        bands = signatures(filled).reshape(-1, BANDS, ROWS).astype(np.uint64)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for row in range(ROWS):
            key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
        keys[full] = key
    offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
    return [pa.array(sizes), *(pa.array(n.view(np.int64)) for n in names),
            pa.ListArray.from_arrays(offsets, keys[full].view(np.int64).ravel())]


def _shingles(batch: pa.RecordBatch) -> list[pa.Array]:
    """The shingle set of each text."""
    sets = shingle_sets(batch.column("text"))
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have 100 * intersection >= percent * union."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    one, other = F.size("set_a").cast("long"), F.size("set_b").cast("long")
    close = joined.where(100 * F.least(one, other) >= percent * F.greatest(one, other))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return close.where(100 * both >= percent * (one + other - both)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For every row: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when ``percent`` of the union of their shingle sets is
    common. ``component_id`` is the smallest doc_id that links lead to, and that
    document is kept. Texts without words (null, empty, blank) have no links.
    Rows that repeat a doc_id are one document; rows without one are kept
    unless their text equals another's.
    """
    sketches = stage(add_columns(docs, _sketch, "n_shingles bigint, name_a bigint, name_b bigint, bands array<bigint>", ["doc_id"]), "sketches")
    named = ["name_a", "name_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*named).agg(F.min("doc_id").alias("first"))
    members = stage(sketches.drop("bands").join(classes, named, "left"), "members")

    leaders = classes.where("first is not null").select(F.col("first").alias("doc_id"))
    entries = sketches.join(leaders, "doc_id", "left_semi").select(F.explode("bands").alias("key"), "doc_id").distinct()
    entries = entries.withColumn("label", F.col("doc_id"))
    buckets = stage(_open_buckets(entries), "buckets")
    texts = docs.select("doc_id", "text").join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stage(add_columns(texts, _shingles, "shingles array<bigint>", ["doc_id"]).dropDuplicates(["doc_id"]), "sets")
    labels = _link_buckets(buckets, sets, percent)
    found = members.join(labels, F.col("first") == F.col("node"), "left")
    component = F.coalesce("label", "first", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _open_buckets(entries: DataFrame) -> DataFrame:
    """Entries of the buckets that still hold more than one component."""
    mixed = entries.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return entries.join(mixed, "key", "left_semi")


def _link_buckets(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of all documents linked by a confirmed pair of some bucket.

    First the members of a bucket are compared with two leaders, which are then
    done. That settles small buckets and most of a group of close copies. Where a
    bucket still holds texts of several components, every pair left is compared,
    block by block.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    chosen = stage(buckets.groupBy("key", part.alias("part")).agg(F.min("doc_id").alias("lead")).select("key", "lead"), "leaders")
    pairs = buckets.join(chosen, "key").where("doc_id != lead").select(
        F.least("doc_id", "lead").alias("a"), F.greatest("doc_id", "lead").alias("b")).distinct()
    links = stage(_confirm(pairs, sets, percent), "confirmed")
    labels = link_components(links)
    rest = buckets.join(chosen.select("key", F.col("lead").alias("doc_id")), ["key", "doc_id"], "left_anti").drop("label")
    rest = rest.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    rest = stage(_open_buckets(rest), "buckets")
    if rest.isEmpty():
        return labels
    return link_components(links.unionByName(_compare_all(rest, sets, percent)))


def _compare_all(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed pairs (a, b) that connect all linked documents among those that buckets bring together.

    Documents joined by buckets form a zone, zones are cut into blocks of about
    BLOCK documents, and each task compares two blocks.
    """
    zones = stage(components(entries, "doc_id", "key").withColumnRenamed("label", "zone"), "zones")
    sizes = zones.groupBy("zone").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    placed = zones.join(sizes, "zone").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "zone", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        a, b = _spanning_links([s.values.to_numpy().view(np.uint64) for s in table["shingles"]], table["block"].to_numpy(), percent)
        one, other = table["doc_id"].take(pa.array(a, pa.int64())), table["doc_id"].take(pa.array(b, pa.int64()))
        return pa.table({"a": one, "b": other})

    kind = dict(entries.dtypes)["doc_id"]
    return stage(placed.join(sets, "doc_id").groupBy("zone", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}"), "confirmed")


def _spanning_links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is similar across two blocks, or within one if there is only one."""
    sizes = np.array([len(s) for s in sets])
    _, feature, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    owner, feature = owner[count[feature] > 1], (np.cumsum(count > 1) - 1)[feature[count[feature] > 1]]
    order = np.argsort(feature, kind="stable")
    owner, feature = owner[order], feature[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(feature[-1]) + 1 if len(feature) else 0, FEATURES):
        low, high = np.searchsorted(feature, [first, first + FEATURES])
        present = np.zeros((len(sets), FEATURES), np.float32)
        present[owner[low:high], feature[low:high] - first] = 1
        common += present @ present.T
    linked = np.empty(common.shape, bool)
    for row, size in enumerate(sizes):  # whole matrices of sums would take several times the memory
        linked[row] = 100 * common[row] >= percent * (size + sizes - common[row])
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks
    a, b, left = [], [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        front = [start] if left[start] else []
        left[start] = False
        while front:
            node = front.pop()
            near = np.flatnonzero(linked[node] & left)
            left[near] = False
            a += [node] * len(near)
            b += near.tolist()
            front += near.tolist()
    return a, b

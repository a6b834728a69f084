"""Joining documents by the Jaccard similarity of their word n-grams, with signature trees.

A node of a tree holds the bitmap of all n-grams below it and the range of their
set sizes. Two nodes are searched together, from the root down, as long as the
bits they share leave room for a similar pair; exact set comparison decides at
the leaves. Pairs already connected through others need no comparison, so a
group of near copies costs about one comparison a document, and no task ever
lists the pairs of a group.

Documents reach a common tree if they agree on a band of minimum hashes.
Documents joined by bands, directly or through others, form a grove. Small groves
share a task; a large one is cut into plots that all hold the same few pilots.
Where that leaves a grove in several components, the documents outside its
largest one are searched against all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.columns import add_columns
from stockroom.llm.near_dedup import BANDS, ROWS, signatures
from stockroom.llm.words import mix64, run_hashes, slices, word_hashes
from stockroom.operators.graph import link_components
from stockroom.sources.warehouse import stage

FAN = 8  # children of a node
BITS = 4096  # of a bitmap
PLOT = 1 << 21  # n-grams searched in one task, on average
PILOTS = 8  # documents that all plots of a grove share


def ngram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each whole text; fewer words are one n-gram, no word gives none."""
    sets = []
    for _, _, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, fold_case=True)
        runs = run_hashes(words, length)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            sets.append(np.unique(runs[a:b - length + 1]) if b - a >= length else run_hashes(words[a:b], max(b - a, 1)))
    return sets


def _outline(texts: pa.Array, length: int) -> list[pa.Array]:
    """Set size, two hashes that name the set, and a key for each band of minimum hashes."""
    sets = ngram_sets(texts, length)
    sizes = np.array([len(s) for s in sets], np.int64)
    names = np.array([[mix64(s).sum(), mix64(~s).sum()] for s in sets], np.uint64).reshape(-1, 2)
    filled = [s for s in sets if len(s)]
    keys = np.zeros((len(filled), BANDS), np.uint64)
    if filled:
        bands = signatures(filled).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys += np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
    return [pa.array(sizes), pa.array(names[:, 0].view(np.int64)), pa.array(names[:, 1].view(np.int64)),
            pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())]


class Forest:
    """The documents of one task, and which of them are known to be connected."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        bits = np.zeros((len(sets), BITS), bool)
        for row, grams in zip(bits, sets):
            row[(mix64(grams) % np.uint64(BITS)).astype(np.int64)] = True
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        # How many n-grams share their bit with another one: bits in common tell of so many fewer n-grams.
        self.hidden = self.sizes - bits.sum(1)
        _, first, which = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[which].tolist()
        self.links: list[tuple[int, int]] = []

    def root(self, doc: int) -> int:
        while self.parent[doc] != doc:
            self.parent[doc] = doc = self.parent[self.parent[doc]]
        return doc

    def similar(self, a: int, b: int) -> bool:
        low, high = sorted((int(self.sizes[a]), int(self.sizes[b])))
        if 100 * low < self.percent * high:
            return False
        one, other = self.sets[a], self.sets[b]
        both = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
        return 100 * both >= self.percent * (low + high - both)

    def plant(self, docs: np.ndarray) -> Node:
        """The tree over some documents, like ones side by side."""
        docs = docs[np.lexsort([self.sizes[docs], [self.sets[d][0] for d in docs]])]
        nodes = [Node(self, int(d)) for d in docs]
        while len(nodes) > 1:
            nodes = [Node(self, nodes[i].doc, nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)]
        return nodes[0]

    def search(self, a: Node, b: Node) -> None:
        """Links whatever is similar and not connected yet between two nodes, or within one."""
        if a is b:
            for i, child in enumerate(a.children):
                self.search(child, child)
                for other in a.children[:i]:
                    self.search(other, child)
            return
        if a.joined() and b.joined() and self.root(a.doc) == self.root(b.doc):
            return
        room = min(int(np.bitwise_count(a.bitmap & b.bitmap).sum()) + min(a.hidden, b.hidden), a.most, b.most)
        # Similar sets of x and y n-grams share at least p / (100 + p) of x + y.
        if (100 + self.percent) * room < self.percent * (a.least + b.least) or 100 * a.most < self.percent * b.least or (
                100 * b.most < self.percent * a.least):
            return
        if not a.children and not b.children:
            if self.similar(a.doc, b.doc):
                self.links.append((a.doc, b.doc))
                self.parent[self.root(a.doc)] = self.root(b.doc)
        elif len(b.children) == 0 or (a.children and a.count >= b.count):
            for child in a.children:
                self.search(child, b)
        else:
            for child in b.children:
                self.search(a, child)


class Node:
    """One document, or several nodes under one bitmap and one range of sizes."""

    __slots__ = ("forest", "doc", "children", "count", "bitmap", "least", "most", "hidden", "one")

    def __init__(self, forest: Forest, doc: int, children: list[Node] = ()):
        self.forest, self.doc, self.children, self.one = forest, doc, children, not children
        if children:
            self.count = sum(c.count for c in children)
            self.bitmap = np.bitwise_or.reduce([c.bitmap for c in children])
            self.least, self.most = min(c.least for c in children), max(c.most for c in children)
            self.hidden = max(c.hidden for c in children)
        else:
            self.count, self.bitmap = 1, forest.bitmaps[doc]
            self.least = self.most = int(forest.sizes[doc])
            self.hidden = int(forest.hidden[doc])

    def joined(self) -> bool:
        """Whether all its documents are known to be connected."""
        if not self.one:
            root = self.forest.root(self.doc)
            self.one = all(c.joined() and self.forest.root(c.doc) == root for c in self.children)
        return self.one


def _search_task(percent: int):
    """Links found in one task; rows of one ``tree`` are searched together, side 1 only against side 0."""
    def search(table: pa.Table) -> pa.Table:
        forest = Forest([np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()], table["label"].to_numpy(), percent)
        trees, side = table["tree"].to_numpy(), table["side"].to_numpy()
        order = np.lexsort([side, trees])
        for docs in np.split(order, np.flatnonzero(np.diff(trees[order])) + 1):
            first, second = docs[side[docs] == 0], docs[side[docs] == 1]
            if len(first):
                one = forest.plant(first)
                forest.search(one, forest.plant(second) if len(second) else one)
        pairs = np.array(forest.links, np.int64).reshape(-1, 2)
        return pa.table({"a": table["doc_id"].take(pa.array(pairs[:, 0])), "b": table["doc_id"].take(pa.array(pairs[:, 1]))})

    return search


def _search(rows: DataFrame, sets: DataFrame, percent: int, task: str) -> DataFrame:
    kind = dict(rows.dtypes)["doc_id"]
    return stage(rows.join(sets.select("doc_id", "grams"), "doc_id").groupBy(task).applyInArrow(
        _search_task(percent), f"a {kind}, b {kind}"), "links")


def _grove_links(groves: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of all documents connected by similar pairs within their grove."""
    sized = groves.join(sets.select("doc_id", "n_grams"), "doc_id")
    sizes = stage(sized.groupBy("grove").agg((F.sum("n_grams") / PLOT).cast("long").alias("more")), "groves")
    total = sized.agg(F.sum("n_grams")).first()[0] or 0
    spread = F.xxhash64("doc_id", F.lit("plot"))
    placed = sized.join(sizes, "grove").withColumn("plot", F.pmod(spread, F.col("more") + 1))
    # The first document of each of a few hash classes is in every plot of a large grove.
    pilots = placed.where("more > 0").groupBy("grove", "more", F.pmod(spread, F.lit(PILOTS))).agg(F.min("doc_id").alias("doc_id"))
    pilots = pilots.select("doc_id", "grove", F.explode(F.sequence(F.lit(0).cast("long"), "more")).alias("plot"))
    rows = placed.select("doc_id", "grove", "plot").unionByName(pilots).distinct().select(
        "doc_id", F.xxhash64("grove", "plot").alias("tree"), F.lit(0).alias("side"), F.xxhash64("doc_id").alias("label"))
    links = _search(rows.withColumn("task", F.pmod("tree", F.lit(total // PLOT + 1))), sets, percent, "task")
    labels = stage(link_components(links), "labels")

    large = placed.where("more > 0").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "grove", "n_grams", F.coalesce("label", "doc_id").alias("label"))
    parts = stage(large.groupBy("grove", "label").agg(F.count("*").alias("n"), F.sum("n_grams").alias("grams")), "parts")
    main = parts.groupBy("grove").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("parts"),
                                      F.sum("grams").alias("grams"), F.max(F.struct("n", "label", "grams"))["grams"].alias("held"))
    main = main.where("parts > 1").select("grove", "main", (F.col("grams") / PLOT).cast("long").alias("all_plots"),
                                          ((F.col("grams") - F.col("held")) / PLOT).cast("long").alias("rest_plots"))
    if main.isEmpty():
        return labels
    open_docs = stage(large.join(main, "grove"), "open")
    beds = lambda upto: F.explode(F.sequence(F.lit(0).cast("long"), upto))
    everyone = open_docs.withColumn("plot", F.pmod(spread, F.col("all_plots") + 1)).withColumn("rest", beds("rest_plots"))
    others = open_docs.where("label != main").withColumn("rest", F.pmod(spread, F.col("rest_plots") + 1)).withColumn("plot", beds("all_plots"))
    rows = others.withColumn("side", F.lit(0)).unionByName(everyone.withColumn("side", F.lit(1))).select(
        "doc_id", F.xxhash64("grove", "plot", "rest").alias("tree"), "side", F.xxhash64("label").alias("label"))
    return link_components(links.unionByName(_search(rows, sets, percent, "tree")))


def similar_documents(docs: DataFrame, percent: int = 85, length: int = 4) -> DataFrame:
    """For every row: ``doc_id, n_shingles, component_id``.

    Two texts link when ``percent`` of the union of their sets of ``length``-word
    n-grams (A to Z lower-cased) is common; fewer words are one n-gram.
    ``component_id`` is the smallest doc_id that links lead to. Texts without
    words (null, empty, blank) have no n-grams and no links. Texts with equal
    sets are searched once. Rows that repeat a doc_id are one document; rows
    without a doc_id take the component of an equal text or none. A link of
    exactly 85 % fails to reach a common tree about once in a million, one of
    90 % once in two billion.
    """
    fields = "n_shingles bigint, name_a bigint, name_b bigint, bands array<bigint>"
    outlines = stage(add_columns(docs, lambda b: _outline(b.column("text"), length), fields, ["doc_id"]), "outlines")
    named = ["name_a", "name_b", "n_shingles"]
    classes = outlines.where("n_shingles > 0").groupBy(*named).agg(F.min("doc_id").alias("first"))
    members = stage(outlines.drop("bands").join(classes, named, "left"), "members")
    leaders = members.where("doc_id = first").select("doc_id").distinct()
    entries = outlines.join(leaders, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Each member of a band is tied to the first one.
    ties = entries.join(shared, "key").where("doc_id != low").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    groves = stage(link_components(ties).select(F.col("node").alias("doc_id"), F.col("label").alias("grove")), "groves")
    texts = docs.select("doc_id", "text").join(groves.select("doc_id"), "doc_id", "left_semi")

    def grams(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = ngram_sets(batch.column("text"), length)
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]

    sets = stage(add_columns(texts, grams, "n_grams bigint, grams binary", ["doc_id"]).dropDuplicates(["doc_id"]), "sets")
    labels = _grove_links(groves, sets, percent)
    found = members.join(labels, F.col("first") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("label", "first", "doc_id").alias("component_id"))

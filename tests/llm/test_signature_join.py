import random

import numpy as np
import pytest

from stockroom.llm import signature_join
from stockroom.llm.signature_join import Forest, similar_documents


def plain_components(rows, percent=85, length=4):
    """Sizes and components by comparing every pair."""
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[doc] = {tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, 1))} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return sorted((doc, len(sets[doc]), label[doc]) for doc in sets)


def corpus(seed):
    """Made-up texts: chains of edited copies, shared passages and texts of few words."""
    draw = random.Random(seed)
    text = lambda n: [f"word{draw.randrange(3000)}" for _ in range(n)]
    rows, passage = [], text(30)
    for _ in range(12):
        words = text(draw.randrange(20, 120)) + passage * draw.randrange(2)
        for _ in range(draw.randrange(1, 7)):
            rows.append(" ".join(words))
            for _ in range(draw.randrange(1, 3)):
                words[draw.randrange(len(words))] = "edited"
    rows += ["one two three", "ONE two  three", "one two", "Hi", "hi", "", None, " \n", "a b c d", "a b c d e"]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("plot", [signature_join.PLOT, 200])
def test_components_are_those_of_all_pairs(spark, monkeypatch, plot):
    monkeypatch.setattr(signature_join, "PLOT", plot)
    rows = corpus(3)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, label string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == plain_components(rows)


def test_trees_link_what_all_pairs_link():
    draw = np.random.default_rng(5)
    base = [draw.integers(0, 1 << 60, n, np.uint64) for n in (40, 60, 300)]
    sets = [np.unique(np.append(b[draw.random(len(b)) > 0.04], draw.integers(0, 1 << 60, 2, np.uint64))) for b in base for _ in range(60)]
    forest = Forest(sets, np.arange(len(sets)), 85)
    root = forest.plant(np.arange(len(sets)))
    forest.search(root, root)
    label, changed = list(range(len(sets))), True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a + 1, len(sets)):
                if label[a] != label[b]:
                    both = len(np.intersect1d(sets[a], sets[b]))
                    if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                        label[a] = label[b] = min(label[a], label[b])
                        changed = True
    found = [forest.root(i) for i in range(len(sets))]
    assert len(set(zip(found, label))) == len(set(found)) == len(set(label))


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(1, long), (2, long + " end"), (3, long), (3, long), (None, long), (None, None), (4, None), (None, "alone here")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (3, 1), (3, 1), (4, 4)]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

import numpy as np
from hypothesis import given, settings, strategies as st

from stockroom.llm.word_runs import collapse_runs, word_runs


def plain_runs(words):
    """Every maximal run of two periods or more, by trying each start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5))
def test_runs_are_those_of_a_plain_search(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    start, length, period = word_runs(np.array([w for t in texts for w in t], np.uint64), bounds)
    expected = [(a + at, n, p) for at, text in zip(bounds.tolist(), texts) for a, n, p in plain_runs(text)]
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == expected


def test_collapsed_texts(spark):
    rows = [(1, "home  about help home about help home about help home about help end", "a"), (2, None, "b"), (3, "", "c"),
            (4, " \t\n", "d"), (5, "x " * 30_000, "e"), (6, "no word twice here", "f"), (6, "no word twice here", "f"),
            (None, "a a a a a a b", "g"), (7, "a a a a a b b b b b b", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs, keep=["doc_id"]).collect()
    texts = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed_text) for r in found]
    assert texts == [
        (1, 13, [(0, 12, 3)], "home about help end"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 30_000, [(0, 30_000, 1)], "x"),
        (6, 4, [], "no word twice here"), (6, 4, [], "no word twice here"), (None, 7, [(0, 6, 1)], "a b"), (7, 11, [(5, 6, 1)], "a a a a a b")]


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_words string")
    found = collapse_runs(empty)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed_text"] and found.count() == 0

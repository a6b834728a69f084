import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa

from stockroom.llm.resampling import feature_buckets, feature_crcs, resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest=1):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(rows, target, percent, least_words, buckets=10_000):
    """The same draw, row by row."""
    counts = []
    for texts in ([t for _, t in rows], target):
        counts.append([0] * buckets)
        for text in texts:
            for feature in plain_features(text):
                counts[-1][zlib.crc32(feature) % buckets] += 1
    s, t = counts
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets))))
    found, able = {}, []
    for doc, text in rows:
        features = plain_features(text)
        weight = sum(gain(zlib.crc32(f) % buckets) for f in features)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc] = [len(features), weight, score, None]
        if len(features) >= least_words:
            able.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        found[doc][3] = rank
    return sorted((doc, *values) for doc, values in found.items())


def test_sums_of_equal_length_features():
    texts = [b"", b"a", b"b", b"word", b"x" * 200, "Größe".encode(), b"word"]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(list(map(len, texts)))
    assert feature_crcs(data, ends - list(map(len, texts)), ends).tolist() == [zlib.crc32(t) for t in texts]


def test_buckets_of_word_runs():
    texts = ["The cat,the CAT", None, "", "Über 7 dogs/cats", "one"]
    found, owner, words = feature_buckets(pa.array(texts), 3, 997)
    assert words.tolist() == [4, 0, 0, 4, 1]
    assert len(feature_buckets(pa.array(["two words"]), 6, 997)[0]) == 3
    for i, text in enumerate(texts):
        assert sorted(found[owner == i].tolist()) == sorted(zlib.crc32(f) % 997 for f in plain_features(text, 3))


def test_the_draw_matches_a_plain_one(spark):
    rows = [(i, " ".join(f"w{(i * j) % (7 + i % 40)}" for j in range(i % 50))) for i in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "Long-Words " * 3000), (1003, "x" * 100_000), (1004, rows[30][1]), (1005, rows[30][1])]
    target = ["w1 w2 w3 w4", "w5 W1", None, "words"]
    docs = spark.createDataFrame([(d, t, "extra") for d, t in rows], "doc_id long, text string, score string").repartition(5)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == plain_resample(rows, target, 30, 5)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    target, none = docs.select("text"), docs.limit(0)
    found = resample(docs, target, 100, 1).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2] and [r.score for r in found if r.doc_id is None] == [None]
    assert resample(docs, none, 50, 1).count() == 3
    assert resample(none, target).count() == 0

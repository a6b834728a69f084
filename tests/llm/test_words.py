import tracemalloc

import numpy as np
import pyarrow as pa

from stockroom.llm import words
from stockroom.llm.near_dedup import shingle_sets


def test_hashing_many_texts_takes_little_memory(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    texts = pa.array(["many words in a row " * 500] * 400)  # 4 MB
    tracemalloc.start()
    try:
        for _, _, data, offsets in words.slices(texts):
            words.word_hashes(data, offsets, fold_case=True)
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_a_text_longer_than_a_slice_has_the_same_shingles():
    text = " ".join(str(i) for i in range(100_000))
    long, short = shingle_sets(pa.array([text, text[:1000].rsplit(" ", 1)[0]]))
    assert len(text) > 2 * words.SLICE_BYTES and len(long) == 99_996
    assert np.isin(short, long).all()

"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words (the first also with the
start), weighted by how often they occur. For every sample each term draws two
gamma variables and a uniform one, all from its own hash; the term with the
smallest resulting value is the sample. Two texts draw the same one with a probability
equal to their generalised Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from stockroom.llm.words import mix64, slices, word_hashes

SAMPLES = 64
_BLOCK = 1024  # terms sampled at once
_LOW = np.uint64(0xFFFFFFFF)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTORS = mix64(np.arange(1, 3 * SAMPLES + 1, dtype=np.uint64)).reshape(3, SAMPLES) | np.uint64(1)


def _draws(terms: np.ndarray, kind: int) -> np.ndarray:
    """A random 64-bit number for each term and sample, fixed by the term's own hash."""
    x = terms[:, None] * _FACTORS[kind]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x


def _exponential(draws: np.ndarray) -> np.ndarray:
    """Exponential variables that grow with the draws."""
    return -np.log1p(-np.clip(draws.astype(np.float32) * np.float32(2 ** -64), np.float32(1e-18), np.float32(1 - 2 ** -24)))


def _keys(values: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Positive floats as integers of the same order, above the sample's name."""
    return values.view(np.uint32).astype(np.uint64) << np.uint64(32) | names & _LOW


def _repeated_keys(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of terms of any weight.

    With exponential variables a, b and e, the gamma variables are ``a + b`` and
    ``log((a + b) / a) + e``, and the uniform one is the share of e in the latter.
    A term of weight 1 then has the value a.
    """
    draws = _draws(terms, 0)
    a, e = _exponential(draws), _exponential(_draws(terms, 2))
    level = a + _exponential(_draws(terms, 1))
    rate = np.log(level / a) + e
    steps = np.floor((np.log(counts.astype(np.float32))[:, None] + e) / rate)
    values = np.where(steps > 0, level * np.exp(e - rate * (steps + 1)), a)
    return _keys(values, draws + steps.astype(np.uint64) * np.uint64(0x9E3779B1))


def _least(compute: Callable[..., np.ndarray], texts: int, owner: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """The smallest computed number of each text and sample over the terms it owns."""
    best = np.full((texts, SAMPLES), _NONE)
    for low in range(0, len(owner), _BLOCK):
        own = owner[low:low + _BLOCK]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        found = np.minimum.reduceat(compute(*(c[low:low + _BLOCK] for c in columns)), first)
        best[own[first]] = np.minimum(best[own[first]], found)
    return best


def _terms(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of one text and how often each occurs."""
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    return np.unique(mix64(words * np.uint64(0x9E3779B97F4A7C15) + before), return_counts=True)


def _samples(terms: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES 16-bit samples for each run of terms that begins at ``starts``."""
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))
    once, often = counts == 1, counts > 1
    # Most terms occur once; their values have the order of their draws.
    draws = _least(lambda part: _draws(part, 0), len(starts), owner[once], terms[once])
    best = np.minimum(np.where(draws == _NONE, _NONE, _keys(_exponential(draws), draws)),
                      _least(_repeated_keys, len(starts), owner[often], terms[often], counts[often]))
    return (mix64(best & _LOW) >> np.uint64(48)).astype(">u2")


def fingerprints(texts: pa.Array) -> np.ndarray:
    """SAMPLES samples of each whole text; texts without words all share one fingerprint."""
    result = np.zeros((len(texts), SAMPLES), ">u2")
    for first, end, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets)
        owners, parts = [], []
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            if b > a:
                owners.append(first + i)
                parts.append(_terms(words[a:b]))
        if owners:
            starts = np.cumsum([0, *(len(t) for t, _ in parts[:-1])])
            result[owners] = _samples(np.concatenate([t for t, _ in parts]), np.concatenate([c for _, c in parts]), starts)
    return result


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal samples: an estimate of the similarity of the texts."""
    return (one == other).mean(1)


def _ranges(docs: DataFrame, key: Column) -> tuple[np.ndarray, dict[int, int]]:
    """Cuts of the doc_ids into one even range per shuffle partition, and for each range's first id the range before."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [1.0], 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, "right"))

    part = F.pandas_udf(part_of, "bigint")
    firsts = sorted(docs.groupBy(part(key).alias("part")).agg(F.min(key)).collect())  # a row per range
    return cuts, {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited one, and how alike they are.

    The edited text keeps the first half and continues with the start of the next
    document by doc_id (the first one after the last), up to the same length.
    Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty. Rows without a doc_id
    come first; rows that repeat one follow each other by text.

    Documents are dealt into ranges of doc_id and each range is read in order as
    a stream. The first document of a range also goes to the end of the one before.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    cuts, before = _ranges(docs, key)

    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids, "right").tolist()
        return pd.Series([[part, before[i]] if i in before else [part] for part, i in zip(own, ids.tolist())])

    rows = docs.select("doc_id", key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.posexplode(F.pandas_udf(places, "array<bigint>")("key")).alias("extra", "part"))
    rows = rows.repartitionByRange(len(cuts) + 1, "part").sortWithinPartitions("part", "extra", "key", "text")

    def compare(batches):
        last = None  # doc_id, whether it is an extra row, text and samples of the row before
        for batch in batches:
            for first, end, _, _ in slices(batch.column("text")):
                piece = batch.slice(first, end - first)
                ids, extra, texts = (piece.column(c).to_pylist() for c in ("doc_id", "extra", "text"))
                marks = fingerprints(piece.column("text"))
                if last:
                    ids, extra, texts, marks = [last[0], *ids], [last[1], *extra], [last[2], *texts], np.vstack([last[3], marks])
                last = ids[-1], extra[-1], texts[-1], marks[-1]
                own = [i for i in range(len(ids) - 1) if not extra[i]]
                edited = pa.array([texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own], pa.string())
                changed, mine, following = fingerprints(edited), marks[own], marks[[i + 1 for i in own]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in own], piece.column("doc_id").type), pa.array([len(texts[i]) for i in own], pa.int64()), edited,
                    pa.array([m.tobytes().hex() for m in mine], pa.string()), pa.array([m.tobytes().hex() for m in changed], pa.string()),
                    pa.array(likeness(mine, changed)), pa.array(likeness(mine, following))], names=[
                    "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return rows.select("doc_id", "extra", "text").mapInArrow(compare, StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")]))

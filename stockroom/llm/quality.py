"""Text quality by ordinal regression on graded ratings.

One weighted sum over hashed words and word shapes is compared with ordered
thresholds (a cumulative link): the chance of each grade or better, and from
these the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.columns import add_columns, bounded_sample
from stockroom.llm.words import slices, word_hashes

WEIGHTS = 1 << 18
_REPEATED = 0  # the weight of a word that repeats the one before

# Letters and digits by kind; everything else stands for itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = ord("A"), ord("a"), ord("a"), ord("0")
_RUNS = np.isin(np.arange(256), [ord("A"), ord("a"), ord("0")])  # kinds whose runs count once


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight places of each text's words, shapes and repetitions (three a word), and the n + 1 offsets of the texts."""
    places, ends = [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, fold_case=True)
        kinds = _SHAPE[data]
        kept = np.ones(len(data), bool)
        kept[1:] = (kinds[1:] != kinds[:-1]) | ~_RUNS[kinds[1:]]
        kept[offsets[:-1][offsets[:-1] < len(data)]] = True
        shapes, _ = word_hashes(kinds[kept], np.concatenate([[0], np.cumsum(kept)])[offsets])
        repeated = np.full(len(words), 1, np.uint64)
        repeated[1:][words[1:] == words[:-1]] = _REPEATED
        hashed = np.stack([words, shapes + np.uint64(1)], 1) % np.uint64(WEIGHTS - 2) + np.uint64(2)
        places.append(np.column_stack([hashed, repeated]).astype(np.int64).ravel())
        ends.append(3 * bounds[1:] + ends[-1][-1])
    return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate(ends)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Shared weights and the ordered thresholds of grades 1, 2, ...; no thresholds without ratings."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each whole text the chance of grade 1 or better, 2 or better, ..."""
        places, ends = text_features(texts)
        sums = np.concatenate([[0], np.cumsum(self.weights[places], dtype=np.float64)])[ends]
        return _logistic((np.diff(sums) / np.maximum(np.diff(ends), 1))[:, None] - self.thresholds)


def train_quality_model(rated: DataFrame, sample: int = 6000, rounds: int = 120, rate: float = 1.0) -> QualityModel:
    """Fits ``grade`` (0, 1, ...) of about ``sample`` texts by adaptive gradient steps."""
    rows = bounded_sample(rated.where("grade is not null and text is not null"), sample).select("text", F.col("grade").cast("int"))
    # Only the places of features travel to the fit, not the texts.
    parts = add_columns(rows, _feature_bytes, "places binary", ["grade"]).toPandas()
    grades, found = parts["grade"].to_numpy(), [np.frombuffer(p, np.int32) for p in parts["places"]]
    top = int(grades.max()) if len(grades) else 0
    weights = np.zeros(WEIGHTS)
    if top == 0:
        return QualityModel(weights, np.zeros(0))
    lengths = np.array([max(len(f), 1) for f in found])
    places, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    share = 1 / lengths[owner]
    reached = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = -np.log(reached / (1 - reached))
    moved, steps = np.full(WEIGHTS, 1e-8), np.full(top, 1e-8)
    for _ in range(rounds):
        score = np.bincount(owner, weights[places] * share, len(found))
        above = np.column_stack([np.ones(len(found)), _logistic(score[:, None] - thresholds), np.zeros(len(found))])
        slope = above * (1 - above)
        row = np.arange(len(found))
        chance = np.maximum(above[row, grades] - above[row, grades + 1], 1e-12)
        low, high = slope[row, grades] / chance, slope[row, grades + 1] / chance
        pull = np.bincount(places, ((low - high) / len(found))[owner] * share, WEIGHTS) - 1e-7 * weights
        moved += pull ** 2
        weights += rate * pull / np.sqrt(moved)
        push = np.array([high[grades == k - 1].sum() - low[grades == k].sum() for k in range(1, top + 1)]) / len(found)
        steps += push ** 2
        thresholds = np.maximum.accumulate(thresholds + 0.1 * push / np.sqrt(steps))
    return QualityModel(weights, thresholds)


def _feature_bytes(batch: pa.RecordBatch) -> list[pa.Array]:
    places, ends = text_features(batch.column("text"))
    return [pa.array([places[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())]


def grade_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``tail_chances`` (of grade 1 or better, 2 or better, ...) and ``expected_grade``, their sum.

    A null text counts as empty; texts without words get the thresholds' own
    chances. A model without ratings gives no chances and grade 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # WEIGHTS numbers

    def compute(batch: pa.RecordBatch):
        tails = shared.value.tails(batch.column("text"))
        offsets = (np.arange(len(tails) + 1) * tails.shape[1]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, tails.ravel()), pa.array(tails.sum(1))]

    return add_columns(docs, compute, "tail_chances array<double>, expected_grade double", keep)

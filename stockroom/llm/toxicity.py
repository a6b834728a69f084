"""Toxicity scores from gradient-boosted trees over a few dense features of each text.

A lexicon is learned from labelled texts: words that mark toxic ones clearly
more often than others. Features are how dense and how varied its words are, how
near they stand to an address in the second person, and rates of capitals,
exclamation and obfuscation. Isotonic regression turns the trees' output into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.columns import add_columns, bounded_sample
from stockroom.llm.words import NOT_LETTER, slices, word_hashes

# Address in the second person, in languages the corpora hold.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer sie ihnen tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()
NEAR = 5  # words between a lexicon word and an address that still count as near
LEXICON = 400  # most words a lexicon holds
FEATURES = ("lexicon_rate", "lexicon_words", "weight_rate", "strongest", "near_address", "capital_rate", "exclamation_rate", "obfuscated_rate")

_KIND = np.zeros(256, np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[[33, 63]] = 1, 2, 3
_KIND[[*range(48, 58), 36, 42, 64]] = 4  # digits and signs that stand in for letters


def _hash_words(words: list[str]) -> np.ndarray:
    data = "\n".join(words).encode()
    return np.sort(word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0])


_ADDRESS = _hash_words(SECOND_PERSON)


def _member(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_values, values), max(len(sorted_values) - 1, 0))
    return at, sorted_values[at] == values if len(sorted_values) else np.zeros(len(values), bool)


def text_features(texts: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """FEATURES of each whole text; all 0 for a null or empty one. ``lexicon`` holds sorted word hashes."""
    result = np.zeros((len(texts), len(FEATURES)))
    for first, end, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, fold_case=True, separators=NOT_LETTER)
        at, hit = _member(lexicon, words)
        places = np.flatnonzero(hit)
        owner = np.searchsorted(bounds, places, "right") - 1
        weight = weights[at[places]] if len(places) else np.zeros(0)
        n, count = end - first, np.maximum(np.diff(bounds), 1)
        rows = result[first:end]
        rows[:, 0] = np.bincount(owner, minlength=n) / count
        rows[:, 1] = np.bincount(np.unique(np.stack([owner, at[places]]), axis=1)[0], minlength=n) if len(places) else 0
        rows[:, 2] = np.bincount(owner, weight, n) / count
        np.maximum.at(rows[:, 3], owner, weight)
        if len(places):
            address = np.flatnonzero(_member(_ADDRESS, words)[1])
            low = np.searchsorted(address, np.maximum(places - NEAR, bounds[owner]))
            high = np.searchsorted(address, np.minimum(places + NEAR + 1, bounds[owner + 1]))
            rows[:, 4] = np.bincount(owner, high > low, n) / count
        kinds = _KIND[data]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        size = np.maximum(np.diff(offsets), 1)
        rows[:, 5], rows[:, 6] = total(kinds == 1) / size, total(kinds == 3) / size
        inner = np.zeros(len(data), bool)  # a digit or sign between two letters
        inner[1:-1] = (kinds[1:-1] == 4) & (kinds[:-2] - 1 < 2) & (kinds[2:] - 1 < 2)
        rows[:, 7] = total(inner) / count
    return result


@dataclass
class ToxicityModel:
    """A learned lexicon, the trees over its features and their calibration; without both labels only a share."""

    lexicon: np.ndarray
    weights: np.ndarray
    share: float
    trees: object = None
    calibration: object = None


def _with_features(docs: DataFrame, lexicon: np.ndarray, weights: np.ndarray, keep: list[str] | None) -> DataFrame:
    def compute(batch: pa.RecordBatch):
        values = text_features(batch.column("text"), lexicon, weights)
        return [pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32), values.ravel())]

    return add_columns(docs, compute, "features array<double>", keep)


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights (log odds) of the words that mark toxic texts, at least four standard errors from no effect."""
    def distinct_words(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in slices(batch.column("text")):
                words, bounds = word_hashes(data, offsets, fold_case=True, separators=NOT_LETTER)
                each = [np.unique(words[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(each).view(np.int64)), pa.array(
                    np.repeat(toxic[first:end], [len(x) for x in each]).astype(np.int64))], names=["word", "toxic"])

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, other = totals[0] or 0, totals[1] - (totals[0] or 0)
    odds = lambda count, of: F.log((count + 0.5) / (F.lit(of) - count + 0.5))
    counts = labelled.select("text", "toxic").mapInArrow(distinct_words, "word bigint, toxic bigint").groupBy("word").agg(
        F.sum("toxic").alias("t"), (F.count("*") - F.sum("toxic")).alias("n"))
    scored = counts.withColumn("weight", odds(F.col("t"), toxic) - odds(F.col("n"), other)).withColumn(
        "sure", F.col("weight") / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("n") + 0.5)))
    rows = scored.where("sure >= 4").orderBy(F.desc("sure"), "word").limit(LEXICON).select("word", "weight").toPandas()
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows["weight"].to_numpy(float)[order]


def train_toxicity_model(labelled: DataFrame, sample: int = 12_000, trees: int = 15, depth: int = 4) -> ToxicityModel:
    """Learns from about ``sample`` distinct texts with a ``toxic`` label of 0 or 1.

    A third of them, unseen by lexicon and trees, calibrates. Without rows of
    both labels every text gets the share of toxic rows (0 without rows).
    """
    rows = bounded_sample(labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()), sample)
    rows = rows.select("text", F.col("toxic").cast("double").alias("toxic")).withColumn("key", F.xxhash64("text"))
    rows = rows.dropDuplicates(["key"]).checkpoint()
    fit, check = rows.where(F.pmod("key", F.lit(3)) > 0), rows.where(F.pmod("key", F.lit(3)) == 0)
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if fit.select("toxic").distinct().count() < 2 or check.select("toxic").distinct().count() < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(share))
    model = ToxicityModel(*learn_lexicon(fit), float(share))
    ready = lambda part: _with_features(part, model.lexicon, model.weights, ["toxic"]).select("toxic", array_to_vector("features").alias("features"))
    model.trees = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, seed=7).fit(ready(fit))
    margins = model.trees.transform(ready(check)).select("toxic", vector_to_array("probability")[1].alias("margin"))
    model.calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin").fit(margins)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a whole text is toxic; a null text counts as empty."""
    if model.trees is None:
        return docs.select(*(docs.columns if keep is None else keep)).withColumn("score", F.lit(model.share))
    kept = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    # The other columns travel in one, so that none clashes with those that the models add.
    rows = _with_features(docs.select(F.struct(*kept).alias("carried"), "text"), model.lexicon, model.weights, ["carried"])
    rows = rows.select("carried", array_to_vector("features").alias("features"))
    rows = model.trees.transform(rows).select("carried", vector_to_array("probability")[1].alias("margin"))
    # The calibrated value, moved a little by the margin so that texts of one step keep their order.
    scored = model.calibration.transform(rows).select("carried", (0.999 * F.col("prediction") + 0.001 * F.col("margin")).alias("score"))
    return scored.select("carried.*", "score")

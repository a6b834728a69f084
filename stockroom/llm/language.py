"""Language identification with unigram piece models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word's likelihood is the sum over all ways to cut it into pieces, computed by a
forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.columns import add_columns, bounded_sample, whole_text
from stockroom.sources.warehouse import stage

CACHED_WORDS = 300_000
TOGETHER = 8192  # words scored at once
_WORD = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (one base64 piece and its rank per line), lower-cased, and all single bytes."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in file if line.strip()}
    return sorted(pieces - {b""} | {bytes([b]) for b in range(256)})


def _prefixes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all beginnings of pieces, and for each the piece it is, or -1."""
    found = {}
    for i, piece in enumerate(pieces):
        key = 0
        for end, byte in enumerate(piece, 1):
            key = (key * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            if end == len(piece):
                found[key] = i
            else:
                found.setdefault(key, -1)
    keys = np.fromiter(found, np.uint64, len(found))
    order = np.argsort(keys)
    return keys[order], np.fromiter(found.values(), np.int64, len(found))[order]


@dataclass
class Cuts:
    """Where pieces occur in some words, ordered by their end: word, places before and after, piece.

    A place is a position between the bytes of a word; places of all words are numbered together.
    """

    first: np.ndarray  # of each word, and the number of places
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: list[slice]  # the cuts that end after 1, 2, ... bytes


@dataclass
class LanguageModel:
    """Piece probabilities (pieces x languages) and the log share of each language."""

    pieces: list[bytes]
    languages: list[str]
    chances: np.ndarray
    prior: np.ndarray
    keys: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)
    cache: dict[str, int] = field(init=False, default_factory=dict)
    scores: np.ndarray = field(init=False)

    def __post_init__(self):
        self.keys, self.found = _prefixes(self.pieces)
        self.scores = np.zeros((CACHED_WORDS, len(self.languages) + 1))

    def cuts(self, words: list[bytes]) -> Cuts:
        """All occurrences of pieces in whole words, found by walking on while some piece begins like that."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
        ends = np.repeat(np.cumsum(lengths), lengths)
        start, key, length, parts = np.arange(len(data)), np.zeros(len(data), np.uint64), 0, []
        while len(start):
            key = key * _BASE + data[start + length]
            length += 1
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            start, key, piece = start[known], key[known], self.found[at[known]]
            parts.append((start[piece >= 0], np.full((piece >= 0).sum(), length), piece[piece >= 0]))
            more = start + length < ends[start]
            start, key = start[more], key[more]
        begin, length, piece = (np.concatenate(x) for x in zip(*parts))
        word = np.repeat(np.arange(len(words)), lengths)[begin]
        first = np.concatenate([[0], np.cumsum(lengths + 1)])
        begin = begin + word
        order = np.lexsort([word, begin + length - first[word]])
        begin, end, piece, word = begin[order], (begin + length)[order], piece[order], word[order]
        steps = np.searchsorted(end - first[word], np.arange(1, lengths.max() + 2))
        return Cuts(first, begin, end, piece, [slice(a, b) for a, b in zip(steps, steps[1:])])

    def forward(self, cuts: Cuts, chances: np.ndarray) -> np.ndarray:
        """Log of the sum over the segmentations up to each place; ``chances`` holds those of each cut, in one column or more."""
        sums = np.zeros((cuts.first[-1], chances.shape[1]))
        for step in cuts.steps:
            end = cuts.end[step]
            new = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
            # Relative to the place before, so that no length of word leaves the range of numbers.
            total = np.add.reduceat(np.exp(sums[cuts.begin[step]] - sums[end - 1]) * chances[step], new)
            sums[end[new]] = sums[end[new] - 1] + np.log(total)
        return sums

    def expected(self, words: list[bytes], language: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece of each language is used (pieces x languages) in words seen ``times`` in one language."""
        used = np.zeros(self.chances.size)
        order = np.argsort([len(w) for w in words], kind="stable")
        for part in (order[i:i + TOGETHER] for i in range(0, len(order), TOGETHER)):
            cuts = self.cuts([words[i] for i in part])
            word = np.searchsorted(cuts.first, cuts.begin, "right") - 1
            cell = cuts.piece * len(self.languages) + language[part][word]
            chance = self.chances.ravel()[cell]
            sums = self.forward(cuts, chance[:, None])[:, 0]
            # The share of a word's likelihood that passes each place, carried back from its end.
            share, uses = np.zeros(len(sums)), np.zeros(len(chance))
            share[cuts.first[1:] - 1] = times[part]
            for step in reversed(cuts.steps):
                begin, end = cuts.begin[step], cuts.end[step]
                uses[step] = share[end] * np.exp(sums[begin] - sums[end]) * chance[step]
                np.add.at(share, begin, uses[step])
            used += np.bincount(cell, uses, len(used))
        return used.reshape(self.chances.shape)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each whole word in each language."""
        scores, data = np.zeros((len(words), len(self.languages))), [b" " + w.encode() for w in words]
        order = np.argsort([len(w) for w in data], kind="stable")
        for part in (order[i:i + TOGETHER] for i in range(0, len(order), TOGETHER)):
            cuts = self.cuts([data[i] for i in part])
            scores[part] = self.forward(cuts, self.chances[cuts.piece])[cuts.first[1:] - 1]
        return scores

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """For each text the summed log likelihood of each language, and in the last column how many words have a letter."""
        words = [_WORD.findall(text.lower()) for text in texts]
        new = set().union(*words).difference(self.cache)
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = set().union(*words)
        if new:
            start, new = len(self.cache), list(new)
            if start + len(new) > len(self.scores):
                self.scores = np.zeros((start + len(new), len(self.languages) + 1))
            lettered = np.array([any(map(str.isalpha, w)) for w in new])
            self.scores[start:start + len(new), :-1] = self.word_scores(new) * lettered[:, None]
            self.scores[start:start + len(new), -1] = lettered
            self.cache.update(zip(new, range(start, start + len(new))))
        return np.array([self.scores[np.fromiter(map(self.cache.__getitem__, w), np.int64, len(w))].sum(0) for w in words])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 where no letter occurs."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        scores = self.text_scores(texts)
        logs = scores[:, :-1] + self.prior
        chance = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
        known = scores[:, -1] > 0
        names = [self.languages[best] if ok else "und" for best, ok in zip(logs.argmax(1), known)]
        return names, np.where(known, chance, 0.0)

    def __getstate__(self):
        return {"pieces": self.pieces, "languages": self.languages, "chances": self.chances, "prior": self.prior}

    def __setstate__(self, state):
        self.__init__(**state)


def _expectation(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Expected uses of every piece in every language, summed over the words where they lie."""
    shared = counts.sparkSession.sparkContext.broadcast(model)  # fixed vocabulary x languages

    def uses(batches):
        for batch in batches:
            if batch.num_rows:
                words = [b" " + w.encode() for w in batch.column("word").to_pylist()]
                used = shared.value.expected(words, batch.column("language").to_numpy(), batch.column("n").to_numpy().astype(float)).ravel()
                cells = np.flatnonzero(used)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(used[cells])], names=["cell", "used"])

    rows = counts.mapInArrow(uses, "cell bigint, used double").groupBy("cell").agg(F.sum("used").alias("used")).toPandas()
    return np.bincount(rows["cell"], rows["used"], model.chances.size).reshape(model.chances.shape)


def train_language_model(labelled: DataFrame, vocabulary: str, sample: int = 8000, rounds: int = 3) -> LanguageModel:
    """Fits piece probabilities to the non-null ``lang`` of labelled texts by expectation maximisation.

    Learns from all words of about ``sample`` documents; ``vocabulary`` is a rank
    file. Without a labelled text the model knows no language and answers ``und``.
    """
    rows = bounded_sample(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()), sample)
    words = stage(rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
                  .groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    shares = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}  # a row a language
    languages, pieces = sorted(shares), read_pieces(vocabulary)
    prior = np.log(np.array([shares[x] for x in languages]) / max(sum(shares.values()), 1))
    model = LanguageModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / len(pieces)), prior)
    counts = words.select((F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"), "word", "n") if languages else words
    for _ in range(rounds if languages else 0):
        used = _expectation(counts, model) + 0.01
        model.chances = used / used.sum(0)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) from each whole text alone.

    A null text, or one without a letter, gets ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed vocabulary x languages

    def compute(batch: pa.RecordBatch):
        names, scores = shared.value.predict(whole_text(batch))
        return pa.array(names, pa.string()), pa.array(scores, pa.float64())

    return add_columns(docs, compute, "lang_pred string, score double", keep)

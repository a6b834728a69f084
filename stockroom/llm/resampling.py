"""Importance resampling: drawing the documents whose words are distributed like a target corpus.

A document's features are its runs of words, hashed into buckets by CRC-32. How
much more often the target uses a bucket than the documents do is the bucket's
gain; the gains of its features are a document's weight. Noise of fixed seed on
the weights makes taking the highest scores a weighted draw without replacement.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stockroom.llm.columns import add_columns
from stockroom.llm.words import NOT_LETTER, slices, span_hashes, word_bounds, word_hashes
from stockroom.sources.warehouse import stage

LONGEST_COLUMNS = 64  # bytes; the few longer features are not worth a matrix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """The CRC-32 of each single byte, before the final inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def feature_crcs(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes from each ``first`` to before its ``last``.

    Features of one length form a matrix of bytes, whose columns update the
    sums of all its rows at once.
    """
    sums, lengths = np.zeros(len(first), np.uint32), last - first
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        length = int(lengths[group[0]])
        if length > LONGEST_COLUMNS:
            sums[group] = [zlib.crc32(data[a:a + length].tobytes()) for a in first[group]]
            continue
        matrix = data[first[group][:, None] + np.arange(length)]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        sums[group] = ~crc
    return sums


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of whole texts, the text it belongs to, and the words of each text."""
    found, owners, counts = [], [], []
    for begin, _, data, offsets in slices(texts):
        data = _LOWER[data]
        first, last, bounds = word_bounds(data, offsets, NOT_LETTER)
        words, _ = word_hashes(data, offsets, separators=NOT_LETTER)
        counts.append(np.diff(bounds))
        owner = np.repeat(np.arange(len(offsets) - 1), counts[-1])
        if longest > 1:  # with one space between words, a run of words is one stretch of bytes
            sizes = last - first + 1
            ends = np.cumsum(sizes)
            data = np.append(data, np.uint8(32))[np.repeat(first - (ends - sizes), sizes) + np.arange(sizes.sum())]
            data[ends - 1] = 32
            first, last = ends - sizes, ends - 1
        for length in range(1, longest + 1):
            starts = np.flatnonzero(owner[:max(len(owner) - length + 1, 0)] == owner[length - 1:])
            names = span_hashes(words, starts, starts + length) if length > 1 else words
            _, sample, which = np.unique(names, return_index=True, return_inverse=True)
            crcs = feature_crcs(data, first[starts[sample]], last[starts[sample] + length - 1])
            found.append((crcs % np.uint32(buckets)).astype(np.int64)[which])
            owners.append(begin + owner[starts])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *owners]), np.concatenate([none, *counts])


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket that has any."""
    def count(batches):
        for batch in batches:
            found = np.bincount(feature_buckets(batch.column(0), longest, buckets)[0], minlength=buckets)
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    return docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to use each bucket, rounded down."""
    rows = bucket_counts(docs, longest, buckets).withColumn("side", F.lit(0)).unionByName(
        bucket_counts(target, longest, buckets).withColumn("side", F.lit(1))).toPandas()  # at most two rows a bucket
    s, t = (np.bincount(rows["bucket"][rows["side"] == side], rows["n"][rows["side"] == side], buckets) for side in (0, 1))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """For every row: ``doc_id, n_features, weight, score, rank``.

    Of the texts with at least ``least_words`` words, ``percent`` of a hundred
    are drawn: those of highest score, ties by smaller doc_id, ranked from 1.
    The others have no rank. Features are runs of 1 to ``longest`` words
    (letters and digits, A to Z lower-cased). A null or empty text has none and
    weight 0. Rows without a doc_id have no score and are never drawn; rows that
    repeat a doc_id count each. With an empty target, or no documents, all goes
    by the same formula with counts of 0.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, longest, buckets))  # a number a bucket

    def weigh(batch: pa.RecordBatch) -> list[pa.Array]:
        found, owner, words = feature_buckets(batch.column("text"), longest, buckets)
        sums = np.zeros(batch.num_rows, np.int64)
        np.add.at(sums, owner, gains.value[found])
        return [pa.array(words), pa.array(np.bincount(owner, minlength=batch.num_rows)), pa.array(sums)]

    weighed = add_columns(docs, weigh, "n_words bigint, n_features bigint, weight bigint", ["doc_id"])
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn(
        "able", (F.col("n_words") >= least_words) & F.col("score").isNotNull())
    # A sorted, written table: a row's place is its place in its file plus the rows of the files before.
    placed = stage(scored.orderBy(F.desc("able"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "scores")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("able").alias("able"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))  # a row for each task of the sort
    draws = (sizes.agg(F.sum("able")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(before), part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= draws, rank).alias("rank"))

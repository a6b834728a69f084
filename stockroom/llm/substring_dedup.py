"""Removal of passages that an earlier document already has.

Every window of words is named by the smallest hash among the shorter runs
inside it, so equal windows of any two documents have one name. Stretches of a
document whose windows share a name are its segments. Segments whose name
occurs in several documents are dealt by it into shards; each shard holds its
distinct segments in a compressed full-text index, and backward search reports
the windows that occur more than once. Their full hashes then tell the first
document of each. A name with very many segments is cut into blocks that go to
different shards; the first document of its windows is the first over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stockroom.llm.columns import add_columns, whole_text
from stockroom.llm.fm_index import FMIndex, repeated_windows
from stockroom.llm.words import run_hashes, slices, span_hashes, word_hashes
from stockroom.sources.warehouse import stage

WINDOW = 50  # words
RUN = 25  # words of the runs that name a window
SHARD_SEGMENTS = 20_000  # distinct segments per shard, on average
BLOCK_SEGMENTS = 2_000  # segments of one name that stay together, on average


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Minimum of ``count`` consecutive values from each place on."""
    width = 1
    while 2 * width <= count:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = count - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def _segments(batch: pa.RecordBatch) -> list[pa.Array]:
    """For each text its segments: name, content hash, first word and number of windows."""
    rows, ends = [], [0]
    for _, _, data, offsets in slices(batch.column("text")):
        words, bounds = word_hashes(data, offsets)
        count = len(words) - WINDOW + 1
        if count <= 0:
            ends += [ends[-1]] * (len(offsets) - 1)
            continue
        names = _smallest(run_hashes(words, RUN), WINDOW - RUN + 1)
        owner = np.searchsorted(bounds, np.arange(len(words)), "right")
        inside = owner[:count] == owner[WINDOW - 1:]
        new = inside.copy()
        new[1:] &= (names[1:] != names[:-1]) | ~inside[:-1]
        start = np.flatnonzero(new)
        stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        content = span_hashes(words, start, stop + WINDOW - 1)
        rows.append(np.stack([names[start].view(np.int64), content.view(np.int64), start - bounds[owner[start] - 1], stop - start]))
        ends += (ends[-1] + np.searchsorted(start, bounds[1:])).tolist()
    table = np.concatenate([np.zeros((4, 0), np.int64), *rows], 1)
    segments = pa.StructArray.from_arrays([pa.array(table[0]), pa.array(table[1]), pa.array(table[2].astype(np.int32)),
                                           pa.array(table[3].astype(np.int32))], ["name", "content", "start", "windows"])
    return [pa.ListArray.from_arrays(np.array(ends, np.int32), segments)]


def _segment_words(batch: pa.RecordBatch) -> list[pa.Array]:
    """The word hashes of the segments that a text is asked for."""
    result = []
    for first, end, data, offsets in slices(batch.column("text")):
        words, bounds = word_hashes(data, offsets)
        for wanted, begin in zip(batch.column("wanted").slice(first, end - first).to_pylist(), bounds.tolist()):
            result.append([{"name": s["name"], "content": s["content"], "block": s["block"], "words": words[
                begin + s["start"]:begin + s["start"] + s["windows"] + WINDOW - 1].tobytes()} for s in wanted])
    return [pa.array(result, pa.list_(pa.struct([("name", pa.int64()), ("content", pa.int64()), ("block", pa.int64()), ("words", pa.binary())])))]


def _first_documents(batches):
    """For one shard: runs of windows of each segment and the first document that has them.

    Windows of a name in several blocks (numbered from 1) come one by one, with their full hash.
    """
    tables = [b for b in batches if b.num_rows]
    if not tables:
        return
    shard = pa.Table.from_batches(tables)
    names, contents, blocks, first = (shard[c].to_numpy() for c in ("name", "content", "block", "first"))
    parts = [np.frombuffer(w, np.uint64) for w in shard["words"].to_pylist()]
    words = np.concatenate([x for part in parts for x in (part, np.zeros(1, np.uint64))])
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = ends - np.array([len(p) for p in parts])
    codes = (words % np.uint64(15) + np.uint64(1)).astype(np.uint8)
    codes[ends] = 0
    repeated = repeated_windows(FMIndex(codes), codes, starts, ends, WINDOW)

    # The exact check: equal full hashes, and the smallest doc_id among their segments.
    owner = np.repeat(np.arange(len(parts)), ends - starts + 1)
    earliest = first[owner]
    places = np.flatnonzero(repeated)
    _, group = np.unique(span_hashes(words, places, places + WINDOW), return_inverse=True)
    least = np.full(group.max() + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, group, first[owner[places]])
    earliest[places] = least[group]

    window = np.arange(len(words)) <= ends[owner] - WINDOW
    change = window.copy()
    change[1:] &= (earliest[1:] != earliest[:-1]) | (owner[1:] != owner[:-1]) | (blocks[owner[1:]] > 0)
    begin = np.flatnonzero(change)
    stop = np.minimum(np.append(begin[1:], len(words)), ends[owner[begin]] - WINDOW + 1)
    block = blocks[owner[begin]]
    hashes = np.where(block > 0, span_hashes(words, begin, begin + WINDOW).view(np.int64), 0)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
        names[owner[begin]], contents[owner[begin]], begin - starts[owner[begin]], stop - starts[owner[begin]], earliest[begin],
        block, hashes)], names=["name", "content", "low", "high", "earliest", "block", "hash"])


def _across_blocks(windows: DataFrame) -> DataFrame:
    """Runs of windows, as from one shard, with the first document over all blocks of their name.

    Blocks are compared by one row for each window they hold, so a window in very many segments does not meet in one task.
    """
    own = windows.groupBy("name", "block", "hash").agg(F.min("earliest").alias("own"))
    least = own.groupBy("name", "hash").agg(F.min("own").alias("earliest"))
    found = windows.drop("earliest").join(own.drop("own").join(least, ["name", "hash"]), ["name", "block", "hash"])
    place = F.row_number().over(Window.partitionBy("name", "content", "earliest").orderBy("low"))
    return (found.withColumn("run", F.col("low") - place).groupBy("name", "content", "earliest", "run")
            .agg(F.min("low").alias("low"), F.max("high").alias("high")).select("name", "content", "low", "high", "earliest"))


def _shards(known: DataFrame, shared: DataFrame) -> DataFrame:
    """The distinct segments with their words and first document, dealt by name and block."""
    block = F.expr("if(blocks > 1, pmod(content, blocks) + 1, 0)").alias("block")
    distinct = shared.groupBy("name", "content", "blocks").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    wanted = distinct.select("name", "content", block, "at.*").groupBy("doc_id").agg(
        F.collect_list(F.struct("name", "content", "block", "start", "windows")).alias("wanted"), F.count("*").alias("n"))
    wanted = stage(wanted, "wanted")
    shards = (wanted.agg(F.sum("n")).first()[0] or 0) // SHARD_SEGMENTS + 1
    texts = known.join(wanted.select("doc_id", "wanted"), "doc_id").dropDuplicates(["doc_id"])
    return _with_words(texts).repartition(shards, "name", "block")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the words of each document, from and to (exclusive), covered by a window that also starts in a document with a smaller doc_id."""
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    segments = stage(add_columns(known, _segments, "segments array<struct<name:bigint,content:bigint,start:int,windows:int>>", ["doc_id"])
                     .select("doc_id", F.inline("segments")), "segments")
    names = segments.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    shared = stage(segments.join(names.select("name", F.expr(f"n div {BLOCK_SEGMENTS} + 1").alias("blocks")), "name"), "shared")
    found = stage(_shards(known, shared).mapInArrow(
        _first_documents, "name bigint, content bigint, low bigint, high bigint, earliest bigint, block bigint, hash bigint"), "runs")
    runs = found.where("block = 0").drop("block", "hash").unionByName(_across_blocks(found.where("block > 0")))
    covered = shared.join(runs, ["name", "content"]).where("earliest < doc_id").select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + WINDOW - 1).alias("high"))
    return covered.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def _with_words(texts: DataFrame) -> DataFrame:
    kept = texts.select("doc_id", "text", "wanted")
    found = add_columns(kept, _segment_words, "found array<struct<name:bigint,content:bigint,block:bigint,words:binary>>", ["doc_id", "wanted"])
    return found.select(F.col("doc_id").alias("first"), F.inline("found"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id, n_words, n_removed, kept_text``.

    Words are runs of anything but ASCII white space. A word goes if some
    50 consecutive words around it also start in a document with a smaller
    doc_id, judged on the texts as given. The words that stay are joined by one
    space. Null and blank texts have no words; rows without a doc_id are left
    as they are and count for no other; rows that repeat a doc_id must repeat its text.
    """
    def remove(batch: pa.RecordBatch):
        counts, removed, texts = [], [], []
        for text, spans in zip(whole_text(batch), batch.column("spans").to_pylist()):
            words, gone = text.encode().split(), 0
            counts.append(len(words))
            if spans:
                kept, at = [], 0
                for span in sorted(spans, key=lambda s: s["low"]):
                    kept += words[at:span["low"]]
                    gone += max(0, span["high"] - max(at, span["low"]))
                    at = max(at, span["high"])
                words = kept + words[at:]
            removed.append(gone)
            texts.append(b" ".join(words).decode())
        return pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())

    spans = stage(repeated_passages(docs), "spans")
    rows = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return add_columns(rows.select("doc_id", "text", "spans"), remove, "n_words bigint, n_removed bigint, kept_text string", ["doc_id", "spans"]).drop("spans")

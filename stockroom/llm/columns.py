"""Adding computed columns to a table of documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from stockroom.llm.words import text_buffer

ID_BITS = 1 << 24  # for the ids of a join that are looked up before texts are shuffled
PIECE_BYTES = 256 << 10  # text handed to a function at once; one longer text goes alone


def _pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    if batch.num_rows == 0:
        return
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = start + 1
        while end < batch.num_rows and offsets[end + 1] - offsets[start] <= PIECE_BYTES:
            end += 1
        yield batch.slice(start, end - start)
        start = end


def add_columns(docs: DataFrame, compute: Callable[[pa.RecordBatch], Iterable], fields: str,
                keep: Iterable[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the columns that ``compute`` returns for each piece of a batch.

    ``fields`` declares them in DDL. ``keep`` names the columns to carry over
    (default: all); a carried column with the name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, text):
                yield pa.RecordBatch.from_arrays([piece.column(c) for c in kept] + [
                    x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece)], names=schema.names)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def whole_text(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def among(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``_maybe``: False where ``ids`` certainly lacks the row's ``key``.

    A join with the rows left then shuffles few texts instead of all. The hashed ids
    are sent to every task as bits, in at most 262,144 words, whatever their number.
    """
    place = F.pmod(F.xxhash64(key), F.lit(ID_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    words = ids.select(word.alias("_word"), F.expr("1L").alias("_one"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", "_one", "_bit")).alias("_bits"))
    held = docs.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return held.withColumn("_maybe", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).select(*docs.columns, "_maybe")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by the CRC of their id; models never learn from these or from a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows, or all of fewer, chosen by a hash of ``key``: the same rows on every run."""
    share = size / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))

"""Previous and next rows within a key, without putting a whole key in one task.

A plain window over ``partitionBy(key)`` sorts every row of a key in one
task, so a key holding a large share of the rows makes one long task. Here
rows are split into chunks (by default the UTC day of the ordering column):
neighbours are found inside each (key, chunk), and a chunk's first row takes
its predecessor from the last row of the key's previous chunk. The bridge
table has one row per (key, chunk), and its window runs over the chunks of
one key, which the chunk span bounds (for days: the number of distinct days).
Keys must not be NULL and ``order`` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(order: str) -> Column:
    """The UTC day (days since epoch) of a timestamp column."""
    return F.floor(F.unix_micros(F.col(order)) / F.lit(86_400_000_000)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "_prev_",
                  chunk: Column | None = None) -> DataFrame:
    """Add ``prefix + c`` for each column: its value in the previous row of the key by ``order``.

    Also adds ``prefix + order``, which is NULL exactly for a key's first row.
    """
    keys = list(keys)
    fields = [order, *cols]
    chunked = df.withColumn("_chunk", chunk if chunk is not None else day_chunk(order))
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    rows = chunked.withColumn("_p", F.lag(packed).over(inside))
    last = chunked.groupBy(*keys, "_chunk").agg(F.max(packed).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    bridge = last.select(*keys, "_chunk", F.lag("_last").over(across).alias("_bridge"))
    joined = rows.join(bridge, [*keys, "_chunk"], "left")
    prev = F.coalesce(F.col("_p"), F.col("_bridge"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in fields])


def with_next(df: DataFrame, keys: Sequence[str], order: str, out: str, chunk: Column | None = None) -> DataFrame:
    """Add ``out``: the ``order`` value of the next row of the key, NULL for the last row."""
    keys = list(keys)
    chunked = df.withColumn("_chunk", chunk if chunk is not None else day_chunk(order))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    rows = chunked.withColumn("_n", F.lead(F.col(order)).over(inside))
    first = chunked.groupBy(*keys, "_chunk").agg(F.min(order).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    bridge = first.select(*keys, "_chunk", F.lead("_first").over(across).alias("_bridge"))
    joined = rows.join(bridge, [*keys, "_chunk"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_n"), F.col("_bridge")).alias(out))

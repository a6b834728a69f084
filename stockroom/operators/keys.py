"""Surrogate keys: distinct consecutive BIGINTs assigned without a global sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are spread over this many hash buckets; each bucket is numbered on its
# own and offset by the sizes of the buckets before it. A task takes as many
# buckets as its share of the shuffle holds, so tasks stay level as rows grow; of
# 500 billion rows, a bucket holds two million. Changing it renumbers new rows, so
# it is fixed.
KEY_BUCKETS = 1 << 18


def number_rows(df: DataFrame, order: Sequence[str], out: str, start: int | Column = 0,
                within: Sequence[str] | None = None) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... over the rows, in a deterministic order.

    ``order`` must identify a row (the business key and version time do). The
    numbering depends only on the rows, not on how they are partitioned, so a
    rerun over the same rows gives the same numbers. Work is spread over
    ``KEY_BUCKETS`` buckets; the table of bucket offsets has at most that many
    rows and is broadcast. ``within`` names columns without NULLs that divide the
    rows into few buckets already; the result is then partitioned and sorted by them.
    """
    buckets = ["_bucket"] if within is None else list(within)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(KEY_BUCKETS)).cast("int")
    with_bucket = df.withColumn("_bucket", bucket) if within is None else df
    sizes = with_bucket.groupBy(*buckets).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *buckets,
        (F.sum("_n").over(Window.orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    place = F.row_number().over(Window.partitionBy(*buckets).orderBy(*[F.col(c) for c in order]))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        with_bucket.withColumn("_rn", place)
        .join(F.broadcast(offsets), buckets)
        .withColumn(out, (start_col + F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest surrogate key in use, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0

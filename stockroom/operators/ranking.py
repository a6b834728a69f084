"""Distributed ranking: for each row, how many rows have a smaller value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.sources.warehouse import stage


def count_smaller(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` is strictly smaller (NULLs are not ranked).

    Rows are range-partitioned by the value, so equal values share a partition
    and partitions are ordered; the placement is staged so it stays fixed. Each
    row's count is its partition's offset (rows in earlier partitions) plus its
    rank inside the partition. No step puts all rows in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(df.repartitionByRange(n, F.col(value)).withColumn("_part", F.spark_partition_id()), "rank")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, broadcast.
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    inner = F.rank().over(Window.partitionBy("_part").orderBy(F.col(value))) - 1
    return (placed.withColumn("_inner", inner).join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_inner")).cast("long"))
            .drop("_part", "_inner", "_offset"))


def count_greater(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` is strictly greater."""
    negated = df.withColumn("_neg", -F.col(value))
    return count_smaller(negated, "_neg", out, partitions).drop("_neg")

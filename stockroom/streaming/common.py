"""Stream sources, idempotent batch logs and a runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.latest import latest_per_key


def file_stream(spark: SparkSession, folder: str, pattern: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose name, or whose own folder's name, matches ``pattern``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table: ``<name>.parquet``, a file or a folder of files, and later files named ``<name>-*.parquet``."""
    pattern = f"{name}{{,-*}}.parquet"
    schema = spark.read.parquet(f"{tables_dir}/{pattern}").schema
    return file_stream(spark, tables_dir, pattern, schema, max_files_per_trigger)


class BatchLog:
    """A table written one micro-batch at a time, each batch in its own partition ``_batch``.

    Writing a batch replaces only that batch's partition, so a replayed batch
    is written once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(self.path))

    def read(self, schema: str | None = None) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], f"{schema}, _batch long")

    def latest(self, keys: list[str], schema: str | None = None, order: list[Column] | None = None) -> DataFrame:
        """The last written row per key (later batches supersede earlier ones)."""
        log = self.read(schema)
        return latest_per_key(log, keys, order or [F.col("_batch")]).drop("_batch")


def run(query_builder: Callable[[], StreamingQuery]) -> None:
    """Start a query built with an available-now trigger and wait until it has processed everything."""
    query = query_builder()
    query.awaitTermination()
    if query.exception():
        raise query.exception()

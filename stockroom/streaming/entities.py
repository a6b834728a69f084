"""Streaming jobs that maintain tables: the bronze sales table from the feed and the
type-2 customer dimension from the customer change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.history import merge_history
from stockroom.plans import params
from stockroom.plans.dimensions import CUSTOMER
from stockroom.plans.ingest import BRONZE_SALES_COLUMNS, bronze_sales, read_bronze_sales
from stockroom.plans.silver import clean_customers
from stockroom.session import new_folder
from stockroom.sources.bronze import BronzeTable
from stockroom.sources.feed import feed_to_bronze
from stockroom.sources.tables import read_raw
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming.common import BatchLog, run, table_stream


def stream_feed_to_bronze(spark: SparkSession, feed_stream: DataFrame, table: BronzeTable, checkpoint: str) -> None:
    """Append every delivered feed line to bronze sales, each micro-batch as one load.

    The load id is the batch id, and a load is written by replacing its own
    folder, so a batch replayed after a restart lands once. A load counts once
    it is recorded; recording it again changes nothing.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id:012d}"
        table.write_load(feed_to_bronze(batch), name)
        table.record(table.spark.createDataFrame([(name, name)], "load string, name string"))

    run(lambda: feed_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start())


def bronze_sales_stream_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sales feed into the bronze sales table; return the whole table."""
    wh = Warehouse(spark, work or new_folder(spark, "stream-bronze"))
    table = bronze_sales(spark, wh, read_raw(spark, tables_dir, "sales_raw"))
    stream_feed_to_bronze(spark, table_stream(spark, tables_dir, "sales_feed", max_files_per_trigger), table,
                          f"{wh.root}/_checkpoints/feed")
    return read_bronze_sales(table).select(*BRONZE_SALES_COLUMNS)


DIM_COLUMNS = [CUSTOMER.key_col, CUSTOMER.key, *CUSTOMER.tracked, "effective_from", "effective_to", "current_flag"]
DIM_SCHEMA = ("customer_key bigint, customer_id string, name string, email string, phone string, country string, "
              "is_active boolean, effective_from timestamp, effective_to timestamp, current_flag boolean")


class CustomerDimensionStream:
    """Maintains the customer dimension from the customer change stream.

    Each micro-batch appends its valid raw rows to a delivery log, then merges
    the full history of the customers it touched into the dimension as a
    monthly load would. Every batch writes a new version of the dimension
    (``versions/_batch=<id>``), so a replayed batch rewrites its own version
    from the same previous one, and readers see the latest complete version.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=params.AS_OF):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.deliveries = BatchLog(spark, f"{self.root}/deliveries")
        self.versions = BatchLog(spark, f"{self.root}/versions")

    def _dimension_before(self, batch_id: int) -> DataFrame:
        versions = self.versions.read(DIM_SCHEMA).where(F.col("_batch") < batch_id)
        last = versions.agg(F.max("_batch")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], DIM_SCHEMA)
        return versions.where(F.col("_batch") == last).select(*DIM_COLUMNS)

    def start(self, stream: DataFrame) -> None:
        def merge(batch: DataFrame, batch_id: int) -> None:
            rows = batch.where(F.col("_corrupt_record").isNull() & F.col("customer_id").isNotNull())
            self.deliveries.write(rows, batch_id)
            touched = rows.select(CUSTOMER.key).distinct()
            seen = self.deliveries.read().where(F.col("_batch") <= batch_id).drop("_batch")
            history = clean_customers(seen.join(touched, CUSTOMER.key, "left_semi"))
            merged = merge_history(self._dimension_before(batch_id), history, CUSTOMER.key,
                                   list(CUSTOMER.tracked), CUSTOMER.key_col, self.as_of, touched=touched)
            self.versions.write(merged.select(*DIM_COLUMNS), batch_id)

        run(lambda: stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start())

    def current(self) -> DataFrame:
        versions = self.versions.read(DIM_SCHEMA)
        last = versions.agg(F.max("_batch")).first()[0]
        return versions.where(F.col("_batch") == F.lit(last)).select(*DIM_COLUMNS)


def customer_scd2_stream_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the customer dimension stream over the customer table; return the dimension."""
    job = CustomerDimensionStream(spark, work or new_folder(spark, "stream-customers"))
    job.start(table_stream(spark, tables_dir, "customers_raw", max_files_per_trigger))
    return job.current()

"""The sales fact kept current from a stream of sales deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import params
from stockroom.plans.dimensions import CUSTOMER, PRICING, PRODUCT
from stockroom.plans.facts import FACT_COLUMNS, build_dimensions, fact_rows_at_current, replace_in_fact, with_sale_keys
from stockroom.plans.silver import SALES_COLUMNS, judge_sales
from stockroom.schemas import SALES_RAW
from stockroom.session import new_folder
from stockroom.sources.feed import feed_to_bronze
from stockroom.sources.warehouse import Warehouse, stage
from stockroom.streaming.common import run, table_stream
from stockroom.streaming.sales import latest_sale_state


def upsert_fact_from_stream(deliveries: DataFrame, wh: Warehouse, created_ts=params.AS_OF) -> None:
    """Inserts, updates or removes the fact rows of every sale that the stream of bronze sales rows touches.

    The state store holds the delivery of each sale that counts, whichever
    batch it came in, so neither order nor batches matter. A sale whose counting
    delivery is invalid has no fact row. Members take their current version.
    Only days that the sales of a batch are or were on are rewritten. A batch
    that runs again after a stop finds its own rows and keeps their keys.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        folder = new_folder(wh.spark, "sales")
        batch.write.parquet(folder)  # the state is read once
        # A stream's own session has no adaptive execution, without which each task would write a file a day.
        latest = wh.spark.read.parquet(folder)
        valid = judge_sales(latest).where(~F.col("_removed") & F.col("_reason").isNull()).select(*SALES_COLUMNS)
        rows = fact_rows_at_current(valid, *[wh.read(t) for t in (
            CUSTOMER.table, PRODUCT.table, PRICING.table, "gold.dim_billing", "gold.dim_date")], created_ts)
        if wh.exists("gold.fact_sales"):
            replace_in_fact(wh, wh.read("gold.fact_sales"), rows, created_ts, latest.select("sale_id"))
        else:
            wh.overwrite(with_sale_keys(stage(rows, "fact")), "gold.fact_sales")

    run(lambda: latest_sale_state(deliveries).writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", f"{wh.root}/_checkpoints/fact_sales").trigger(availableNow=True).start())


def fact_sales_stream_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the bronze sales and the later sales files into the fact; returns the fact.

    The dimensions are built first, from the raw tables.
    """
    wh = Warehouse(spark, work or new_folder(spark, "stream-fact"))
    if not wh.exists("gold.dim_date"):
        build_dimensions(spark, tables_dir, wh)
    columns = SALES_RAW.columns
    delivered = table_stream(spark, tables_dir, "sales_raw", max_files_per_trigger).select(*columns)
    files = feed_to_bronze(table_stream(spark, tables_dir, "sales_feed_batches", max_files_per_trigger)).select(*columns)
    upsert_fact_from_stream(delivered.unionByName(files), wh)
    return wh.read("gold.fact_sales").select(*FACT_COLUMNS)

"""Changes of the clean sales, exported for copies that follow without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.changes import row_changes
from stockroom.plans.ingest import bronze_sales, read_bronze_sales
from stockroom.plans.silver import SALES_COLUMNS, _warehouse, clean_sales, write_silver_sales
from stockroom.sources.bronze import BronzeTable, load_id
from stockroom.sources.feed import feed_to_bronze
from stockroom.sources.tables import read_raw
from stockroom.sources.warehouse import Warehouse, stage

EXPORTED = [c for c in SALES_COLUMNS if not c.startswith("_")]


def deliver_and_export(wh: Warehouse, run: str, delivered: DataFrame) -> DataFrame:
    """Append bronze sales rows, bring silver.sales up to date and export what changed in it; return the export.

    Only delivered sales are cleaned again, and only the days they are or were
    on are rewritten. The export, one folder per ``run`` under
    exports.sales_changes, is complete before silver changes. So a run that was
    stopped can be repeated under its name without losing a change. The same
    rows under another name export nothing.
    """
    spark, load = wh.spark, load_id(run)
    named = spark.createDataFrame([(load, run)], "load string, name string")
    bronze = BronzeTable(spark, wh.path("bronze.sales_raw"))
    bronze.write_load(delivered, load)
    bronze.record(named)
    ids = stage(delivered.where("_corrupt_record is null and sale_id is not null").select("sale_id").distinct(), "delivered")
    stored = wh.read("silver.sales").select(*SALES_COLUMNS)
    fresh = stage(clean_sales(read_bronze_sales(bronze).join(ids, "sale_id", "left_semi")), "fresh")

    exports = BronzeTable(spark, wh.path("exports.sales_changes"))
    folder = f"{exports.path}/load={load}"
    if exports.completed().where(F.col("load") == load).isEmpty():
        old = stored.join(ids, "sale_id", "left_semi")
        # Written as a folder of its own, so that a run without changes leaves an empty table, too.
        row_changes(old.select(*EXPORTED), fresh.select(*EXPORTED), "sale_id").write.mode("overwrite").parquet(folder)
        exports.record(named)

    days = stage(stored.join(ids, "sale_id", "left_semi").select("sale_date").unionByName(fresh.select("sale_date")).distinct(), "days")
    others = stored.join(days, "sale_date", "left_semi").join(ids, "sale_id", "left_anti").select(*SALES_COLUMNS)
    wh.replace_partitions(others.unionByName(fresh), "silver.sales", "sale_date", days)
    return spark.read.parquet(folder)


def sales_change_export_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean the sales delivered so far, then deliver both sales feeds and return the changes they make."""
    wh = _warehouse(spark, warehouse_root)
    raw = read_raw(spark, tables_dir, "sales_raw")
    bronze_sales(spark, wh, raw)
    write_silver_sales(spark, raw, wh)
    feeds = [feed_to_bronze(read_raw(spark, tables_dir, name)) for name in ("sales_feed", "sales_feed_batches")]
    return deliver_and_export(wh, "sales feeds", feeds[0].unionByName(feeds[1])).select("change_type", *EXPORTED)


# Changes of the clean sales, given views ``old_sales`` and ``new_sales`` of both states.
SALES_CHANGES_SQL = f"""
WITH gone AS (SELECT {', '.join(EXPORTED)} FROM old_sales EXCEPT SELECT {', '.join(EXPORTED)} FROM new_sales),
come AS (SELECT {', '.join(EXPORTED)} FROM new_sales EXCEPT SELECT {', '.join(EXPORTED)} FROM old_sales)
SELECT CASE WHEN sale_id IN (SELECT sale_id FROM come) THEN 'update_before' ELSE 'delete' END AS change_type, * FROM gone
UNION ALL
SELECT CASE WHEN sale_id IN (SELECT sale_id FROM gone) THEN 'update_after' ELSE 'insert' END, * FROM come
"""

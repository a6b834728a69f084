"""Streams give the batch result whatever the batching, and survive a restart."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom.operators.history import merge_history
from stockroom.plans import dimensions, reports, silver
from stockroom.plans.inputs import Inputs
from stockroom.schemas import SALES_RAW
from stockroom.sources.tables import read_raw, table_path
from stockroom.streaming import entities, sales
from tests.conftest import assert_same_rows, rows_of_spark


def split_by_delivery(src_root, dst, name, parts, order="_ingest_ts"):
    """Copy a raw table into ``parts`` files in delivery order, as files landing one after another."""
    table = pq.read_table(table_path(src_root, name)).sort_by(order)
    os.makedirs(dst, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(dst, f"{name}-{i:03d}.parquet"))
        os.utime(os.path.join(dst, f"{name}-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def landed(small_dir, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("landed"))
    split_by_delivery(small_dir, dst, "sales_raw", 5)
    split_by_delivery(small_dir, dst, "customers_raw", 4)
    return dst


def test_silver_stream_in_batches_equals_batch_cleaning(spark, small_dir, landed, tmp_path):
    out = sales.silver_sales_stream_job(spark, landed, str(tmp_path), max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(out), rows_of_spark(silver.clean_sales(read_raw(spark, small_dir, "sales_raw"))))
    job = sales.SilverSalesStream(spark, str(tmp_path))
    assert_same_rows(rows_of_spark(job.rejects()),
                     rows_of_spark(silver.sales_rejects(read_raw(spark, small_dir, "sales_raw"))))


def test_restart_continues_without_loss(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    split_by_delivery(small_dir, str(tmp_path / "all"), "sales_raw", 4)
    os.makedirs(src)
    files = sorted(os.listdir(tmp_path / "all"))
    for f in files[:2]:
        os.link(tmp_path / "all" / f, os.path.join(src, f))
    work = str(tmp_path / "work")
    sales.hourly_ingest_monitor_job(spark, src, work, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(tmp_path / "all" / f, os.path.join(src, f))
    restarted = sales.hourly_ingest_monitor_job(spark, src, work, max_files_per_trigger=1)
    again = sales.hourly_ingest_monitor_job(spark, src, work)
    once = sales.hourly_ingest_monitor_job(spark, small_dir, str(tmp_path / "once"))
    assert_same_rows(rows_of_spark(restarted), rows_of_spark(once))
    assert_same_rows(rows_of_spark(again), rows_of_spark(once))
    assert once.agg(F.sum("row_count")).first()[0] == read_raw(spark, small_dir, "sales_raw").count()


def test_late_cutoff_alerts_and_dq_do_not_depend_on_batching(spark, small_dir, landed, tmp_path):
    raw = read_raw(spark, small_dir, "sales_raw")
    kept = raw.where(~sales.too_late())
    expected = reports.daily_revenue(silver.clean_sales(kept))
    got = sales.daily_revenue_late_cutoff_job(spark, landed, str(tmp_path / "late"), max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    alerts = sales.new_sale_alerts_job(spark, landed, str(tmp_path / "alerts"), max_files_per_trigger=1)
    firsts = raw.where(F.col("_corrupt_record").isNull() & F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.min("_ingest_ts").alias("t"))
    assert_same_rows(rows_of_spark(alerts.select("sale_id", "first_ingest_ts")), rows_of_spark(firsts))
    a = sales.dq_monitor_job(spark, landed, str(tmp_path / "dq1"), max_files_per_trigger=1)
    b = sales.dq_monitor_job(spark, small_dir, str(tmp_path / "dq2"))
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    total = a.agg(F.sum("redelivered")).first()[0]
    records = raw.where(F.col("_corrupt_record").isNull() & F.col("sale_id").isNotNull())
    assert total == records.count() - records.select("sale_id").distinct().count()


def test_a_sale_is_announced_once_from_its_first_delivery(spark, tmp_path):
    def land(name, *rows):
        columns = "sale_id string, day string, customer_id string, product_id string, quantity int, channel string, _corrupt_record string"
        spark.createDataFrame([(*row, "P1", 1, "web", None) for row in rows], columns).coalesce(1).select(
            "*", F.to_timestamp("day").alias("_ingest_ts")).write.parquet(str(tmp_path / name))

    work = str(tmp_path / "work")
    land("sales_raw.parquet", ("S1", "2024-01-02", "C3"), ("S1", "2024-01-01", "C2"), ("S1", "2024-01-01", "C1"))
    assert [(r.sale_id, r.customer_id) for r in sales.new_sale_alerts_job(spark, str(tmp_path), work).collect()] == [("S1", "C2")]
    land("sales_raw-2.parquet", ("S1", "2024-01-03", "C4"), ("S2", "2024-01-03", "C5"))
    again = sales.new_sale_alerts_job(spark, str(tmp_path), work).collect()
    assert sorted((r.sale_id, r.customer_id) for r in again) == [("S1", "C2"), ("S2", "C5")]


def test_customer_stream_merges_to_the_full_history(spark, small_dir, landed, tmp_path):
    got = entities.customer_scd2_stream_job(spark, landed, str(tmp_path), max_files_per_trigger=1).cache()
    assert got.select("customer_key").distinct().count() == got.count()
    full = Inputs(spark, small_dir).dim_customer
    tracked = list(dimensions.CUSTOMER.tracked)
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    merged = got.withColumn("_same", F.coalesce(same, F.lit(False))).where(~F.col("_same"))
    assert sorted((r.customer_id, r.effective_from) for r in merged.collect()) == \
        sorted((r.customer_id, r.effective_from) for r in full.collect())
    again = merge_history(got, silver.clean_customers(read_raw(spark, small_dir, "customers_raw")), "customer_id",
                          tracked, "customer_key", dimensions.params.AS_OF,
                          touched=got.select("customer_id").limit(0))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_silver_table_is_current_after_every_batch(spark, tmp_path):
    # Deliveries made up for the test: sales that move to another day, are withdrawn, rejected and corrected.
    sale = lambda name, day, quantity, hour, customer="C": (
        name, customer, "P", None, day, quantity, 2.0, 0.5, "s", "web", dt.datetime(2024, 5, 1, hour), "f", None)
    batches = [[sale("A", "2024-04-01", 1, 1), sale("B", "2024-04-01", 1, 1), sale("R", "no day", 1, 1)],
               [sale("A", "2024-04-02", 3, 2), sale("B", "2024-04-01", -1, 2), sale("N", "2024-04-03", 1, 2, None)],
               [sale("R", "2024-04-01", 5, 3), sale("A", "2024-04-09", 9, 0), sale("B", "2024-04-05", 2, 3)]]
    src, seen, job = tmp_path / "src", [], sales.SilverSalesStream(spark, str(tmp_path / "work"))
    for number, rows in enumerate(batches):
        seen += rows
        spark.createDataFrame(rows, SALES_RAW.schema_ddl).write.parquet(str(src / f"sales_raw-{number}.parquet"))
        sales.silver_sales_stream_job(spark, str(src), str(tmp_path / "work"))
        everything = spark.createDataFrame(seen, SALES_RAW.schema_ddl)
        assert_same_rows(rows_of_spark(job.current()), rows_of_spark(silver.clean_sales(everything)))
        assert_same_rows(rows_of_spark(job.rejects()), rows_of_spark(silver.sales_rejects(everything)))
    assert {(r.sale_id, r.quantity) for r in job.current().collect()} == {("A", 3), ("B", 2), ("R", 5)}

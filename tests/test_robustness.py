"""Jobs keep all data: no lost tables, lines or sales, and no limit on the length of a chain."""

import pytest
from pyspark.sql import functions as F

from stockroom.operators.graph import components
from stockroom.plans import dimensions, models, quality
from stockroom.plans.inputs import Inputs
from stockroom.sources.warehouse import Warehouse, create_tables
from stockroom.streaming.sales import hourly_ingest_monitor_job
from tests.conftest import rows_of_spark


def test_create_tables_keeps_an_existing_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    spark.sql("DROP TABLE IF EXISTS gold.fact_sales")
    spark.range(5).write.option("path", str(tmp_path / "own")).saveAsTable("gold.fact_sales")
    try:
        create_tables(spark, str(tmp_path / "warehouse"))
        assert spark.table("gold.fact_sales").count() == 5
    finally:
        spark.sql("DROP TABLE gold.fact_sales")


def test_an_empty_partitioned_table_reads_back(spark, tmp_path):
    empty = spark.createDataFrame([], "day date, n int")
    back = Warehouse(spark, str(tmp_path)).overwrite(empty, "silver.days", ["day"])
    assert back.count() == 0 and set(back.columns) == {"day", "n"}


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000, numPartitions=4).select(F.lit("2024-01-01").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        back = Warehouse(spark, str(tmp_path)).overwrite(rows, "silver.days", ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert back.select(F.input_file_name()).distinct().count() > 1 and back.count() == 400_000


def test_long_chains_are_one_component(spark):
    n = 1500
    links = spark.range(n).select(F.concat(F.lit("n"), F.col("id")).alias("node"), F.explode(F.array("id", F.col("id") + 1)).alias("shared"))
    links = links.unionByName(spark.createDataFrame([("alone", None)], "node string, shared bigint"))
    labels = {r["node"]: r["label"] for r in components(links, "node", "shared").collect()}
    assert len(labels) == n + 1 and labels.pop("alone") == "alone" and set(labels.values()) == {"n0"}


def test_streams_read_tables_of_many_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/sales_raw.parquet").repartition(5).write.parquet(f"{tmp_path}/sales_raw.parquet")
    assert rows_of_spark(hourly_ingest_monitor_job(spark, str(tmp_path))) == rows_of_spark(hourly_ingest_monitor_job(spark, small_dir))


def test_a_second_quality_run_returns_its_own_rows(spark, small_dir, tmp_path):
    first = quality.dq_sales_job(spark, small_dir, str(tmp_path))
    second = quality.dq_sales_job(spark, small_dir, str(tmp_path))
    assert rows_of_spark(first) == rows_of_spark(second)
    assert Warehouse(spark, str(tmp_path)).read("silver.dq_results").count() == 2 * first.count()


def test_every_customer_gets_ten_new_products(spark, small_dir, tmp_path):
    recs = models.product_recommendations(spark, small_dir, model_folder=str(tmp_path / "m")).groupBy("customer_id").agg(F.count("*").alias("got"))
    bought = Inputs(spark, small_dir).sales.select("customer_id", "product_id").where("customer_id is not null").distinct()
    products = bought.select("product_id").distinct().count()
    due = bought.groupBy("customer_id").agg(F.least(F.lit(10), products - F.count("*")).alias("due")).where("due > 0")
    assert due.join(recs, "customer_id", "left").where("got is null or got != due").count() == 0


def test_forecasts_start_after_the_whole_history(spark, small_dir):
    weeks = models.demand_forecast_weekly(spark, small_dir).groupBy("category", "channel").agg(F.min("week_start").alias("first"))
    assert weeks.select("first").distinct().count() == 1
    assert str(weeks.first()["first"]) >= "2024-12"


@pytest.mark.parametrize("name, dim", [("product", "dim_product"), ("pricing", "dim_pricing")])
def test_latest_versions(spark, small_dir, name, dim):
    rows = dimensions.latest_product_and_price_versions(spark, small_dir).where(F.col("dimension") == name).orderBy("rank").collect()
    versions = getattr(Inputs(spark, small_dir), dim).select("product_id", "effective_from").collect()
    expected = sorted(versions, key=lambda r: (-r["effective_from"].timestamp(), r["product_id"]))[:20]
    assert [(r["product_id"], r["effective_from"]) for r in rows] == [tuple(r) for r in expected]
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all((r["currency"] is None) == (name == "product") for r in rows)

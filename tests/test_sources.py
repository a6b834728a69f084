"""Sources and sinks: file formats with lineage, corrupt JSON, appends that add columns,
catalog tables and NOT NULL checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.session import new_folder
from stockroom.sources.files import scan_files, with_lineage
from stockroom.sources.warehouse import Warehouse, create_tables

AT = dt.datetime(2025, 1, 31, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_formats_round_trip_with_lineage(spark, tmp_path, fmt):
    df = spark.createDataFrame([("S1", 2, 1.5), ("S2", None, 2.0)], "sale_id string, quantity int, unit_price double")
    path = str(tmp_path / fmt)
    options = {"header": "true"} if fmt == "csv" else {}
    df.write.format(fmt).options(**options).save(path)
    back = with_lineage(scan_files(spark, path, fmt, options, schema="sale_id string, quantity int, unit_price double"),
                        AT)
    rows = sorted(back.collect(), key=lambda r: r.sale_id)
    assert [(r.sale_id, r.quantity, r.unit_price) for r in rows] == [("S1", 2, 1.5), ("S2", None, 2.0)]
    assert all(r._source_file.startswith("file:") and r._corrupt_record is None for r in rows)
    assert {r._ingest_ts for r in rows} == {dt.datetime(2025, 1, 31, 12)}


def test_json_lines_keep_corrupt_records(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    # Lines made up for the test; the second one is deliberately broken.
    path.write_text('{"sale_id": "S1", "quantity": 1}\n{"sale_id": "S2", "quan\n{"sale_id": "S3"}\n')
    df = scan_files(spark, str(path), "json", schema="sale_id string, quantity int").cache()
    rows = sorted(df.collect(), key=lambda r: r.sale_id or "")
    assert [r.sale_id for r in rows] == [None, "S1", "S3"]
    assert rows[0]._corrupt_record == '{"sale_id": "S2", "quan'


def test_append_widens_and_casts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append(spark.createDataFrame([("S1", 1)], "sale_id string, quantity int"), "bronze.sales_raw")
    out = wh.append(spark.createDataFrame([("S2", 5, "P10")], "sale_id string, quantity bigint, promo_code string"),
                    "bronze.sales_raw")
    assert dict(out.dtypes)["quantity"] == "int"
    assert sorted(map(tuple, out.select("sale_id", "quantity", "promo_code").collect())) == [
        ("S1", 1, None), ("S2", 5, "P10")]


def test_create_tables_and_read_them_by_name(spark, tmp_path):
    listing = create_tables(spark, str(tmp_path))
    assert listing.count() == 19
    assert spark.table("gold.fact_sales").count() == 0
    assert "date_key" in spark.table("gold.fact_sales").columns
    assert set(spark.table("gold.dim_customer").columns) >= {"customer_key", "current_flag"}


def test_not_null_columns_are_enforced_on_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    bad = spark.createDataFrame([(1, None, 2.0)], "billing_key bigint, billing_id string, amount double").select(
        "billing_key", "billing_id", F.lit("card").alias("payment_method"), F.lit(None).cast("string").alias("terms"),
        F.lit("paid").alias("status"))
    with pytest.raises(Exception, match="NULL in required columns"):
        wh.overwrite(bad, "gold.dim_billing")


def test_appended_values_fit_or_fail(spark):
    wh = Warehouse(spark, new_folder(spark, "append"))
    wh.append(spark.sql("select 1 as n, 'a' as name"), "bronze.numbers")
    wh.append(spark.sql("select cast(2.0 as double) as n, 5 as name union all select null, 6"), "bronze.numbers")
    wh.append(spark.sql("select '7' as n, 'b' as name, true as added"), "bronze.numbers")
    assert sorted((r.n or 0, r["name"]) for r in wh.read("bronze.numbers").collect()) == [(0, "6"), (1, "a"), (2, "5"), (7, "b")]
    for wrong in ("cast(2.75 as double)", "'seven'", "5000000000"):
        with pytest.raises(Exception, match="cannot hold"):
            wh.append(spark.sql(f"select {wrong} as n, 'c' as name"), "bronze.numbers")
    assert wh.read("bronze.numbers").count() == 4

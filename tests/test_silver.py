"""Silver cleaning: text standards, tie-breaks, rejects, and agreement with plain SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.functions.columns import iso_date, standardize
from stockroom.plans import silver
from stockroom.sources.tables import read_raw
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

SALES_RAW = ("sale_id string, customer_id string, product_id string, billing_id string, sale_date string, "
             "quantity int, unit_price double, tax_rate double, store_id string, channel string, "
             "_ingest_ts timestamp, _source_file string, _corrupt_record string")
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def test_standardize_trims_and_lowers(spark):
    rows = [("\u00c9mile@Shop.FR  ", 3), ("  ", 0), (None, -1), ("x", None)]
    df = spark.createDataFrame(rows, "email string, quantity int")
    assert [r[0] for r in df.select(standardize("email")).collect()] == ["\u00e9mile@shop.fr", "", None, "x"]


def test_trim_keeps_tabs_and_iso_date_is_strict(spark):
    df = spark.createDataFrame([(" web\t ",), ("ＷＥＢ",), (None,)], "c string")
    assert [r[0] for r in df.select(standardize("c")).collect()] == ["web\t", "ｗｅｂ", None]
    dates = spark.createDataFrame([("2023-02-28",), ("2023-02-30",), ("03/01/2023",), ("",), (None,),
                                   ("2023-1-05",), (" 2023-01-05",)], "d string")
    got = [r[0] for r in dates.select(iso_date("d")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None, None, None]


def test_latest_delivery_wins_and_invalid_latest_removes_sale(spark):
    # Deliveries made up for the test, including a deliberately broken record.
    rows = [
        # later delivery wins even with a smaller quantity
        ("S1", "C1", "P1", "B1", "2024-01-01", 5, 2.0, 0.1, "ST1", "web", ts(1), "f1", None),
        ("S1", "C1", "P1", "B1", "2024-01-01", 3, 2.0, 0.1, "ST1", "web", ts(2), "f2", None),
        # same time: greater quantity, then greater price wins
        ("S2", "C1", "P1", None, "2024-01-02", 1, 9.0, 0.1, "ST1", "app", ts(1), "f1", None),
        ("S2", "C1", "P1", None, "2024-01-02", 2, 1.0, 0.1, "ST1", "app", ts(1), "f1", None),
        # the latest delivery has a negative quantity: the sale goes, the older row does not return
        ("S3", "C1", "P1", None, "2024-01-03", 4, 1.0, 0.1, "ST1", "app", ts(1), "f1", None),
        ("S3", "C1", "P1", None, "2024-01-03", -1, 1.0, 0.1, "ST1", "app", ts(3), "f3", None),
        # bad date goes to rejects; zero quantity stays
        ("S4", "C1", "P1", None, "2024-02-30", 0, 1.0, 0.1, "ST1", "app", ts(1), "f1", None),
        ("S5", None, "P1", None, "2024-01-05", 0, 1.0, 0.1, "ST1", " App ", ts(1), "f1", None),
        ("S6", "C1", "P1", None, "2024-01-05", 0, 1.0, 0.1, "ST1", " App ", ts(1), "f1", None),
        (None, None, None, None, None, None, None, None, None, None, ts(1), "f1", "{broken"),
        (None, "C1", "P1", None, "2024-01-05", 1, 1.0, 0.1, "ST1", "web", ts(1), "f1", None),
    ]
    raw = spark.createDataFrame(rows, SALES_RAW)
    clean = {r.sale_id: r for r in silver.clean_sales(raw).collect()}
    assert set(clean) == {"S1", "S2", "S6"}
    assert clean["S1"].quantity == 3 and clean["S1"]._source_file == "f2"
    assert clean["S2"].quantity == 2
    assert clean["S6"].channel == "app" and clean["S6"].net_amount == 0.0
    assert clean["S1"].gross_amount == pytest.approx(6.6)
    rejects = sorted(((r.sale_id or "", r.reason) for r in silver.sales_rejects(raw).collect()))
    assert rejects == [("", "corrupt_record"), ("", "missing_sale_id"), ("S4", "bad_sale_date"),
                       ("S5", "missing_customer_id")]


@pytest.mark.parametrize("clean, sql, raw", [
    (silver.clean_sales, silver.CLEAN_SALES_SQL, "sales_raw"),
    (silver.clean_customers, silver.CLEAN_CUSTOMERS_SQL, "customers_raw"),
    (silver.clean_pricing, silver.CLEAN_PRICING_SQL, "pricing_raw"),
    (silver.clean_billing, silver.CLEAN_BILLING_SQL, "billing_raw"),
    (silver.clean_products, silver.CLEAN_PRODUCTS_SQL, "products_raw"),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_matches_sql(spark, clean, sql, raw, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(rows_of_spark(clean(read_raw(spark, root, raw))), rows_of_duck(duck(root), sql))


def test_silver_sales_job_writes_layout_and_rejects(spark, small_dir, tmp_path):
    out = silver.silver_sales_job(spark, small_dir, str(tmp_path))
    assert out.columns == silver.SALES_COLUMNS
    assert (tmp_path / "silver" / "sales").is_dir()
    assert any(p.name.startswith("sale_date=") for p in (tmp_path / "silver" / "sales").iterdir())
    assert out.count() == out.select("sale_id").distinct().count()
    rejects = spark.read.parquet(str(tmp_path / "silver" / "sales_rejects"))
    assert rejects.count() > 0

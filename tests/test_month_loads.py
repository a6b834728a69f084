"""Type-2 dimensions that take one delivery month after another."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockroom.functions.columns import utc_day
from stockroom.plans.dimensions import CUSTOMER, PRODUCT, dimension_backfill, load_new_months
from stockroom.plans.silver import clean_customers, clean_products
from stockroom.sources.tables import read_raw
from stockroom.sources.warehouse import Warehouse


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("spec, raw, clean", [(CUSTOMER, "customers_raw", clean_customers), (PRODUCT, "products_raw", clean_products)])
def test_new_months_keep_stored_keys_and_reach_the_full_history(spark, small_dir, tmp_path, spec, raw, clean):
    delivered, month = read_raw(spark, small_dir, raw), F.trunc(utc_day("_ingest_ts"), "month")
    months = [r[0] for r in delivered.select(month.alias("m")).where("m is not null").distinct().orderBy("m").collect()]
    wh, known = Warehouse(spark, str(tmp_path)), {}
    for last in [months[-3], months[-2], months[-1]]:
        dim = load_new_months(wh, clean(delivered.where(month <= F.lit(last))), spec)
        keys = {(r[spec.key], r["effective_from"]): r[spec.key_col] for r in dim.collect()}
        assert keys.items() >= known.items() and len(set(keys.values())) == len(keys)
        known = keys
    silver = clean(delivered)
    assert rows(dim.drop(spec.key_col)) == rows(dimension_backfill(silver, spec).drop(spec.key_col)) != []
    assert rows(load_new_months(wh, silver, spec)) == rows(dim)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    schema = "product_id string, title string, category string, isbn string, brand string, effective_from timestamp, _ingest_ts timestamp"
    # Products made up for the test.
    first = spark.createDataFrame([(f"P{i}", "t", "Book", None, "b", at(1), at(1)) for i in range(40)], schema)
    more = spark.createDataFrame([("P7", "t2", "Book", None, "b", at(9), at(9)), ("P7", "t3", "Toy", None, None, at(5), at(9))], schema)
    wh = Warehouse(spark, str(tmp_path))
    before = {r.product_id: r.product_key for r in load_new_months(wh, first, PRODUCT).collect()}
    files = lambda: {p.parent.name: p.name for p in Path(wh.path(PRODUCT.table)).glob("bucket=*/*.parquet")}
    old = files()
    dim = load_new_months(wh, first.unionByName(more), PRODUCT).collect()
    assert len(old) > 2 and sum(old[b] != name for b, name in files().items()) == 1
    assert {r.product_id: r.product_key for r in dim if r.effective_from == at(1)} == before
    assert [(r.title, r.effective_to) for r in sorted(dim, key=lambda r: r.effective_from) if r.product_id == "P7"][:2] == [
        ("t", at(5)), ("t3", at(9))]
    # A later clock alone renews the flags: here the last version had not begun yet.
    early = load_new_months(wh, first.unionByName(more), PRODUCT, as_of=at(6))
    assert [r.title for r in early.where("current_flag and product_id = 'P7'").collect()] == ["t3"]

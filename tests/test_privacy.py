"""Copies without personal data, and erasure of customers from every layer."""

import glob
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from stockroom.functions.pseudonyms import keyed_hash
from stockroom.plans import privacy
from stockroom.plans.reports import revenue_by_country_point_in_time
from stockroom.sources.tables import read_raw


def rows(df):
    shown = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    return sorted(map(repr, df.select(*shown).collect()))


@pytest.mark.parametrize("secret", ["short", "é" * 50])  # made-up secrets, one longer than a hash block
def test_keyed_hash_is_hmac(spark, secret):
    values = ["", "Zoë", "x" * 1000]
    found = spark.createDataFrame([(v,) for v in [*values, None]], "v string").select(keyed_hash(F.col("v"), secret)).collect()
    assert [r[0] for r in found] == [hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values] + [None]


def test_copy_holds_no_personal_value_and_gives_the_same_report(spark, small_dir, tmp_path):
    target = str(tmp_path / "copy")
    result = privacy.private_copy_job(spark, small_dir, target, "made-up secret")
    source, copy = (read_raw(spark, folder, "customers_raw") for folder in (small_dir, target))
    for column in privacy.PERSONAL:
        assert copy.select(column).intersect(source.select(column).where(F.col(column).isNotNull())).isEmpty()
        value = F.lower(F.trim(column)) if column == "email" else F.col(column)
        assert copy.agg(F.count_distinct(column)).first() == source.agg(F.count_distinct(value)).first()
    rest = [c for c in source.columns if c not in [*privacy.PERSONAL, "_corrupt_record"]]
    assert rows(copy.select(*rest)) == rows(source.select(*rest)) and result.count() == source.count()
    assert {r[0] for r in copy.select("_corrupt_record").distinct().collect()} == {None, "REDACTED"}
    assert rows(read_raw(spark, target, "billing_raw")) == rows(read_raw(spark, small_dir, "billing_raw"))
    assert rows(revenue_by_country_point_in_time(spark, target)) == rows(revenue_by_country_point_in_time(spark, small_dir))
    counts = read_raw(spark, small_dir, "sales_raw").groupBy("customer_id").count()
    expected = source.join(counts, "customer_id", "left").select(F.coalesce("count", F.lit(0)).alias("sales_rows"))
    assert rows(result.select("sales_rows")) == rows(expected)


def test_ids_in_corrupt_text_count_only_in_quotes(spark):
    texts = ['{"customer_id": "C1", "na', 'C1', '"C12"', 'C1"', '"C1', '"a"C1"', None, ""]
    table = spark.createDataFrame([(None, t) for t in texts] + [("C1", None), ("C2", None)], "customer_id string, _corrupt_record string")
    ids = spark.createDataFrame([("C1",)], "customer_id string")
    found = privacy._traced(table, ids, ids).where("traced").collect()
    assert {(r.customer_id, r._corrupt_record) for r in found} == {(None, texts[0]), (None, texts[5]), ("C1", None)}

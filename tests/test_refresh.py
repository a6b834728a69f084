"""Stored tables that are refreshed in part equal the ones built anew."""

import os

from pyspark.sql import functions as F

from stockroom.plans import dimensions
from stockroom.plans.dimensions import PRODUCT, merge_dimension
from stockroom.sources.warehouse import Warehouse


def rounded(df):
    """Rows as a sorted list; amounts rounded, since sums depend on the order of rows."""
    shown = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    return sorted(map(repr, df.select(*shown).collect()))


def test_products_loaded_by_month_equal_a_full_load(spark, small_dir, tmp_path):
    loaded = dimensions.dim_product_incremental_job(spark, small_dir, str(tmp_path / "months"))
    full = dimensions.dim_product_job(spark, small_dir, str(tmp_path / "full"))
    assert rounded(loaded.drop("product_key")) == rounded(full.drop("product_key")) != []
    wh, stored = Warehouse(spark, str(tmp_path / "months")), rounded(loaded)
    assert rounded(merge_dimension(wh, wh.read("silver.products"), PRODUCT)) == stored

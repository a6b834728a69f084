"""Lazily built inputs shared by the reports: clean sales, silver entities and dimensions.

Nothing here is written: each report composes these plans and Catalyst prunes
the columns it does not use down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans import params
from stockroom.plans.dimensions import CUSTOMER, PRICING, PRODUCT, dim_customer, dim_date, dim_pricing, dim_product, versions
from stockroom.plans.silver import clean_billing, clean_customers, clean_pricing, clean_products, clean_sales
from stockroom.sources.tables import read_raw


class Inputs:
    """The derived tables of one raw-table folder, built on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=params.AS_OF):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    @cached_property
    def sales(self) -> DataFrame:
        """Clean sales (the silver sales rows)."""
        return clean_sales(self.raw("sales_raw"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw("customers_raw"))

    @cached_property
    def products(self) -> DataFrame:
        return clean_products(self.raw("products_raw"))

    @cached_property
    def pricing(self) -> DataFrame:
        return clean_pricing(self.raw("pricing_raw"))

    @cached_property
    def billing(self) -> DataFrame:
        return clean_billing(self.raw("billing_raw"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.customers, self.as_of)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.products, self.as_of)

    @cached_property
    def dim_pricing(self) -> DataFrame:
        return dim_pricing(self.pricing, self.as_of)

    @cached_property
    def customer_versions(self) -> DataFrame:
        return versions(self.customers, CUSTOMER, self.as_of)

    @cached_property
    def product_versions(self) -> DataFrame:
        return versions(self.products, PRODUCT, self.as_of)

    @cached_property
    def price_versions(self) -> DataFrame:
        return versions(self.pricing, PRICING, self.as_of)

    @cached_property
    def calendar(self) -> DataFrame:
        return dim_date(self.spark, self.raw("holidays"))

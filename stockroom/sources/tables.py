"""Access to the raw retail tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "sales_raw",
    "sales_feed",
    "customers_raw",
    "products_raw",
    "pricing_raw",
    "billing_raw",
    "holidays",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))

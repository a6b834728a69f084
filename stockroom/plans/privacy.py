"""Personal data: a copy of the raw tables without it, and its erasure from every layer."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import standardize, utc_timestamp
from stockroom.functions.pseudonyms import pseudonym
from stockroom.operators.history import current_versions
from stockroom.plans import params
from stockroom.plans.catalog import named_tables_job, save_table
from stockroom.plans.facts import MISSING_KEY
from stockroom.plans.marts import SUMMARY_KEYS
from stockroom.plans.silver import _warehouse
from stockroom.session import new_folder
from stockroom.sources.tables import read_raw, table_path
from stockroom.sources.warehouse import temporary_stages

# -- a copy for test environments ------------------------------------------------

COPIED = ["sales_raw", "customers_raw", "products_raw", "pricing_raw", "billing_raw"]
PERSONAL = ["customer_id", "name", "email", "phone", "address"]
REDACTED = "REDACTED"


def without_personal_data(rows: DataFrame, secret: str) -> DataFrame:
    """Rows with a pseudonym for every personal value; the text of corrupt records goes.

    Equal values of a column get equal pseudonyms in every table, so joins and
    counts still hold. Emails are equal when silver cleaning makes them equal.
    Without ``secret`` the pseudonyms cannot be computed from the values. It is
    part of the query plan, so keep the job's event logs as private as the data.
    """
    value = lambda c: standardize(c) if c == "email" else F.col(c)
    new = {c: pseudonym(c, value(c), secret) for c in PERSONAL if c in rows.columns}
    return rows.withColumns(new | {"_corrupt_record": F.when(F.col("_corrupt_record").isNotNull(), F.lit(REDACTED))})


def copy_without_personal_data(spark: SparkSession, tables_dir: str, target: str, secret: str) -> None:
    """Copy the raw tables row by row to the new folder ``target``, which every job can then read instead of ``tables_dir``."""
    def copy(name: str) -> None:
        rows = read_raw(spark, tables_dir, name)
        personal = name in ("sales_raw", "customers_raw")
        (without_personal_data(rows, secret) if personal else rows).write.parquet(table_path(target, name))
    with ThreadPoolExecutor(max_workers=len(COPIED)) as pool:
        list(pool.map(copy, COPIED))


def private_copy_job(spark: SparkSession, tables_dir: str, target: str | None = None, secret: str | None = None) -> DataFrame:
    """Fill a test environment; return its customer records, each with its customer's number of sales rows.

    Without a ``secret`` the copy gets a random one that nobody knows, and a later copy has other pseudonyms.
    """
    target = target or new_folder(spark, "test-environment")
    copy_without_personal_data(spark, tables_dir, target, secret or secrets.token_hex(32))
    sales = read_raw(spark, target, "sales_raw").where("customer_id is not null").groupBy("customer_id").agg(
        F.count("*").alias("sales_rows"))
    customers = read_raw(spark, target, "customers_raw")
    return customers.join(sales, "customer_id", "left").select(
        *customers.columns, F.coalesce("sales_rows", F.lit(0).cast("long")).alias("sales_rows"))


# -- erasure ---------------------------------------------------------------------

ERASED = "ERASED"


def _quoting(records: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct texts of corrupt records that hold one of ``ids`` in double quotes."""
    parts = F.split("_corrupt_record", '"')
    inner = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    return (records.select("_corrupt_record", F.explode(inner).alias("customer_id"))
            .join(ids, "customer_id", "left_semi").select("_corrupt_record").distinct())


def _traced(rows: DataFrame, known: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows with ``traced``: whether they hold one of ``known`` (one column) or, in corrupt text, a quoted one of ``ids``."""
    mark = lambda part, found: part.join(found.withColumn("traced", F.lit(True)), found.columns[0], "left").select(
        *rows.columns, F.coalesce("traced", F.lit(False)).alias("traced"))
    if "_corrupt_record" not in rows.columns:
        return mark(rows, known)
    # Corrupt records have no customer_id. Apart from them, the NULL texts of all other rows do not meet in one task.
    corrupt = rows.where("_corrupt_record is not null")
    return mark(rows.where("_corrupt_record is null"), known).unionByName(mark(corrupt, _quoting(corrupt, ids)))


def _removed(rows: DataFrame) -> DataFrame:
    return rows.where("not traced")


def _replaced(column: str, value) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.withColumn(column, F.when(F.col("traced"), F.lit(value)).otherwise(F.col(column)))


def _bronze_sales(rows: DataFrame) -> DataFrame:
    return _replaced("customer_id", ERASED)(rows.where("not traced or _corrupt_record is null"))


def _summary(rows: DataFrame) -> DataFrame:
    """Sums of erased customers join those of sales without a known customer."""
    rows = _replaced("customer_key", MISSING_KEY)(rows)
    totals = [c for c in rows.columns if c.startswith("total_") or c == "transaction_count"]
    merged = rows.where(F.col("customer_key") == MISSING_KEY).groupBy(*SUMMARY_KEYS).agg(
        *[F.sum(c).alias(c) for c in totals], F.max("last_updated").alias("last_updated"))
    return rows.where(F.col("customer_key") != MISSING_KEY).drop("traced").unionByName(merged)


# How each table forgets a customer. The dimension comes last: it tells which
# surrogate keys are theirs, so a request that was stopped can be repeated.
FORGET = {
    "gold.fact_customer_metrics": _removed,
    "gold.fact_sales_summary": _summary,
    "gold.fact_sales": _replaced("customer_key", MISSING_KEY),
    "silver.sales": _replaced("customer_id", ERASED),
    "silver.customers": _removed,
    "bronze.sales_raw": _bronze_sales,
    "bronze.customers_raw": _removed,
    "gold.dim_customer": _removed,
}


def _size(rows: DataFrame) -> tuple[int, int]:
    return tuple(rows.agg(F.count("*"), F.count_if("traced")).first())


def erase_customers(spark: SparkSession, customer_ids: DataFrame) -> DataFrame:
    """Erase customers (column customer_id) from the warehouse's named tables; return what each table held before and after.

    Their records go, in corrupt text too; their sales stay, without a
    customer. All other rows stay as they are, with their surrogate keys. A
    table that holds no trace is not rewritten, so repeating a request changes
    nothing; others are rewritten whole, so collect requests and erase them
    together. Working copies are deleted at the end. If a run fails they stay
    in the scratch folder, where a half-written table can be restored from.
    """
    report = []
    with temporary_stages(spark) as stage:
        ids = stage(customer_ids.select("customer_id").where("customer_id is not null").distinct())
        keys = stage(spark.table("gold.dim_customer").join(ids, "customer_id", "left_semi").select("customer_key").distinct())
        for name, forget in FORGET.items():
            columns = spark.table(name).columns
            traced = lambda: _traced(spark.table(name), ids if "customer_id" in columns else keys, ids)
            before = after = _size(traced())
            if before[1]:
                save_table(stage(forget(traced()).select(*columns)), name)
                after = _size(traced())
            report.append((name, before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, traces_before long, traces_after long")


def customer_erasure_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                         customer_ids: list[str] | None = None, as_of=params.AS_OF) -> DataFrame:
    """Build the named tables, then erase customers, by default all whose current version is inactive; log and return the report."""
    wh = _warehouse(spark, warehouse_root)
    named_tables_job(spark, tables_dir, wh.root, as_of)
    if customer_ids is None:
        ids = current_versions(spark.table("gold.dim_customer")).where("not is_active").select("customer_id")
    else:
        ids = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    report = erase_customers(spark, ids)
    wh.append(report.withColumn("erased_ts", utc_timestamp(as_of)), "gold.erasure_log")
    return report

"""Gold dimensions: type-2 customers, products and prices, type-1 billing, and the calendar."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import utc_day, utc_timestamp
from stockroom.operators.calendar import calendar
from stockroom.operators.history import (
    build_history,
    close_versions,
    compact_history,
    current_versions,
    merge_history,
    replay_batches,
    versions_at,
)
from stockroom.operators.keys import max_key, number_rows
from stockroom.plans import params
from stockroom.plans.silver import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_PRODUCTS_SQL,
    _warehouse,
    clean_billing,
    clean_customers,
    clean_pricing,
    clean_products,
)
from stockroom.sources.tables import read_raw
from stockroom.sources.warehouse import Warehouse, stage


@dataclass(frozen=True)
class HistorySpec:
    """How one type-2 dimension is kept: its business key, tracked columns and surrogate key."""
    table: str
    silver_table: str
    key: str
    key_col: str
    tracked: tuple[str, ...]


CUSTOMER = HistorySpec("gold.dim_customer", "silver.customers", "customer_id", "customer_key",
                       ("name", "email", "phone", "country", "is_active"))
PRODUCT = HistorySpec("gold.dim_product", "silver.products", "product_id", "product_key",
                      ("title", "category", "isbn", "brand"))
PRICING = HistorySpec("gold.dim_pricing", "silver.pricing", "product_id", "pricing_key",
                      ("currency", "list_price", "discount", "tax_rate"))


def dimension(silver_rows: DataFrame, spec: HistorySpec, as_of=params.AS_OF) -> DataFrame:
    """A type-2 dimension built from all silver rows of its entity."""
    return build_history(silver_rows, spec.key, list(spec.tracked), spec.key_col, as_of)


def versions(silver_rows: DataFrame, spec: HistorySpec, as_of=params.AS_OF) -> DataFrame:
    """The versions of ``dimension`` without surrogate keys, for readers that go by business key: numbering reads all rows twice."""
    history = compact_history(silver_rows.select(spec.key, *spec.tracked, "effective_from"), spec.key, list(spec.tracked))
    return close_versions(history, spec.key, as_of)


def dim_customer(silver_customers: DataFrame, as_of=params.AS_OF) -> DataFrame:
    return dimension(silver_customers, CUSTOMER, as_of)


def dim_product(silver_products: DataFrame, as_of=params.AS_OF) -> DataFrame:
    return dimension(silver_products, PRODUCT, as_of)


def dim_pricing(silver_pricing: DataFrame, as_of=params.AS_OF) -> DataFrame:
    return dimension(silver_pricing, PRICING, as_of)


def merge_dimension(wh: Warehouse, silver_rows: DataFrame, spec: HistorySpec, as_of=params.AS_OF,
                    touched: DataFrame | None = None) -> DataFrame:
    """Merge silver history into the stored dimension table and return the table.

    The stored table (empty on the first run) is read, merged with
    ``merge_history`` and written back through a staged copy, because the merge
    reads the files it replaces. A rerun on the same input changes nothing.
    """
    attrs = list(spec.tracked)
    columns = [spec.key_col, spec.key, *attrs, "effective_from", "effective_to", "current_flag"]
    stored = wh.exists(spec.table)
    target = wh.read(spec.table).select(*columns) if stored else wh.read_or_empty(spec.table).select(*columns)
    if stored or touched is not None:
        merged = merge_history(target, silver_rows, spec.key, attrs, spec.key_col, as_of, touched=touched)
    else:
        merged = dimension(silver_rows, spec, as_of)
    # Stage only when the merge reads the table it replaces.
    return wh.overwrite(stage(merged, "dim") if stored else merged, spec.table).select(*columns)


def upsert_type1(target: DataFrame, source: DataFrame, key: str, key_col: str,
                 attributes: list[str]) -> DataFrame:
    """Type-1 upsert: matched keys take the source's attributes and keep their surrogate key;
    new keys get keys above every key in use; keys absent from the source stay as they are."""
    src = source.select(key, *attributes)
    kept_keys = target.select(key_col, key)
    matched = src.join(kept_keys, key, "inner")
    new = number_rows(src.join(kept_keys, key, "left_anti"), [key], key_col, start=max_key(target, key_col))
    untouched = target.join(src.select(key), key, "left_anti")
    cols = [key_col, key, *attributes]
    return matched.select(*cols).unionByName(new.select(*cols)).unionByName(untouched.select(*cols))


BILLING_ATTRIBUTES = ["payment_method", "terms", "status"]


def dim_billing(silver_billing: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The billing dimension: one row per billing id, attributes overwritten in place."""
    spark = silver_billing.sparkSession
    if target is None:
        target = spark.createDataFrame([], "billing_key bigint, billing_id string, payment_method string, "
                                           "terms string, status string")
    return upsert_type1(target, silver_billing, "billing_id", "billing_key", BILLING_ATTRIBUTES)


def dim_date(spark: SparkSession, holidays: DataFrame, start: str = params.CALENDAR_START,
             end: str = params.CALENDAR_END) -> DataFrame:
    return calendar(spark, start, end, holidays)


# -- jobs ----------------------------------------------------------------------

def _silver(wh: Warehouse, spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    cleaners = {
        "silver.customers": ("customers_raw", clean_customers),
        "silver.products": ("products_raw", clean_products),
        "silver.pricing": ("pricing_raw", clean_pricing),
        "silver.billing": ("billing_raw", clean_billing),
    }
    raw, clean = cleaners[table]
    return wh.overwrite(clean(read_raw(spark, tables_dir, raw)), table)


def _dimension_job(spark, tables_dir, warehouse_root, spec: HistorySpec, as_of) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    silver_rows = _silver(wh, spark, tables_dir, spec.silver_table)
    return merge_dimension(wh, silver_rows, spec, as_of)


def dim_customer_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                     as_of=params.AS_OF) -> DataFrame:
    """Clean customers into silver and merge them into gold.dim_customer."""
    return _dimension_job(spark, tables_dir, warehouse_root, CUSTOMER, as_of)


def dim_product_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                    as_of=params.AS_OF) -> DataFrame:
    """Clean products into silver and merge them into gold.dim_product."""
    return _dimension_job(spark, tables_dir, warehouse_root, PRODUCT, as_of)


def dim_pricing_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                    as_of=params.AS_OF) -> DataFrame:
    """Clean prices into silver and merge them into gold.dim_pricing."""
    return _dimension_job(spark, tables_dir, warehouse_root, PRICING, as_of)


def dim_billing_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean invoices into silver and upsert them into gold.dim_billing."""
    wh = _warehouse(spark, warehouse_root)
    silver_rows = _silver(wh, spark, tables_dir, "silver.billing")
    target = wh.read_or_empty("gold.dim_billing").select("billing_key", "billing_id", *BILLING_ATTRIBUTES)
    return wh.overwrite(stage(dim_billing(silver_rows, target), "dim"), "gold.dim_billing").select(
        "billing_key", "billing_id", *BILLING_ATTRIBUTES)


def dim_date_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                 start: str = params.CALENDAR_START, end: str = params.CALENDAR_END) -> DataFrame:
    """Generate the calendar with weekend and holiday flags and overwrite gold.dim_date."""
    wh = _warehouse(spark, warehouse_root)
    cal = dim_date(spark, read_raw(spark, tables_dir, "holidays"), start, end)
    return wh.overwrite(cal, "gold.dim_date")


def dimension_backfill(silver_rows: DataFrame, spec: HistorySpec, as_of=params.AS_OF) -> DataFrame:
    """The dimension a month-by-month load reaches, computed in one pass (``replay_batches``)."""
    rows = silver_rows.withColumn("_month", F.trunc(utc_day("_ingest_ts"), "month"))
    return replay_batches(rows, spec.key, list(spec.tracked), spec.key_col, as_of, "_month")


def customer_dimension_backfill(silver_customers: DataFrame, as_of=params.AS_OF) -> DataFrame:
    """The customer dimension that loading one delivery month after another gives."""
    return dimension_backfill(silver_customers, CUSTOMER, as_of)


def _merge_into_buckets(wh: Warehouse, spec: HistorySpec, history: DataFrame, keys: DataFrame, bucket: Column, as_of) -> None:
    """Merge the ``history`` of ``keys`` into the stored dimension, rewriting only buckets that hold one of them or an outdated flag."""
    stored = wh.read(spec.table)
    at = utc_timestamp(as_of)
    outdated = stored.where(F.col("current_flag") != ((F.col("effective_from") <= at) & (at < F.col("effective_to"))))
    buckets = stage(keys.select(bucket).unionByName(outdated.select("bucket")).distinct(), "buckets")
    held = stored.join(F.broadcast(buckets), "bucket", "left_semi")  # one row per bucket at most
    merged = merge_history(held, history, spec.key, list(spec.tracked), spec.key_col, as_of, touched=keys,
                           above=max_key(stored, spec.key_col))
    wh.replace_partitions(merged.select("*", bucket), spec.table, "bucket", buckets)


def load_new_months(wh: Warehouse, silver_rows: DataFrame, spec: HistorySpec, as_of=params.AS_OF, buckets: int = 8) -> DataFrame:
    """Bring a stored type-2 dimension up to date with what was delivered since its last load; return it.

    The rows not yet in the stored silver table are merged month by month of
    delivery, oldest first. Each month gives the members it delivered the timeline
    of all their rows up to that month, so late versions land in place, and stored
    versions keep their surrogate keys. The first load computes all months in one
    pass. The dimension is laid out by a hash of its business key in ``buckets``
    folders (the number stays fixed for a table); a merge leaves the others as they are.

    Silver is replaced last: a stopped load is merged again, which changes nothing.
    """
    columns = [spec.key_col, spec.key, *spec.tracked, "effective_from", "effective_to", "current_flag"]
    bucket = F.pmod(F.xxhash64(spec.key), F.lit(buckets)).cast("int").alias("bucket")
    silver_rows = stage(silver_rows, "silver")
    if not wh.exists(spec.table):
        wh.overwrite(dimension_backfill(silver_rows, spec, as_of).select(*columns, bucket), spec.table, ["bucket"])
    else:
        if "bucket" not in wh.read(spec.table).columns:  # stored by a full load
            wh.overwrite(stage(wh.read(spec.table).select(*columns, bucket), "dim"), spec.table, ["bucket"])
        identity = [spec.key, "effective_from", "_ingest_ts"]
        month = F.trunc(utc_day("_ingest_ts"), "month")
        new = stage(silver_rows.join(wh.read_or_empty(spec.silver_table).select(*identity), identity, "left_anti")
                    .select(spec.key, month.alias("month")), "new")
        # One row per delivery month: a short list.
        months = [r[0] for r in new.where("month is not null").select("month").distinct().orderBy("month").collect()]
        for last in months:
            _merge_into_buckets(wh, spec, silver_rows.where(month <= F.lit(last)),
                                new.where(F.col("month") == F.lit(last)).select(spec.key).distinct(), bucket, as_of)
        if not months:  # flags may still be outdated
            _merge_into_buckets(wh, spec, silver_rows, new.select(spec.key), bucket, as_of)
    wh.overwrite(silver_rows, spec.silver_table)
    return wh.read(spec.table).select(*columns)


def dim_product_incremental_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                                as_of=params.AS_OF) -> DataFrame:
    """Merge the product months delivered since the last load into gold.dim_product.

    A product version starts when it is delivered, so none arrives late, and the
    result equals a full load, surrogate keys aside.
    """
    return load_new_months(_warehouse(spark, warehouse_root), clean_products(read_raw(spark, tables_dir, "products_raw")), PRODUCT, as_of)


def dim_customer_incremental_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                                 as_of=params.AS_OF) -> DataFrame:
    """Merge the customer months delivered since the last load into gold.dim_customer.

    Versions that arrive late land in place. A stored version stays, even if a
    late one before it has the same values.
    """
    return load_new_months(_warehouse(spark, warehouse_root), clean_customers(read_raw(spark, tables_dir, "customers_raw")), CUSTOMER, as_of)


# -- lookups over the customer history -----------------------------------------

CUSTOMER_VIEW = ["customer_id", "name", "email", "phone", "country", "is_active", "effective_from"]


def customer_history(spark: SparkSession, tables_dir: str, as_of=params.AS_OF) -> DataFrame:
    """The customer dimension computed from the raw customer table (not stored)."""
    return dim_customer(clean_customers(read_raw(spark, tables_dir, "customers_raw")), as_of)


def current_customers(spark: SparkSession, tables_dir: str, as_of=params.AS_OF) -> DataFrame:
    """The current version of every customer that has one at ``as_of``."""
    return current_versions(customer_history(spark, tables_dir, as_of)).select(*CUSTOMER_VIEW)


def customers_as_of(spark: SparkSession, tables_dir: str, at=params.AS_OF.replace(year=2024, month=1),
                    as_of=params.AS_OF) -> DataFrame:
    """The customer list as it stood at instant ``at``, from the type-2 history."""
    return versions_at(customer_history(spark, tables_dir, as_of), at).select(*CUSTOMER_VIEW)


def latest_customer_versions(spark: SparkSession, tables_dir: str, n: int = 20,
                             as_of=params.AS_OF) -> DataFrame:
    """The ``n`` most recently started customer versions, ranked (ties by customer_id)."""
    dim = customer_history(spark, tables_dir, as_of)
    top = dim.orderBy(F.col("effective_from").desc(), F.col("customer_id").asc()).limit(n)
    # At most n rows reach this window, so one partition is fine.
    w = Window.orderBy(F.col("effective_from").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "effective_from", "name", "email",
                      "country", "is_active", "current_flag")


def latest_product_and_price_versions(spark: SparkSession, tables_dir: str, n: int = 20, as_of=params.AS_OF) -> DataFrame:
    """The ``n`` most recently started product and price versions, ranked (ties by product_id), to check the latest loads."""
    order = [F.col("effective_from").desc(), F.col("product_id").asc()]
    shown = {"title": "string", "category": "string", "currency": "string", "list_price": "double", "discount": "double",
             "tax_rate": "double"}

    def latest(name: str, dim: DataFrame) -> DataFrame:
        top = dim.orderBy(*order).limit(n)
        own = set(dim.columns) & set({"product": ["title", "category"]}.get(name, list(shown)[2:]))
        # At most n rows reach this window, so one partition is fine.
        return top.select(F.lit(name).alias("dimension"), F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_id",
                          "effective_from", "current_flag",
                          *[(F.col(c) if c in own else F.lit(None)).cast(kind).alias(c) for c, kind in shown.items()])

    products = dim_product(clean_products(read_raw(spark, tables_dir, "products_raw")), as_of)
    prices = dim_pricing(clean_pricing(read_raw(spark, tables_dir, "pricing_raw")), as_of)
    return latest("product", products).unionByName(latest("pricing", prices))


def customer_changes_between(spark: SparkSession, tables_dir: str,
                             t1=params.AS_OF.replace(year=2023, month=1),
                             t2=params.AS_OF.replace(year=2024, month=1), as_of=params.AS_OF) -> DataFrame:
    """Customers new or changed between two instants, with the tracked columns that changed."""
    dim = customer_history(spark, tables_dir, as_of)
    tracked = list(CUSTOMER.tracked)
    before = versions_at(dim, t1).select("customer_id", *[F.col(c).alias(f"b_{c}") for c in tracked],
                                         F.lit(True).alias("_was"))
    after = versions_at(dim, t2).select("customer_id", *[F.col(c).alias(f"a_{c}") for c in tracked])
    joined = after.join(before, "customer_id", "left")
    changed = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                                 for c in tracked]), lambda x: x.isNotNull())
    out = joined.select(
        "customer_id",
        F.when(F.col("_was").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change_type"),
        F.when(F.col("_was").isNull(), F.array().cast("array<string>")).otherwise(changed)
        .alias("changed_columns"))
    return out.where((F.col("change_type") == "new") | (F.size("changed_columns") > 0))


def customer_version_counts(spark: SparkSession, tables_dir: str, as_of=params.AS_OF) -> DataFrame:
    """Per customer: versions held and how often each tracked column changed between versions."""
    from stockroom.operators.sequence import with_previous
    dim = customer_history(spark, tables_dir, as_of)
    names = {"name": "name_changes", "email": "email_changes", "phone": "phone_changes",
             "country": "country_changes", "is_active": "active_changes"}
    prev = with_previous(dim, ["customer_id"], "effective_from", list(names))
    flagged = prev.select("customer_id", *[
        F.when(F.col("_prev_effective_from").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), 1)
        .otherwise(0).alias(out) for c, out in names.items()])
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"), *[F.sum(out).cast("long").alias(out) for out in names.values()])


# The customer history as plain SQL (surrogate keys aside): silver customers,
# rows equal to their predecessor dropped, intervals closed by the next start.
CUSTOMER_HISTORY_SQL = """
WITH silver AS ({silver}),
marked AS (
  SELECT customer_id, name, email, phone, country, is_active, effective_from,
         lag(effective_from) OVER w IS NULL
         OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
         OR phone IS DISTINCT FROM lag(phone) OVER w OR country IS DISTINCT FROM lag(country) OVER w
         OR is_active IS DISTINCT FROM lag(is_active) OVER w AS changed
  FROM silver WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from)
), versions AS (
  SELECT customer_id, name, email, phone, country, is_active, effective_from,
         coalesce(lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from),
                  TIMESTAMPTZ '9999-12-31 23:59:59+00') AS effective_to
  FROM marked WHERE changed
)
SELECT customer_id, name, email, phone, country, is_active, effective_from, effective_to,
       effective_from <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
       AND TIMESTAMPTZ '2025-02-01 00:00:00+00' < effective_to AS current_flag
FROM versions
""".format(silver=CLEAN_CUSTOMERS_SQL)


# The product history as plain SQL (surrogate keys aside).
PRODUCT_HISTORY_SQL = """
WITH silver AS ({silver}),
marked AS (
  SELECT product_id, title, category, isbn, brand, effective_from,
         lag(effective_from) OVER w IS NULL
         OR title IS DISTINCT FROM lag(title) OVER w OR category IS DISTINCT FROM lag(category) OVER w
         OR isbn IS DISTINCT FROM lag(isbn) OVER w OR brand IS DISTINCT FROM lag(brand) OVER w AS changed
  FROM silver WINDOW w AS (PARTITION BY product_id ORDER BY effective_from)
), versions AS (
  SELECT product_id, title, category, isbn, brand, effective_from,
         coalesce(lead(effective_from) OVER (PARTITION BY product_id ORDER BY effective_from),
                  TIMESTAMPTZ '9999-12-31 23:59:59+00') AS effective_to
  FROM marked WHERE changed
)
SELECT *, effective_from <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
          AND TIMESTAMPTZ '2025-02-01 00:00:00+00' < effective_to AS current_flag
FROM versions
""".format(silver=CLEAN_PRODUCTS_SQL)

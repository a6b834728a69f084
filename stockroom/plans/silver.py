"""Silver layer: typed, deduplicated and validated copies of the bronze tables.

Rules common to all tables: a row with a corrupt record or a NULL business key
is not data; text is trimmed of ASCII spaces only (a tab is data); a business
date must be a valid ``yyyy-MM-dd`` date. Deduplication keeps one row per key
with explicit tie-breaks, through ``latest_per_key``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import iso_date, standardize, utc_midnight
from stockroom.operators.latest import latest_per_key
from stockroom.session import new_folder
from stockroom.sources.tables import read_raw
from stockroom.sources.warehouse import Warehouse

SALES_COLUMNS = ["sale_id", "customer_id", "product_id", "billing_id", "sale_date", "quantity",
                 "unit_price", "tax_rate", "store_id", "channel", "net_amount", "tax_amount",
                 "gross_amount", "_ingest_ts", "_source_file"]
REJECT_COLUMNS = ["sale_id", "reason", "raw_sale_date", "_ingest_ts", "_source_file"]

# Required columns of a kept sale, in the order their reject reasons are checked.
SALES_REQUIRED_CHECKS = [
    ("sale_date", "bad_sale_date"),
    ("customer_id", "missing_customer_id"),
    ("product_id", "missing_product_id"),
    ("unit_price", "missing_unit_price"),
    ("tax_rate", "missing_tax_rate"),
    ("store_id", "missing_store_id"),
    ("channel", "missing_channel"),
]


def _is_record(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col("_corrupt_record").isNull() & F.col(key).isNotNull())


# Order of deliveries of one sale: greatest delivery time, then quantity, then unit price (NULL lowest).
SALES_LATEST_ORDER = ["_ingest_ts", "quantity", "unit_price"]


def latest_sales(sales_raw: DataFrame, keys: tuple[str, ...] | list[str] = ("sale_id",)) -> DataFrame:
    """The latest delivery of each sale_id (or other ``keys``) among rows that are records (not corrupt, with sale_id)."""
    return latest_per_key(_is_record(sales_raw, "sale_id").drop("_corrupt_record"), list(keys), SALES_LATEST_ORDER)


def judge_sales(latest: DataFrame) -> DataFrame:
    """Type the latest delivery of each sale and say what silver does with it.

    ``_removed`` is true when the quantity rule removes the sale (NULL or
    negative quantity); otherwise ``_reason`` names the first required value
    that is missing (a reject) or is NULL for a clean sale. Amounts are
    net = unit_price x quantity, tax = net x tax_rate, gross = net + tax.
    """
    typed = (latest.withColumn("_removed", F.coalesce(F.col("quantity") < 0, F.lit(True)))
             .withColumn("raw_sale_date", F.col("sale_date"))
             .withColumn("sale_date", iso_date("sale_date"))
             .withColumn("channel", standardize("channel")))
    reason = F.lit(None).cast("string")
    for column, label in reversed(SALES_REQUIRED_CHECKS):
        reason = F.when(F.col(column).isNull(), F.lit(label)).otherwise(reason)
    net = F.col("unit_price") * F.col("quantity")
    return (typed.withColumn("_reason", reason)
            .withColumn("net_amount", net)
            .withColumn("tax_amount", net * F.col("tax_rate"))
            .withColumn("gross_amount", net + net * F.col("tax_rate")))


def kept_sales(sales_raw: DataFrame) -> DataFrame:
    """The latest delivery of each sale that passes the quantity rule, typed, with its reject reason.

    The quantity rule runs after deduplication, so a latest delivery with NULL
    or negative quantity removes the sale and an older valid delivery does not
    come back. ``_reason`` is NULL for a clean sale.
    """
    return judge_sales(latest_sales(sales_raw)).where(~F.col("_removed")).drop("_removed")


def clean_sales(sales_raw: DataFrame) -> DataFrame:
    """Silver sales: one clean row per sale_id with net, tax and gross amounts (unrounded)."""
    return kept_sales(sales_raw).where(F.col("_reason").isNull()).select(*SALES_COLUMNS)


def sales_rejects(sales_raw: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Bronze sales that silver cleaning rejects, with the first failing check as reason.

    Corrupt rows and rows without sale_id are rejected one by one; a sale whose
    kept delivery misses a required value is rejected once. Sales removed by
    the quantity rule are not rejects.
    """
    kept = kept if kept is not None else kept_sales(sales_raw)
    unusable = sales_raw.where(F.col("_corrupt_record").isNotNull() | F.col("sale_id").isNull()).select(
        "sale_id",
        F.when(F.col("_corrupt_record").isNotNull(), F.lit("corrupt_record"))
        .otherwise(F.lit("missing_sale_id")).alias("reason"),
        F.col("sale_date").alias("raw_sale_date"), "_ingest_ts", "_source_file")
    failed = kept.where(F.col("_reason").isNotNull()).select(
        "sale_id", F.col("_reason").alias("reason"), "raw_sale_date", "_ingest_ts", "_source_file")
    return unusable.unionByName(failed)


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    """Silver customers: one row per customer and effective time.

    effective_from is the source's change time, or the delivery time when the
    feed did not carry one. Latest = greatest ``_ingest_ts``, then greatest
    ``_source_file``. Rows missing name, email, country or the active flag are dropped.
    """
    rows = (_is_record(customers_raw, "customer_id")
            .withColumn("email", standardize("email"))
            .withColumn("registration_date", iso_date("registration_date"))
            .withColumn("effective_from", F.coalesce("updated_at", "_ingest_ts"))
            .select("customer_id", "name", "email", "phone", "address", "country", "registration_date",
                    "is_active", "effective_from", "_ingest_ts", "_source_file"))
    latest = latest_per_key(rows, ["customer_id", "effective_from"],
                            [F.col("_ingest_ts"), F.col("_source_file")])
    return latest.where(F.col("name").isNotNull() & F.col("email").isNotNull()
                        & F.col("country").isNotNull() & F.col("is_active").isNotNull())


def clean_products(products_raw: DataFrame) -> DataFrame:
    """Silver products: one row per product and delivery time, text exactly as delivered."""
    rows = (_is_record(products_raw, "product_id")
            .withColumn("effective_from", F.col("_ingest_ts"))
            .select("product_id", "title", "category", "isbn", "brand", "description", "effective_from",
                    "_ingest_ts", "_source_file"))
    latest = latest_per_key(rows, ["product_id", "effective_from"], [F.col("_source_file")])
    return latest.where(F.col("title").isNotNull() & F.col("category").isNotNull())


def clean_pricing(pricing_raw: DataFrame) -> DataFrame:
    """Silver pricing: one row per product and price date, valid from 00:00 UTC of that date.

    Currency is not part of the key, so a second currency on the same date
    competes with the first. Latest = greatest ``_ingest_ts``, then
    ``_source_file``, then currency, then list price (NULL lowest). Negative or
    missing prices and missing currency, discount or tax rate drop the row.
    """
    rows = (_is_record(pricing_raw, "product_id")
            .withColumn("price_effective_date", iso_date("effective_date"))
            .where(F.col("price_effective_date").isNotNull())
            .withColumn("effective_from", utc_midnight("price_effective_date"))
            .select("product_id", "currency", "list_price", "discount", "tax_rate", "price_effective_date",
                    "effective_from", "_ingest_ts", "_source_file"))
    latest = latest_per_key(rows, ["product_id", "price_effective_date"],
                            [F.col("_ingest_ts"), F.col("_source_file"), F.col("currency"),
                             F.col("list_price")])
    return latest.where((F.col("list_price") >= 0) & F.col("currency").isNotNull()
                        & F.col("discount").isNotNull() & F.col("tax_rate").isNotNull())


def clean_billing(billing_raw: DataFrame) -> DataFrame:
    """Silver billing: the latest status record per billing id, method and status standardized.

    Latest = greatest ``_ingest_ts``; at equal times a final status beats
    'pending', then the greatest status, then the greatest amount (NULL lowest).
    """
    rows = (_is_record(billing_raw, "billing_id")
            .withColumn("payment_method", standardize("payment_method"))
            .withColumn("status", standardize("status"))
            .select("billing_id", "invoice_id", "payment_method", "terms", "status", "amount",
                    "_ingest_ts", "_source_file"))
    latest = latest_per_key(rows, ["billing_id"],
                            [F.col("_ingest_ts"), F.col("status") != F.lit("pending"), F.col("status"),
                             F.col("amount")])
    return latest.where(F.col("invoice_id").isNotNull() & F.col("payment_method").isNotNull()
                        & F.col("status").isNotNull() & F.col("amount").isNotNull())


# -- jobs ----------------------------------------------------------------------

def _warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_root or new_folder(spark, "warehouse"))


def write_silver_sales(spark: SparkSession, sales_raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Overwrite silver.sales (laid out by sale_date) and silver.sales_rejects from one pass."""
    kept = kept_sales(sales_raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.overwrite(kept.where(F.col("_reason").isNull()).select(*SALES_COLUMNS), "silver.sales")
        wh.overwrite(sales_rejects(sales_raw, kept), "silver.sales_rejects")
    finally:
        kept.unpersist()
    return wh.read("silver.sales").select(*SALES_COLUMNS)


def silver_sales_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean bronze sales into silver.sales and its rejects; return silver.sales."""
    return write_silver_sales(spark, read_raw(spark, tables_dir, "sales_raw"), _warehouse(spark, warehouse_root))


def silver_sales_rejects_job(spark: SparkSession, tables_dir: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """Clean bronze sales and return the rejects table it wrote."""
    wh = _warehouse(spark, warehouse_root)
    write_silver_sales(spark, read_raw(spark, tables_dir, "sales_raw"), wh)
    return wh.read("silver.sales_rejects").select(*REJECT_COLUMNS)


def silver_customers_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    return wh.overwrite(clean_customers(read_raw(spark, tables_dir, "customers_raw")), "silver.customers")


def silver_products_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    return wh.overwrite(clean_products(read_raw(spark, tables_dir, "products_raw")), "silver.products")


def silver_pricing_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    out = wh.overwrite(clean_pricing(read_raw(spark, tables_dir, "pricing_raw")), "silver.pricing")
    return out.select("product_id", "currency", "list_price", "discount", "tax_rate", "price_effective_date",
                      "effective_from", "_ingest_ts", "_source_file")


def silver_billing_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    return wh.overwrite(clean_billing(read_raw(spark, tables_dir, "billing_raw")), "silver.billing")


# -- reference SQL (DuckDB, over views named after the raw tables) --------------

# Silver sales, written as plain SQL: the same rules as ``clean_sales``.
CLEAN_SALES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY _ingest_ts DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, billing_id DESC NULLS LAST,
             sale_date DESC NULLS LAST, tax_rate DESC NULLS LAST, store_id DESC NULLS LAST,
             channel DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
  FROM sales_raw WHERE _corrupt_record IS NULL AND sale_id IS NOT NULL
), typed AS (
  SELECT sale_id, customer_id, product_id, billing_id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
         quantity, unit_price, tax_rate, store_id, lower(trim(channel, ' ')) AS channel,
         _ingest_ts, _source_file
  FROM ranked WHERE rn = 1 AND quantity >= 0
)
SELECT sale_id, customer_id, product_id, billing_id, sale_date, quantity, unit_price, tax_rate,
       store_id, channel, unit_price * quantity AS net_amount,
       unit_price * quantity * tax_rate AS tax_amount,
       unit_price * quantity + unit_price * quantity * tax_rate AS gross_amount,
       _ingest_ts, _source_file
FROM typed
WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND unit_price IS NOT NULL AND tax_rate IS NOT NULL AND store_id IS NOT NULL AND channel IS NOT NULL
"""

# Silver customers as plain SQL.
CLEAN_CUSTOMERS_SQL = """
WITH rows AS (
  SELECT customer_id, name, lower(trim(email, ' ')) AS email, phone, address, country,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(registration_date AS DATE) END AS registration_date,
         is_active, coalesce(updated_at, _ingest_ts) AS effective_from, _ingest_ts, _source_file
  FROM customers_raw WHERE _corrupt_record IS NULL AND customer_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, effective_from
    ORDER BY _ingest_ts DESC, _source_file DESC, name DESC NULLS LAST, email DESC NULLS LAST,
             phone DESC NULLS LAST, address DESC NULLS LAST, country DESC NULLS LAST,
             registration_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM rows
)
SELECT customer_id, name, email, phone, address, country, registration_date, is_active,
       effective_from, _ingest_ts, _source_file
FROM ranked
WHERE rn = 1 AND name IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL AND is_active IS NOT NULL
"""

# Silver pricing as plain SQL.
CLEAN_PRICING_SQL = """
WITH rows AS (
  SELECT product_id, currency, list_price, discount, tax_rate,
         CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(effective_date AS DATE) END AS price_effective_date,
         _ingest_ts, _source_file
  FROM pricing_raw WHERE _corrupt_record IS NULL AND product_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id, price_effective_date
    ORDER BY _ingest_ts DESC, _source_file DESC, currency DESC NULLS LAST, list_price DESC NULLS LAST,
             discount DESC NULLS LAST, tax_rate DESC NULLS LAST) AS rn
  FROM rows WHERE price_effective_date IS NOT NULL
)
SELECT product_id, currency, list_price, discount, tax_rate, price_effective_date,
       make_timestamptz(year(price_effective_date), month(price_effective_date), day(price_effective_date),
                        0, 0, 0, 'UTC') AS effective_from,
       _ingest_ts, _source_file
FROM ranked
WHERE rn = 1 AND list_price >= 0 AND currency IS NOT NULL AND discount IS NOT NULL AND tax_rate IS NOT NULL
"""

# Silver billing as plain SQL.
CLEAN_BILLING_SQL = """
WITH rows AS (
  SELECT billing_id, invoice_id, lower(trim(payment_method, ' ')) AS payment_method, terms,
         lower(trim(status, ' ')) AS status, amount, _ingest_ts, _source_file
  FROM billing_raw WHERE _corrupt_record IS NULL AND billing_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY billing_id
    ORDER BY _ingest_ts DESC, (status <> 'pending') DESC NULLS LAST, status DESC NULLS LAST,
             amount DESC NULLS LAST, invoice_id DESC NULLS LAST, payment_method DESC NULLS LAST,
             terms DESC NULLS LAST, _source_file DESC) AS rn
  FROM rows
)
SELECT billing_id, invoice_id, payment_method, terms, status, amount, _ingest_ts, _source_file
FROM ranked
WHERE rn = 1 AND invoice_id IS NOT NULL AND payment_method IS NOT NULL AND status IS NOT NULL
  AND amount IS NOT NULL
"""

# Silver products as plain SQL.
CLEAN_PRODUCTS_SQL = """
WITH ranked AS (
  SELECT product_id, title, category, isbn, brand, description, _ingest_ts AS effective_from, _ingest_ts,
         _source_file,
         row_number() OVER (
           PARTITION BY product_id, _ingest_ts
           ORDER BY _source_file DESC, title DESC NULLS LAST, category DESC NULLS LAST, isbn DESC NULLS LAST,
                    brand DESC NULLS LAST, description DESC NULLS LAST) AS rn
  FROM products_raw WHERE _corrupt_record IS NULL AND product_id IS NOT NULL
)
SELECT product_id, title, category, isbn, brand, description, effective_from, _ingest_ts, _source_file
FROM ranked WHERE rn = 1 AND title IS NOT NULL AND category IS NOT NULL
"""

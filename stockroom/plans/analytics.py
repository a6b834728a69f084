"""Approximate counts, samples, basket pairs and identity clusters over clean data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.operators.graph import components
from stockroom.plans.inputs import Inputs


def approx_distinct_customers_by_store_day(spark: SparkSession, tables_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Distinct buying customers per store and day from a HyperLogLog sketch (0.8% standard error, exact for small groups)."""
    s = Inputs(spark, tables_dir).sales
    return s.groupBy("store_id", "sale_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_buckets)).cast("long")
        .alias("approx_customers"))


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line gross value per channel.

    The percentile sketch returns values that occur in the data, with a rank
    error of at most n / ``accuracy``.
    """
    s = Inputs(spark, tables_dir).sales
    q = F.percentile_approx("gross_amount", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products on the most clean sale lines.

    Counts come from one aggregation pass with partial aggregation per task;
    they are exact, so they meet any error bound, and a product with a large
    share of lines is pre-counted before the shuffle.
    """
    s = Inputs(spark, tables_dir).sales
    counts = s.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    top = counts.orderBy(F.col("approx_lines").desc(), F.col("product_id")).limit(n)
    w = Window.orderBy(F.col("approx_lines").desc(), F.col("product_id"))
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "approx_lines")


def stratified_sample_sales(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean sales, the same fraction in every channel.

    Each sale is kept when a seeded hash of its sale_id falls under the
    fraction: independent per sale, and the same for the same seed however
    the data is partitioned.
    """
    s = Inputs(spark, tables_dir).sales
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("sale_id")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return s.where(u < fraction).select("sale_id", "channel", "sale_date", "customer_id", "product_id", "quantity",
                                        "gross_amount")


def product_pairs_same_invoice(spark: SparkSession, tables_dir: str, min_together: int = 3) -> DataFrame:
    """Product pairs on at least ``min_together`` invoices, with support, confidence and lift.

    Only products on at least ``min_together`` invoices can form such a pair,
    so the others are dropped before pairing. Pairs are formed by a join on
    the invoice, which adaptive execution splits when an invoice is very
    large, and counted with a partial aggregation.
    """
    s = Inputs(spark, tables_dir).sales
    baskets = s.where(F.col("billing_id").isNotNull()).select("billing_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_inv"))
    frequent = support.where(F.col("_inv") >= min_together).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("billing_id", F.col("product_id").alias("product_a"))
    b = kept.select("billing_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "billing_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_together))
    n_invoices = baskets.select("billing_id").distinct().count()
    sa = support.select(F.col("product_id").alias("product_a"), F.col("_inv").alias("invoices_a"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("_inv").alias("invoices_b"))
    out = pairs.join(sa, "product_a").join(sb, "product_b")
    return out.select(
        "product_a", "product_b", "together", "invoices_a", "invoices_b",
        (F.col("together") / F.col("invoices_a")).alias("confidence_a_to_b"),
        (F.col("together") * F.lit(n_invoices) / (F.col("invoices_a") * F.col("invoices_b"))).alias("lift"))


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster customer ids that share an email or a phone number, transitively.

    Emails are compared as cleaned (trimmed, lower-case); phones by their
    digits only. The cluster id is the smallest customer id in the cluster.
    """
    c = Inputs(spark, tables_dir).customers
    digits = F.regexp_replace("phone", "[^0-9]", "")
    links = (c.select("customer_id", F.concat(F.lit("e:"), F.col("email")).alias("attr"))
             .unionByName(c.select("customer_id", F.when(digits != "", F.concat(F.lit("p:"), digits)).alias("attr"))))
    labels = components(links, "customer_id", "attr")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")

"""Quality jobs: rule results appended to the quality log, and cross-layer checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import utc_timestamp
from stockroom.operators.quality import RESULT_COLUMNS, foreign_key, non_negative, not_null, run_rules, unique
from stockroom.plans import params
from stockroom.plans.inputs import Inputs
from stockroom.plans.silver import _warehouse
from stockroom.sources.tables import read_raw
from stockroom.sources.warehouse import stage


def sales_rules(spark: SparkSession, tables_dir: str, batch_id: str = "sales-2025-02-01",
                execution_ts=params.AS_OF) -> DataFrame:
    """Quality results of bronze sales: required ids and date, non-negative amounts,
    unique sale ids and known customers, products and invoices."""
    def raw(name):
        return read_raw(spark, tables_dir, name)
    rules = [not_null("sale_id"), not_null("customer_id"), not_null("product_id"), not_null("sale_date"),
             non_negative("quantity"), non_negative("unit_price"), unique("sale_id"),
             foreign_key("customer_id", raw("customers_raw")), foreign_key("product_id", raw("products_raw")),
             foreign_key("billing_id", raw("billing_raw"))]
    return run_rules(raw("sales_raw"), rules, batch_id, "bronze.sales_raw", execution_ts)


def reference_rules(spark: SparkSession, tables_dir: str, batch_id: str = "reference-2025-02-01",
                    execution_ts=params.AS_OF) -> DataFrame:
    """Quality results of the bronze customer, product, price and invoice tables."""
    def raw(name):
        return read_raw(spark, tables_dir, name)
    checks = [
        ("bronze.customers_raw", raw("customers_raw"),
         [not_null("email"), not_null("country"), unique("customer_id")]),
        ("bronze.products_raw", raw("products_raw"), [not_null("title"), not_null("category")]),
        ("bronze.pricing_raw", raw("pricing_raw"),
         [non_negative("list_price"), foreign_key("product_id", raw("products_raw"))]),
        ("bronze.billing_raw", raw("billing_raw"), [not_null("status"), non_negative("amount")]),
    ]
    return reduce(DataFrame.unionByName,
                  [run_rules(df, rules, batch_id, name, execution_ts) for name, df, rules in checks])


def _log(spark: SparkSession, results: DataFrame, warehouse_root: str | None) -> DataFrame:
    """Appends the results to the quality log and returns them alone, whatever earlier runs logged."""
    wh = _warehouse(spark, warehouse_root)
    results = stage(results.select(*RESULT_COLUMNS), "results")
    wh.append(results, "silver.dq_results")
    return results


def dq_sales_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                 batch_id: str = "sales-2025-02-01") -> DataFrame:
    """Run the sales rules, append them to silver.dq_results and return this batch's rows."""
    return _log(spark, sales_rules(spark, tables_dir, batch_id), warehouse_root)


def dq_reference_job(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                     batch_id: str = "reference-2025-02-01") -> DataFrame:
    """Run the reference-table rules, append them to silver.dq_results and return this batch's rows."""
    return _log(spark, reference_rules(spark, tables_dir, batch_id), warehouse_root)


def balance_results(balance: DataFrame, execution_ts, batch_id: str = "reconciliation-2025-02-01") -> DataFrame:
    """A quality result per sale day: its lines pass when the day balances."""
    passed = F.when(F.col("balanced"), F.col("silver_lines")).otherwise(0)
    failed = F.col("silver_lines") - passed
    return balance.select(
        F.lit(batch_id).alias("batch_id"), F.lit("gold.fact_sales").alias("table_name"),
        F.concat(F.lit("balanced_"), F.coalesce(F.col("sale_date").cast("string"), F.lit("unknown"))).alias("rule_name"),
        F.lit("reconciliation").alias("rule_type"), passed.cast("long").alias("passed_count"), failed.cast("long").alias("failed_count"),
        F.col("silver_lines").alias("total_count"), (failed / F.col("silver_lines")).alias("failure_rate"),
        utc_timestamp(execution_ts).alias("execution_ts"),
        F.to_json(F.struct("silver_gross", "fact_lines", "fact_gross", "summary_gross")).alias("details"))


def layer_balance(sales: DataFrame, fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Lines and gross per sale day in silver sales, the fact and the summary, and whether they balance."""
    silver = sales.groupBy("sale_date").agg(F.count(F.lit(1)).alias("silver_lines"),
                                            F.sum("gross_amount").alias("silver_gross"))
    fact_days = (fact.join(sales.select("sale_id", "sale_date"), "sale_id")
                 .groupBy("sale_date").agg(F.count(F.lit(1)).alias("fact_lines"),
                                           F.sum("gross_amount").alias("fact_gross")))
    summ = (summary.where(F.col("date_key") != -1).groupBy("date_key")
            .agg(F.sum("total_gross_amount").alias("summary_gross")))
    rows = (silver.join(fact_days, "sale_date", "left")
            .withColumn("date_key", F.date_format("sale_date", "yyyyMMdd").cast("int"))
            .join(summ, "date_key", "left"))
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("silver_gross"))
    balanced = ((F.coalesce("fact_lines", F.lit(0)) == F.col("silver_lines"))
                & (F.abs(F.coalesce("fact_gross", F.lit(0.0)) - F.col("silver_gross")) <= tol)
                & (F.col("summary_gross").isNull() | (F.abs(F.col("summary_gross") - F.col("silver_gross")) <= tol)))
    return rows.select("sale_date", "silver_lines", "silver_gross",
                       F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
                       "fact_gross", "summary_gross", balanced.alias("balanced"))


DIMENSION_CHECKS = ["overlapping_versions", "gaps", "multiple_current", "missing_current", "duplicate_keys",
                    "null_required"]


def overlapping_pairs(dim: DataFrame, key: str, key_col: str) -> DataFrame:
    """One row, ``overlapping_versions``: pairs of versions of one key whose intervals intersect.

    With a key's versions ordered by (start, surrogate key), version i at
    position p overlaps exactly the later versions that start before its end:
    C(end) - p, where C(end) counts the key's versions starting before end.
    C comes from one running count over the start and end events of the key,
    so no pairs of versions are formed. Empty or inverted intervals count 0.
    """
    dim = dim.where(F.col("effective_from") < F.col("effective_to"))  # empty intervals meet nothing
    order = Window.partitionBy(key).orderBy("effective_from", key_col)
    starts = dim.select(key, F.col("effective_from").alias("_t"), F.lit(1).alias("_kind"),
                        F.row_number().over(order).alias("_pos"), F.col(key_col).alias("_version"))
    ends = dim.select(key, F.col("effective_to").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("int"),
                      F.col(key_col).alias("_version"))
    events = starts.unionByName(ends.toDF(*starts.columns))
    running = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("_started", F.sum("_kind").over(running))
    # An end event's running count is C(end); its version's position comes
    # from the start events, matched by surrogate key.
    pos = starts.select(key, "_version", F.col("_pos").alias("_p"))
    per_end = counted.where(F.col("_kind") == 0).drop("_pos").join(pos, [key, "_version"])
    pairs = F.greatest(F.col("_started") - F.col("_p"), F.lit(0))
    return per_end.agg(F.coalesce(F.sum(pairs), F.lit(0)).cast("long").alias("overlapping_versions"))


def history_violations(dim: DataFrame, name: str, key: str, key_col: str, as_of=params.AS_OF) -> DataFrame:
    """Counts of broken type-2 laws in one dimension, one row per check.

    Overlaps and gaps compare each version with the next one of its key;
    since versions are sorted by start, a later version can only overlap
    through its immediate predecessor when intervals are well formed, and any
    other overlap also shows as an overlap with the next version.
    """
    from stockroom.operators.sequence import with_next
    steps = with_next(dim.where(F.col(key).isNotNull() & F.col("effective_from").isNotNull())
                      .select(key, key_col, "effective_from", "effective_to", "current_flag"),
                      [key], "effective_from", "_next_from").unionByName(
        dim.where(F.col(key).isNull() | F.col("effective_from").isNull())
        .select(key, key_col, "effective_from", "effective_to", "current_flag",
                F.lit(None).cast("timestamp").alias("_next_from")))
    as_of_col = utc_timestamp(as_of)
    overlaps = overlapping_pairs(dim.where(F.col(key).isNotNull() & F.col("effective_from").isNotNull()
                                           & F.col("effective_to").isNotNull()), key, key_col)
    per_key = steps.groupBy(key).agg(
        F.count_if(F.col("current_flag")).alias("_current"), F.min("effective_from").alias("_first"))
    counts = steps.agg(
        F.count_if(F.col("_next_from").isNotNull() & (F.col("_next_from") != F.col("effective_to"))).alias("gaps"),
        F.count_if(F.col(key).isNull() | F.col("effective_from").isNull() | F.col("effective_to").isNull()
                   | F.col("current_flag").isNull()).alias("null_required"))
    keys = per_key.agg(
        F.count_if(F.col("_current") > 1).alias("multiple_current"),
        F.count_if((F.col("_first") <= as_of_col) & (F.col("_current") == 0)).alias("missing_current"))
    dups = (dim.groupBy(key_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    def long(one_row: DataFrame) -> DataFrame:
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations"))
                                    for c in one_row.columns]))
        return one_row.select(stack.alias("_c")).select("_c.*")
    rows = long(overlaps).unionByName(long(counts)).unionByName(long(keys)).unionByName(long(dups))
    order = F.array_position(F.array(*[F.lit(c) for c in DIMENSION_CHECKS]), F.col("check_name"))
    return rows.select(F.lit(name).alias("dimension"), "check_name", "violations").orderBy(order)


def dimension_integrity_check(spark: SparkSession, tables_dir: str, as_of=params.AS_OF) -> DataFrame:
    inp = Inputs(spark, tables_dir, as_of)
    return reduce(DataFrame.unionByName, [
        history_violations(inp.dim_customer, "customer", "customer_id", "customer_key", as_of),
        history_violations(inp.dim_product, "product", "product_id", "product_key", as_of),
        history_violations(inp.dim_pricing, "pricing", "product_id", "pricing_key", as_of),
    ])

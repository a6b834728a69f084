"""Sales reports over clean sales, the silver entities and the type-2 dimensions.

Each report is a job ``(spark, tables_dir) -> DataFrame`` built from
``Inputs``; aggregations are partial before their shuffle, and joins to
dimensions are key joins that adaptive execution can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import month_start, utc_day, utc_midnight
from stockroom.operators.history import current_versions, joint_history, version_at
from stockroom.plans.inputs import Inputs
from stockroom.plans.dimensions import CUSTOMER_HISTORY_SQL, PRODUCT_HISTORY_SQL
from stockroom.plans.silver import CLEAN_BILLING_SQL, CLEAN_CUSTOMERS_SQL, CLEAN_SALES_SQL, judge_sales, latest_sales


def _at_midnight(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_at", utc_midnight("sale_date"))


def _current(dim: DataFrame, key: str, take: dict[str, str]) -> DataFrame:
    return current_versions(dim).select(key, *[F.col(s).alias(d) for s, d in take.items()])


# -- revenue by time and channel ---------------------------------------------------

def daily_revenue(sales: DataFrame) -> DataFrame:
    """Lines, units, net and gross revenue per sale day and channel."""
    return sales.groupBy("sale_date", "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum("net_amount").alias("net_revenue"), F.sum("gross_amount").alias("gross_revenue"))


def daily_revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(Inputs(spark, tables_dir).sales)


def gross_sales_by_year_category_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, quantity and lines by year, the product's current category and channel."""
    inp = Inputs(spark, tables_dir)
    cat = _current(inp.product_versions, "product_id", {"category": "category"})
    return (inp.sales.join(cat, "product_id", "left")
            .groupBy(F.year("sale_date").alias("year"), "category", "channel")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum("gross_amount").alias("total_gross_amount")))


def monthly_revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    return s.groupBy(month_start("sale_date").alias("month"), "store_id").agg(
        F.sum("gross_amount").alias("gross_revenue"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("billing_id").alias("invoices"), F.countDistinct("customer_id").alias("customers"))


def store_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    out = s.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("billing_id").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"), F.sum("gross_amount").alias("gross_revenue"))
    return out.withColumn("avg_invoice_value", F.when(F.col("invoices") > 0,
                                                      F.col("gross_revenue") / F.col("invoices")))


def revenue_moving_average_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily gross revenue per channel, days without sales counted as 0.

    Days are generated per channel between its first and last sale day, so each
    window partition is bounded by the calendar span, not by the data volume.
    """
    s = Inputs(spark, tables_dir).sales
    daily = s.groupBy("channel", F.col("sale_date").alias("day")).agg(F.sum("gross_amount").alias("gross_revenue"))
    span = daily.groupBy("channel").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select("channel", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = days.join(daily, ["channel", "day"], "left").fillna(0.0, subset=["gross_revenue"])
    w = Window.partitionBy("channel").orderBy("day").rowsBetween(-6, 0)
    return filled.select("channel", "day", "gross_revenue", (F.sum("gross_revenue").over(w) / 7).alias("avg_7d"))


def revenue_running_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    daily = s.groupBy("sale_date").agg(F.sum("gross_amount").alias("gross_revenue"))
    w = (Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("sale_date", "gross_revenue", F.sum("gross_revenue").over(w).alias("ytd_revenue"))


def tax_collected_by_rate_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    return s.groupBy(month_start("sale_date").alias("month"), "tax_rate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net_base"),
        F.sum("tax_amount").alias("tax_collected"))


def late_arriving_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month: sales delivered 72 hours or more after their day began, and the worst lag."""
    s = Inputs(spark, tables_dir).sales
    lag_us = F.unix_micros("_ingest_ts") - F.unix_micros(utc_midnight("sale_date"))
    rows = s.select(month_start("sale_date").alias("month"),
                    F.floor(lag_us / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
                    (lag_us >= F.lit(72 * 3_600_000_000)).alias("late"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"), F.max("lag_days").alias("max_lag_days"))


def weekend_holiday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday, weekend and weekday sales per year, typed by the calendar's flags."""
    inp = Inputs(spark, tables_dir)
    # The calendar covers a fixed range of days: a bounded table, broadcast.
    cal = F.broadcast(inp.calendar.select(F.col("date").alias("sale_date"), "is_weekend", "is_holiday"))
    typed = inp.sales.join(cal, "sale_date", "inner").withColumn(
        "day_type", F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend").otherwise("weekday"))
    return (typed.groupBy(F.year("sale_date").alias("year"), "day_type")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("gross_revenue"),
                 F.countDistinct("sale_date").alias("sale_days"))
            .withColumn("revenue_per_day", F.col("gross_revenue") / F.col("sale_days")))


# -- invoices ------------------------------------------------------------------

def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    bill = inp.billing.select("billing_id", F.col("payment_method").alias("_pm"), F.col("status").alias("_st"))
    rows = inp.sales.join(bill, "billing_id", "left")
    return rows.groupBy(month_start("sale_date").alias("month"),
                        F.coalesce("_pm", F.lit("unknown")).alias("payment_method"),
                        F.coalesce("_st", F.lit("unknown")).alias("status")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("billing_id").alias("invoices"),
        F.sum("gross_amount").alias("gross_revenue"))


def net_revenue_after_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    rows = inp.sales.join(inp.billing.select("billing_id", "status"), "billing_id", "left")

    def part(status):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("gross_amount"))), F.lit(0.0))
    out = rows.groupBy(month_start("sale_date").alias("month")).agg(
        F.sum("gross_amount").alias("gross_revenue"), part("refunded").alias("refunded"),
        part("failed").alias("failed"), part("pending").alias("pending"))
    return out.withColumn("collected", F.col("gross_revenue") - F.col("refunded") - F.col("failed")
                          - F.col("pending"))


def basket_size_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales.where(F.col("billing_id").isNotNull())
    return s.groupBy("billing_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("product_id").alias("distinct_products"), F.sum("gross_amount").alias("gross_revenue"),
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"))


def billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed amount per invoice against the gross sum of its clean lines."""
    inp = Inputs(spark, tables_dir)
    lines = (inp.sales.where(F.col("billing_id").isNotNull()).groupBy("billing_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("lines_gross")))
    billed = inp.billing.select("billing_id", F.col("amount").alias("billed_amount"))
    rows = billed.join(lines, "billing_id", "full")
    diff = F.col("billed_amount") - F.col("lines_gross")
    return rows.select(
        "billing_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "lines_gross", "billed_amount",
        diff.alias("difference"),
        F.when(F.col("billed_amount").isNull(), "no_invoice").when(F.col("lines_gross").isNull(), "no_lines")
        .when(F.abs(diff) <= 0.01, "match").otherwise("mismatch").alias("state"))


def invoice_settlement_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival, final status and hours until an invoice left 'pending'."""
    from stockroom.functions.columns import standardize
    inp = Inputs(spark, tables_dir)
    raw = inp.raw("billing_raw").where(F.col("_corrupt_record").isNull() & F.col("billing_id").isNotNull())
    status = standardize("status")
    per = raw.groupBy("billing_id").agg(
        F.min("_ingest_ts").alias("first_seen_ts"),
        F.min(F.when(status.isNotNull() & (status != "pending"), F.col("_ingest_ts"))).alias("settled_ts"))
    final = inp.billing.select("billing_id", F.col("status").alias("final_status"))
    hours = (F.unix_micros("settled_ts") - F.unix_micros("first_seen_ts")) / F.lit(3_600_000_000.0)
    return per.join(final, "billing_id", "left").select(
        "billing_id", "first_seen_ts", "final_status", "settled_ts", hours.alias("hours_to_settle"))


# -- products and prices -------------------------------------------------------------

def product_first_last_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    return s.groupBy("product_id").agg(
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
    ).withColumn("active_days", F.datediff("last_sale_date", "first_sale_date") + 1).select(
        "product_id", "first_sale_date", "last_sale_date", "active_days", "lines", "units")


def top_products_per_category_year(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by gross revenue per (year, category at sale time)."""
    inp = Inputs(spark, tables_dir)
    rows = version_at(_at_midnight(inp.sales), inp.product_versions, "product_id", "_at", {"category": "category"})
    per = (rows.where(F.col("category").isNotNull())
           .groupBy(F.year("sale_date").alias("year"), "category", "product_id")
           .agg(F.sum("gross_amount").alias("gross_revenue"), F.sum("quantity").cast("long").alias("units")))
    # One row per product and group here; the ranking keeps n per group (a top-k report).
    w = Window.partitionBy("year", "category").orderBy(F.col("gross_revenue").desc(), F.col("product_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("year", "category", "rank", "product_id", "gross_revenue", "units"))


def sales_yoy_growth_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    rows = version_at(_at_midnight(inp.sales), inp.product_versions, "product_id", "_at", {"category": "category"})
    monthly = rows.groupBy("category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("gross_amount").alias("gross_revenue"))
    prev = monthly.select(F.col("category").alias("_c"), (F.col("year") + 1).alias("_y"),
                          F.col("month").alias("_m"), F.col("gross_revenue").alias("prev_year_revenue"))
    cond = (F.col("category").eqNullSafe(F.col("_c")) & (F.col("year") == F.col("_y"))
            & (F.col("month") == F.col("_m")))
    out = monthly.join(prev, cond, "left")
    return out.select("category", "year", "month", "gross_revenue", "prev_year_revenue",
                      F.when(F.col("prev_year_revenue") != 0,
                             F.col("gross_revenue") / F.col("prev_year_revenue") - 1).alias("growth"))


def category_reclassification_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category using the category at sale time versus today's category."""
    inp = Inputs(spark, tables_dir)
    rows = version_at(_at_midnight(inp.sales), inp.product_versions, "product_id", "_at", {"category": "_then"})
    rows = rows.join(_current(inp.product_versions, "product_id", {"category": "_now"}), "product_id", "left")
    both = rows.select(F.col("_then").alias("category"), F.col("gross_amount").alias("_t"),
                       F.lit(0.0).alias("_n")).unionByName(
        rows.select(F.col("_now").alias("category"), F.lit(0.0).alias("_t"), F.col("gross_amount").alias("_n")))
    out = both.groupBy("category").agg(F.sum("_t").alias("revenue_then"), F.sum("_n").alias("revenue_now"))
    return out.withColumn("difference", F.col("revenue_now") - F.col("revenue_then"))


def sales_price_exact_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    prices = inp.pricing.select("product_id", F.col("price_effective_date").alias("sale_date"), "currency",
                                "list_price", "discount")
    return inp.sales.select("sale_id", "product_id", "sale_date").join(
        prices, ["product_id", "sale_date"], "left").select(
        "sale_id", "product_id", "sale_date", "currency", "list_price", "discount")


def price_deviation_report(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    """Unit price against list price less discount valid on the sale day; flags deviations over 5%."""
    inp = Inputs(spark, tables_dir)
    rows = version_at(_at_midnight(inp.sales), inp.price_versions, "product_id", "_at",
                      {"list_price": "_lp", "discount": "_disc", "effective_from": "_pk"})
    rows = rows.where(F.col("_pk").isNotNull())
    expected = F.col("_lp") * (1 - F.col("_disc"))
    out = rows.select("sale_id", "product_id", "sale_date", "unit_price", expected.alias("expected_price"))
    out = out.withColumn("deviation", F.col("unit_price") - F.col("expected_price")).withColumn(
        "relative_deviation", F.when(F.col("expected_price") != 0, F.col("deviation") / F.col("expected_price")))
    return out.withColumn("flagged", F.coalesce(F.abs("relative_deviation") > threshold, F.lit(False)))


def price_history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: price versions, first start, price range, current price and largest single increase."""
    from stockroom.operators.sequence import with_previous
    dim = Inputs(spark, tables_dir).price_versions
    prev = F.col("_prev_list_price")
    steps = with_previous(dim, ["product_id"], "effective_from", ["list_price"]).withColumn(
        "_inc", F.when(prev != 0, F.col("list_price") / prev - 1))
    return steps.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("effective_from").alias("first_effective_from"),
        F.min("list_price").alias("min_list_price"), F.max("list_price").alias("max_list_price"),
        F.max(F.when(F.col("current_flag"), F.col("list_price"))).alias("current_list_price"),
        F.max("_inc").alias("max_increase"))


def pricing_currency_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced in more than one currency on one effective date."""
    from stockroom.functions.columns import iso_date, trim_spaces
    raw = Inputs(spark, tables_dir).raw("pricing_raw")
    rows = (raw.where(F.col("_corrupt_record").isNull() & F.col("product_id").isNotNull()
                      & F.col("currency").isNotNull())
            .select("product_id", iso_date("effective_date").alias("price_effective_date"),
                    F.upper(trim_spaces("currency")).alias("currency"))
            .where(F.col("price_effective_date").isNotNull()))
    # Currencies per product and day are few; the set is built after a partial aggregation.
    out = rows.groupBy("product_id", "price_effective_date").agg(
        F.array_sort(F.collect_set("currency")).alias("currencies"), F.count(F.lit(1)).alias("records"))
    return out.where(F.size("currencies") >= 2)


# -- customers ---------------------------------------------------------------------

def inactive_customers_buying(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    rows = version_at(_at_midnight(inp.sales), inp.customer_versions, "customer_id", "_at", {"is_active": "_active"})
    return rows.where(F.col("_active") == F.lit(False)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("gross_revenue"),
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"))


def revenue_by_country_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    rows = version_at(_at_midnight(inp.sales), inp.customer_versions, "customer_id", "_at",
                      {"country": "country_at_sale"})
    rows = rows.join(_current(inp.customer_versions, "customer_id", {"country": "country_now"}), "customer_id", "left")
    return rows.groupBy(F.year("sale_date").alias("year"), "country_at_sale", "country_now").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("gross_revenue"))


def top_customers_lifetime(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest lifetime gross spend, with their current country."""
    inp = Inputs(spark, tables_dir)
    per = inp.sales.groupBy("customer_id").agg(
        F.sum("gross_amount").alias("gross_revenue"), F.count(F.lit(1)).alias("lines"),
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"))
    # A top-k report: take-ordered keeps n rows per task, then n overall.
    top = per.orderBy(F.col("gross_revenue").desc(), F.col("customer_id")).limit(n)
    w = Window.orderBy(F.col("gross_revenue").desc(), F.col("customer_id"))
    country = _current(inp.customer_versions, "customer_id", {"country": "country"})
    return (top.withColumn("rank", F.row_number().over(w)).join(country, "customer_id", "left")
            .select("rank", "customer_id", "gross_revenue", "lines", "first_sale_date", "last_sale_date",
                    "country"))


def customer_rfm(spark: SparkSession, tables_dir: str, reference_day: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every buying customer.

    A score counts the customers that do worse (by recency, frequency or
    spend) as a share of all buyers; the counts come from a distributed rank,
    so no step sorts all customers in one task.
    """
    from stockroom.operators.ranking import count_greater, count_smaller
    s = Inputs(spark, tables_dir).sales
    per = s.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_day).cast("date"), F.max("sale_date")).alias("recency_days"),
        F.countDistinct("sale_date").alias("frequency"), F.sum("gross_amount").alias("monetary"))
    per = count_greater(per, "recency_days", "_r")
    per = count_smaller(per, "frequency", "_f")
    per = count_smaller(per, "monetary", "_m")
    # The number of buyers is one scalar; it is passed as a literal.
    per = per.withColumn("_n", F.lit(per.count()))
    scored = per

    def score(c):
        return (1 + F.floor(5 * F.col(c) / F.col("_n"))).cast("int")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", score("_r").alias("r_score"),
                         score("_f").alias("f_score"), score("_m").alias("m_score"))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    active = s.select("customer_id", month_start("sale_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    rows = active.join(first, "customer_id")
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = (rows.groupBy("cohort_month",
                        F.months_between("month", "cohort_month").cast("int").alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active_customers")).join(sizes, "cohort_month"))
    return out.select("cohort_month", "months_since", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Inputs(spark, tables_dir).sales
    first = s.groupBy("customer_id").agg(month_start(F.min("sale_date")).alias("_first"))
    rows = s.join(first, "customer_id").withColumn("month", month_start("sale_date"))
    typed = rows.withColumn("customer_type", F.when(F.col("month") == F.col("_first"), "new").otherwise("returning"))
    return typed.groupBy("month", "customer_type").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"),
        F.sum("gross_amount").alias("gross_revenue"))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stockroom.operators.latest import latest_per_key
    inp = Inputs(spark, tables_dir)
    latest = latest_per_key(inp.customers.select("customer_id", "effective_from", "registration_date"),
                            ["customer_id"], [F.col("effective_from")])
    reg = latest.where(F.col("registration_date").isNotNull())
    first = inp.sales.groupBy("customer_id").agg(F.min("sale_date").alias("_first"))
    rows = reg.join(first, "customer_id", "left")
    early = F.col("_first") < F.col("registration_date")
    return rows.groupBy(month_start("registration_date").alias("registration_month")).agg(
        F.count(F.lit(1)).alias("registered"), F.count("_first").alias("buyers"),
        F.count_if(early).alias("early_buyers"),
        F.avg(F.when(~early, F.datediff("_first", "registration_date"))).alias("avg_days_to_first_purchase"))


def duplicate_customers_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Inputs(spark, tables_dir).customers
    pairs = c.select("email", "customer_id").distinct()
    out = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("customers"),
                                     F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return out.where(F.col("customers") >= 2)


# -- raw deliveries ----------------------------------------------------------------

BUSINESS_SALES_COLUMNS = ["sale_id", "customer_id", "product_id", "billing_id", "sale_date", "quantity",
                          "unit_price", "tax_rate", "store_id", "channel"]


def sales_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale ids delivered more than once: deliveries, distinct versions and ties at the latest time."""
    raw = Inputs(spark, tables_dir).raw("sales_raw").where(
        F.col("_corrupt_record").isNull() & F.col("sale_id").isNotNull())
    version = F.struct(*BUSINESS_SALES_COLUMNS)
    per = raw.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(version).alias("distinct_versions"),
        F.min("_ingest_ts").alias("first_ingest_ts"), F.max("_ingest_ts").alias("last_ingest_ts"))
    repeated = per.where(F.col("deliveries") >= 2)
    at_last = (raw.join(repeated.select("sale_id", F.col("last_ingest_ts").alias("_ts")), "sale_id")
               .where(F.col("_ingest_ts") == F.col("_ts"))
               .groupBy("sale_id").agg((F.count_distinct(version) > 1).alias("tied_latest")))
    return repeated.join(at_last, "sale_id", "left").select(
        "sale_id", "deliveries", "distinct_versions", "first_ingest_ts", "last_ingest_ts",
        F.coalesce("tied_latest", F.lit(False)).alias("tied_latest"))


def monthly_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as known at its end and as known now, split into late, removed and corrected sales.

    Deliveries are first reduced to the last one of each sale and delivery month.
    That one states the sale until the month of the next delivery, so it was
    reported for its own month if that lies in between.
    """
    # The file is the last thing that decides between deliveries, and no figure depends on it.
    raw = Inputs(spark, tables_dir).raw("sales_raw").drop("_source_file").withColumn("_known", F.trunc(utc_day("_ingest_ts"), "month"))
    after = F.lead("_known").over(Window.partitionBy("sale_id").orderBy("_known"))
    # The window sorts at most one row per delivery month of a sale.
    known = judge_sales(latest_sales(raw, ["sale_id", "_known"])).withColumn("_next", after).withColumn(
        "_last", F.row_number().over(Window.partitionBy("sale_id").orderBy(F.col("_known").desc())) == 1)
    month = F.trunc("sale_date", "month")
    reported = (F.col("_known") <= month) & (F.col("_next").isNull() | (month < F.col("_next")))
    sales = known.where(~F.col("_removed") & F.col("_reason").isNull()).groupBy("sale_id", month.alias("month")).agg(
        F.max(F.when(reported, F.col("gross_amount"))).alias("then"), F.max(F.when(F.col("_last"), F.col("gross_amount"))).alias("now"))
    total = lambda amount, name: F.coalesce(F.sum(amount), F.lit(0.0)).alias(name)
    return sales.where("then is not null or now is not null").groupBy("month").agg(
        total(F.col("then"), "reported_gross"), total(F.col("now"), "final_gross"),
        total(F.when(F.col("then").isNull(), F.col("now")), "late_gross"),
        total(F.when(F.col("now").isNull(), F.col("then")), "removed_gross"),
        total(F.col("now") - F.col("then"), "corrected_gross"))


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales lacking a customer, product, price version or invoice on their sale day."""
    inp = Inputs(spark, tables_dir)
    rows = _at_midnight(inp.sales.select("sale_id", "sale_date", "customer_id", "product_id", "billing_id"))
    rows = version_at(rows, inp.customer_versions, "customer_id", "_at", {"effective_from": "_c"})
    offers = joint_history(inp.product_versions.withColumn("_p", F.lit(True)), inp.price_versions.withColumn("_q", F.lit(True)),
                           "product_id", "_p", "_q")
    rows = version_at(rows, offers, "product_id", "_at", {"_p": "_p", "_q": "_q"})
    bills = inp.billing.select("billing_id", F.lit(True).alias("_b"))
    rows = rows.join(bills, "billing_id", "left")
    out = rows.select("sale_id", "sale_date", F.col("_c").isNull().alias("no_customer"),
                      F.col("_p").isNull().alias("no_product"), F.col("_q").isNull().alias("no_price"),
                      F.col("_b").isNull().alias("no_invoice"))
    return out.where(F.col("no_customer") | F.col("no_product") | F.col("no_price") | F.col("no_invoice"))


# -- reference SQL (DuckDB, over views named after the raw tables) --------------

# Lines, units, net and gross revenue per sale day and channel.
DAILY_REVENUE_BY_CHANNEL_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT sale_date, channel, count(*) AS lines, sum(quantity)::BIGINT AS units,
       sum(net_amount) AS net_revenue, sum(gross_amount) AS gross_revenue
FROM clean_sales GROUP BY sale_date, channel
"""

# Revenue, lines, invoices and customers per month and store.
MONTHLY_REVENUE_BY_STORE_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT date_trunc('month', sale_date)::DATE AS month, store_id, sum(gross_amount) AS gross_revenue,
       count(*) AS lines, count(DISTINCT billing_id) AS invoices, count(DISTINCT customer_id) AS customers
FROM clean_sales GROUP BY 1, 2
"""

# Daily key figures per store.
STORE_DAILY_KPIS_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT store_id, sale_date, count(*) AS lines, count(DISTINCT billing_id) AS invoices,
       count(DISTINCT customer_id) AS customers, sum(gross_amount) AS gross_revenue,
       CASE WHEN count(DISTINCT billing_id) > 0 THEN sum(gross_amount) / count(DISTINCT billing_id) END
         AS avg_invoice_value
FROM clean_sales GROUP BY store_id, sale_date
"""

# Daily gross revenue with its running total within the year.
REVENUE_RUNNING_YTD_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
daily AS (SELECT sale_date, sum(gross_amount) AS gross_revenue FROM clean_sales GROUP BY sale_date)
SELECT sale_date, gross_revenue,
       sum(gross_revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM daily
"""

# Tax collected and its net base per month and rate.
TAX_COLLECTED_BY_RATE_MONTH_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT date_trunc('month', sale_date)::DATE AS month, tax_rate, count(*) AS lines,
       sum(net_amount) AS net_base, sum(tax_amount) AS tax_collected
FROM clean_sales GROUP BY 1, 2
"""

# First and last sale day, active days, lines and units per product.
PRODUCT_FIRST_LAST_SALE_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT product_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       (max(sale_date) - min(sale_date) + 1)::INTEGER AS active_days, count(*) AS lines,
       sum(quantity)::BIGINT AS units
FROM clean_sales GROUP BY product_id
"""

# Basket per invoice.
BASKET_SIZE_BY_INVOICE_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT billing_id, count(*) AS lines, sum(quantity)::BIGINT AS units, count(DISTINCT product_id) AS distinct_products,
       sum(gross_amount) AS gross_revenue, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM clean_sales WHERE billing_id IS NOT NULL GROUP BY billing_id
"""

# Monthly split of revenue between first-time and returning customers.
NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
first AS (SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS first_month
          FROM clean_sales GROUP BY customer_id)
SELECT date_trunc('month', s.sale_date)::DATE AS month,
       CASE WHEN date_trunc('month', s.sale_date)::DATE = f.first_month THEN 'new' ELSE 'returning' END
         AS customer_type,
       count(DISTINCT s.customer_id) AS customers, count(*) AS lines, sum(s.gross_amount) AS gross_revenue
FROM clean_sales s JOIN first f USING (customer_id) GROUP BY 1, 2
"""

# Monthly cohort retention.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
active AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS month FROM clean_sales),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       ((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month))::INTEGER
         AS months_since,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""

# Invoice amounts against the gross of their clean lines.
BILLING_RECONCILIATION_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
lines AS (SELECT billing_id, count(*) AS lines, sum(gross_amount) AS lines_gross
          FROM clean_sales WHERE billing_id IS NOT NULL GROUP BY billing_id),
billed AS (SELECT billing_id, amount AS billed_amount FROM ({CLEAN_BILLING_SQL}))
SELECT coalesce(b.billing_id, l.billing_id) AS billing_id, coalesce(l.lines, 0) AS lines, l.lines_gross,
       b.billed_amount, b.billed_amount - l.lines_gross AS difference,
       CASE WHEN b.billed_amount IS NULL THEN 'no_invoice' WHEN l.lines_gross IS NULL THEN 'no_lines'
            WHEN abs(b.billed_amount - l.lines_gross) <= 0.01 THEN 'match' ELSE 'mismatch' END AS state
FROM billed b FULL OUTER JOIN lines l ON b.billing_id = l.billing_id
"""

# Gross sales, quantity and lines by year, current product category and channel.
GROSS_SALES_BY_YEAR_CATEGORY_CHANNEL_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
products AS ({PRODUCT_HISTORY_SQL}),
current_category AS (SELECT product_id, category FROM products WHERE current_flag)
SELECT year(s.sale_date)::INTEGER AS year, c.category, s.channel, count(*) AS transaction_count,
       sum(s.quantity)::BIGINT AS total_quantity, sum(s.gross_amount) AS total_gross_amount
FROM clean_sales s LEFT JOIN current_category c USING (product_id)
GROUP BY 1, 2, 3
"""

# Late deliveries per sale month.
LATE_ARRIVING_SALES_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
lags AS (SELECT date_trunc('month', sale_date)::DATE AS month,
                epoch_us(_ingest_ts) - epoch_us(sale_date::TIMESTAMP) AS lag_us FROM clean_sales)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE lag_us >= 72 * 3600000000) AS late_lines,
       (count(*) FILTER (WHERE lag_us >= 72 * 3600000000)) / count(*) AS late_share,
       max(floor(lag_us / 86400000000))::INTEGER AS max_lag_days
FROM lags GROUP BY month
"""

# Monthly revenue by payment method and invoice status.
PAYMENT_METHOD_MIX_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}), billing AS ({CLEAN_BILLING_SQL})
SELECT date_trunc('month', s.sale_date)::DATE AS month, coalesce(b.payment_method, 'unknown') AS payment_method,
       coalesce(b.status, 'unknown') AS status, count(*) AS lines, count(DISTINCT s.billing_id) AS invoices,
       sum(s.gross_amount) AS gross_revenue
FROM clean_sales s LEFT JOIN billing b USING (billing_id) GROUP BY 1, 2, 3
"""

# Monthly gross revenue, its refunded, failed and pending parts, and what was collected.
NET_REVENUE_AFTER_REFUNDS_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}), billing AS ({CLEAN_BILLING_SQL}),
m AS (
  SELECT date_trunc('month', s.sale_date)::DATE AS month, sum(s.gross_amount) AS gross_revenue,
         coalesce(sum(s.gross_amount) FILTER (WHERE b.status = 'refunded'), 0.0) AS refunded,
         coalesce(sum(s.gross_amount) FILTER (WHERE b.status = 'failed'), 0.0) AS failed,
         coalesce(sum(s.gross_amount) FILTER (WHERE b.status = 'pending'), 0.0) AS pending
  FROM clean_sales s LEFT JOIN billing b USING (billing_id) GROUP BY 1
)
SELECT *, gross_revenue - refunded - failed - pending AS collected FROM m
"""

# Products priced in several currencies on one date.
PRICING_CURRENCY_CONFLICTS_SQL = """
WITH rows AS (
  SELECT product_id, TRY_CAST(effective_date AS DATE) AS price_effective_date, upper(trim(currency, ' ')) AS currency
  FROM pricing_raw
  WHERE _corrupt_record IS NULL AND product_id IS NOT NULL AND currency IS NOT NULL
    AND regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT product_id, price_effective_date, list_sort(list(DISTINCT currency)) AS currencies, count(*) AS records
FROM rows WHERE price_effective_date IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT currency) >= 2
"""

# First arrival, final status and settlement time per invoice.
INVOICE_SETTLEMENT_TIME_SQL = f"""
WITH billing AS ({CLEAN_BILLING_SQL}),
per AS (
  SELECT billing_id, min(_ingest_ts) AS first_seen_ts,
         min(_ingest_ts) FILTER (WHERE lower(trim(status, ' ')) <> 'pending') AS settled_ts
  FROM billing_raw WHERE _corrupt_record IS NULL AND billing_id IS NOT NULL GROUP BY billing_id
)
SELECT p.billing_id, p.first_seen_ts, b.status AS final_status, p.settled_ts,
       (epoch_us(p.settled_ts) - epoch_us(p.first_seen_ts)) / 3600000000.0 AS hours_to_settle
FROM per p LEFT JOIN billing b USING (billing_id)
"""

# Emails shared by several customer ids.
DUPLICATE_CUSTOMERS_BY_EMAIL_SQL = f"""
WITH silver AS ({CLEAN_CUSTOMERS_SQL})
SELECT email, count(DISTINCT customer_id) AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM silver GROUP BY email HAVING count(DISTINCT customer_id) >= 2
"""

# Holiday, weekend and weekday sales per year over the 2020 to 2030 calendar.
WEEKEND_HOLIDAY_SALES_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
cal AS (
  SELECT d::DATE AS sale_date, isodow(d) IN (6, 7) AS is_weekend,
         d::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
  FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
),
typed AS (
  SELECT s.*, CASE WHEN c.is_holiday THEN 'holiday' WHEN c.is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type
  FROM clean_sales s JOIN cal c USING (sale_date)
)
SELECT year(sale_date)::INTEGER AS year, day_type, count(*) AS lines, sum(gross_amount) AS gross_revenue,
       count(DISTINCT sale_date) AS sale_days, sum(gross_amount) / count(DISTINCT sale_date) AS revenue_per_day
FROM typed GROUP BY 1, 2
"""

# The hundred customers with the highest lifetime spend and their current country.
TOP_CUSTOMERS_LIFETIME_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
customers AS ({CUSTOMER_HISTORY_SQL}),
per AS (
  SELECT customer_id, sum(gross_amount) AS gross_revenue, count(*) AS lines, min(sale_date) AS first_sale_date,
         max(sale_date) AS last_sale_date
  FROM clean_sales GROUP BY customer_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY gross_revenue DESC, customer_id) AS rank FROM per)
SELECT r.rank::INTEGER AS rank, r.customer_id, r.gross_revenue, r.lines, r.first_sale_date, r.last_sale_date,
       c.country
FROM ranked r LEFT JOIN (SELECT customer_id, country FROM customers WHERE current_flag) c USING (customer_id)
WHERE r.rank <= 100
"""

# Sale ids delivered more than once.
SALES_DUPLICATE_REPORT_SQL = """
WITH rows AS (
  SELECT *, {'sale_id': sale_id, 'customer_id': customer_id, 'product_id': product_id, 'billing_id': billing_id,
             'sale_date': sale_date, 'quantity': quantity, 'unit_price': unit_price, 'tax_rate': tax_rate,
             'store_id': store_id, 'channel': channel} AS version
  FROM sales_raw WHERE _corrupt_record IS NULL AND sale_id IS NOT NULL
),
per AS (
  SELECT sale_id, count(*) AS deliveries, count(DISTINCT version) AS distinct_versions,
         min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
  FROM rows GROUP BY sale_id HAVING count(*) >= 2
),
at_last AS (
  SELECT r.sale_id, count(DISTINCT r.version) > 1 AS tied_latest
  FROM rows r JOIN per p ON r.sale_id = p.sale_id AND r._ingest_ts = p.last_ingest_ts GROUP BY r.sale_id
)
SELECT p.*, coalesce(a.tied_latest, false) AS tied_latest FROM per p LEFT JOIN at_last a USING (sale_id)
"""

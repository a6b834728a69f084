"""Reports agree with their reference SQL; hand-checked laws of the others."""

import pytest
from pyspark.sql import functions as F

from stockroom.plans import analytics, reports
from stockroom.plans.inputs import Inputs
from stockroom.plans.silver import CLEAN_SALES_SQL
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

ORACLES = [
    (reports.daily_revenue_by_channel, reports.DAILY_REVENUE_BY_CHANNEL_SQL),
    (reports.monthly_revenue_by_store, reports.MONTHLY_REVENUE_BY_STORE_SQL),
    (reports.store_daily_kpis, reports.STORE_DAILY_KPIS_SQL),
    (reports.revenue_running_ytd, reports.REVENUE_RUNNING_YTD_SQL),
    (reports.tax_collected_by_rate_month, reports.TAX_COLLECTED_BY_RATE_MONTH_SQL),
    (reports.product_first_last_sale, reports.PRODUCT_FIRST_LAST_SALE_SQL),
    (reports.basket_size_by_invoice, reports.BASKET_SIZE_BY_INVOICE_SQL),
    (reports.new_vs_returning_revenue, reports.NEW_VS_RETURNING_REVENUE_SQL),
    (reports.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    (reports.billing_reconciliation, reports.BILLING_RECONCILIATION_SQL),
    (reports.gross_sales_by_year_category_channel, reports.GROSS_SALES_BY_YEAR_CATEGORY_CHANNEL_SQL),
    (reports.late_arriving_sales, reports.LATE_ARRIVING_SALES_SQL),
    (reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    (reports.net_revenue_after_refunds, reports.NET_REVENUE_AFTER_REFUNDS_SQL),
    (reports.pricing_currency_conflicts, reports.PRICING_CURRENCY_CONFLICTS_SQL),
    (reports.invoice_settlement_time, reports.INVOICE_SETTLEMENT_TIME_SQL),
    (reports.duplicate_customers_by_email, reports.DUPLICATE_CUSTOMERS_BY_EMAIL_SQL),
    (reports.weekend_holiday_sales, reports.WEEKEND_HOLIDAY_SALES_SQL),
    (reports.top_customers_lifetime, reports.TOP_CUSTOMERS_LIFETIME_SQL),
    (reports.sales_duplicate_report, reports.SALES_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_report_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, mid_dir)), rows_of_duck(duck(mid_dir), sql))


def test_gross_sales_totals_equal_clean_sales(spark, small_dir):
    out = reports.gross_sales_by_year_category_channel(spark, small_dir)
    got = out.agg(F.sum("transaction_count"), F.sum("total_quantity"), F.sum("total_gross_amount")).first()
    want = Inputs(spark, small_dir).sales.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("gross_amount")).first()
    assert got[0] == want[0] and got[1] == want[1] and got[2] == pytest.approx(want[2], rel=1e-9)


def test_restatement_matches_cleaning_at_each_month_end(spark, small_dir):
    con = duck(small_dir)
    final = {r[0]: r[1:] for r in con.execute(f"SELECT sale_id, date_trunc('month', sale_date)::DATE, gross_amount FROM ({CLEAN_SALES_SQL})").fetchall()}
    want = {}
    for month in {m for m, _ in final.values()} | {r[0] for r in con.execute(
            "SELECT DISTINCT date_trunc('month', TRY_CAST(sale_date AS DATE))::DATE FROM sales_raw WHERE sale_date LIKE '____-__-__'").fetchall() if r[0]}:
        known = CLEAN_SALES_SQL.replace("FROM sales_raw WHERE", f"FROM sales_raw WHERE _ingest_ts < TIMESTAMPTZ '{month} 00:00:00+00' + INTERVAL 1 MONTH AND")
        then = dict(con.execute(f"SELECT sale_id, gross_amount FROM ({known}) WHERE date_trunc('month', sale_date) = DATE '{month}'").fetchall())
        now = {s: g for s, (m, g) in final.items() if m == month}
        if then or now:
            want[month] = (sum(then.values()), sum(now.values()), sum(g for s, g in now.items() if s not in then),
                           sum(g for s, g in then.items() if s not in now), sum(g - then[s] for s, g in now.items() if s in then))
    got = {r[0]: tuple(r[1:]) for r in reports.monthly_revenue_restatement(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for month, amounts in want.items():
        assert got[month] == pytest.approx(amounts, rel=1e-9, abs=1e-6)


def test_moving_average_fills_days_with_zero(spark, small_dir):
    out = reports.revenue_moving_average_7d(spark, small_dir)
    per = out.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("a"), F.max("day").alias("b"))
    for r in per.collect():
        assert r.n == (r.b - r.a).days + 1


def test_rfm_scores_match_brute_force(spark, small_dir):
    rows = reports.customer_rfm(spark, small_dir).collect()
    n = len(rows)
    for r in rows[:50]:
        greater_recency = sum(1 for o in rows if o.recency_days > r.recency_days)
        smaller_freq = sum(1 for o in rows if o.frequency < r.frequency)
        smaller_money = sum(1 for o in rows if o.monetary < r.monetary)
        assert r.r_score == 1 + (5 * greater_recency) // n
        assert r.f_score == 1 + (5 * smaller_freq) // n
        assert r.m_score == 1 + (5 * smaller_money) // n


def test_approximations_stay_within_their_bounds(spark, mid_dir):
    sales = Inputs(spark, mid_dir).sales
    exact = {(r.store_id, r.sale_date): r.n for r in
             sales.groupBy("store_id", "sale_date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {(r.store_id, r.sale_date): r.approx_customers for r in
              analytics.approx_distinct_customers_by_store_day(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v and approx[k] >= 1 for k, v in exact.items())
    for r in analytics.approx_line_value_quantiles(spark, mid_dir).collect():
        values = sorted(x.gross_amount for x in sales.where(F.col("channel") == r.channel).collect())
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = values.index(v), len(values) - values[::-1].index(v)
            assert lo - 0.01 * r.n <= q * r.n <= hi + 0.01 * r.n


def test_sample_is_reproducible_and_near_the_fraction(spark, mid_dir):
    a = {r.sale_id for r in analytics.stratified_sample_sales(spark, mid_dir).collect()}
    b = {r.sale_id for r in analytics.stratified_sample_sales(spark, mid_dir).collect()}
    assert a == b
    per = Inputs(spark, mid_dir).sales.groupBy("channel").count().collect()
    sample = analytics.stratified_sample_sales(spark, mid_dir).groupBy("channel").count()
    got = {r.channel: r["count"] for r in sample.collect()}
    for r in per:
        n, f = r["count"], 0.01
        assert abs(got.get(r.channel, 0) - f * n) <= max(4 * (f * (1 - f) * n) ** 0.5, 3)


def test_product_pairs_match_brute_force(spark, small_dir):
    from collections import Counter
    from itertools import combinations
    baskets = {}
    for r in Inputs(spark, small_dir).sales.where(F.col("billing_id").isNotNull()).collect():
        baskets.setdefault(r.billing_id, set()).add(r.product_id)
    together = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = {p: c for p, c in together.items() if c >= 3}
    got = {(r.product_a, r.product_b): r.together for r in analytics.product_pairs_same_invoice(spark, small_dir).collect()}
    assert got == want


def test_identity_clusters_match_union_find(spark, small_dir):
    import re
    rows = Inputs(spark, small_dir).customers.collect()
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    owner = {}
    for r in rows:
        keys = [("e", r.email)] + ([("p", re.sub("[^0-9]", "", r.phone))] if r.phone and re.sub("[^0-9]", "", r.phone) else [])
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.customer_id
    want = {c: find(c) for c in parent}
    got = {r.customer_id: r.cluster_id for r in analytics.customer_identity_resolution(spark, small_dir).collect()}
    assert got == want


def test_restatement_does_not_carry_file_names(spark, small_dir):
    plan = reports.monthly_revenue_restatement(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    scan = [line for line in plan.splitlines() if "Relation" in line]
    assert scan and "_source_file" not in plan.replace("\n".join(scan), "")

"""Physical plans: no per-row Python, no cartesian products, filters and pruning reach the scans."""

import pytest

from stockroom.plans import analytics, reports
from stockroom.plans.inputs import Inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.gross_sales_by_year_category_channel, reports.daily_revenue_by_channel, reports.orphan_sales,
    reports.price_deviation_report, reports.top_products_per_category_year, reports.sales_duplicate_report,
    analytics.product_pairs_same_invoice, reports.category_reclassification_impact, reports.billing_reconciliation,
])
def test_no_python_rows_and_no_cartesian(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in plan, banned


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    sales = Inputs(spark, small_dir).raw("sales_raw").where(F.col("store_id") == "ST001").select("sale_id", "quantity")
    plan = plan_of(sales)
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,ST001)]" in plan
    assert "ReadSchema: struct<sale_id:string,quantity:int,store_id:string>" in plan


def test_dedup_is_an_aggregation_with_partial_step(spark, small_dir):
    plan = plan_of(Inputs(spark, small_dir).sales)
    assert "partial_max" in plan and "Window" not in plan.split("Exchange")[-1]

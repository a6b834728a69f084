"""Reports over a handful of rows whose results can be worked out by hand."""

import datetime as dt

import pytest

from stockroom.plans import dimensions, reports
from stockroom.schemas import CUSTOMERS_RAW, PRICING_RAW, PRODUCTS_RAW, SALES_RAW


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two customers with sales and one whose only version lies in the future; all made up for the test."""
    root = str(tmp_path_factory.mktemp("tables"))
    customer = lambda key, country, active, registered, since: (
        key, f"name {key}", f"{key}@example.com", None, None, country, registered, active, at(since), at(since), "f", None)
    sale = lambda key, customer, day, quantity, price: (
        key, customer, "P1", None, day, quantity, price, 0.0, "s", "web", at("2024-06-01"), "f", None)
    rows = {
        CUSTOMERS_RAW: [customer("C1", "DE", True, "2022-06-01", "2022-06-01"), customer("C1", "FR", True, "2022-06-01", "2023-06-01"),
                        customer("C2", "DE", False, "2023-03-10", "2023-03-01"), customer("C3", "IT", True, None, "2025-06-01")],
        PRODUCTS_RAW: [("P1", "t", "Book", None, None, None, at("2022-01-01"), "f", None), ("P1", "t", "Toy", None, None, None, at("2023-06-01"), "f", None)],
        PRICING_RAW: [("P1", "EUR", price, 0.0, 0.2, since, at(since), "f", None)
                      for price, since in [(10.0, "2022-01-01"), (15.0, "2023-01-01"), (12.0, "2024-01-01")]],
        SALES_RAW: [sale("S1", "C1", "2023-01-01", 2, 10.0), sale("S2", "C1", "2024-01-01", 3, 10.0),
                    sale("S3", "C2", "2023-03-15", 1, 5.0), sale("S4", "C1", "2022-01-15", 1, 4.0)],
    }
    for spec, values in rows.items():
        spark.createDataFrame(values, spec.schema_ddl).write.parquet(f"{root}/{spec.name}.parquet")
    return root


EXPECTED = {
    dimensions.current_customers: [
        ("C1", "name C1", "c1@example.com", None, "FR", True, at("2023-06-01")), ("C2", "name C2", "c2@example.com", None, "DE", False, at("2023-03-01"))],
    dimensions.customers_as_of: [
        ("C1", "name C1", "c1@example.com", None, "FR", True, at("2023-06-01")), ("C2", "name C2", "c2@example.com", None, "DE", False, at("2023-03-01"))],
    dimensions.latest_customer_versions: [
        (1, "C3", at("2025-06-01"), "name C3", "c3@example.com", "IT", True, False), (2, "C1", at("2023-06-01"), "name C1", "c1@example.com", "FR", True, True),
        (3, "C2", at("2023-03-01"), "name C2", "c2@example.com", "DE", False, True), (4, "C1", at("2022-06-01"), "name C1", "c1@example.com", "DE", True, False)],
    dimensions.customer_changes_between: [("C1", "changed", ["country"]), ("C2", "new", [])],
    reports.sales_yoy_growth_by_category: [
        ("Book", 2022, 1, 4.0, None, None), ("Book", 2023, 1, 20.0, 4.0, 4.0), ("Book", 2023, 3, 5.0, None, None), ("Toy", 2024, 1, 30.0, None, None)],
    reports.sales_price_exact_date: [
        ("S1", "P1", day("2023-01-01"), "EUR", 15.0, 0.0), ("S2", "P1", day("2024-01-01"), "EUR", 12.0, 0.0),
        ("S3", "P1", day("2023-03-15"), None, None, None), ("S4", "P1", day("2022-01-15"), None, None, None)],
    reports.price_history_changes: [("P1", 3, at("2022-01-01"), 10.0, 15.0, 12.0, 0.5)],
    reports.inactive_customers_buying: [("C2", 1, 5.0, day("2023-03-15"), day("2023-03-15"))],
    reports.revenue_by_country_point_in_time: [
        (2022, None, "FR", 1, 4.0), (2023, "DE", "DE", 1, 5.0), (2023, "DE", "FR", 1, 20.0), (2024, "FR", "FR", 1, 30.0)],
    reports.time_to_first_purchase: [(day("2022-06-01"), 1, 1, 1, None), (day("2023-03-01"), 1, 1, 0, 5.0)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_gives_the_rows_worked_out_by_hand(spark, tables, report):
    assert sorted(map(tuple, report(spark, tables).collect()), key=repr) == sorted(EXPECTED[report], key=repr)

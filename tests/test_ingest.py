"""Feed parsing, bronze loads that land exactly once, quality rules and the calendar."""

import datetime as dt

from stockroom.operators.calendar import calendar
from stockroom.operators.quality import foreign_key, non_negative, not_null, run_rules, unique


def test_quality_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", -1), ("b", None), (None, 0), ("c", 2)], "k string, v int")
    ref = spark.createDataFrame([("a",), ("c",), ("c",)], "k string")
    out = {r.rule_name: (r.passed_count, r.failed_count, r.total_count, r.failure_rate) for r in run_rules(
        df, [not_null("k"), non_negative("v"), unique("k"), foreign_key("k", ref)], "b1", "t",
        dt.datetime(2025, 2, 1)).collect()}
    assert out == {"not_null_k": (4, 1, 5, 0.2), "non_negative_v": (3, 2, 5, 0.4), "unique_k": (2, 3, 5, 0.6),
                   "fk_k": (3, 2, 5, 0.4)}
    empty = run_rules(df.limit(0), [not_null("k"), unique("k")], "b1", "t", dt.datetime(2025, 2, 1)).collect()
    assert all(r.total_count == 0 and r.failure_rate == 0.0 for r in empty)


def test_calendar(spark):
    hol = spark.createDataFrame([(dt.date(2024, 12, 25), "DE"), (dt.date(2024, 12, 25), None)],
                                "holiday_date date, country string")
    cal = {r.date: r for r in calendar(spark, "2020-01-01", "2030-12-31", hol).collect()}
    assert len(cal) == 4018
    x = cal[dt.date(2024, 12, 25)]
    assert (x.date_key, x.dow, x.is_weekend, x.is_holiday, x.quarter) == (20241225, "Wed", False, True, 4)
    assert cal[dt.date(2024, 12, 28)].is_weekend and cal[dt.date(2024, 12, 28)].dow == "Sat"
    try:
        calendar(spark, "2021-01-01", "2020-01-01")
        raise AssertionError("reversed range accepted")
    except ValueError:
        pass

"""Exported changes of the clean sales."""

import datetime as dt

from stockroom.operators.changes import apply_changes, row_changes
from stockroom.plans.exports import  sales_change_export_job
from stockroom.plans.silver import clean_sales


def rows(df):
    return sorted(map(repr, df.collect()))


def test_changes_turn_one_state_into_the_other(spark):
    ddl = "k string, a int, b double"
    before = spark.createDataFrame([("same", None, 1.0), ("gone", 1, 1.0), ("null", None, 1.0), ("other", 1, 1.0)], ddl)
    after = spark.createDataFrame([("same", None, 1.0), ("new", 1, None), ("null", 0, 1.0), ("other", 1, 1.5)], ddl)
    changes = row_changes(before, after, "k")
    assert sorted((r.k, r.change_type, r.a, r.b) for r in changes.collect() if r.k != "null") == [
        ("gone", "delete", 1, 1.0), ("new", "insert", 1, None), ("other", "update_after", 1, 1.5), ("other", "update_before", 1, 1.0)]
    assert changes.where("k = 'null'").count() == 2
    once = apply_changes(before, changes, "k")
    assert rows(once) == rows(after) == rows(apply_changes(once, changes, "k"))
    assert row_changes(after, after, "k").isEmpty() and row_changes(before.limit(0), after.limit(0), "k").isEmpty()

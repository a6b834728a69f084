"""Row changes between two states of a table, and a copy that follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """What turns ``before`` into ``after``: ``change_type`` and the columns of ``before``.

    A key only in ``after`` gives an 'insert', one only in ``before`` a
    'delete', one whose values differ an 'update_before' and an 'update_after'.
    NULL equals NULL, all else compares exactly. ``key`` is unique and never
    NULL on both sides.
    """
    row = F.struct(*before.columns)
    both = before.select(key, row.alias("old")).join(after.select(key, row.alias("new")), key, "full")
    entry = lambda kind, side: F.struct(F.lit(kind).alias("change_type"), F.col(side).alias("row"))
    entries = (F.when(F.col("old").isNull(), F.array(entry("insert", "new")))
               .when(F.col("new").isNull(), F.array(entry("delete", "old")))
               .otherwise(F.array(entry("update_before", "old"), entry("update_after", "new"))))
    return (both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.explode(entries).alias("change"))
            .select("change.change_type", "change.row.*"))


def apply_changes(copy: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The copy of a table after ``changes`` (see ``row_changes``) of that table. Applying them twice changes nothing more."""
    fresh = changes.where(F.col("change_type").isin("insert", "update_after")).select(*copy.columns)
    return copy.join(changes.select(key), key, "left_anti").select(*copy.columns).unionByName(fresh)

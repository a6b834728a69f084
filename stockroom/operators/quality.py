"""Data-quality rules counted per batch: passed, failed and total rows per rule.

A NULL value fails every rule. Row rules (not null, non-negative) for one
table are counted in a single aggregation pass; a uniqueness rule is one
grouping by the key; a foreign-key rule is one semi join against the
referenced column's distinct values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import utc_timestamp


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str  # not_null, non_negative, unique or foreign_key
    column: str
    reference: DataFrame | None = None
    reference_column: str | None = None

    def passes(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNotNull()
        if self.kind == "non_negative":
            return F.coalesce(c >= 0, F.lit(False))
        raise ValueError(f"{self.kind} is not a row rule")


def not_null(column: str) -> Rule:
    return Rule(f"not_null_{column}", "not_null", column)


def non_negative(column: str) -> Rule:
    return Rule(f"non_negative_{column}", "non_negative", column)


def unique(column: str) -> Rule:
    return Rule(f"unique_{column}", "unique", column)


def foreign_key(column: str, reference: DataFrame, reference_column: str | None = None) -> Rule:
    return Rule(f"fk_{column}", "foreign_key", column, reference, reference_column or column)


RESULT_COLUMNS = ["batch_id", "table_name", "rule_name", "rule_type", "passed_count", "failed_count",
                  "total_count", "failure_rate", "execution_ts", "details"]


def _passed_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule_name, rule_type, passed_count, total_count."""
    parts = []
    row_rules = [r for r in rules if r.kind in ("not_null", "non_negative")]
    if row_rules:
        agg = df.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(row_rules)])
        stack = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.kind).alias("rule_type"),
                                             F.col(f"_p{i}").alias("passed_count"))
                                    for i, r in enumerate(row_rules)]))
        parts.append(agg.select(stack.alias("_r"), "_total").select("_r.*", F.col("_total").alias("total_count")))
    for r in rules:
        if r.kind == "unique":
            per = df.groupBy(r.column).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(per.agg(
                F.coalesce(F.sum(F.when(F.col(r.column).isNotNull() & (F.col("_n") == 1), 1)), F.lit(0))
                .cast("long").alias("passed_count"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_count"),
            ).select(F.lit(r.name).alias("rule_name"), F.lit(r.kind).alias("rule_type"), "passed_count",
                     "total_count"))
        elif r.kind == "foreign_key":
            ref = r.reference.select(F.col(r.reference_column).alias(r.column)).where(
                F.col(r.column).isNotNull()).distinct()
            # Distinct reference values: a left join keeps every checked row once.
            hits = df.select(r.column).join(ref.withColumn("_hit", F.lit(1)), r.column, "left")
            parts.append(hits.agg(
                F.count("_hit").alias("passed_count"), F.count(F.lit(1)).alias("total_count"),
            ).select(F.lit(r.name).alias("rule_name"), F.lit(r.kind).alias("rule_type"), "passed_count",
                     "total_count"))
    return reduce(DataFrame.unionByName, parts)


def run_rules(df: DataFrame, rules: list[Rule], batch_id: str, table_name: str, execution_ts) -> DataFrame:
    """Quality results of ``rules`` over every row of ``df``: one row per rule."""
    counts = _passed_counts(df, rules)
    ts = execution_ts if isinstance(execution_ts, Column) else utc_timestamp(execution_ts)
    return counts.select(
        F.lit(batch_id).alias("batch_id"), F.lit(table_name).alias("table_name"), "rule_name", "rule_type",
        F.col("passed_count").cast("long").alias("passed_count"),
        (F.col("total_count") - F.col("passed_count")).cast("long").alias("failed_count"),
        F.col("total_count").cast("long").alias("total_count"),
        F.when(F.col("total_count") > 0, (F.col("total_count") - F.col("passed_count")) / F.col("total_count"))
        .otherwise(F.lit(0.0)).alias("failure_rate"),
        ts.alias("execution_ts"), F.lit(None).cast("string").alias("details"))


def require(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stop the job with an error when a required column holds NULL (a NOT NULL check)."""
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    # The check is folded into a column the write keeps, so it cannot be pruned away.
    first = columns[0]
    checked = F.when(bad, F.raise_error(F.lit(f"NULL in required columns {columns}"))).otherwise(F.col(first))
    return df.withColumn(first, checked.cast(dict(df.dtypes)[first]))

"""Neighbours within a key agree with a plain window, also for a key spread over many days."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockroom.operators.sequence import with_next, with_previous
from stockroom.plans import dimensions, silver
from stockroom.sources.tables import read_raw
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_neighbours_match_a_plain_window(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rng.randrange(50)}"
        rows.append((key, base + dt.timedelta(minutes=rng.randrange(10 * 24 * 60)) + dt.timedelta(microseconds=i),
                     rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    got = with_next(with_previous(df, ["k"], "ts", ["v"]), ["k"], "ts", "_next")
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", "v", F.lag("ts").over(w).alias("_prev_ts"), F.lag("v").over(w).alias("_prev_v"),
                     F.lead("ts").over(w).alias("_next"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_customer_history_matches_sql(spark, mid_dir):
    dim = dimensions.dim_customer(silver.clean_customers(read_raw(spark, mid_dir, "customers_raw")))
    got = dim.drop("customer_key")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(mid_dir), dimensions.CUSTOMER_HISTORY_SQL))
    assert dim.select("customer_key").distinct().count() == dim.count()


def test_version_counts_match_a_plain_window(spark, small_dir):
    from stockroom.plans.inputs import Inputs
    got = {r.customer_id: tuple(r)[1:] for r in dimensions.customer_version_counts(spark, small_dir).collect()}
    dim = Inputs(spark, small_dir).dim_customer
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    cols = ["name", "email", "phone", "country", "is_active"]
    flags = dim.select("customer_id", *[
        F.when(F.lag("effective_from").over(w).isNotNull() & ~F.col(c).eqNullSafe(F.lag(c).over(w)), 1)
        .otherwise(0).alias(c) for c in cols])
    want = {r.customer_id: tuple(r)[1:] for r in flags.groupBy("customer_id").agg(
        F.count(F.lit(1)), *[F.sum(c).cast("long") for c in cols]).collect()}
    assert got == want


def test_dimensions_have_no_integrity_violations(spark, small_dir):
    from stockroom.plans.quality import dimension_integrity_check
    rows = dimension_integrity_check(spark, small_dir).collect()
    assert len(rows) == 18 and all(r.violations == 0 for r in rows)


def test_overlap_pairs_match_brute_force(spark):
    from itertools import combinations

    from stockroom.plans.quality import overlapping_pairs
    def d(day):
        return dt.datetime(2024, 1, day)
    rows = [("a", 1, d(1), d(5)), ("a", 2, d(2), d(3)), ("a", 3, d(4), d(9)), ("a", 4, d(9), d(12)),
            ("b", 5, d(1), d(2)), ("b", 6, d(2), d(3)), ("c", 7, d(1), d(20)), ("c", 8, d(1), d(2)),
            ("c", 9, d(5), d(5))]
    df = spark.createDataFrame(rows, "k string, key long, effective_from timestamp, effective_to timestamp")
    want = sum(1 for x, y in combinations(rows, 2)
               if x[0] == y[0] and x[2] < x[3] and y[2] < y[3] and x[2] < y[3] and y[2] < x[3])
    assert want == 3
    assert overlapping_pairs(df, "k", "key").first()[0] == want

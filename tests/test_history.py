"""Type-2 history: laws of versions, merges, replays and the monthly backfill."""

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators.history import build_history, joint_history, merge_history, replay_batches, version_at
from stockroom.operators.keys import number_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 2, 1, tzinfo=UTC)
ROWS = "id string, a string, b int, effective_from timestamp"


def t(day, month=1, year=2024):
    return dt.datetime(year, month, day, tzinfo=UTC)


def n(day, month=1, year=2024):
    """The same instant as collected from Spark in a UTC session (naive)."""
    return dt.datetime(year, month, day)


def versions(df):
    return sorted(((r.id, r.a, r.b, r.effective_from, r.effective_to, r.current_flag) for r in df.collect()),
                  key=lambda v: (v[0], v[3]))


def test_a_b_a_is_three_versions_and_no_change_rows_drop(spark):
    rows = [("k", "A", 1, t(1)), ("k", "A", 1, t(2)), ("k", "B", 1, t(3)), ("k", "A", 1, t(4)),
            ("k", "A", None, t(5)), ("k", "A", None, t(6))]
    dim = build_history(spark.createDataFrame(rows, ROWS), "id", ["a", "b"], "key", AS_OF)
    got = versions(dim)
    assert [g[3] for g in got] == [n(1), n(3), n(4), n(5)]
    assert [g[4] for g in got] == [n(3), n(4), n(5), dt.datetime(9999, 12, 31, 23, 59, 59)]
    assert [g[5] for g in got] == [False, False, False, True]


def test_future_version_is_not_current_and_predecessor_is(spark):
    rows = [("k", "A", 1, t(1)), ("k", "B", 1, t(1, 6, 2025))]
    got = versions(build_history(spark.createDataFrame(rows, ROWS), "id", ["a", "b"], "key", AS_OF))
    assert [g[5] for g in got] == [True, False]


def test_case_change_is_a_change(spark):
    rows = [("k", "Plush", 1, t(1)), ("k", "plush", 1, t(2))]
    assert len(versions(build_history(spark.createDataFrame(rows, ROWS), "id", ["a", "b"], "key", AS_OF))) == 2


def test_merge_closes_and_inserts_in_one_run_and_replay_changes_nothing(spark):
    first = spark.createDataFrame([("k", "A", 1, t(1)), ("j", "X", 1, t(1))], ROWS)
    dim1 = build_history(first, "id", ["a", "b"], "key", AS_OF).cache()
    later = spark.createDataFrame([("k", "A", 1, t(1)), ("k", "B", 1, t(5)), ("j", "X", 1, t(1))], ROWS)
    dim2 = merge_history(dim1, later, "id", ["a", "b"], "key", AS_OF).cache()
    got = {(r.id, r.effective_from): r for r in dim2.collect()}
    assert got[("k", n(1))].effective_to == n(5)
    assert got[("k", n(5))].current_flag and not got[("k", n(1))].current_flag
    keys1 = {(r.id, r.effective_from): r.key for r in dim1.collect()}
    for k, v in keys1.items():
        assert got[k].key == v
    assert len({r.key for r in got.values()}) == 3
    dim3 = merge_history(dim2, later, "id", ["a", "b"], "key", AS_OF)
    assert sorted(map(tuple, dim3.collect()), key=repr) == sorted(map(tuple, dim2.collect()), key=repr)


def test_late_row_keeps_stored_versions_and_backfill_matches_sequential_merges(spark):
    # month 1: A at t1, B at t3; month 2: a late A at t2 (equal to A at t1)
    rows = [("k", "A", 1, t(1), dt.date(2024, 1, 1)), ("k", "B", 1, t(3), dt.date(2024, 1, 1)),
            ("k", "B", 1, t(2), dt.date(2024, 2, 1)), ("j", "Z", 1, t(1), dt.date(2024, 2, 1))]
    hist = spark.createDataFrame(rows, ROWS + ", month date")
    target = spark.createDataFrame([], "key bigint, id string, a string, b int, effective_from timestamp")
    for month in [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]:
        upto = hist.where(F.col("month") <= F.lit(month))
        touched = hist.where(F.col("month") == F.lit(month)).select("id")
        target = merge_history(target, upto, "id", ["a", "b"], "key", AS_OF, touched=touched).cache()
    sequential = sorted((r.id, r.a, r.effective_from) for r in target.collect())
    # the stored B at t3 now equals its new predecessor (B at t2) and is kept
    assert [(s[1], s[2]) for s in sequential if s[0] == "k"] == [("A", n(1)), ("B", n(2)), ("B", n(3))]
    replay = replay_batches(hist, "id", ["a", "b"], "key", AS_OF, "month")
    assert sorted((r.id, r.a, r.effective_from) for r in replay.collect()) == sequential
    assert replay.select("key").distinct().count() == replay.count()


def test_number_rows_is_distinct_consecutive_and_stable(spark):
    df = spark.range(5000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("k"))
    a = {r.k: r.n for r in number_rows(df, ["k"], "n", start=10).collect()}
    b = {r.k: r.n for r in number_rows(df.repartition(13), ["k"], "n", start=10).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 5011))


def test_version_at_keeps_row_count_and_later_version_wins_at_change(spark):
    dim = build_history(spark.createDataFrame([("k", "A", 1, t(1)), ("k", "B", 1, t(3))], ROWS), "id",
                        ["a", "b"], "key", AS_OF)
    facts = spark.createDataFrame([("k", t(2)), ("k", t(3)), ("k", t(1, 1, 2020)), ("x", t(2)), (None, t(2))],
                                  "id string, at timestamp")
    got = sorted((r.id or "", r.at, r.a) for r in version_at(facts, dim, "id", "at", {"a": "a"}).collect())
    assert [g[2] for g in got] == [None, None, "A", "B", None]


def test_merging_a_month_again_into_the_backfill_changes_nothing(spark, small_dir):
    from stockroom.functions.columns import utc_day
    from stockroom.plans import dimensions, silver
    from stockroom.sources.tables import read_raw
    rows = silver.clean_customers(read_raw(spark, small_dir, "customers_raw")).withColumn(
        "_month", F.trunc(utc_day("_ingest_ts"), "month")).cache()
    dim = dimensions.customer_dimension_backfill(rows.drop("_month")).cache()
    month = rows.agg(F.max("_month")).first()[0]
    history = rows.where(F.col("_month") <= F.lit(month))
    touched = rows.where(F.col("_month") == F.lit(month)).select("customer_id")
    again = merge_history(dim, history, "customer_id", list(dimensions.CUSTOMER.tracked), "customer_key", AS_OF,
                          touched=touched)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, dim.collect()), key=repr)


def test_joint_history_looks_up_as_two_lookups_in_a_row(spark):
    first = build_history(spark.createDataFrame([("k", "A", 1, t(2)), ("k", "B", 1, t(5)), ("one", "A", 1, t(1))], ROWS), "id",
                          ["a", "b"], "first", AS_OF)
    second = build_history(spark.createDataFrame([("k", "X", 1, t(1)), ("k", "Y", 1, t(5)), ("k", "Z", 1, t(7)), ("two", "X", 1, t(3))], ROWS),
                           "id", ["a", "b"], "second", AS_OF)
    facts = spark.createDataFrame([(k, t(day)) for k in ["k", "one", "two", "none"] for day in range(1, 9)], "id string, at timestamp")
    take = {"first": "first", "second": "second"}
    once = version_at(facts, joint_history(first, second, "id", *take), "id", "at", take)
    twice = version_at(version_at(facts, first, "id", "at", {"first": "first"}), second, "id", "at", {"second": "second"})
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_history_built_at_once_equals_a_merge_into_an_empty_table(spark):
    rows = spark.createDataFrame([(f"k{i % 7}", "AB"[i % 3 == 0], i % 2, t(1 + i % 9)) for i in range(63)], ROWS).dropDuplicates(["id", "effective_from"])
    empty = spark.createDataFrame([], "key bigint, id string, a string, b int, effective_from timestamp")
    merged = merge_history(empty, rows, "id", ["a", "b"], "key", AS_OF)
    built = build_history(rows, "id", ["a", "b"], "key", AS_OF)
    assert built.columns == merged.columns and sorted(map(tuple, built.collect())) == sorted(map(tuple, merged.collect()))

"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date,
             holidays: DataFrame | None = None, holiday_col: str = "holiday_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: date_key (yyyymmdd int), date, year, quarter, month, day, dow
    (Mon to Sun), is_weekend (Saturday or Sunday) and is_holiday (the date is
    in ``holidays``, whatever its country or name). Rows are generated in
    parallel from a range, not exploded from one array in one task.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    if end_d < start_d:
        raise ValueError(f"calendar range is reversed: {start_d} > {end_d}")
    days = (end_d - start_d).days + 1
    base = F.lit(start_d.isoformat()).cast("date")
    dates = spark.range(days).select(F.date_add(base, F.col("id").cast("int")).alias("date"))
    cal = dates.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "E").alias("dow"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )
    if holidays is None:
        return cal.withColumn("is_holiday", F.lit(False))
    # Distinct holiday dates inside the range: never more rows than the calendar, so broadcast.
    marks = (holidays.select(F.col(holiday_col).alias("date"))
             .where(F.col("date").between(F.lit(start_d.isoformat()).cast("date"),
                                          F.lit(end_d.isoformat()).cast("date")))
             .distinct().withColumn("is_holiday", F.lit(True)))
    return (cal.join(F.broadcast(marks), "date", "left")
            .withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False)))
            .select("date_key", "date", "year", "quarter", "month", "day", "dow", "is_weekend", "is_holiday"))

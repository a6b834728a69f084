"""Streaming jobs over the bronze sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import utc_day, utc_midnight
from stockroom.plans.reports import daily_revenue
from stockroom.plans.silver import REJECT_COLUMNS, SALES_COLUMNS, SALES_LATEST_ORDER, judge_sales
from stockroom.session import new_folder
from stockroom.sources.warehouse import Warehouse, stage
from stockroom.streaming.common import BatchLog, run, table_stream

REJECT_SCHEMA = "sale_id string, reason string, raw_sale_date string, _ingest_ts timestamp, _source_file string"


def _is_record() -> F.Column:
    return F.col("_corrupt_record").isNull() & F.col("sale_id").isNotNull()


def latest_sale_state(stream: DataFrame) -> DataFrame:
    """Per sale_id, the greatest delivery seen so far, kept in the stream's state store.

    Emitted in update mode: each micro-batch yields the sales it touched with
    their current latest delivery, whichever batch that delivery came in.
    """
    records = stream.where(_is_record()).drop("_corrupt_record")
    payload = [c for c in records.columns if c != "sale_id"]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(SALES_LATEST_ORDER)],
                          *[F.col(c) for c in payload]))
    return records.groupBy("sale_id").agg(best.alias("_best")).select("sale_id", *[
        F.col(f"_best.{c}").alias(c) for c in payload])


def sale_changes(latest: DataFrame) -> DataFrame:
    """What each touched sale now is in silver: an upsert, a delete or a reject."""
    judged = judge_sales(latest)
    op = (F.when(F.col("_removed"), F.lit("delete")).when(F.col("_reason").isNotNull(), F.lit("reject"))
          .otherwise(F.lit("upsert")))
    return judged.select("sale_id", op.alias("_op"), *[c for c in SALES_COLUMNS if c != "sale_id"],
                         F.col("_reason").alias("reason"), "raw_sale_date")


class SilverSalesStream:
    """Keeps silver sales current from the bronze sales stream, by upsert or delete per sale_id.

    After each batch the table ``silver.sales`` under ``root`` equals batch
    cleaning of every row seen, however rows fall into batches; only the days
    that the batch's sales are or were on are rewritten. Rejects go to two logs,
    written per batch: ``rejected`` (sales whose counting delivery is invalid, and
    their later corrections) and ``unusable`` (corrupt rows and rows without
    sale_id). A batch that runs again after a stop changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wh = Warehouse(spark, self.root)
        self.rejected = BatchLog(spark, f"{self.root}/rejected")
        self.unusable = BatchLog(spark, f"{self.root}/unusable")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        folder = new_folder(self.spark, "changes")
        sale_changes(batch).write.parquet(folder)  # the state is read once
        # A stream's own session has no adaptive execution, so the rest runs in the job's session.
        changes = self.spark.read.parquet(folder)
        if changes.isEmpty():
            return
        kept = changes.where("_op = 'upsert'").select(*SALES_COLUMNS)
        if self.wh.exists("silver.sales"):
            self.wh.replace_rows(self.wh.read("silver.sales"), "silver.sales", "sale_id", "sale_date", changes.select("sale_id"), kept)
        else:
            self.wh.overwrite(kept, "silver.sales")
        known = self.rejected.read(f"_op string, {REJECT_SCHEMA}").select("sale_id")
        verdicts = changes.where("_op = 'reject'").unionByName(changes.where("_op != 'reject'").join(known, "sale_id", "left_semi"))
        self.rejected.write(stage(verdicts.select("_op", *REJECT_COLUMNS), "rejected"), batch_id)

    def start(self, stream: DataFrame, row_filter: F.Column | None = None) -> None:
        if row_filter is not None:
            stream = stream.where(row_filter)

        def quarantine(batch: DataFrame, batch_id: int) -> None:
            self.unusable.write(batch.where(~_is_record()).select(
                "sale_id", F.when(F.col("_corrupt_record").isNotNull(), "corrupt_record")
                .otherwise("missing_sale_id").alias("reason"), F.col("sale_date").alias("raw_sale_date"),
                "_ingest_ts", "_source_file"), batch_id)

        run(lambda: latest_sale_state(stream).writeStream.outputMode("update").foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.root}/_checkpoints/changes")
            .trigger(availableNow=True).start())
        run(lambda: stream.writeStream.foreachBatch(quarantine)
            .option("checkpointLocation", f"{self.root}/_checkpoints/unusable")
            .trigger(availableNow=True).start())

    def current(self) -> DataFrame:
        return self.wh.read_or_empty("silver.sales").select(*SALES_COLUMNS)

    def rejects(self) -> DataFrame:
        latest = self.rejected.latest(["sale_id"], f"_op string, {REJECT_SCHEMA}")
        return latest.where("_op = 'reject'").select(*REJECT_COLUMNS).unionByName(
            self.unusable.read(REJECT_SCHEMA).select(*REJECT_COLUMNS))


def silver_sales_stream_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the silver upsert stream over the bronze sales table; return silver sales."""
    job = SilverSalesStream(spark, work or new_folder(spark, "stream-silver"))
    job.start(table_stream(spark, tables_dir, "sales_raw", max_files_per_trigger))
    return job.current()


def too_late(days: int = 7) -> F.Column:
    """A delivery more than ``days`` days after its sale day ended (only parsable dates can be late)."""
    from stockroom.functions.columns import iso_date
    day = iso_date("sale_date")
    return day.isNotNull() & (F.col("_ingest_ts") > utc_midnight(F.date_add(day, days + 1)))


def daily_revenue_late_cutoff_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                                  max_files_per_trigger: int | None = None, days: int = 7) -> DataFrame:
    """Daily revenue per channel from the sales stream, ignoring deliveries too late for their day.

    The late rule is per row, so it holds whatever the batching. Sales are
    kept current per sale_id (a correction moves or removes a sale), and days
    are summed from the current sales. The per-sale state is kept for every
    sale, because a correction can still move a sale into another open day.
    """
    job = SilverSalesStream(spark, work or new_folder(spark, "stream-daily"))
    job.start(table_stream(spark, tables_dir, "sales_raw", max_files_per_trigger), row_filter=~too_late(days))
    return daily_revenue(job.current())


MONITOR_SCHEMA = ("window_start timestamp, source_file string, row_count long, corrupt_rows long, "
                  "null_sale_ids long")


def hourly_ingest_monitor_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, corrupt rows, files and rows without sale_id per delivery hour (UTC).

    Each micro-batch appends partial counts per hour and file; the report sums
    them, so it does not depend on batching and needs no state store.
    """
    root = work or new_folder(spark, "stream-monitor")
    log = BatchLog(spark, f"{root}/partials")

    def partials(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("_ingest_ts", "1 hour").start
        log.write(batch.groupBy(hour.alias("window_start"), F.col("_source_file").alias("source_file")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count("_corrupt_record").alias("corrupt_rows"),
            F.count_if(F.col("sale_id").isNull()).alias("null_sale_ids")), batch_id)

    stream = table_stream(spark, tables_dir, "sales_raw", max_files_per_trigger)
    run(lambda: stream.writeStream.foreachBatch(partials).option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True).start())
    return log.read(MONITOR_SCHEMA).groupBy("window_start").agg(
        F.sum("row_count").alias("row_count"), F.sum("corrupt_rows").alias("corrupt_rows"),
        F.countDistinct("source_file").alias("files"), F.sum("null_sale_ids").alias("null_sale_ids"),
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "row_count", "corrupt_rows", "files", "null_sale_ids")


def dq_monitor_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily quality counts of the sales stream, including repeated deliveries of a sale.

    Row counts are per-batch partials. A repeated delivery is any delivery of
    a sale except its first: the earliest delivery time per sale is kept in
    the state store, so a sale counts as first delivered once, on its day.
    """
    root = work or new_folder(spark, "stream-dq")
    partial_log = BatchLog(spark, f"{root}/partials")
    first_log = BatchLog(spark, f"{root}/first")
    record = F.col("_corrupt_record").isNull()

    def partials(batch: DataFrame, batch_id: int) -> None:
        partial_log.write(batch.groupBy(utc_day("_ingest_ts").alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count("_corrupt_record").alias("corrupt_rows"),
            F.count_if(record & F.col("customer_id").isNull()).alias("null_customer"),
            F.count_if(record & F.coalesce(F.col("quantity") < 0, F.lit(True))).alias("bad_quantity"),
            F.count_if(record & F.col("sale_id").isNotNull()).alias("eligible")), batch_id)

    def firsts(batch: DataFrame, batch_id: int) -> None:
        first_log.write(batch, batch_id)

    stream = table_stream(spark, tables_dir, "sales_raw", max_files_per_trigger)
    run(lambda: stream.writeStream.foreachBatch(partials)
        .option("checkpointLocation", f"{root}/_checkpoints/partials").trigger(availableNow=True).start())
    first_seen = (stream.where(record & F.col("sale_id").isNotNull()).groupBy("sale_id")
                  .agg(F.min("_ingest_ts").alias("first_ts")))
    run(lambda: first_seen.writeStream.outputMode("update").foreachBatch(firsts)
        .option("checkpointLocation", f"{root}/_checkpoints/first").trigger(availableNow=True).start())
    counts = partial_log.read("day date, row_count long, corrupt_rows long, null_customer long, "
                              "bad_quantity long, eligible long").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ["row_count", "corrupt_rows", "null_customer", "bad_quantity", "eligible"]])
    first_per_day = (first_log.latest(["sale_id"], "sale_id string, first_ts timestamp",
                                      order=[F.col("_batch")])
                     .groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("_first")))
    return counts.join(first_per_day, "day", "left").select(
        "day", "row_count", "corrupt_rows", "null_customer", "bad_quantity",
        (F.col("eligible") - F.coalesce("_first", F.lit(0))).alias("redelivered"))


ALERT_COLUMNS = ["sale_id", "first_ingest_ts", "customer_id", "product_id", "quantity", "channel"]


def new_sale_alerts_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each sale_id once, from its first delivery.

    The emitted alerts are the memory: a batch leaves out the sale ids that
    earlier batches emitted, also after a restart.
    """
    root = work or new_folder(spark, "stream-alerts")
    alerts = BatchLog(spark, f"{root}/alerts")
    schema = ("sale_id string, first_ingest_ts timestamp, customer_id string, product_id string, quantity int, "
              "channel string")

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Of deliveries at the same time, the one read first counts.
        read = batch.where(_is_record()).withColumn("_line", F.monotonically_increasing_id())
        first = F.min(F.struct(F.col("_ingest_ts").alias("first_ingest_ts"), "_line", *ALERT_COLUMNS[2:])).alias("_first")
        firsts = read.groupBy("sale_id").agg(first).select("sale_id", "_first.*").select(*ALERT_COLUMNS)
        if batch_id:
            emitted = alerts.read(schema).where(F.col("_batch") < batch_id).select("sale_id")
            firsts = firsts.join(emitted, "sale_id", "left_anti")
        alerts.write(firsts, batch_id)

    stream = table_stream(spark, tables_dir, "sales_raw", max_files_per_trigger)
    run(lambda: stream.writeStream.foreachBatch(emit).option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True).start())
    return alerts.read(schema).select(*ALERT_COLUMNS)

"""Reading delivered files of any format Spark reads, with lineage columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import utc_timestamp


def scan_files(spark: SparkSession, path: str, fmt: str, options: dict | None = None,
               schema: str | None = None) -> DataFrame:
    """Read files at ``path`` in format ``fmt`` (json, csv, parquet, orc, ...) with reader options.

    Pass ``schema`` to fix column types; without it the reader infers them.
    For JSON, malformed records are kept in ``_corrupt_record`` (permissive
    mode), and ``multiLine`` stays the caller's choice: JSON Lines files need it off.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema:
        if fmt == "json" and "_corrupt_record" not in schema:
            schema = f"{schema}, _corrupt_record string"
        reader = reader.schema(schema)
    return reader.load(path)


def with_lineage(df: DataFrame, ingest_ts: dt.datetime) -> DataFrame:
    """Add ``_ingest_ts`` (one value for the whole load) and ``_source_file`` (the file each row came from)."""
    out = df.withColumn("_ingest_ts", utc_timestamp(ingest_ts)).withColumn("_source_file", F.col("_metadata.file_path"))
    if "_corrupt_record" not in out.columns:
        out = out.withColumn("_corrupt_record", F.lit(None).cast("string"))
    return out


LINE_COLUMNS = ["value", "source_file", "delivered_at"]


def scan_lines(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """The lines of text files at ``path``, each with its file and the time that was last changed.

    With the option ``wholetext`` a file is one row, without the line end that
    closes it. Folders named ``source_file=...`` or ``delivered_at=...`` state
    where files came from and when, and take precedence.
    """
    rows = spark.read.format("text").options(**(options or {})).load(path)
    value, named = F.col("value"), set(rows.columns)
    if str((options or {}).get("wholetext", "")).lower() == "true":
        value = F.regexp_replace("value", r"\r?\n\z", "")
    origin = F.col("source_file") if "source_file" in named else F.col("_metadata.file_path")
    time = F.col("delivered_at") if "delivered_at" in named else F.col("_metadata.file_modification_time")
    return rows.select(value.alias("value"), origin.cast("string").alias("source_file"), time.cast("timestamp").alias("delivered_at"))

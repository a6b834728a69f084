"""The warehouse: Parquet tables under one root, ``<root>/<layer>/<table>``.

Writes go through Spark's own writers. A job that replaces a table it also
reads (a merge) stages its result first, so the write never reads the files
it is replacing. Plain Parquet has no atomic multi-file commit: the warehouse
assumes one writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.quality import require
from stockroom.schemas import TABLES, TableSpec
from stockroom.session import new_folder


def _fitting(column: str, given: str, kept: str) -> Column:
    """The column as type ``kept``; a value that does not survive the way there and back is an error."""
    value = F.col(column).try_cast(kept)
    lossless = value.try_cast(given).eqNullSafe(F.col(column)) if kept != "string" else F.lit(True)
    return F.when(lossless, value).otherwise(F.raise_error(F.concat(
        F.lit(f"{column} is {kept} in the table and cannot hold "), F.col(column).cast("string")))).alias(column)


class Warehouse:
    """Reads and writes the warehouse's tables by their ``layer.table`` names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations ---------------------------------------------------------
    def path(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    # -- reads ---------------------------------------------------------------
    def read(self, table: str, merge_schema: bool = False) -> DataFrame:
        """Read a table. ``merge_schema`` unions the columns of files written with added
        columns (tables widened by ``append``); it reads every file footer, so it is opt-in."""
        reader = self.spark.read.option("mergeSchema", "true") if merge_schema else self.spark.read
        return reader.parquet(self.path(table))

    def read_or_empty(self, table: str, spec: TableSpec | None = None) -> DataFrame:
        if self.exists(table):
            return self.read(table)
        spec = spec or TABLES[table]
        return self.spark.createDataFrame([], spec.schema_ddl)

    # -- writes --------------------------------------------------------------
    def _writer(self, df: DataFrame, partition_by: Iterable[str] = ()):
        partition_by = list(partition_by)
        if partition_by:
            # One shuffle by the layout columns, so each value lands in few files.
            # Spark splits a value that is too large for one task by its bytes.
            return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        return df.write

    def overwrite(self, df: DataFrame, table: str, partition_by: Iterable[str] | None = None,
                  arranged: bool = False) -> DataFrame:
        """Replace the whole table and return it read back.

        A table with declared NOT NULL columns fails the write on a NULL there
        (checked inside the same job). Rows that are ``arranged`` already, each value
        of the layout columns in few tasks, are written without another shuffle.
        """
        if table in TABLES:
            required = [c for c in TABLES[table].required if c in df.columns]
            if required:
                df = require(df, required)
        if partition_by is None:
            partition_by = TABLES[table].partition_by if table in TABLES else ()
        writer = df.write.partitionBy(*partition_by) if arranged else self._writer(df, partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(table))
        # An empty partitioned table has no file to take the columns from.
        return self.read(table) if self.exists(table) else self.spark.read.schema(df.schema).parquet(self.path(table))

    def append(self, df: DataFrame, table: str, partition_by: Iterable[str] = ()) -> DataFrame:
        """Append rows; columns new to the table widen it and read as NULL in older rows.

        A column the table already has keeps the table's type, so a batch whose
        reader inferred another type is cast on the way in. A value that the
        table's type cannot hold (2.75 or a word for an INT) fails the append.
        """
        if self.exists(table):
            current = self.read(table, merge_schema=True)
            types = dict(current.dtypes)
            ordered = [c for c in current.columns if c in df.columns] + [c for c in df.columns if c not in types]
            given = dict(df.dtypes)
            df = df.select(*[_fitting(c, given[c], types[c]) if given[c] != types.get(c, given[c]) else F.col(c) for c in ordered])
        self._writer(df, partition_by).mode("append").parquet(self.path(table))
        return self.read(table, merge_schema=True)

    def replace_partitions(self, df: DataFrame, table: str, partition_col: str,
                           touched: DataFrame) -> DataFrame:
        """Rewrite only the partitions listed in ``touched`` (one column named ``partition_col``).

        ``df`` holds the new content of those partitions. A touched partition
        with no new rows is emptied by overwriting it with a zero-row file.
        """
        staged = stage(df)  # df usually reads the partitions it replaces
        self._writer(staged, [partition_col]).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(self.path(table))
        emptied = touched.select(partition_col).distinct().join(
            staged.select(partition_col).distinct(), partition_col, "left_anti")
        data_columns = [c for c in staged.columns if c != partition_col]
        # Touched partitions that lost every row: few by construction (a day can
        # only empty out when all of its sales moved), so listing them is cheap.
        for row in emptied.toLocalIterator():
            value = row[partition_col]
            staged.select(*data_columns).limit(0).write.mode("overwrite").parquet(
                f"{self.path(table)}/{partition_col}={value}")
        return self.read(table) if self.exists(table) else staged.limit(0)

    def replace_rows(self, stored: DataFrame, table: str, key: str, part: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows of ``keys`` in the ``stored`` table, rewriting only the partitions that they are or were in."""
        parts = stage(stored.join(keys, key, "left_semi").select(part).unionByName(rows.select(part)).distinct(), "parts")
        others = stored.join(parts, part, "left_semi").join(keys, key, "left_anti")
        return self.replace_partitions(others.unionByName(rows.select(*others.columns)), table, part, parts)

    def register(self, table: str, spec: TableSpec | None = None) -> None:
        """Make the table visible to SQL as ``layer.table`` in the session catalog; one that is there already stays as it is."""
        spec = spec or TABLES[table]
        layer, name = table.split(".", 1)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({spec.ddl}) USING parquet{parts} LOCATION '{self.path(table)}'")


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a frame in the shared scratch folder and return it read back.

    Cuts lineage and fixes the rows, so later steps neither recompute the frame
    nor read files that are about to be replaced.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a ``stage`` whose copies are deleted at the end, unless the work failed and may need them."""
    folders = []

    def keep(df: DataFrame) -> DataFrame:
        folders.append(new_folder(spark, "temporary"))
        df.write.parquet(folders[-1])
        return spark.read.parquet(folders[-1])

    yield keep
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def create_tables(spark: SparkSession, root: str, tables: Iterable[TableSpec] | None = None) -> DataFrame:
    """Create the databases and the empty warehouse tables that do not exist yet.

    Returns one row per table with its name, location, layout and columns.
    """
    from stockroom.schemas import WAREHOUSE_TABLES

    wh = Warehouse(spark, root)
    rows = []
    for spec in tables or WAREHOUSE_TABLES:
        if not wh.exists(spec.qualified):
            empty = spark.createDataFrame([], spec.schema_ddl)
            wh._writer(empty, spec.partition_by).mode("overwrite").parquet(wh.path(spec.qualified))
        wh.register(spec.qualified, spec)
        rows.append((spec.layer, spec.name, wh.path(spec.qualified), list(spec.partition_by),
                     spec.identity, spec.required, spec.schema_ddl))
    return spark.createDataFrame(
        rows,
        "layer string, table_name string, location string, partitioned_by array<string>, "
        "identity_column string, not_null_columns array<string>, columns string")

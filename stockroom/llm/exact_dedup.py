"""Exact duplicates of an incoming batch, within itself and against an immutable snapshot.

The snapshot's digests are kept in shards, each with a static binary fuse
filter. Digests of the batch pass the filter of their shard first; only those it
lets through are looked up in the snapshot, and the bytes of equal texts are
compared. Duplicates within the batch are grouped on their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stockroom.llm import fuse
from stockroom.llm.columns import add_columns, among
from stockroom.sources.warehouse import stage

SHARD_KEYS = 200_000  # digests per filter, on average


def folded(batch: pa.RecordBatch) -> pa.Array:
    """Texts with A to Z lower-cased and null as empty: what equal texts share."""
    return pc.ascii_lower(pc.fill_null(batch.column("text"), ""))


def _keys(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), np.uint64)


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter per shard over the distinct digests of a snapshot."""
    def build(table: pa.Table) -> pa.Table:
        seed, slots = fuse.build(np.unique(_keys(table["digest"])))
        return pa.table({"shard": table["shard"][:1], "seed": [seed], "slots": pa.array([slots], pa.binary())})

    return stage(groups.select("shard", "digest").groupBy("shard").applyInArrow(build, "shard bigint, seed bigint, slots binary"), "filters")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The groups of a batch with ``maybe``: False where the snapshot certainly lacks the digest."""
    def check(incoming: pa.Table, held: pa.Table) -> pa.Table:
        found = np.zeros(incoming.num_rows, bool)
        if held.num_rows and incoming.num_rows:
            found = fuse.contains(held["seed"][0].as_py(), held["slots"][0].as_py(), _keys(incoming["digest"]))
        return incoming.append_column("maybe", pa.array(found))

    schema = StructType([*groups.schema, StructField("maybe", BooleanType())])
    return groups.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(check, schema)


def exact_duplicates(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """For every row: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. Of equal texts the one with the largest doc_id stays. ``in_snapshot``
    tells the published rows from the new batch (null counts as new). Rows that
    repeat a doc_id count in the group size and share its fate; a group without
    any doc_id is kept. Two different texts with one SHA-256 stop the job.
    """
    digests = stage(add_columns(docs.withColumn("old", F.coalesce(in_snapshot, F.lit(False))), lambda b: [pa.array(
        [hashlib.sha256(t).digest() for t in folded(b).cast(pa.binary()).to_pylist()], pa.binary())], "digest binary", ["doc_id", "old"]), "digests")
    shards = digests.count() // SHARD_KEYS + 1
    groups = digests.groupBy("old", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    groups = stage(groups, "groups")
    published, new = groups.where("old").drop("old"), groups.where("not old").drop("old")
    screened = screen(new, snapshot_filters(published))
    matches = screened.where("maybe").select("digest", F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    merged = published.join(matches, "digest").select(
        "digest", F.greatest("keep_id", "new_id").alias("keep_id"), (F.col("group_size") + F.col("new_size")).alias("group_size"))
    merged = stage(merged, "merged")
    alone = groups.where("group_size > 1").join(merged, "digest", "left_anti").select("digest", "keep_id", "group_size")
    repeated = stage(merged.unionByName(alone), "repeated")

    members = stage(digests.join(repeated, "digest").select("doc_id", "digest"), "members")
    texts = add_columns(among(docs.select("doc_id", "text"), members).where("_maybe"), lambda b: [folded(b)], "folded string", ["doc_id"])
    texts = texts.join(members, "doc_id")
    different = texts.groupBy("digest").agg(F.min("folded").alias("a"), F.max("folded").alias("b")).where("a != b")
    if not different.isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    return digests.join(repeated, "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "digest")

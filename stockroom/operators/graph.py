"""Connected components of entities linked by pairs or through shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.warehouse import stage


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every linked node; the label is the smallest node of its component.

    Each round hangs the larger neighbours of every node, then the smaller ones,
    under its smallest neighbour. Paths shorten by a factor every round, so a
    long chain takes a number of rounds that grows with the logarithm of its
    length. Rounds go on until no link changes, and each is written to the
    shared scratch folder.
    """
    edges = stage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)


def components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, label) for every node, labelled with the smallest node of its component.

    ``memberships`` has one row per (node, group): two nodes are linked when
    they share a group, directly or through any chain of nodes and groups.
    Every member is linked to its group's smallest one, never to all others.
    Nodes with NULL group only are their own component.
    """
    known = memberships.where(F.col(group).isNotNull()).select(node, group)
    first = known.groupBy(group).agg(F.min(node).alias("_first"))
    labels = link_components(known.join(first, group), node, "_first")
    nodes = memberships.select(node).distinct()
    return nodes.join(labels.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("label", node).alias("label"))

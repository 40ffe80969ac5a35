"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shared import checkpointed, join_groups, release_shuffles


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour (or itself, if smaller) and its number of links."""
    return checkpointed(edges.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("degree"))
                        .withColumn("low", F.least("low", "u")))


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both are
    grouped minimums, so a node with very many links needs no task of its own.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = checkpointed(join_groups(both, _nearest(both), ["u"]).where("v > u")
                              .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = _nearest(larger)
        edges = checkpointed(join_groups(larger, low, ["u"]).where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                             .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        release_shuffles(links.sparkSession)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))

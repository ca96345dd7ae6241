"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph given as ``(node, key)`` edges. Nodes are
numbered once in their own order, each key links its nodes to the smallest of them,
and the rounds run on those numbers alone (see :func:`link_components`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.sources.storage import drop_scratch, scratch_table, scratch_write


def connected_components(edges: DataFrame, node: str = "node", key: str = "key",
                         label: str = "component") -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is the
    smallest node id of its component (by the ordering of the node type).

    Edges with a NULL key link nothing but keep their node in the output.
    """
    e = edges.select(F.col(node).alias("_node"), F.col(key).alias("_key")) \
        .filter(F.col("_node").isNotNull()).distinct()
    # a sorted table's row ids grow with its order, so the smallest number is the smallest id
    numbered = scratch_table(e.select("_node").distinct().sort("_node")
                             .withColumn("_number", F.monotonically_increasing_id()))
    keyed = e.filter(F.col("_key").isNotNull()).join(numbered, "_node").select("_key", "_number")
    smallest = keyed.groupBy("_key").agg(F.min("_number").alias("_first"))
    components = link_components(keyed.join(smallest, "_key"), "_number", "_first")
    first = components.select(F.col("node").alias("_number"), F.col("component").alias("_first"))
    named = numbered.select(F.col("_number").alias("_first"), F.col("_node").alias("_name"))
    return (numbered.join(first, "_number", "left")
            .withColumn("_first", F.coalesce("_first", "_number")).join(named, "_first")
            .select(F.col("_node").alias(node), F.col("_name").alias(label)))


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` between numbers;
    ``component`` is the smallest node that it is connected to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest of all. The number of
    links never grows and the number of rounds is logarithmic in practice, for long
    chains too. Each round is written to the shared work folder.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    spark = links.sparkSession
    stars, folder = scratch_write(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col("u") != F.col("v")).distinct())
    before = state(stars)
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(smallest(both), "u").filter(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        low = smallest(larger)
        smaller = (larger.join(low, "u").filter(F.col("v") != F.col("m"))
                   .select(F.col("v").alias("u"), F.col("m").alias("v")))
        stars, written = scratch_write(low.select("u", F.col("m").alias("v"))
                                       .union(smaller).distinct())
        drop_scratch(spark, folder)
        folder, after = written, state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.common import stored


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``edges`` has a > b. With ``both_ways`` a node passes on its larger neighbours, else
    its smaller ones and itself. The least neighbours come from an aggregate, so a node
    with many edges is never gathered in one place.
    """
    all_edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = all_edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = all_edges.join(least, "a")
    if both_ways:
        return linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return linked.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); the least node names it.

    Larger and smaller neighbours are linked to the least one in turn until nothing
    changes, which takes about the logarithm of the longest path in rounds. Every round
    is stored.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 998_244_353)).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_to_least(_to_least(edges, True), False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

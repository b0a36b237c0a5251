"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.tables import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the undirected edges ``(a, b)``.

    ``component`` is the smallest node reachable.  Each step points every
    larger neighbour of a node, then every smaller one, at the smallest node of
    the neighbourhood, which turns components into stars in a logarithmic
    number of steps.  Steps are aggregations and joins only, so a node with very
    many neighbours is never gathered in one place.  Edges with a null end and
    edges from a node to itself are ignored; no edges give no rows.
    """
    edges = stored(
        edges.select("a", "b").where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct(),
        "edges",
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        low = _smallest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = stored(
            smaller.where("a <> b").union(low.where("a <> low")).distinct(), "edges"
        )
        edges = following
        # Done once every node points at one centre and no centre points anywhere.
        centres = edges.select(F.col("b").alias("a")).distinct()
        astray = edges.groupBy("a").count().where("count > 1").select("a")
        if astray.union(edges.join(centres, "a", "left_semi").select("a")).isEmpty():
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())

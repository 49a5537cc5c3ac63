"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.session import checkpointed


def _each(edges: DataFrame, names: tuple[str, str], *pairs: tuple[str, str]) -> DataFrame:
    """Several pairs of columns of each row, as one row each."""
    rows = (F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1])) for a, b in pairs)
    return edges.select(F.inline(F.array(*rows)))


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs neighbours of each node on the smallest among them and itself.

    both_ways: look at all neighbours and hang the larger ones; else look at, and hang, the
    smaller ones and the node. Minima are aggregated before they are joined back, so a node with
    very many neighbours is never gathered in one place. Edges may come out repeated.
    """
    ways = [("high", "low"), ("low", "high")] if both_ways else [("high", "low")]
    pairs = _each(edges, ("node", "other"), *ways)
    least = pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("root"))
    # Both sides lie by node already; a broadcast would take one more pass over the minima.
    hung = pairs.join(least.hint("merge"), "node")
    if both_ways:
        return hung.filter("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
    return _each(hung, ("high", "low"), ("other", "root"), ("node", "root")).filter("high > low")


def _all_hung(edges: DataFrame) -> bool:
    """Whether each node hangs on one that hangs on no other."""
    ends = _each(edges.withColumns({"yes": F.lit(True), "no": F.lit(False)}), ("node", "hangs"), ("high", "yes"), ("low", "no"))
    nodes = ends.groupBy("node").agg(F.max("hangs").alias("hangs"), F.count("*").alias("n"))
    return nodes.filter("hangs and n > 1").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of an edge is connected with.

    edges: two columns of numbers or of texts, in any order and direction. Alternates two steps that hang
    neighbours on their smallest one, until all hang on the smallest that they are connected with; the
    number of rounds grows with the logarithm of the longest path. Nodes without an edge to another one
    are left out.
    """
    a, b = edges.columns
    current = checkpointed(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter("high > low")
        .distinct()
    )
    while not _all_hung(current):
        current = checkpointed(_to_smallest(_to_smallest(current, True), False).distinct())
    placed = _each(current, ("node", "component"), ("high", "low"), ("low", "low"))
    return placed.groupBy("node").agg(F.min("component").alias("component"))

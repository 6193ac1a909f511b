"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.session import stored


def _nearest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node, or only the smaller ones, to the smallest of them."""
    both = edges if smaller_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    least = least.select("_node", F.least("_node", "_least").alias("_least"))
    linked = both.join(least, F.col("a") == F.col("_node"))
    if smaller_only:
        moved = linked.select(F.col("b").alias("a"), F.col("_least").alias("b"))
        moved = moved.union(least.select(F.col("_node").alias("a"), F.col("_least").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``edges`` has the columns ``a`` and ``b``, of one type that can be ordered; links
    to itself count for nothing. Each round links all larger neighbours of a node to
    its smallest one, then all smaller ones, until only stars are left. The number of
    rounds grows with the logarithm of the graph's size.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = lambda e: tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
    last = mark(now)
    for _ in range(max_rounds):
        now = stored(_nearest(_nearest(now, False), True), "links")
        state = mark(now)
        if state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b"), F.col("b")).distinct()
            )
        last = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.sizing import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``),
    with the smallest node id of its component. Edges count in both
    directions; edges with a null end are ignored.

    Each round gives every node a rank by a hash and joins it to the neighbour
    that ranks first, or to none if it does itself, and follows that one's own
    choice. Edges are then drawn between the joined nodes, those inside one are
    dropped, and the next round works on what is left. Since ranks change from
    round to round, what is left shrinks by a factor each time, in long chains
    as in dense groups. Every round is written to the checkpoint folder, which
    keeps plans short and survives lost executors.
    """
    known = materialize(edges.select("a", "b").where("a is not null and b is not null"))
    nodes = known.select("a").union(known.select("b")).distinct()
    result = nodes.select(F.col("a").alias("node"), F.col("a").alias("group"))
    left = materialize(known.where("a <> b").distinct())
    number = 0
    while not left.isEmpty():
        number += 1
        rank = lambda c, n=number: F.struct(F.xxhash64(c, F.lit(n)).alias("rank"), F.col(c).alias("id"))
        both = left.union(left.select("b", "a"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        near = first.select(F.col("a").alias("old"), F.least(rank("a"), "first")["id"].alias("via"))
        further = near.select(F.col("old").alias("via"), F.col("via").alias("new"))
        joined = materialize(near.join(further, "via").select("old", "new"))
        result = result.join(joined, F.col("group") == F.col("old"), "left").select(
            "node", F.coalesce("new", "group").alias("group")
        )
        a = joined.select(F.col("old").alias("a"), F.col("new").alias("a2"))
        b = joined.select(F.col("old").alias("b"), F.col("new").alias("b2"))
        drawn = left.join(a, "a").join(b, "b").where("a2 <> b2")
        left = materialize(drawn.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    smallest = result.groupBy("group").agg(F.min("node").alias("component"))
    return result.join(smallest, "group").select("node", "component")

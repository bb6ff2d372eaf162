"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours to the smallest node around it.

    A large star moves the larger neighbours, a small star the smaller ones and
    the node itself.  Every row is an edge (a, b) with a > b.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    ``component`` is the smallest node that can be reached.  Loops and repeated
    edges do no harm; an edge with a null end is ignored.  Nodes and edges stay
    on the executors; a round's edges are stored, as the next one reads them
    several times.  The number of rounds grows with the logarithm of the longest
    path.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    current, before = stored(ordered.distinct(), "edges"), None
    while True:
        current = stored(_star(_star(current, True).distinct(), False).distinct(), "edges")
        # Contraction is over when every node hangs on its component alone.
        state = current.agg(
            F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` with each node's smallest partner beside every pair of the node."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach.

    Returns node, component; nodes in no edge between two different nodes are
    absent. Edges with a null end are ignored; repeated edges do no harm.

    Every round hangs each node's larger neighbours, then its smaller ones,
    under the smallest of them, until each component is a star; the number of
    rounds grows with the logarithm of the graph's size. A node's neighbours are
    never gathered in one place: only minima are, and they are joined back.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = checkpointed(edges), None
    while True:
        rows = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark")).first()
        if rows == before or not rows["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = rows
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        small = _to_smallest(large.distinct())
        edges = checkpointed(
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.staging import staged


def _from_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _from_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    neighbours = edges.join(least, "a").where("b > least").select("b", "least")
    return neighbours.union(least).toDF("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``(a, b)``.

    A node that is its component's smallest has no row.  Links are rewired until
    every node points to its component's smallest node, which takes a number of
    passes that grows with the logarithm of the longest chain.  Nulls and loops
    are ignored; no edges give an empty table.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while size[0]:
        edges = staged(_from_smaller(_from_larger(edges)), "links")
        before, size = size, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            break
    return edges.toDF("node", "component")

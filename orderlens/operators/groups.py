"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import staged


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``main`` (the smallest node it can reach) for every node of the links ``(a, b)``.

    Each pass hands every node the smallest name known around it and then that
    name's own smallest, so names cross long chains in few passes.  A link of a node to
    itself makes it a group of its own; links with a NULL are ignored.
    """
    links = links.toDF("a", "b").where("a is not null and b is not null")
    itself = links.select("a", F.col("a").alias("b"))
    ways = staged(links.union(links.select("b", "a")).union(itself).union(links.select("b", F.col("b").alias("a"))).distinct(), "links")
    known = ways.groupBy("a").agg(F.min("b").alias("main"))
    while True:
        around = ways.join(known.toDF("b", "main"), "b").groupBy("a").agg(F.min("main").alias("main"), F.max("main").alias("other"))
        around = staged(around, "groups")
        if around.where("main < other").isEmpty():
            return around.select(F.col("a").alias("node"), "main")
        further = around.select(F.col("a").alias("main"), F.col("main").alias("next"))
        known = around.join(further, "main", "left").select("a", F.least("main", "next").alias("main"))

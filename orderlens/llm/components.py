"""Connected components of a graph too large for one machine, by alternating star steps.

Each step relinks every node's neighbours to the smallest node around it.  Links only ever
move within a component and towards its smallest node, so the graph ends as one star for
each component.  A step is a grouped minimum and a join: no node's links are gathered in one
place, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize


def _relink(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step, over links (node, parent), node > parent."""
    both = links.union(links.select(F.col("parent"), F.col("node"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    large = (both.join(least, "node").where("other > node")
             .select(F.col("other").alias("node"), F.col("least").alias("parent")).distinct())
    least = large.groupBy("node").agg(F.min("parent").alias("least"))
    small = large.join(least, "node")
    return (small.where("parent <> least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
            .union(least.select("node", F.col("least").alias("parent"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links, a DataFrame of two columns.

    A component is named by its smallest node.  Links to oneself, repeated links and links
    with a null end add nothing.
    """
    a, b = links.columns
    current = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
                          .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    # Done once every node has one parent and no parent has a parent of its own.
    while True:
        nodes = current.groupBy("node").agg(F.count("*").alias("parents"))
        loose = (current.join(nodes.withColumnRenamed("node", "parent"), "parent", "left_semi").select("node")
                 .union(nodes.where("parents > 1").select("node")))
        if loose.isEmpty():
            break
        current = materialize(_relink(current), "links")
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return current.select("node", F.col("parent").alias("component")).union(roots)

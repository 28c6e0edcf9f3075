"""Connected components of a graph given as a table of edges.

Every round links each node to its smallest neighbour, follows those links to
their ends by doubling, and contracts the graph to the ends.  A chain of any
length collapses in one round, with a number of joins that grows with the
logarithm of its length, and each round leaves at most the local minima of the
one before.  Nodes with very many neighbours only meet grouped minima and joins
against one row per node, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasekit.session import cut_lineage


def _ends(links: DataFrame) -> DataFrame:
    """``node, root``: where the links ``node -> root`` of a forest lead in the end."""
    while True:
        further = links.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = cut_lineage(links.join(further, "root", "left")
                             .select("node", F.coalesce("next", "root").alias("root"),
                                     F.col("next").isNotNull().alias("moved")))
        links = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return links


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``a, b``; component is its smallest node.

    Edges with a null end are ignored; repeated edges and loops are allowed.
    """
    edges = cut_lineage(edges.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct())
    nodes = cut_lineage(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                        .withColumn("component", F.col("node")))
    edges = edges.filter("a != b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).filter("root < node")
        ends = _ends(cut_lineage(smallest))
        for end in ("a", "b"):
            edges = (edges.join(ends.withColumnRenamed("node", end), end, "left")
                     .withColumn(end, F.coalesce("root", end)).drop("root"))
        edges = cut_lineage(edges.filter("a != b").select("a", "b").distinct())
        nodes = (nodes.join(ends.withColumnRenamed("node", "component"), "component", "left")
                 .select("node", F.coalesce("root", "component").alias("component")))
    return nodes

"""Connected components of a table of links, for links of any number and shape.

Every node points at a parent with a smaller or equal label. A round hangs the root at
one end of each link below the smaller root at its other end and then shortens the
paths, so that depth and number of trees fall geometrically. Nodes, links and parents
stay in tables throughout; only a count reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored


def _roots(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent) with every node pointing at its root; each pass climbs up to three steps."""
    while True:
        climbed = parents
        for step in range(3):
            up = parents.select(F.col("node").alias("_n"), F.col("parent").alias("_up"))
            climbed = (climbed.join(up, climbed["parent"] == up["_n"], "left")
                       .select("node", F.coalesce("_up", "parent").alias("parent"),
                               F.coalesce(F.col("_up") < F.col("parent"), F.lit(False)).alias("moved")))
        parents = stored(climbed, "roots")
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): ``component`` is the
    smallest node that can be reached. Nodes can be of any type that has an order. Repeated
    links and links of a node with itself are harmless; no links give an empty table."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    parents = None
    while True:
        links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        hooks = links.groupBy(F.col("b").alias("_b")).agg(F.min("a").alias("_to"))
        before = nodes.select("node", F.col("node").alias("parent")) if parents is None else parents
        hooked = stored(before.join(hooks, before["node"] == hooks["_b"], "left")
                        .select("node", F.coalesce("_to", "parent").alias("parent")), "hooked")
        parents = _roots(hooked)
        of_a = parents.select(F.col("node").alias("_a"), F.col("parent").alias("a"))
        of_b = parents.select(F.col("node").alias("_b"), F.col("parent").alias("b"))
        half = links.withColumnsRenamed({"a": "_a", "b": "_b"}).join(of_a, "_a").select("a", "_b")
        links = stored(half.join(of_b, "_b").select("a", "b").where("a <> b").distinct(), "links")
        if links.isEmpty():
            return parents.withColumnRenamed("parent", "component")

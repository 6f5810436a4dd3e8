"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sellerlens.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a link (a, b) touches; a component is named by its smallest node.

    Each pass gives a node the smallest name among its neighbours and then the name of that name,
    so the reach of a name doubles. Passes end when no name changes.
    """
    checkpoint_root(links.sparkSession)
    ways = F.explode(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
    both = links.filter("a != b").select(ways.alias("way")).select("way.*").distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = both.join(names, both.b == names.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = names.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = names.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        moved = closer.join(jump, "mid", "left").select(
            "node", "old", F.least("mid", "far").alias("component")).checkpoint()
        names = moved.select("node", "component")
        if moved.filter("old != component").isEmpty():
            return names

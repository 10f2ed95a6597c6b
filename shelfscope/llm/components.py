"""Connected components of very large sets of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.scratch import stored


def _stars(links: DataFrame, upward_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node next to it.

    With ``upward_only`` a node looks at its smaller neighbours and links them
    and itself; otherwise at all, and links the larger ones.
    """
    own = links if upward_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = own.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = own.join(least, "a")
    if upward_only:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; a component is named after
    its smallest node.

    ``links`` has two whole-number columns. Large and small stars alternate
    until every node hangs on its smallest; the number of rounds grows with
    the logarithm of the longest chain. Each round's links are written out.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = stored(links)
    while True:
        # A star forest: no node hangs on two others, and none that hangs has others below it.
        loose = links.groupBy("a").count().where("count > 1").select("a")
        deep = links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi")
        if loose.unionByName(deep).isEmpty():
            break
        links = stored(_stars(_stars(links, upward_only=False), upward_only=True))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

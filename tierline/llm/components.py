"""Connected components of a link table, by alternating star contractions.

Each round hangs the neighbours of a node on the smallest node among them:
first the larger ones, then the smaller ones.  Long chains shrink
exponentially, no group is ever gathered in one place, and every round reads
and writes plain tables of two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest among the node and its neighbours."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a > b`` holds in ``links``."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns, the nodes of a link.  Returns ``node`` and
    ``root``; a root has no row of its own.  Links of a node with itself and
    links with a null end are ignored; no links give an empty table.
    """
    first, second = (F.col(c) for c in links.columns)
    current = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(first.isNotNull() & second.isNotNull() & (first != second)).distinct(),
        "components",
    )
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    seen = mark(current)
    while seen[0]:
        current = stored(_hang_smaller(_hang_larger(current)), "components")
        now = mark(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))

"""Shard placement by a weighted hash tree of regions, racks and shards.

A document descends the tree.  At each level every child draws a value from a
hash of the document and the child's name, scaled by the child's weight, and
the best draw wins.  A draw depends on nothing but the document and that child,
so a changed weight moves documents only into or out of its own subtree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """Equal shards filling racks, and racks filling regions, in order.

    When all regions are full, one more shard opens a region of its own: no
    other weight changes, so it takes documents only into itself.
    """
    return [Shard(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the largest ``log(u) / weight``, u a uniform hash draw of key and child."""
    nodes = F.array(*[F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items())])
    uniform = lambda node: (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node), 11) + F.lit(0.5)) / F.lit(2.0**53)
    draws = F.transform(nodes, lambda n: F.struct((F.log(uniform(n["node"])) / n["weight"]).alias("draw"), n["node"].alias("node")))
    return F.array_max(draws)["node"]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of ``key`` in ``tree``; a null key is placed like any other value."""
    if not tree or any(not (s.weight > 0 and math.isfinite(s.weight)) for s in tree):
        raise ValueError("a tree needs shards, and weights above zero")

    def descend(shards: Sequence[Shard], levels: tuple[str, ...]) -> Column:
        level, below = levels[0], levels[1:]
        children: dict[int, list[Shard]] = {}
        for s in shards:
            children.setdefault(getattr(s, level), []).append(s)
        won = _winner(key, level, {n: sum(s.weight for s in own) for n, own in children.items()})
        if not below:
            return won
        if len(children) == 1:
            return descend(shards, below)
        choice = None
        for node, own in sorted(children.items()):
            branch = descend(own, below)
            choice = F.when(won == node, branch) if choice is None else choice.when(won == node, branch)
        return choice

    return descend(tree, ("region", "rack", "shard"))


def assign_shards(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard], parts: int = 4096) -> DataFrame:
    """Place every row of ``docs`` and number the rows of each shard from 0 without gaps.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot and grown_shard (the shard in the tree ``grown``).  A null text has no
    bytes; rows with equal or null ids share a shard and get slots of their own.

    Rows are numbered within ``parts`` hash parts of a shard and shifted by the
    sizes of the parts before, so no task numbers a whole shard.  The part sizes
    are a table of at most shards times ``parts`` rows.
    """
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), grown).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"),
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(in_part))
        .join(F.broadcast(starts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard")
    )

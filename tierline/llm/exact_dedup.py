"""Exact duplicate removal by sorting document contents.

Documents are range-partitioned by their text without white space; Spark's
sampled splitters keep the ranges even, its external sort brings equal texts
next to each other, and one window pass over the sorted rows compares
neighbours in full and settles each group.

A text that more than one row in a thousand shares would fill one range on its
own.  Such texts (there can be fewer than a thousand) are counted beforehand
with map-side aggregation, and their rows are spread over many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Ranges are cut by the first characters and a hash of the text, which keeps the sampled splitters small.
HEAD = 32


def content(text: Column) -> Column:
    """The part of a text that decides equality: everything but ASCII white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest(content: Column) -> Column:
    return F.coalesce(F.sha2(content, 256), F.lit(""))  # never null, which spares a filter that would compute it twice


def frequent_texts(docs: DataFrame, min_rows: int, share: int) -> DataFrame:
    """Digest, size and kept document of texts shared by many rows: fewer than ``share`` texts."""
    at_least = max(min_rows, docs.count() // share)
    order = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("size"), F.col("doc_id").isNull(), "doc_id")
    return (
        docs.groupBy(digest(content(F.col("text"))).alias("hot_digest"))
        .agg(F.count("*").alias("hot_size"), F.min(order).alias("first"))
        .where(F.col("hot_size") > at_least)
        .select("hot_digest", "hot_size", F.col("first.doc_id").alias("hot_keep"))
    )


def copy_groups(docs: DataFrame, min_rows: int = 256, share: int = 1000) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Returns ``doc`` (the whole input row as a struct, so no column name can
    clash), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space).  A group keeps its longest original text, then
    the smallest ``doc_id``, a null id last; of rows repeated in full exactly
    one is kept.  A null text counts as empty, and empty texts are copies of
    each other.  An empty table gives an empty result.
    """
    hot = frequent_texts(docs, min_rows, share)
    # The text is a column of its own here, so that its white space is removed once for all three.
    marked = docs.select(F.struct("*").alias("doc"), content(docs["text"]).alias("content")).select(
        "doc", F.left("content", F.lit(HEAD)).alias("head"), F.xxhash64("content").alias("mark"), digest(F.col("content")).alias("digest")
    )
    rows = marked.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left").select(
        "doc", "head", "mark", "hot_size", "hot_keep",
        F.when(F.col("hot_size").isNotNull(), F.pmod(F.xxhash64("doc.doc_id"), F.lit(share))).otherwise(0).alias("part"),
    )
    ranged = rows.repartitionByRange("head", "mark", "part").withColumn("content", content(F.col("doc.text")))
    neighbours = Window.partitionBy("head", "mark", "content", "part").orderBy(
        F.length(F.coalesce("doc.text", F.lit(""))).desc(), F.col("doc.doc_id").asc_nulls_last()
    )
    whole = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    settled = ranged.select(
        "doc", "content", "hot_size", "hot_keep",
        F.row_number().over(neighbours).alias("place"),
        F.first("doc.doc_id").over(whole).alias("near_keep"),
        F.count("*").over(whole).alias("near_size"),
    )
    is_hot = F.col("hot_size").isNotNull()
    keep_id = F.when(is_hot, F.col("hot_keep")).otherwise(F.col("near_keep"))
    return settled.select(
        "doc",
        keep_id.alias("keep_id"),
        F.coalesce("hot_size", "near_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc.doc_id").eqNullSafe(keep_id)).alias("kept"),
        digest(F.col("content")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return copy_groups(docs).where("kept").select("doc.*")

"""Filter web captures by URL lists as they stood when each page was fetched.

A list is kept as dated changes: an entry is added, and may be removed and
added again.  The changes of an entry become validity intervals, and each
capture is joined as of its fetch time with the entries for its host, the
domains above it and the leading folders of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of list entries from changes (pattern, category, listed, changed_at).

    An entry is valid from a change that lists it up to, but not including, its
    next change; without one it is valid for good.  Of changes at the same time
    the listing one counts.  Changes with a null pattern or time are ignored.
    """
    settled = (
        changes.where("pattern is not null and changed_at is not null")
        .groupBy(F.lower("pattern").alias("pattern"), "category", "changed_at").agg(F.max("listed").alias("listed"))
    )
    later = Window.partitionBy("pattern", "category").orderBy("changed_at")
    return settled.withColumn("valid_to", F.lead("changed_at").over(later)).where("listed").select(
        "pattern", "category", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def url_keys(url: Column) -> Column:
    """Patterns that cover a URL: its host, every domain above it, and the host with each leading folder."""
    address = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?(/[^?#]*)?", 0)
    host = F.regexp_replace(F.regexp_extract(address, r"//(?:[^/?#@]*@)?([^/?#:]+)", 1), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.split(F.regexp_extract(address, r"//[^/]*/(.*)/", 1), "/")
    paths = F.transform(
        F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/"), F.lit("/"))
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, F.filter(paths, lambda p: ~p.endswith("//")))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the entries valid when it was fetched.

    Returns the three columns with blocked, and the pattern, category and
    valid_from of the deciding entry: the longest pattern, then the first
    category.  A capture without a readable URL or fetch time isn't blocked.
    Equal captures are judged once and returned as often as they occur.

    The join is on the pattern, so adaptive execution can split a host that
    holds a large part of all captures.
    """
    distinct = captures.groupBy("page_id", "url", "fetched_at").agg(F.count("*").cast("int").alias("times"))
    keyed = distinct.withColumn("pattern", F.explode_outer(url_keys(F.col("url"))))
    valid = intervals(changes).withColumnRenamed("pattern", "entry")
    as_of = (F.col("pattern") == F.col("entry")) & (F.col("valid_from") <= F.col("fetched_at")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    entry = F.when(F.col("entry").isNotNull(), F.struct((-F.length("entry")).alias("rank"), "category", "entry", "valid_from"))
    judged = keyed.join(valid, as_of, "left").groupBy("page_id", "url", "fetched_at", "times").agg(F.min(entry).alias("by"))
    return judged.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(
        "page_id", "url", "fetched_at", F.col("by").isNotNull().alias("blocked"),
        F.col("by.entry").alias("pattern"), F.col("by.category").alias("category"), F.col("by.valid_from").alias("valid_from"),
    )

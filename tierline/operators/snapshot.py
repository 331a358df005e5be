"""Snapshot operators over extract lines: latest values, change feeds, audits.

All of them group by a business key (and extract date) with partial
aggregation or one keyed window, so a key repeated many times never forms a
large single group and the hot department is only a counter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import extract_date_of
from tierline.operators.joins import broadcast_if_small

LINE_ORDER = ("landed_at", "src_file", "src_row")


def latest_per_key(lines: DataFrame, keys: list[str], values: list[str],
                   order: list[str | Column]) -> DataFrame:
    """One row per non-NULL key holding ``values`` of its greatest line by ``order``."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        lines.filter(not_null)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), order_struct).alias("_w"))
        .select(*keys, "_w.*")
    )


def with_extract_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("extract_date", extract_date_of(F.col("src_file")))


def extract_calendar(dated: DataFrame) -> DataFrame:
    """Distinct extract dates with the previous and next extract date."""
    order = Window.orderBy("extract_date")
    return (
        dated.select("extract_date").distinct()
        .withColumn("prev_date", F.lag("extract_date").over(order))
        .withColumn("next_date", F.lead("extract_date").over(order))
    )


def differs(a: list[Column], b: list[Column]) -> Column:
    """NULL-safe: true when any pair differs."""
    return reduce(lambda x, y: x | y, [~x.eqNullSafe(y) for x, y in zip(a, b)])


def change_feed(winners: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """INSERT, UPDATE and DELETE rows between consecutive extract dates.

    ``winners`` holds one row per (key, extract_date).  One window per key finds
    the key's previous and next appearance; the extract calendar (one row per
    extract date, broadcast after a size check) tells whether those are the
    adjacent extracts.
    """
    cal = broadcast_if_small(extract_calendar(winners), max_rows=1_000_000)
    w = winners.join(cal, "extract_date")
    by_key = Window.partitionBy(key).orderBy("extract_date")
    prev_seen = F.lag("extract_date").over(by_key)
    next_seen = F.lead("extract_date").over(by_key)
    prev_vals = [F.lag(f).over(by_key) for f in fields]
    insert = prev_seen.isNull() | ~prev_seen.eqNullSafe(F.col("prev_date"))
    update = ~insert & differs([F.col(f) for f in fields], prev_vals)
    delete = F.col("next_date").isNotNull() & ~next_seen.eqNullSafe(F.col("next_date"))
    events = F.array(
        F.struct(F.col("extract_date").alias("extract_date"),
                 F.when(insert, "INSERT").when(update, "UPDATE").alias("change_type")),
        F.struct(F.col("next_date").alias("extract_date"),
                 F.when(delete, "DELETE").alias("change_type")),
    )
    return (
        w.select(F.col(key), F.filter(events, lambda e: e["change_type"].isNotNull()).alias("_e"))
        .select(F.col(key), F.inline("_e"))
        .select("extract_date", key, "change_type")
    )


def repeated_lines(dated: DataFrame, fields: list[str], key: str) -> DataFrame:
    """Groups of identical lines within one extract date, with copies and files."""
    return (
        dated.groupBy("extract_date", *fields)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"))
        .filter(F.col("copies") >= 2)
        .select("extract_date", key, "copies", "files")
    )


def value_changes(winners: DataFrame, key: str, value: str) -> DataFrame:
    """Rows where ``value`` differs (NULL-safely) from the key's previous extract holding a line."""
    by_key = Window.partitionBy(key).orderBy("extract_date")
    old = F.lag(value).over(by_key)
    seen_before = F.lag(F.lit(1)).over(by_key).isNotNull()
    return (
        winners.select(key, "extract_date", old.alias("old_value"), F.col(value).alias("new_value"),
                       seen_before.alias("_seen"))
        .filter(F.col("_seen") & ~F.col("old_value").eqNullSafe(F.col("new_value")))
        .drop("_seen")
    )

"""Inserts, updates and deletes between extracts, and versions built from them alone.

``capture`` compares each key's lines with what the key held before, in date order
and in one pass over any number of extracts: a key's consecutive extracts form a
stretch, a full extract without the key ends it, and windows over the key find the
changes within each stretch.  ``versions`` turns changes into validity intervals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.functions.timeutil import sentinel_end, utc_wallclock

START, END = "edw_effective_start_date", "edw_effective_end_date"


def held_values(entity: Entity) -> list[str]:
    return [*[n for n in entity.field_names if n not in entity.keys], "md5_hash", "edw_create_timestamp"]


def seen_keys(typed: DataFrame, entity: Entity) -> DataFrame:
    """One row per key and extract date with the winning line's values as ``line``.

    ``line`` is NULL if all lines of the key fail typing: such a key is there, but
    says nothing new.  ``typed`` has ``_failure`` and ``extract_date``.
    """
    keys = list(entity.keys)
    values = F.struct(*[utc_wallclock(F.col("landed_at")).alias(c) if c == "edw_create_timestamp" else F.col(c)
                        for c in held_values(entity)])
    order = F.when(F.col("_failure").isNull(), F.struct("landed_at", "src_file", "src_row"))
    named = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return typed.where(named).groupBy(*keys, "extract_date").agg(F.max_by(values, order).alias("line"))


def capture(seen: DataFrame, open_versions: DataFrame, days: DataFrame, entity: Entity, deltas: bool = False) -> DataFrame:
    """Changes against ``open_versions`` that the extracts in ``seen`` bring.

    ``days`` numbers the extract dates from 1 (``day``), with the ``next_date`` of
    each; day 0 stands for what is open before them.  With ``deltas`` an extract
    holds only what changed, so a missing key deletes nothing.  Returns the keys,
    ``changed_on``, ``change`` and the new values, which a DELETE leaves NULL.
    """
    keys, values = list(entity.keys), held_values(entity)
    first_date = days.where("day = 1").select("extract_date").first()
    before = open_versions.select(
        *keys, F.lit(None).cast("date").alias("extract_date"), F.struct(*values).alias("line"), F.lit(0).alias("day"),
        F.lit(first_date[0] if first_date else None).cast("date").alias("next_date"))
    # One row per extract date, which stays small however many lines there are.
    rows = seen.join(F.broadcast(days), "extract_date").select(*keys, "extract_date", "line", "day", "next_date").unionByName(before)

    by_key = Window.partitionBy(*keys).orderBy("day")
    gap = F.lit(False) if deltas else F.coalesce(F.col("day") - F.lag("day").over(by_key) > 1, F.lit(False))
    ends = F.lit(False) if deltas else F.col("next_date").isNotNull() & (
        F.coalesce(F.lead("day").over(by_key), F.lit(-1)) != F.col("day") + 1)
    rows = rows.select("*", gap.cast("int").alias("gap"), ends.alias("ends")).withColumn("stretch", F.sum("gap").over(by_key))
    earlier = Window.partitionBy(*keys, "stretch").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("held", F.last("line", ignorenulls=True).over(earlier))

    line, held = F.col("line"), F.col("held")
    differs = reduce(lambda a, b: a | b, [~line[t].eqNullSafe(held[t]) for t in entity.tracked])
    event = lambda date, change, values: F.struct(F.col(date).alias("changed_on"), F.lit(change).alias("change"), values.alias("line"))
    nothing = F.lit(None).cast(rows.schema["line"].dataType)
    events = F.array_compact(F.array(
        F.when((F.col("day") > 0) & line.isNotNull() & held.isNull(), event("extract_date", "INSERT", line)),
        F.when((F.col("day") > 0) & line.isNotNull() & held.isNotNull() & differs, event("extract_date", "UPDATE", line)),
        F.when(F.col("ends") & (line.isNotNull() | held.isNotNull()), event("next_date", "DELETE", nothing))))
    return rows.select(*keys, F.inline(events)).select(*keys, "changed_on", "change", "line.*")


def versions(changes: DataFrame, open_versions: DataFrame, entity: Entity) -> DataFrame:
    """All versions that ``changes`` open or close, given the open versions of their keys.

    Adds ``opened_by`` and ``closed_by``, the changes that did so.
    """
    keys, values = list(entity.keys), held_values(entity)
    opened = changes.select(*keys, *values, F.col("changed_on").cast("timestamp_ntz").alias(START), F.col("change").alias("opened_by"))
    in_order = Window.partitionBy(*keys).orderBy(START)
    return opened.unionByName(open_versions.select(*opened.columns)).select(
        *keys, *values, START, F.coalesce(F.lead(START).over(in_order), sentinel_end()).alias(END),
        "opened_by", F.lead("opened_by").over(in_order).alias("closed_by"),
    ).where("opened_by != 'DELETE'")

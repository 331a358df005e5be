"""Staging: type raw extract lines, hash them, add audit columns, set failures aside.

Input is any DataFrame of raw lines: the entity's business fields as text plus
the lineage columns ``src_file`` and ``src_row`` (and optionally ``landed_at``).
It can come from staged CSV files (``tierline.sources.stage``) or from a feed
table that already holds the lines.  Everything is one narrow projection:
no shuffle, all built-in expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.functions.hashing import raw_hash
from tierline.functions.text import extract_date_of
from tierline.functions.typing import failure_rule, first_failure_of, value_when_valid

ACTOR = "EDW"
AUDIT_COLUMNS = ["md5_hash", "edw_updated_by", "edw_create_timestamp", "edw_update_timestamp"]


def ntz_literal(ts: str | dt.datetime | dt.date) -> Column:
    """A wall-clock literal as TIMESTAMP_NTZ, independent of the session zone."""
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(ts, dt.date):
        ts = ts.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp_ntz(F.lit(str(ts)))


def staging_hash(entity: Entity) -> Column:
    """MD5 of the raw texts of the hashed fields, dates as YYYY-MM-DD."""
    parts = []
    for name in entity.hashed:
        c = F.col(name)
        parts.append(F.substring(c, 1, 10) if entity.field(name).kind == "date" else c)
    return raw_hash(parts)


def type_lines(raw: DataFrame, entity: Entity, load_ts: Column | str | dt.datetime,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows plus ``_failure`` (struct column, rule) for lines that do not type.

    Output columns: business fields typed, the four audit columns, src_file,
    src_row, any ``keep`` columns, then ``_failure``.
    """
    ts = load_ts if isinstance(load_ts, Column) else ntz_literal(load_ts)
    fields = list(entity.fields)
    # Each field's rule is evaluated once; values and the first failure reuse it.
    ruled = raw.select(
        *entity.field_names, "src_file", "src_row", *keep,
        staging_hash(entity).alias("md5_hash"),
        *[failure_rule(f).alias(f"_rule_{f.name}") for f in fields],
    )
    rules = [F.col(f"_rule_{f.name}") for f in fields]
    return ruled.select(
        *[value_when_valid(f, r).alias(f.name) for f, r in zip(fields, rules)],
        "md5_hash",
        F.lit(ACTOR).alias("edw_updated_by"),
        ts.alias("edw_create_timestamp"),
        ts.alias("edw_update_timestamp"),
        "src_file",
        "src_row",
        *keep,
        first_failure_of(fields, rules).alias("_failure"),
    )


def staged_rows(typed: DataFrame) -> DataFrame:
    """Lines whose fields all type."""
    return typed.filter(F.col("_failure").isNull()).drop("_failure")


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Lines set aside: file, line, first failing column and its rule."""
    return typed.filter(F.col("_failure").isNotNull()).select(
        "src_file",
        "src_row",
        F.col("_failure.column").alias("column_name"),
        F.col("_failure.rule").alias("rule"),
    )


def contract_violations(raw: DataFrame, entity: Entity, feed_name: str | None = None) -> DataFrame:
    """One row per broken field: feed, src_file, src_row, column_name, value, rule."""
    checks = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).alias("value"),
            failure_rule(f).alias("rule"),
        )
        for f in entity.fields
    ])
    return (
        raw.select("src_file", "src_row", F.filter(checks, lambda x: x["rule"].isNotNull()).alias("_v"))
        .filter(F.size("_v") > 0)
        .select(F.lit(feed_name or entity.feed).alias("feed"), "src_file", "src_row", F.inline("_v"))
    )


def typed_feed_lines(feed: DataFrame, entity: Entity) -> DataFrame:
    """Typed lines of a feed with their lineage and extract date, failures dropped.

    Used where only the typed values matter (history batches, audits); the audit
    columns are filled with the line's landing time.
    """
    typed = type_lines(feed, entity, F.lit(None).cast("timestamp_ntz"), keep=("landed_at",))
    return staged_rows(typed).withColumn("extract_date", extract_date_of(F.col("src_file")))

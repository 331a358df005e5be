"""Typing rules that turn raw extract text into typed staging columns.

A ``Field`` declares how one raw text column is typed.  ``first_failure``
returns the name of the first rule a value breaks (or NULL), checked in the
order not_null, number, date, precision, length; ``typed_value`` returns the
typed value, which is only meaningful when no rule fails.  Everything is a
built-in expression, so typing runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


@dataclass(frozen=True)
class Field:
    """One business field of an extract, in file order.

    kind is 'int' (bigint from integer text), 'dec' (decimal(precision, scale)
    from decimal text), 'date' (YYYY-MM-DD, optionally followed by 00:00:00)
    or 'text' (kept exactly, at most ``max_len`` characters when given).
    """

    name: str
    kind: str = "text"
    max_len: int | None = None
    precision: int | None = None
    scale: int = 0
    not_null: bool = False

    @property
    def spark_type(self) -> str:
        return {
            "int": "bigint",
            "dec": f"decimal({self.precision},{self.scale})",
            "date": "date",
            "text": "string",
        }[self.kind]


def _date_of(c: Column) -> Column:
    day = F.substring(c, 1, 10)
    d = day.try_cast("date")
    # A real calendar day prints back to the same text.
    return F.when(F.date_format(d, "yyyy-MM-dd") == day, d)


def typed_value(field: Field, c: Column | None = None) -> Column:
    """Typed value of a raw text column (NULL when it does not type)."""
    c = F.col(field.name) if c is None else c
    if field.kind == "int":
        return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))
    if field.kind == "dec":
        return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(field.spark_type))
    if field.kind == "date":
        return F.when(c.rlike(DATE_TEXT), _date_of(c))
    return c


def failure_rule(field: Field, c: Column | None = None) -> Column:
    """Name of the first rule the raw value breaks, or NULL when it types."""
    c = F.col(field.name) if c is None else c
    null_rule = F.lit("not_null") if field.not_null else F.lit(None).cast("string")
    rule = F.when(c.isNull(), null_rule)
    if field.kind == "int":
        rule = rule.when(~c.rlike(INTEGER_TEXT), "number").when(c.try_cast("bigint").isNull(), "precision")
    elif field.kind == "dec":
        rule = rule.when(~c.rlike(DECIMAL_TEXT), "number").when(
            c.try_cast(field.spark_type).isNull(), "precision"
        )
    elif field.kind == "date":
        rule = rule.when(~c.rlike(DATE_TEXT) | _date_of(c).isNull(), "date")
    if field.max_len is not None:
        rule = rule.when(F.length(c) > field.max_len, "length")
    return rule


def first_failure(fields: list[Field]) -> Column:
    """Struct(column, rule) of the first failing field in file order, or NULL."""
    out = F.lit(None).cast("struct<column:string,rule:string>")
    for f in reversed(fields):
        rule = failure_rule(f)
        out = F.when(rule.isNotNull(), F.struct(F.lit(f.name).alias("column"), rule.alias("rule"))).otherwise(out)
    return out


def value_when_valid(field: Field, rule: Column, c: Column | None = None) -> Column:
    """Typed value given the column holding the field's failure rule (NULL when it fails)."""
    c = F.col(field.name) if c is None else c
    if field.kind == "int":
        value = c.try_cast("bigint")
    elif field.kind == "dec":
        value = c.try_cast(field.spark_type)
    elif field.kind == "date":
        value = F.substring(c, 1, 10).try_cast("date")
    else:
        return c
    return F.when(rule.isNull(), value)


def first_failure_of(fields: list[Field], rules: list[Column]) -> Column:
    """Struct(column, rule) of the first field whose rule column is set, or NULL.

    Built from flat ``coalesce`` calls rather than nested conditions, which
    keeps the generated code small when a filter inlines it.
    """
    rule = F.coalesce(*rules)
    column = F.coalesce(*[F.when(r.isNotNull(), F.lit(f.name)) for f, r in zip(fields, rules)])
    return F.when(rule.isNotNull(), F.struct(column.alias("column"), rule.alias("rule")))

"""Dense surrogate keys without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead each
partition is sorted locally by the ordering column, rows are tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in
the low bits) and the tagged rows are checkpointed so the tags are stable.  A
tiny table of (order value, partition) counts gives each run of rows its
offset, and the key is offset + position in run + 1.  Keys are unique,
dense from ``base + 1`` and increase with the ordering column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.joins import broadcast_if_small
from tierline.session import checkpoint_root

_PART_SHIFT = 33


def assign_dense_keys(df: DataFrame, order_col: str, key_name: str, base: int = 0,
                      tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Add ``key_name`` numbered from ``base + 1`` in ``order_col`` order.

    With ``tie_break`` columns the rows are range-partitioned and sorted on
    (order_col, *tie_break), so numbering follows that order exactly and a
    rerun over the same rows gives the same keys; without them, rows tied on
    ``order_col`` are numbered in partition order.
    """
    checkpoint_root(df.sparkSession)
    cols = [order_col, *tie_break]
    ordered = df.repartitionByRange(*cols) if tie_break else df
    tagged = (
        ordered.sortWithinPartitions(*cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _PART_SHIFT))
        .checkpoint(eager=True)
    )
    runs = tagged.groupBy(order_col, "_part").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy(order_col, "_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per (order value, partition): bounded by partitions x distinct order values.
    runs = broadcast_if_small(runs, max_rows=2_000_000)
    keyed = tagged.join(runs, [order_col, "_part"])
    key = F.lit(base).cast("bigint") + F.col("_offset") + (F.col("_rid") - F.col("_first")) + F.lit(1)
    return keyed.withColumn(key_name, key.cast("bigint")).drop("_rid", "_part", "_first", "_offset")

"""Join helpers: broadcast only sides whose size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension side that may be shipped to every task.
DEFAULT_BROADCAST_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows at most ``max_rows`` rows.

    Larger sides are left to a shuffle join, where adaptive execution can still
    choose a broadcast or split skewed partitions from runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

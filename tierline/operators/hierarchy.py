"""Management hierarchy: depth and top manager by pointer jumping.

Each employee points at an ancestor and knows the distance to it.  Every
round joins the still-unresolved employees to the current pointers, doubling
the distance covered, so a chain of depth D resolves in about log2(D) rounds.
Resolved employees (pointing at a top manager) leave the join, which keeps a
manager with many reports from skewing later rounds.  Employees on or leading
into a cycle never resolve and get NULL.  Each round's state is checkpointed,
so lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import checkpoint_root


def management_levels(people: DataFrame, id_col: str = "employee_id",
                      manager_col: str = "manager_id", max_rounds: int = 64) -> DataFrame:
    """employee_id, manager_id, level, top_manager_id for one row per employee."""
    checkpoint_root(people.sparkSession)
    base = people.select(F.col(id_col).alias("node"), F.col(manager_col).alias("mgr"))
    known = base.select(F.col("node").alias("mgr"), F.lit(True).alias("_known"))
    linked = base.join(known, "mgr", "left")
    is_root = F.col("mgr").isNull() | (F.col("mgr") == F.col("node")) | F.col("_known").isNull()
    state = linked.select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("mgr")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        is_root.alias("done"),
        is_root.alias("root"),
    ).checkpoint(eager=True)

    for _ in range(max_rounds):
        todo = state.filter(~F.col("done"))
        ptr = state.select(F.col("node").alias("anc"), F.col("anc").alias("_anc2"),
                           F.col("dist").alias("_d2"), F.col("done").alias("_done2"))
        stepped = todo.join(ptr, "anc").select(
            "node",
            F.col("_anc2").alias("anc"),
            (F.col("dist") + F.col("_d2")).alias("dist"),
            F.col("_done2").alias("done"),
            "root",
        )
        nxt = state.filter(F.col("done")).unionByName(stepped).checkpoint(eager=True)
        newly = nxt.filter("done").count() - state.filter("done").count()
        state = nxt
        if newly == 0:
            break

    return people.select(F.col(id_col), F.col(manager_col)).join(
        state.select(F.col("node").alias(id_col),
                     F.when(F.col("done"), F.col("dist")).cast("int").alias("level"),
                     F.when(F.col("done"), F.col("anc")).alias("top_manager_id")),
        id_col,
    ).select(id_col, manager_col, "level", "top_manager_id")

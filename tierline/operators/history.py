"""Type-2 history: versions with surrogate keys, validity intervals and active flags.

Two ways to build the same history:

* ``history_from_batches`` builds it from every extract batch in one pass:
  one shuffle on the business key, then window functions.  Used for backfills
  and whenever all batches are at hand.
* ``merge_batch`` merges one batch into an existing history (full outer join of
  the open versions with the batch).  Used by the nightly load and by
  streaming, one extract or micro-batch at a time.

Change tests (``change``):

* ``'any'``  a new version when any tracked column differs, NULL-safely.
* ``'all'``  a new version only when every tracked column differs under
  standard comparison; a NULL on either side means "no change".
* ``'insert_only'``  a key gets one version from its first batch and keeps it.

Surrogate keys count from 1 in (batch clock, business key) order, so both
builders and any rerun give every version the same key.

A batch's clock is its extract date at midnight.  An open version starts at
its batch clock and ends at 9999-12-31; closing sets its end and update time
to the clock of the replacing batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.functions.timeutil import sentinel_end, utc_wallclock
from tierline.operators.keys import assign_dense_keys
from tierline.operators.staging import ACTOR

CHANGE_MODES = ("any", "all", "insert_only")
VERSION_COLUMNS = [
    "md5_hash", "edw_updated_by", "edw_create_timestamp", "edw_update_timestamp",
    "edw_effective_start_date", "edw_effective_end_date", "active_flag",
]


def history_columns(entity: Entity) -> list[str]:
    return [entity.surrogate, *entity.field_names, *VERSION_COLUMNS]


def _non_keys(entity: Entity) -> list[str]:
    return [n for n in entity.field_names if n not in entity.keys]


def batch_winners(lines: DataFrame, entity: Entity, keep: tuple[str, ...] = (), values: tuple[str, ...] | None = None) -> DataFrame:
    """One line per business key and extract date: greatest (landed_at, src_file, src_row), with ``keep`` columns.

    ``values`` names the columns to return in place of the entity's own, the hash and landed_at.

    Lines with a NULL key part are rejected.  ``max_by`` aggregates partially
    before the shuffle, so a key repeated many times costs one row per task.
    """
    keys = list(entity.keys)
    payload = F.struct(*(values or (*_non_keys(entity), "md5_hash", "landed_at")), *keep)
    order = F.struct("landed_at", "src_file", "src_row")
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        lines.filter(not_null)
        .groupBy(*keys, "extract_date")
        .agg(F.max_by(payload, order).alias("_w"))
        .select(*keys, "extract_date", "_w.*")
    )


def _differs_any(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, [~x.eqNullSafe(y) for x, y in zip(a, b)])


def _differs_all(a: list[Column], b: list[Column]) -> Column:
    return F.coalesce(reduce(lambda x, y: x & y, [x != y for x, y in zip(a, b)]), F.lit(False))


def _version_starts(winners: DataFrame, entity: Entity, change: str) -> DataFrame:
    keys, tracked = list(entity.keys), list(entity.tracked)
    by_key = Window.partitionBy(*keys).orderBy("extract_date")
    if change == "any":
        first = F.lag(F.lit(1)).over(by_key).isNull()
        prev = [F.lag(t).over(by_key) for t in tracked]
        starts = winners.withColumn("_new", first | _differs_any(prev, [F.col(t) for t in tracked]))
        return starts.filter("_new").drop("_new")
    if change == "insert_only":
        rest = [c for c in winners.columns if c not in keys]
        return (
            winners.groupBy(*keys)
            .agg(F.min_by(F.struct(*rest), F.col("extract_date")).alias("_w"))
            .select(*keys, "_w.*")
        )
    if change == "all":
        # The literal test compares with the open version, not the previous line,
        # so fold each key's batches in date order.  Arrays hold one entry per
        # extract the key appears in.
        rest = ["extract_date"] + [c for c in winners.columns if c not in keys and c != "extract_date"]
        lines = F.array_sort(F.collect_list(F.struct(*rest)))

        def step(acc, x):
            cur = acc["cur"]
            moved = _differs_all([cur[t] for t in tracked], [x[t] for t in tracked])
            return F.when(
                moved, F.struct(x.alias("cur"), F.array_append(acc["out"], x).alias("out"))
            ).otherwise(acc)

        folded = F.aggregate(
            F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1))),
            F.struct(F.col("_lines")[0].alias("cur"), F.array(F.col("_lines")[0]).alias("out")),
            step,
            lambda acc: acc["out"],
        )
        return (
            winners.groupBy(*keys).agg(lines.alias("_lines"))
            .select(*keys, F.inline(folded))
        )
    raise ValueError(f"change must be one of {CHANGE_MODES}")


def history_from_batches(winners: DataFrame, entity: Entity, change: str = "any",
                         key_base: int = 0) -> DataFrame:
    """Full type-2 history from the winning line of every (key, extract date)."""
    keys = list(entity.keys)
    starts = _version_starts(winners, entity, change)
    by_key = Window.partitionBy(*keys).orderBy("extract_date")
    clock = F.col("extract_date").cast("timestamp_ntz")
    nxt = F.lead(clock).over(by_key)
    landed = utc_wallclock(F.col("landed_at"))
    versions = starts.select(
        *entity.field_names,
        "md5_hash",
        F.lit(ACTOR).alias("edw_updated_by"),
        landed.alias("edw_create_timestamp"),
        F.coalesce(nxt, landed).alias("edw_update_timestamp"),
        clock.alias("edw_effective_start_date"),
        F.coalesce(nxt, sentinel_end()).alias("edw_effective_end_date"),
        F.when(nxt.isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("active_flag"),
        "extract_date",
    )
    keyed = assign_dense_keys(versions, "extract_date", entity.surrogate, base=key_base,
                              tie_break=tuple(entity.keys))
    return keyed.select(*history_columns(entity))


def empty_history(spark, entity: Entity) -> DataFrame:
    """A history table with no versions, typed like a real one."""
    types = {f.name: f.spark_type for f in entity.fields}
    cols = [f"CAST(NULL AS bigint) AS {entity.surrogate}"]
    cols += [f"CAST(NULL AS {types[n]}) AS {n}" for n in entity.field_names]
    cols += [
        "CAST(NULL AS string) AS md5_hash", "CAST(NULL AS string) AS edw_updated_by",
        "CAST(NULL AS timestamp_ntz) AS edw_create_timestamp",
        "CAST(NULL AS timestamp_ntz) AS edw_update_timestamp",
        "CAST(NULL AS timestamp_ntz) AS edw_effective_start_date",
        "CAST(NULL AS timestamp_ntz) AS edw_effective_end_date",
        "CAST(NULL AS string) AS active_flag",
    ]
    return spark.range(0).selectExpr(*cols)


def merge_batch(history: DataFrame, batch: DataFrame, entity: Entity, change: str = "any",
                key_base: int | None = None) -> DataFrame:
    """Merge one batch of winning lines into a history; returns the whole new history.

    Closed versions pass through untouched.  Open versions are full-outer-joined
    with the batch on the business key: unchanged or absent keys keep their
    version; changed keys have it closed at the batch clock and get a new open
    version; new keys get an open version.  New versions are numbered after the
    largest existing surrogate key.  Merging the same batch again changes nothing.
    """
    if change not in CHANGE_MODES:
        raise ValueError(f"change must be one of {CHANGE_MODES}")
    keys, tracked = list(entity.keys), list(entity.tracked)
    if key_base is None:
        key_base = history.agg(F.max(entity.surrogate)).first()[0] or 0
    hist_cols = history_columns(entity)
    closed = history.filter(F.col("active_flag") != "Y").select(*hist_cols)
    open_ = history.filter(F.col("active_flag") == "Y").select(*hist_cols).withColumn("_in_h", F.lit(True))
    src_rest = [c for c in batch.columns if c not in keys]
    src = batch.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in src_rest]).withColumn("_in_s", F.lit(True))
    j = open_.join(src, keys, "full_outer")
    in_h = F.coalesce(F.col("_in_h"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    old = [F.col(t) for t in tracked]
    new = [F.col(f"_s_{t}") for t in tracked]
    if change == "any":
        changed = _differs_any(old, new)
    elif change == "all":
        changed = _differs_all(old, new)
    else:
        changed = F.lit(False)
    changed = in_h & in_s & changed
    clock = F.col("_s_extract_date").cast("timestamp_ntz")

    kept = j.filter(in_h).select(
        *[c for c in hist_cols if c not in ("edw_update_timestamp", "edw_effective_end_date", "active_flag")],
        F.when(changed, clock).otherwise(F.col("edw_update_timestamp")).alias("edw_update_timestamp"),
        F.when(changed, clock).otherwise(F.col("edw_effective_end_date")).alias("edw_effective_end_date"),
        F.when(changed, F.lit("N")).otherwise(F.col("active_flag")).alias("active_flag"),
    ).select(*hist_cols)

    landed = utc_wallclock(F.col("_s_landed_at"))
    fresh = j.filter(in_s & (~in_h | changed)).select(
        *[F.col(n) if n in keys else F.col(f"_s_{n}").alias(n) for n in entity.field_names],
        F.col("_s_md5_hash").alias("md5_hash"),
        F.lit(ACTOR).alias("edw_updated_by"),
        landed.alias("edw_create_timestamp"),
        landed.alias("edw_update_timestamp"),
        clock.alias("edw_effective_start_date"),
        sentinel_end().alias("edw_effective_end_date"),
        F.lit("Y").alias("active_flag"),
        F.col("_s_extract_date").alias("extract_date"),
    )
    fresh = assign_dense_keys(fresh, "extract_date", entity.surrogate, base=key_base,
                              tie_break=tuple(keys)).select(*hist_cols)
    return closed.unionByName(kept).unionByName(fresh)


def integrity_violations(history: DataFrame, entity: Entity) -> DataFrame:
    """Rows (check_name, <key>, detail) for every broken type-2 invariant.

    Checks: exactly one open version per key; [start, end) intervals of a key
    do not intersect; each closed version's end is the start of another version
    of the key; active_flag is 'Y' exactly for open versions; surrogate keys are
    unique.  Keyed on the first business key column.
    """
    keys = list(entity.keys)
    key = keys[0]
    is_open = F.col("edw_effective_end_date") == sentinel_end()
    key_text = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])

    open_count = (
        history.groupBy(*keys)
        .agg(F.count_if(is_open).alias("_n"))
        .filter(F.col("_n") != 1)
        .select(F.lit("open_count").alias("check_name"), F.col(key),
                F.format_string("key %s has %d open versions", key_text, F.col("_n")).alias("detail"))
    )
    by_start = Window.partitionBy(*keys).orderBy("edw_effective_start_date", "edw_effective_end_date")
    nxt_start = F.lead("edw_effective_start_date").over(by_start)
    overlap = (
        history.select(*keys, "edw_effective_start_date", "edw_effective_end_date",
                       nxt_start.alias("_next_start"))
        .filter(F.col("_next_start") < F.col("edw_effective_end_date"))
        .select(F.lit("overlap").alias("check_name"), F.col(key),
                F.format_string("key %s: version from %s overlaps the next one from %s", key_text,
                                F.col("edw_effective_start_date").cast("string"),
                                F.col("_next_start").cast("string")).alias("detail"))
    )
    ends = history.filter(~is_open).select(*keys, F.col("edw_effective_end_date").alias("_edge"))
    starts = history.select(*keys, F.col("edw_effective_start_date").alias("_edge"))
    gap = (
        ends.join(starts, [*keys, "_edge"], "left_anti")
        .select(F.lit("gap").alias("check_name"), F.col(key),
                F.format_string("key %s: no version starts at %s", key_text,
                                F.col("_edge").cast("string")).alias("detail"))
    )
    flag = (
        history.filter((F.col("active_flag") == "Y") != is_open)
        .select(F.lit("flag").alias("check_name"), F.col(key),
                F.format_string("key %s: active_flag %s on a version ending %s", key_text,
                                F.coalesce(F.col("active_flag"), F.lit("NULL")),
                                F.col("edw_effective_end_date").cast("string")).alias("detail"))
    )
    surrogate = (
        history.groupBy(entity.surrogate).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.lit("surrogate").alias("check_name"), F.lit(None).cast(history.schema[key].dataType).alias(key),
                F.format_string("%s %d used %d times", F.lit(entity.surrogate), F.col(entity.surrogate),
                                F.col("_n")).alias("detail"))
    )
    return open_count.unionByName(overlap).unionByName(gap).unionByName(flag).unionByName(surrogate)


def as_of(history: DataFrame, entity: Entity, moment: Column) -> DataFrame:
    """Each key's version valid at ``moment``: start <= moment < end."""
    return history.filter(
        (F.col("edw_effective_start_date") <= moment) & (moment < F.col("edw_effective_end_date"))
    ).select(*entity.field_names)


def opening_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """The line that opened each key's open version, with its values, src_file, src_row and landed_at.

    Later lines that repeat the same values don't count.
    """
    keys = list(entity.keys)
    winners = batch_winners(lines, entity, keep=("src_file", "src_row"))
    starts = _version_starts(winners, entity, "any")
    rest = [c for c in starts.columns if c not in keys]
    return starts.groupBy(*keys).agg(F.max_by(F.struct(*rest), "extract_date").alias("_w")).select(*keys, "_w.*")

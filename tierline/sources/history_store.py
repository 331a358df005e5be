"""A stored type-2 history whose merges write what changed, not the whole history.

Closed versions are only ever appended, in a folder per merge.  Open versions lie
in hash buckets of the business key, and a merge writes only the buckets that
hold a changed key.  When late lines change the past of a key, its closed versions
are withdrawn by a small table of keys and start dates, and the right ones are
appended.

Every version also says since which merge it has been known (``known_since``):
that stays as long as the history holds a version with the same key, start and
tracked values, whatever happens to its end.

A merge publishes a small state file last, with the folder of each bucket.  A
merge that was stopped is repeated and writes over what it left.

Layout: ``closed/run=<n>``, ``withdrawn/run=<n>``, ``open/run=<n>/bucket=<b>``,
``_states/<n>.json`` and the markers ``_published/<n>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.functions.text import extract_date_of
from tierline.functions.timeutil import instant_of_utc
from tierline.operators import history as H
from tierline.operators.joins import broadcast_if_small
from tierline.sources.stage import StagingArea
from tierline.session import FileSystem
from tierline.sources.tables import Buckets, PublishedState, no_rows

START = "edw_effective_start_date"
EMPTY_STATE = {"run": 0, "merged": 0, "last_day": "", "max_key": 0, "open": {}}


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


class HistoryStore:
    """The history of one entity under ``root``.

    ``buckets`` spreads the open versions; it is fixed by the first merge.  One
    bucket should fit a task, and a batch of few changes should miss most buckets.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity, buckets: int = 8):
        self.spark, self.root, self.entity = spark, root.rstrip("/"), entity
        self.fs = FileSystem(spark, self.root)
        self.columns = [*H.history_columns(entity), "known_since"]
        fields = H.empty_history(spark, entity).schema
        self.schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["known_since timestamp"])

        self.states = PublishedState(spark, self.root)
        self.start = EMPTY_STATE | {"buckets": buckets}
        self.open = Buckets(spark, f"{self.root}/open", list(entity.keys), self.schema, self.state()["buckets"])

    def state(self) -> dict:
        return self.states.latest(self.start)

    def open_versions(self) -> DataFrame:
        """The open version of every key."""
        return self.open.read(self.state()["open"])

    def _closed(self, state: dict) -> DataFrame:
        part = lambda name, schema: (
            self.spark.read.schema(f"{schema}, run int").parquet(f"{self.root}/{name}").where(F.col("run") <= state["run"])
            if self.fs.exists(f"{self.root}/{name}") else no_rows(self.spark, f"{schema}, run int"))
        closed, keys = part("closed", self.schema), [*self.entity.keys, START]
        types = {f.name: f.dataType.simpleString() for f in closed.schema}
        withdrawn = part("withdrawn", ", ".join(f"{k} {types[k]}" for k in keys)).groupBy(*keys).agg(F.max("run").alias("withdrawn_by"))
        return closed.join(withdrawn, keys, "left").where("withdrawn_by IS NULL OR run >= withdrawn_by").select(*self.columns)

    def read(self) -> DataFrame:
        """Every version, open and closed, with ``known_since``."""
        state = self.state()
        return self.open.read(state["open"]).unionByName(self._closed(state))

    def _changed_keys(self, new: DataFrame, held: DataFrame, late: bool) -> DataFrame:
        """Keys with a line among ``new`` that the versions ``held`` at its date don't already say.

        Most lines of an extract repeat what is held, so only a 128-bit hash of the
        tracked values is compared and shuffled.  Open versions all began before lines
        that aren't ``late``, so these are compared as they come first, and the last
        line of a date is only looked for among keys with a line that differs.
        """
        e, keys = self.entity, list(self.entity.keys)
        values = [c for t in e.tracked for c in (F.col(t), F.col(t).isNull())]
        said = {f"_said_{i}": F.xxhash64(F.lit(i), *values) for i in (1, 2)}
        origin = ("md5_hash", "landed_at") if late else ()
        versions = held.withColumns(said).alias("v")
        same = [F.col(f"l.{c}") == F.col(f"v.{c}") for c in (*keys, *said)]
        lines = new.withColumns(said).select(*keys, "extract_date", *said, "md5_hash", "landed_at", "src_file", "src_row")
        if not late and self.state()["open"]:
            differing = lines.dropna(subset=keys).alias("l").join(versions, _all(same), "left_anti").select(*keys).distinct()
            lines = lines.join(broadcast_if_small(differing.checkpoint()), keys, "left_semi")
        if late:
            clock = F.col("l.extract_date").cast("timestamp_ntz")
            opened_it = (F.col("l.md5_hash").eqNullSafe(F.col("v.md5_hash"))) & (
                F.col("l.landed_at") == instant_of_utc(F.col("v.edw_create_timestamp")))
            same += [F.col(f"v.{START}") <= clock, clock < F.col("v.edw_effective_end_date"), (F.col(f"v.{START}") < clock) | opened_it]
        winners = H.batch_winners(lines, e, values=(*said, *origin)).alias("l")
        return winners.join(versions, _all(same), "left_anti").select(*keys).distinct()

    def merge(self, area: StagingArea, run_time: str, change: str = "any") -> None:
        """Bring the history to what all lines of a staging area give, from the loads it doesn't hold yet.

        ``run_time`` (UTC) becomes ``known_since`` of new versions.
        """
        merged, latest = self.state()["merged"], area.next_load_id() - 1
        if latest <= merged:
            return
        loaded = area.ledger().where(F.col("load_id") > merged).select(extract_date_of(F.col("file")).alias("day"))
        rows = area.rows()
        self.merge_lines(rows.where(F.col("load_id") > merged), rows, loaded, latest, run_time, change)

    def merge_lines(self, new: DataFrame, rows: DataFrame, loaded: DataFrame, latest: int, run_time: str, change: str = "any") -> None:
        """Merge the ``new`` ones among all staged ``rows``; ``latest`` numbers the load or batch they came with.

        ``loaded`` has the extract date of each new file or line as ``day``.  Lines of new
        extract dates are merged with the open versions of their keys alone.  If any
        line belongs to a date that was merged before, or to one before it, the
        histories of the keys that it changes are built again from all their lines.
        A load that the history holds already changes nothing.
        """
        e, state = self.entity, self.state()
        if latest <= state["merged"]:
            return
        keys = list(e.keys)
        days = sorted(r.day.isoformat() for r in loaded.where("day IS NOT NULL").distinct().collect())
        late = bool(days) and days[0] <= state["last_day"]
        dated = lambda df: df.withColumn("extract_date", extract_date_of(F.col("src_file"))).where("extract_date IS NOT NULL")
        held = self.read() if late else self.open.read(state["open"])
        changed = broadcast_if_small(self._changed_keys(dated(new), held, late).checkpoint())

        old = held.join(changed, keys, "left_semi")
        lines = dated(rows if late else new)
        if late or state["open"]:  # all keys of a first load are new
            lines = lines.join(changed, keys, "left_semi")
        past = H.batch_winners(lines, e)
        if not late:
            past = past.unionByName(old.select(*keys, F.col(START).cast("date").alias("extract_date"), *[
                instant_of_utc(F.col("edw_create_timestamp")).alias(c) if c == "landed_at" else F.col(c) for c in past.columns[len(keys) + 1 :]]))
        built = H.history_from_batches(past, e, change, key_base=state["max_key"])
        self._replace(changed, old, built, run_time, late, merged=latest, last_day=max([state["last_day"], *days]))

    def withdraw(self, lines: DataFrame, rows: DataFrame, run_time: str, change: str = "any") -> None:
        """Bring the history to what it would be without ``lines``; ``rows`` are all staged rows that remain.

        Most lines repeat what their key held before and leave no trace.  Only keys are
        built again that have a version from the date of one of their ``lines``, or other
        lines of such a date, which now count.  Repeating it changes nothing.
        """
        e, keys = self.entity, list(self.entity.keys)
        of_day = lambda df: df.select(*keys, extract_date_of(F.col("src_file")).alias("day")).dropna()
        gone = of_day(lines).distinct().checkpoint()
        days = [r.day for r in gone.select("day").distinct().collect()]
        starts = self.read().select(*keys, F.col(START).cast("date").alias("day"))
        shown = starts.unionByName(of_day(rows)).where(F.col("day").isin(days))
        changed = gone.join(shown, [*keys, "day"], "left_semi").select(*keys).distinct().checkpoint()
        if changed.isEmpty():
            return
        changed = broadcast_if_small(changed)
        dated = rows.join(changed, keys, "left_semi").withColumn("extract_date", extract_date_of(F.col("src_file")))
        past = H.batch_winners(dated.where("extract_date IS NOT NULL"), e)
        built = H.history_from_batches(past, e, change, key_base=self.state()["max_key"])
        self._replace(changed, self.read().join(changed, keys, "left_semi"), built, run_time, past_changes=True)

    def _replace(self, changed: DataFrame, old: DataFrame, built: DataFrame, run_time: str, past_changes: bool, **marks) -> None:
        """Put the versions ``built`` in place of the ``old`` ones of the ``changed`` keys and publish a state with ``marks``."""
        e, keys, state = self.entity, list(self.entity.keys), self.state()
        run = state["run"] + 1
        versions = self._compared(built, old, run_time).checkpoint()
        own = versions.where("now")
        own.where("active_flag = 'N' AND NOT kept").select(*self.columns).write.mode("overwrite").parquet(f"{self.root}/closed/run={run}")
        if past_changes:
            versions.where("was_closed AND NOT kept").select(*keys, START).write.mode("overwrite").parquet(f"{self.root}/withdrawn/run={run}")
        places = self.open.replace(state["open"], run, changed, own.where("active_flag = 'Y'").select(*self.columns))
        self.states.publish({
            **state, **marks, "run": run, "open": places,
            "max_key": max(state["max_key"], own.agg(F.max(e.surrogate)).first()[0] or 0),
        })

    def _compared(self, built: DataFrame, old: DataFrame, run_time: str) -> DataFrame:
        """Built versions of some keys beside those held so far.

        Adds ``now`` (false for a version that is gone), ``was_closed`` and ``kept``
        (closed before and the same now).  A version whose key, start and tracked
        values were held keeps its surrogate key and ``known_since``.
        """
        e, keys = self.entity, [*self.entity.keys, START]
        rest = [c for c in built.columns if c not in keys]
        before = old.select(*keys, *[F.col(c).alias(f"_{c}") for c in [*rest, "known_since"]], F.lit(True).alias("_held"))
        both = built.withColumn("_built", F.lit(True)).join(before, keys, "full_outer")
        held, now = F.coalesce("_held", F.lit(False)), F.coalesce("_built", F.lit(False))
        same = held & now & _all([F.col(t).eqNullSafe(F.col(f"_{t}")) for t in e.tracked if t not in keys])
        was_closed = held & (F.col("_active_flag") == "N")
        kept = was_closed & same & _all([F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rest if c != e.surrogate])
        since = F.when(same, F.col("_known_since")).otherwise(instant_of_utc(F.to_timestamp_ntz(F.lit(run_time))))
        number = F.when(same, F.col(f"_{e.surrogate}")).otherwise(F.col(e.surrogate))
        return both.select(
            *keys, *[number.alias(c) if c == e.surrogate else F.col(c) for c in rest], since.alias("known_since"),
            now.alias("now"), F.coalesce(was_closed, F.lit(False)).alias("was_closed"), F.coalesce(kept, F.lit(False)).alias("kept"))

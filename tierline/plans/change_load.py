"""Histories kept current from captured changes alone.

Per entity, a load takes the extract dates it hasn't seen, writes the changes they
bring to a change table and brings the history up to date from that table: closed
versions are appended, and of the open ones only the buckets with a changed key are
written.  The state that names both is published last, so a stopped load is simply
repeated, and each change counts once.

Unlike the nightly load, this one notices keys that an extract no longer holds.
Extracts have to come in date order; the nightly load is the one that takes late files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.entities import ALL_ENTITIES, JOB_HISTORY, Entity
from tierline.functions.text import extract_date_of
from tierline.operators.captured_changes import END, START, capture, held_values, seen_keys, versions
from tierline.operators.staging import type_lines
from tierline.session import new_work_dir, table
from tierline.sources.tables import Buckets, PublishedState


class ChangeHistory:
    """Change table and history of one entity under ``root``; ``buckets`` spreads the open versions."""

    def __init__(self, spark: SparkSession, root: str, entity: Entity, buckets: int = 8):
        self.spark, self.root, self.entity = spark, root.rstrip("/"), entity
        types = {f.name: f.spark_type for f in entity.fields} | {"md5_hash": "string", "edw_create_timestamp": "timestamp_ntz"}
        typed = lambda names: ", ".join(f"{n} {types[n]}" for n in names)
        named = typed([*entity.keys, *held_values(entity)])
        self.change_schema = f"{typed(entity.keys)}, changed_on date, change string, {typed(held_values(entity))}"
        self.schema = f"{named}, {START} timestamp_ntz, {END} timestamp_ntz, opened_by string, closed_by string"
        self.states = PublishedState(spark, self.root)
        self.start = {"run": 0, "last_day": "", "open": {}, "buckets": buckets}
        self.open = Buckets(spark, f"{self.root}/open", list(entity.keys), self.schema, self.state()["buckets"])

    def state(self) -> dict:
        return self.states.latest(self.start)

    def _runs(self, name: str, schema: str) -> DataFrame:
        run = self.state()["run"]
        if not run:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, run int").parquet(f"{self.root}/{name}").where(F.col("run") <= run).drop("run")

    def changes(self) -> DataFrame:
        """Every change applied so far."""
        return self._runs("changes", self.change_schema)

    def read(self) -> DataFrame:
        """Every version, open and closed."""
        return self.open.read(self.state()["open"]).unionByName(self._runs("closed", self.schema))

    def load(self, lines: DataFrame) -> None:
        """Capture and apply the changes of all extract dates in ``lines`` that are later than the last one loaded."""
        e, state = self.entity, self.state()
        keys, run = list(e.keys), state["run"] + 1
        dated = lines.withColumn("extract_date", extract_date_of(F.col("src_file"))).where("extract_date IS NOT NULL")
        if state["last_day"]:
            dated = dated.where(F.col("extract_date") > F.lit(state["last_day"]).cast("date"))
        in_order = Window.orderBy("extract_date")  # over one row per extract date
        days = dated.select("extract_date").distinct().select(
            "extract_date", F.row_number().over(in_order).alias("day"), F.lead("extract_date").over(in_order).alias("next_date")).checkpoint()
        last_day = days.agg(F.max("extract_date").cast("string")).first()[0]
        if last_day is None:
            return
        held = self.open.read(state["open"])
        typed = type_lines(dated, e, F.lit(None).cast("timestamp_ntz"), keep=("landed_at", "extract_date"))
        found = capture(seen_keys(typed, e), held, days, e, deltas=e is JOB_HISTORY)
        found.write.mode("overwrite").parquet(f"{self.root}/changes/run={run}")

        changes = self.spark.read.schema(self.change_schema).parquet(f"{self.root}/changes/run={run}")
        changed = changes.select(*keys).distinct()
        built = versions(changes, held.join(changed, keys, "left_semi"), e).checkpoint()
        built.where("closed_by IS NOT NULL").write.mode("overwrite").parquet(f"{self.root}/closed/run={run}")
        places = self.open.replace(state["open"], run, changed, built.where("closed_by IS NULL"))
        self.states.publish({**state, "run": run, "last_day": last_day, "open": places})


def load_changes(spark: SparkSession, data_dir: str, root: str, until: str | None = None) -> dict[str, ChangeHistory]:
    """Bring the histories of all entities under ``root`` up to date with the feeds, or with their extracts ``until`` a date."""
    histories = {e.name: ChangeHistory(spark, f"{root.rstrip('/')}/{e.name}", e) for e in ALL_ENTITIES}

    def load(e: Entity) -> None:
        lines = table(spark, data_dir, e.feed)
        histories[e.name].load(lines if until is None else lines.where(extract_date_of(F.col("src_file")) <= F.lit(until).cast("date")))

    with ThreadPoolExecutor(len(ALL_ENTITIES)) as pool:
        list(pool.map(load, ALL_ENTITIES))
    return histories


def change_history(histories: dict[str, ChangeHistory]) -> DataFrame:
    """Every version of all entities: its key as text, its interval, and the changes that opened and closed it."""
    return reduce(DataFrame.unionByName, [
        h.read().select(F.lit(name).alias("entity"), F.concat_ws("|", *[F.col(k).cast("string") for k in h.entity.keys]).alias("business_key"),
                        START, END, "opened_by", "closed_by")
        for name, h in histories.items()])


def warehouse_change_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the changes of all extracts of the seven feeds and build their histories from them."""
    return change_history(load_changes(spark, data_dir, new_work_dir(spark, "change_load")))

"""Versioned Parquet tables: write a new version, then publish it atomically.

A table lives under ``root`` as ``v=<version>/`` folders.  Writing never
touches an existing published version; publishing creates the marker folder
``_published/<version>`` after the data is complete, and readers take the
greatest published version.  A reader therefore sees the previous table or
the new one, never a mix or an empty table, and a rerun after a failure
simply rewrites the unpublished version.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import FileSystem


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so that joins with it move nothing."""
    return spark.createDataFrame([], schema).where("false")


class VersionedTable:
    MARK = "_published"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def published(self) -> list[str]:
        return self.fs.list_dirs(f"{self.root}/{self.MARK}")

    def latest(self, before: str | None = None) -> str | None:
        versions = [v for v in self.published() if before is None or v < before]
        return versions[-1] if versions else None

    def path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def is_published(self, version: str) -> bool:
        return version in self.published()

    def write(self, df: DataFrame, version: str, sort_by: list[str] | None = None) -> DataFrame:
        """Write and publish ``version``; returns the stored rows."""
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.path(version))
        self.fs.mkdirs(f"{self.root}/{self.MARK}/{version}")
        return self.read(version)

    def read(self, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(self.path(version))


class PublishedState:
    """A small JSON state per run of a job, in force once its marker folder exists."""

    def __init__(self, spark: SparkSession, root: str):
        self.root, self.fs = root, FileSystem(spark, root)

    def latest(self, default: dict) -> dict:
        runs = self.fs.list_dirs(f"{self.root}/_published")
        return json.loads(self.fs.read_text(f"{self.root}/_states/{runs[-1]}.json")) if runs else default

    def publish(self, state: dict) -> None:
        name = f"{state['run']:09d}"
        self.fs.mkdirs(f"{self.root}/_states")
        self.fs.write_text(f"{self.root}/_states/{name}.json", json.dumps(state))
        self.fs.mkdirs(f"{self.root}/_published/{name}")


class Buckets:
    """Rows in hash buckets of their keys, of which a run writes only those it changes.

    ``places`` maps each bucket to the run whose folder ``run=<n>/bucket=<b>`` holds
    it; the caller keeps it.  Nothing is written over but what a stopped run left.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, count: int):
        self.spark, self.root, self.keys, self.schema, self.count = spark, root, keys, schema, count
        self.fs = FileSystem(spark, root)

    def number(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.count)).cast("int").alias("bucket")

    def read(self, places: dict[str, int], only: set[str] | None = None) -> DataFrame:
        paths = [f"{self.root}/run={run}/bucket={b}" for b, run in places.items() if only is None or b in only]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else no_rows(self.spark, self.schema)

    def replace(self, places: dict[str, int], run: int, changed: DataFrame, rows: DataFrame) -> dict[str, int]:
        """Put ``rows`` in place of all rows whose keys are in ``changed``; returns the new places."""
        touched = {str(r.bucket) for r in changed.select(self.number()).distinct().collect()}
        if not touched:
            return places
        # Rows that stay lie in their buckets already, and only new ones are dealt out.
        stay = self.read(places, touched).join(changed, self.keys, "left_anti").select("*", self.number())
        new = stay.unionByName(rows.select("*", self.number()).repartition("bucket"))
        new.write.partitionBy("bucket").mode("overwrite").parquet(f"{self.root}/run={run}")
        written = [d.split("=", 1)[1] for d in self.fs.list_dirs(f"{self.root}/run={run}") if d.startswith("bucket=")]
        return {b: r for b, r in places.items() if b not in touched} | dict.fromkeys(written, run)


class BucketedTable:
    """A table by key whose updates cost what they change, not the size of the table.

    ``buckets`` should be so many that one fits a task and a small update misses most.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, buckets: int = 16):
        self.states = PublishedState(spark, root.rstrip("/"))
        self.start = {"run": 0, "places": {}, "buckets": buckets}
        self.rows = Buckets(spark, f"{root.rstrip('/')}/rows", keys, schema, self.states.latest(self.start)["buckets"])

    def read(self) -> DataFrame:
        return self.rows.read(self.states.latest(self.start)["places"])

    def state(self) -> dict:
        return self.states.latest(self.start)

    def update(self, changed: DataFrame, rows: DataFrame, **marks) -> dict:
        """Replace the rows of all keys in ``changed`` by ``rows``; returns the published state.

        ``marks`` are stored in that state, for instance how far a source has been read.
        """
        state = self.states.latest(self.start)
        run = state["run"] + 1
        places = self.rows.replace(state["places"], run, changed, rows)
        state = {**state, **marks, "run": run, "places": places}
        self.states.publish(state)
        return state

"""Stored responses of a growing paged API, so that later runs fetch only new pages.

Every fetch writes its successful responses to a folder of its own and publishes
it last.  A page without a successful response is left out and asked for again by
the next fetch, without holding up the pages beside it; a page once stored is
never requested again.

Layout: ``responses/run=<n>``, ``_states/<n>.json`` and the markers ``_published/<n>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.rest import RESPONSE_SCHEMA, USER_FIELDS, fetch_pages, user_records
from tierline.sources.tables import BucketedTable, PublishedState

STORED_SCHEMA = f"page bigint, {RESPONSE_SCHEMA}, run int"
DIRECTORY_SCHEMA = ", ".join(f"{c} string" for c in USER_FIELDS) + ", fetched_at timestamp, page bigint, position int, load_run int"


class PageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.states = PublishedState(spark, self.root)

    def last_run(self) -> int:
        return self.states.latest({"run": 0})["run"]

    def responses(self, after: int = 0) -> DataFrame:
        """Stored responses of the runs later than ``after``, with their ``run``."""
        last = self.last_run()
        if last <= after:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/responses")
        return stored.where((F.col("run") > after) & (F.col("run") <= last))

    def missing(self, pages: DataFrame) -> DataFrame:
        """Those of ``pages`` (a ``page`` column) that have no stored response."""
        return pages.select(F.col("page").cast("bigint").alias("page")).distinct().join(self.responses(), "page", "left_anti")

    def fetch(self, pages: DataFrame, fetcher, max_attempts: int = 3) -> int:
        """Fetch the missing ones among ``pages`` and store their responses; returns the number of this run."""
        run = self.last_run() + 1
        found = fetch_pages(self.spark, self.missing(pages), fetcher, max_attempts, on_error="skip")
        found.write.mode("overwrite").parquet(f"{self.root}/responses/run={run}")
        self.states.publish({"run": run})
        return run


def sync_users(spark: SparkSession, root: str, pages: DataFrame, fetcher, max_attempts: int = 3) -> DataFrame:
    """Fetch new pages and bring the table of users under ``root`` up to date; returns the table.

    Each user has the values of their latest response (then the greatest page and
    position) and ``load_run``, the run that fetched it.  Users are merged from the
    stored responses, so a run stopped after its fetch is made up for by the next
    one without a further request.
    """
    store = PageStore(spark, f"{root.rstrip('/')}/pages")
    users = BucketedTable(spark, f"{root.rstrip('/')}/users", ["id"], DIRECTORY_SCHEMA)
    last, merged = store.fetch(pages, fetcher, max_attempts), users.state().get("merged", 0)
    records = user_records(store.responses(after=merged), keep=("run",)).where("id IS NOT NULL")
    columns = [f.name for f in users.read().schema]

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*columns[1:]), F.struct("fetched_at", "page", "position"))
        return rows.groupBy("id").agg(newest.alias("user")).select("id", "user.*")

    new = latest(records.withColumnRenamed("run", "load_run")).checkpoint()
    ids = new.select("id")
    users.update(ids, latest(users.read().join(ids, "id", "left_semi").unionByName(new)), merged=last)
    return users.read()

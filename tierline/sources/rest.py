"""Paged REST ingestion as a Python table function.

The table function only performs the requests: given a page number it calls a
*fetcher* on the executor, retrying while the status is not 200, and returns
the successful response (page, status, body, fetched_at).  Parsing the JSON
body, exploding it into records and typing fields all happen in Spark, so the
Python side stays a thin I/O helper and many pages are fetched in parallel,
one partition of page numbers per task.

A fetcher is any picklable callable ``fetch(page, attempt) -> (status, body,
fetched_at)``.  ``http_fetcher`` calls a real endpoint; tests inject one that
reads stored responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

RESPONSE_SCHEMA = "attempts int, status int, body string, fetched_at timestamp"
USER_FIELDS = ("id", "name", "email", "gender", "status")


def http_fetcher(base_url: str, page_param: str = "page", timeout_s: float = 30.0, pause_s: float = 1.0):
    """A fetcher issuing GET <base_url>?<page_param>=<page>.

    It waits before each repeated attempt, twice as long every time.  A timeout
    or a lost connection is a failed attempt with status 0.
    """

    def fetch(page: int, attempt: int):
        import datetime as dt
        import http.client
        import time
        import urllib.error
        import urllib.request

        if attempt > 1:
            time.sleep(pause_s * 2 ** (attempt - 2))
        url = f"{base_url}{'&' if '?' in base_url else '?'}{page_param}={page}"
        now = dt.datetime.now(dt.timezone.utc)
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8"), now
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), now
        except (OSError, http.client.HTTPException) as err:
            return 0, str(err), now

    return fetch


def page_fetch_udtf(fetcher, max_attempts: int = 3, on_error: str = "raise"):
    """A table function taking a page number and yielding its successful response.

    A page still failing after ``max_attempts`` raises (``on_error='raise'``) or
    yields nothing (``on_error='skip'``).
    """

    @udtf(returnType=RESPONSE_SCHEMA)
    class FetchPage:
        def eval(self, page: int):
            status, body, fetched_at = None, None, None
            for attempt in range(1, max_attempts + 1):
                status, body, fetched_at = fetcher(page, attempt)
                if status == 200:
                    yield attempt, status, body, fetched_at
                    return
            if on_error == "raise":
                raise RuntimeError(f"page {page}: no successful response in {max_attempts} attempts "
                                   f"(last status {status})")

    return FetchPage


def fetch_pages(spark: SparkSession, pages: DataFrame, fetcher, max_attempts: int = 3,
                on_error: str = "raise", parallelism: int | None = None) -> DataFrame:
    """Successful responses for every page in ``pages`` (a ``page`` column), fetched in parallel."""
    fn = page_fetch_udtf(fetcher, max_attempts, on_error)
    n = parallelism or spark.sparkContext.defaultParallelism
    spread = pages.select(F.col("page").cast("bigint").alias("page")).repartition(n, "page")
    return spread.lateralJoin(fn(F.col("page").outer())).select(
        "page", "attempts", "status", "body", "fetched_at"
    )


def _id_text(v):
    kind = F.schema_of_variant(v)
    as_number = F.try_variant_get(v, "$", "decimal(38,0)").cast("string")
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        kind == "STRING", F.try_variant_get(v, "$", "string")
    ).otherwise(as_number)


def user_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element of each response: page, position, five text fields, fetched_at, ``keep``."""
    arr = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    exploded = responses.select(
        "page", "fetched_at", *keep, F.posexplode(arr).alias("position", "rec")
    )
    rec = F.col("rec")
    return exploded.select(
        "page", "position",
        _id_text(F.try_variant_get(rec, "$.id", "variant")).alias("id"),
        *[F.try_variant_get(rec, f"$.{k}", "string").alias(k) for k in USER_FIELDS if k != "id"],
        "fetched_at", *keep,
    )


def latest_users(records: DataFrame) -> DataFrame:
    """One row per non-NULL id: the record with the latest fetched_at, then page, then position."""
    order = F.struct("fetched_at", "page", "position")
    vals = F.struct(*[c for c in USER_FIELDS if c != "id"], "fetched_at")
    return (
        records.filter(F.col("id").isNotNull())
        .groupBy("id").agg(F.max_by(vals, order).alias("_u"))
        .select("id", "_u.*")
    )


def page_audit(responses: DataFrame) -> DataFrame:
    """Per page: attempts, failed attempts, final status, users in the first success, last-page flag."""
    ok = F.col("http_status") == 200
    first_ok = F.min_by(F.when(ok, F.col("body")), F.when(ok, F.col("request_id")))
    per_page = responses.groupBy("page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failed_attempts"),
        F.max_by("http_status", "request_id").alias("final_status"),
        first_ok.alias("_body"),
    )
    arr = F.try_variant_get(F.try_parse_json("_body"), "$", "array<variant>")
    return per_page.select(
        "page", "attempts", "failed_attempts", F.col("final_status").cast("int").alias("final_status"),
        F.size(arr).cast("bigint").alias("users"),
        (F.size(arr) == 0).alias("is_last"),
    ).select(
        "page", "attempts", "failed_attempts", "final_status",
        F.when(F.col("users") >= 0, F.col("users")).alias("users"),
        F.when(F.col("users") >= 0, F.col("is_last")).alias("is_last"),
    )

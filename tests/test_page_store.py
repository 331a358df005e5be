"""A growing API is fetched page by page, each page until it succeeds once."""

import datetime as dt
import json
import uuid
from collections import Counter

from tierline.sources.page_store import PageStore, sync_users


def api(folder, failing=()):
    """Stands in for an API with two made-up users a page, one of them on every page; notes each request."""
    log, broken = str(folder), set(failing)

    def fetch(page, attempt):
        with open(f"{log}/{page}-{attempt}-{uuid.uuid4().hex}", "w"):
            pass
        if page in broken or (page == 2 and attempt == 1):
            return 500, "", None
        users = [{"id": page, "name": f"u{page}"}, {"id": "0", "name": f"seen on {page}"}, {"name": "no id"}]
        return 200, json.dumps(users), dt.datetime(2026, 1, 1, page, tzinfo=dt.timezone.utc)

    return fetch


def requests(folder):
    return Counter(tuple(map(int, f.name.split("-")[:2])) for f in folder.iterdir())


def test_each_page_is_requested_until_it_succeeds(spark, tmp_path):
    log, root = tmp_path / "log", str(tmp_path / "directory")
    log.mkdir()
    pages = lambda last: spark.range(1, last + 1).withColumnRenamed("id", "page")
    sync_users(spark, root, pages(3), api(log, failing=[3]))
    assert requests(log) == {(1, 1): 1, (2, 1): 1, (2, 2): 1, (3, 1): 1, (3, 2): 1, (3, 3): 1}
    assert PageStore(spark, f"{root}/pages").missing(pages(3)).collect() == [(3,)]
    sync_users(spark, root, pages(5), api(log))
    assert requests(log) == {(1, 1): 1, (2, 1): 1, (2, 2): 1, (3, 1): 2, (3, 2): 1, (3, 3): 1, (4, 1): 1, (5, 1): 1}
    before = requests(log)
    users = sync_users(spark, root, pages(5), api(log))
    assert requests(log) == before
    assert {(r.id, r.name, r.load_run) for r in users.collect()} == {
        ("1", "u1", 1), ("2", "u2", 1), ("3", "u3", 2), ("4", "u4", 2), ("5", "u5", 2), ("0", "seen on 5", 2)}


def test_users_of_a_stopped_run_are_merged_without_new_requests(spark, tmp_path):
    log, root = tmp_path / "log", str(tmp_path / "directory")
    log.mkdir()
    pages = spark.range(1, 3).withColumnRenamed("id", "page")
    PageStore(spark, f"{root}/pages").fetch(pages, api(log))  # stopped before the users were merged
    before = requests(log)
    assert sync_users(spark, root, pages, api(log)).where("load_run = 1").count() == 3
    assert requests(log) == before

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierline.entities import Entity, JOB_HISTORY
from tierline.functions.typing import Field
from tierline.operators import history as H

# A small entity for history tests.
THING = Entity(
    name="things", feed="things",
    fields=(Field("id", "int"), Field("a"), Field("b", "int")),
    keys=("id",), tracked=("a", "b"), hashed=("a", "b"), surrogate="thing_key",
)
SCHEMA = "id bigint, a string, b bigint, md5_hash string, landed_at timestamp, src_file string, " \
         "src_row bigint, extract_date date"


def _lines(spark, rows):
    out = []
    for i, (day, key, a, b) in enumerate(rows):
        d = dt.date(2026, 3, day)
        out.append((key, a, b, f"h{i}", dt.datetime(2026, 3, day, 1, 0), f"stage/x/{d}/f.csv", i + 1, d))
    return spark.createDataFrame(out, SCHEMA)


# (day, key, a, b)
ROWS = [
    (1, 1, "x", 1), (1, 2, "y", 2), (1, 3, "z", None), (1, None, "n", 0),
    (2, 1, "x", 5),               # key 1: only b changed
    (2, 2, "q", 3),               # key 2: both changed
    (2, 3, None, None),           # key 3: a becomes NULL
    (3, 1, "w", 9),               # key 1: both changed
    (3, 2, "q", 3),               # key 2: unchanged
    (3, 4, "new", 1),             # key 4: new; key 3 is absent and keeps its version
]


def _history(spark, change):
    return H.history_from_batches(H.batch_winners(_lines(spark, ROWS), THING), THING, change)


def _versions(df):
    return sorted((r.id, r.edw_effective_start_date.day, r.edw_effective_end_date.year, r.active_flag)
                  for r in df.collect())


def test_any_change_versions(spark):
    got = _versions(_history(spark, "any"))
    assert got == [
        (1, 1, 2026, "N"), (1, 2, 2026, "N"), (1, 3, 9999, "Y"),
        (2, 1, 2026, "N"), (2, 2, 9999, "Y"),
        (3, 1, 2026, "N"), (3, 2, 9999, "Y"),
        (4, 3, 9999, "Y"),
    ]


def test_all_change_versions_and_null_blocks(spark):
    got = _versions(_history(spark, "all"))
    # key 1 changes only on day 3, where both columns differ from its open version;
    # key 2 changes on day 2; key 3 compares with NULLs and never changes.
    assert got == [
        (1, 1, 2026, "N"), (1, 3, 9999, "Y"),
        (2, 1, 2026, "N"), (2, 2, 9999, "Y"),
        (3, 1, 9999, "Y"),
        (4, 3, 9999, "Y"),
    ]


def test_insert_only_keeps_first_version(spark):
    got = _versions(_history(spark, "insert_only"))
    assert got == [(1, 1, 9999, "Y"), (2, 1, 9999, "Y"), (3, 1, 9999, "Y"), (4, 3, 9999, "Y")]


def test_null_key_rejected(spark):
    assert _history(spark, "any").filter(F.col("id").isNull()).count() == 0


def test_surrogate_keys_dense_and_ordered_by_batch(spark):
    rows = _history(spark, "any").collect()
    keys = sorted(r.thing_key for r in rows)
    assert keys == list(range(1, len(rows) + 1))
    by_day = sorted((r.edw_effective_start_date, r.thing_key) for r in rows)
    days_of_keys = [d for d, _ in sorted(by_day, key=lambda x: x[1])]
    assert days_of_keys == sorted(days_of_keys)


def test_closing_sets_end_and_update_to_next_clock(spark):
    r = _history(spark, "any").filter("id = 2 AND active_flag = 'N'").first()
    assert r.edw_effective_end_date == dt.datetime(2026, 3, 2)
    assert r.edw_update_timestamp == dt.datetime(2026, 3, 2)
    assert r.edw_create_timestamp == dt.datetime(2026, 3, 1, 1, 0)


@pytest.mark.parametrize("change", ["any", "all", "insert_only"])
def test_incremental_merge_equals_backfill(spark, change):
    lines = _lines(spark, ROWS)
    hist = H.empty_history(spark, THING)
    for day in (1, 2, 3):
        batch = H.batch_winners(lines.filter(F.col("extract_date") == dt.date(2026, 3, day)), THING)
        hist = H.merge_batch(hist, batch, THING, change).checkpoint()
    cols = H.history_columns(THING)
    a = sorted((tuple(r) for r in hist.select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in _history(spark, change).select(*cols).collect()), key=repr)
    assert a == b
    again = H.merge_batch(hist, H.batch_winners(lines.filter(F.col("extract_date") == dt.date(2026, 3, 3)),
                                                THING), THING, change)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, hist.collect()))


def test_integrity_check_passes_and_catches(spark):
    hist = _history(spark, "any").checkpoint()
    assert H.integrity_violations(hist, THING).count() == 0
    broken = hist.withColumn("active_flag", F.when(F.col("id") == 4, "N").otherwise(F.col("active_flag")))
    broken = broken.unionByName(hist.filter("id = 1 AND active_flag = 'Y'"))
    checks = {r.check_name for r in H.integrity_violations(broken, THING).collect()}
    assert {"flag", "open_count", "surrogate", "overlap"} <= checks


def test_composite_key_history(spark):
    schema = ("employee_id bigint, start_date date, end_date date, job_id string, department_id bigint, "
              "md5_hash string, landed_at timestamp, src_file string, src_row bigint, extract_date date")
    rows = [
        (1, dt.date(2020, 1, 1), dt.date(2021, 1, 1), "A", 10, "h", dt.datetime(2026, 3, 1), "f1", 1,
         dt.date(2026, 3, 1)),
        (1, dt.date(2020, 1, 1), dt.date(2021, 6, 1), "A", 10, "h", dt.datetime(2026, 3, 3), "f2", 1,
         dt.date(2026, 3, 3)),
        (1, None, dt.date(2021, 6, 1), "A", 10, "h", dt.datetime(2026, 3, 3), "f2", 2, dt.date(2026, 3, 3)),
    ]
    lines = spark.createDataFrame(rows, schema)
    w = H.batch_winners(lines, JOB_HISTORY)
    assert H.history_from_batches(w, JOB_HISTORY, "any").count() == 2
    assert H.history_from_batches(w, JOB_HISTORY, "insert_only").count() == 1

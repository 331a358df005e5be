"""Histories from captured changes, compared with a replay of the extracts one by one."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierline.entities import ALL_ENTITIES, JOB_HISTORY, REGIONS
from tierline.functions.text import extract_date_of
from tierline.operators.staging import type_lines
from tierline.plans.change_load import ChangeHistory, change_history, load_changes
from tierline.session import table

OPEN = dt.datetime(9999, 12, 31)


def replay(spark, data_dir, entity):
    """Versions of one entity from a plain loop over its extracts."""
    typed = type_lines(table(spark, data_dir, entity.feed), entity, F.lit(None).cast("timestamp_ntz"), keep=("landed_at",))
    days, found, current = {}, [], {}
    for r in typed.withColumn("day", extract_date_of(F.col("src_file"))).where("day IS NOT NULL").collect():
        day = days.setdefault(r.day, {})
        key = tuple(r[k] for k in entity.keys)
        if None not in key:
            day.setdefault(key, [])
            if r._failure is None:
                day[key].append(((r.landed_at, r.src_file, r.src_row), tuple(r[t] for t in entity.tracked)))
    for date, lines in sorted(days.items()):
        clock = dt.datetime.combine(date, dt.time())
        for key, own in lines.items():
            values = max(own)[1] if own else None
            if own and (key not in current or current[key][2] != values):
                change = "UPDATE" if key in current else "INSERT"
                if key in current:
                    found.append((key, current[key][0], clock, current[key][1], change))
                current[key] = (clock, change, values)
        for key in [k for k in current if k not in lines and entity is not JOB_HISTORY]:
            start, opened_by, _ = current.pop(key)
            found.append((key, start, clock, opened_by, "DELETE"))
    found += [(key, start, OPEN, opened_by, None) for key, (start, opened_by, _) in current.items()]
    return sorted((entity.name, "|".join(map(str, key)), *rest) for key, *rest in found)


def rows(histories):
    return sorted(map(tuple, change_history(histories).collect()), key=lambda r: r[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_give_the_histories_of_a_replay(spark, data_root, tmp_path, folder):
    path, root = os.path.join(data_root, folder), str(tmp_path)
    load_changes(spark, path, root, until="2026-03-03")
    load_changes(spark, path, root, until="2026-03-04")
    histories = load_changes(spark, path, root)
    want = sorted((r for e in ALL_ENTITIES for r in replay(spark, path, e)), key=lambda r: r[:3])
    assert rows(histories) == want
    assert rows(load_changes(spark, path, root)) == want  # nothing counts twice


def test_leaving_and_returning_keys(spark, tmp_path):
    lines = [("1", "North", 1), ("2", "South", 1), ("1", "North", 2), ("x", "No key", 2), ("1", "N" * 30, 3), ("2", "South", 3), ("2", "Far south", 4)]
    feed = spark.createDataFrame(
        [(k, v, f"stage/regions/2026-03-0{day}/r.csv", n, dt.datetime(2026, 3, day, 6)) for n, (k, v, day) in enumerate(lines)],
        "region_id string, region_name string, src_file string, src_row bigint, landed_at timestamp")
    want = {(1, 1, 4, "INSERT", "DELETE"), (2, 1, 2, "INSERT", "DELETE"), (2, 3, 4, "INSERT", "UPDATE"), (2, 4, 31, "UPDATE", None)}
    at_once, daily = (ChangeHistory(spark, str(tmp_path / name), REGIONS) for name in ("once", "daily"))
    at_once.load(feed)
    for day in range(1, 5):
        daily.load(feed.where(f"src_file < 'stage/regions/2026-03-0{day + 1}'"))
    for history in (at_once, daily):
        found = history.read().selectExpr("region_id", "day(edw_effective_start_date)", "day(edw_effective_end_date)", "opened_by", "closed_by")
        assert set(map(tuple, found.collect())) == want
        assert history.changes().count() == 6


def test_a_stopped_load_is_repeated(spark, tmp_path, sf_tiny, monkeypatch):
    history, lines = ChangeHistory(spark, str(tmp_path), REGIONS), table(spark, sf_tiny, REGIONS.feed)
    with monkeypatch.context() as stop:
        stop.setattr(history.states, "publish", lambda state: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.load(lines)
    assert history.read().isEmpty()
    history.load(lines)
    assert rows({"regions": history}) == replay(spark, sf_tiny, REGIONS)

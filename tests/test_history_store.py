"""A history merged load by load, compared with the one built in one pass from all lines."""

import os
import random
import re

from pyspark.sql import functions as F

from tierline.entities import JOB_HISTORY, REGIONS
from tierline.functions.text import extract_date_of
from tierline.operators import history as H
from tierline.sources.history_store import HistoryStore
from tierline.sources.stage import StagingArea, list_stage


def write(stage, name, header, rows, landed):
    path = f"{stage}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join([header, *rows]) + "\n")
    os.utime(path, (landed, landed))


def bag(df, *without):
    return sorted(map(repr, df.drop(*without).collect()))


def one_pass(area, entity):
    lines = area.rows().withColumn("extract_date", extract_date_of(F.col("src_file")))
    return H.history_from_batches(H.batch_winners(lines, entity), entity)


def load(area, stage):
    area.load(stage, list_stage(area.spark, stage, checksum=False), "2026-03-09 00:00:00")


def test_files_in_any_order_give_the_same_history(spark, tmp_path):
    """Made-up job histories over six dates; files land early, late, twice and for dates already merged."""
    draw = random.Random(4)
    stage = str(tmp_path / "stage")
    area, store = StagingArea(spark, str(tmp_path / "area"), JOB_HISTORY), HistoryStore(spark, str(tmp_path / "history"), JOB_HISTORY, buckets=3)
    known = {}
    for run, day in enumerate([1, 2, 5, 3, 5, 1, 6, 4]):
        rows = [f"{k},2020-01-0{k % 3 + 1},{draw.choice(['', '2021-01-01'])},{draw.choice('AB')},10" for k in draw.sample(range(1, 13), 9)]
        write(stage, f"hr/2026-03-0{day}/f{run}.csv", "employee_id,start_date,end_date,job_id,department_id", rows, 1_770_000_000 + draw.randint(0, 9) * 60)
        load(area, stage)
        now = f"2026-04-0{run + 1} 06:00:00"
        store.merge(area, now)
        found = store.read()
        assert bag(found, JOB_HISTORY.surrogate, "known_since") == bag(one_pass(area, JOB_HISTORY), JOB_HISTORY.surrogate)
        assert found.select(JOB_HISTORY.surrogate).distinct().count() == found.count()
        said = found.select("employee_id", "start_date", "edw_effective_start_date", *JOB_HISTORY.tracked,
                            F.date_format("known_since", "yyyy-MM-dd HH:mm:ss")).collect()
        known = {tuple(r[:-1]): known.get(tuple(r[:-1]), now) for r in said}
        assert {tuple(r[:-1]): r[-1] for r in said} == known


def test_a_merge_writes_what_changed(spark, tmp_path):
    stage, header = str(tmp_path / "stage"), "region_id,region_name"
    area, store = StagingArea(spark, str(tmp_path / "area"), REGIONS), HistoryStore(spark, str(tmp_path / "history"), REGIONS, buckets=16)
    rows = [f"{i},Region {i}" for i in range(200)]
    write(stage, "hr/2026-03-01/a.csv", header, rows, 1_770_000_000)
    load(area, stage)
    store.merge(area, "2026-03-01 06:00:00")
    first = store.state()["open"]
    write(stage, "hr/2026-03-02/a.csv", header, [*rows[:-1], "199,Renamed"], 1_770_000_100)
    load(area, stage)
    store.merge(area, "2026-03-02 06:00:00")
    second = store.state()["open"]
    assert [b for b in first if first[b] != second[b]] == [b for b in second if second[b] == 2] and list(second.values()).count(2) == 1
    closed = spark.read.parquet(f"{store.root}/closed/run=2").collect()
    assert [(r.region_id, r.region_name, r.active_flag) for r in closed] == [(199, "Region 199", "N")]
    store.merge(area, "2026-03-03 06:00:00")
    assert store.state()["run"] == 2
    # A merge that stopped before it was published leaves files behind; they don't count and are written over.
    os.rename(f"{store.root}/_published/000000002", f"{store.root}/stopped")
    assert store.read().count() == 200
    store.merge(area, "2026-03-02 06:00:00")
    assert bag(store.read(), "region_key", "known_since") == bag(one_pass(area, REGIONS), "region_key")


def test_withdrawn_files_leave_no_trace_until_they_come_again(spark, tmp_path):
    stage, header = str(tmp_path / "stage"), "region_id,region_name"
    area, store = StagingArea(spark, str(tmp_path / "area"), REGIONS), HistoryStore(spark, str(tmp_path / "history"), REGIONS)
    days = {1: ["1,North", "2,South"], 2: ["1,Wrong", "2,South", "3,Unknown"], 3: ["1,Wrong", "2,Far south"]}
    for day, rows in days.items():
        write(stage, f"hr/2026-03-0{day}/a.csv", header, rows, 1_770_000_000 + day)
    load(area, stage)
    store.merge(area, "2026-03-04 06:00:00")
    before = bag(store.read(), "region_key", "known_since")
    store.withdraw(area.withdraw("2026-03-02"), area.rows(), "2026-03-05 06:00:00")
    found = store.read().selectExpr("region_id", "region_name", "day(edw_effective_start_date)", "active_flag")
    assert sorted(map(tuple, found.collect())) == [
        (1, "North", 1, "N"), (1, "Wrong", 3, "Y"), (2, "Far south", 3, "Y"), (2, "South", 1, "N")]
    assert area.ledger().count() == 2 and area.rows().count() == 4
    load(area, stage)
    store.merge(area, "2026-03-06 06:00:00")
    assert bag(store.read(), "region_key", "known_since") == before


def test_withdrawing_lines_builds_only_histories_that_show_them(spark, tmp_path):
    stage = str(tmp_path / "stage")
    area, store = StagingArea(spark, str(tmp_path / "area"), REGIONS), HistoryStore(spark, str(tmp_path / "history"), REGIONS)
    # Made-up regions: on the third day only region 2 gets another name.
    for day, names in ((1, "AB"), (2, "AB"), (3, "AC")):
        write(stage, f"hr/2026-03-0{day}/a.csv", "region_id,region_name", [f"1,{names[0]}", f"2,{names[1]}"], 1_770_000_000 + day)
        load(area, stage)
        store.merge(area, f"2026-03-0{day} 06:00:00")
    before, run = bag(store.read()), store.state()["run"]
    store.withdraw(area.withdraw("2026-03-02"), area.rows(), "2026-03-09 06:00:00")
    assert bag(store.read()) == before and store.state()["run"] == run
    store.withdraw(area.withdraw("2026-03-03"), area.rows(), "2026-03-09 06:00:00")
    rebuilt = spark.read.parquet(str(tmp_path / "history" / "withdrawn"))
    assert [r.region_id for r in rebuilt.collect()] == [2]
    assert bag(store.read(), "region_key", "known_since") == bag(one_pass(area, REGIONS), "region_key")


def test_finding_changes_moves_hashes_and_not_whole_lines(spark, tmp_path, capsys):
    stage = str(tmp_path / "stage")
    area, store = StagingArea(spark, str(tmp_path / "area"), REGIONS), HistoryStore(spark, str(tmp_path / "history"), REGIONS)
    write(stage, "hr/2026-03-01/a.csv", "region_id,region_name", ["1,North", "2,"], 1_770_000_000)
    load(area, stage)
    store.merge(area, "2026-03-01 06:00:00")
    held = store.open_versions().withColumn("region_name", F.when(F.col("region_id") == 1, "North"))
    lines = area.rows().withColumn("extract_date", F.lit("2026-03-02").cast("date"))
    changed = store._changed_keys(lines.withColumn("region_name", F.lit("North")), held, late=False)
    assert [r.region_id for r in changed.collect()] == [2]
    changed.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("region_name" in columns for columns in moved)


def test_a_first_load_is_not_joined_with_an_empty_history(spark, tmp_path, capsys):
    stage = str(tmp_path / "stage")
    area, store = StagingArea(spark, str(tmp_path / "area"), REGIONS), HistoryStore(spark, str(tmp_path / "history"), REGIONS)
    write(stage, "hr/2026-03-01/a.csv", "region_id,region_name", ["1,North", "2,"], 1_770_000_000)
    load(area, stage)
    built, held = one_pass(area, REGIONS), store.open_versions()
    versions = store._compared(built, held, "2026-03-01 06:00:00")
    assert sorted((r.region_id, r.region_name, r.now, r.was_closed, r.kept) for r in versions.collect()) == [
        (1, "North", True, False, False), (2, None, True, False, False)]
    store._compared(area.rows().withColumns({c: F.lit(None) for c in built.columns if c not in area.rows().columns}).select(*built.columns),
                    held, "2026-03-01 06:00:00").explain()
    assert "Exchange" not in capsys.readouterr().out

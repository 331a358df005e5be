"""Files whose names hold characters that mean something else in a URI or a pattern."""

import os

import pytest
from pyspark.sql import functions as F

from tierline.entities import REGIONS
from tierline.sources.stage import StagingArea, list_stage
from tierline.streaming.pipes import csv_pipe, json_pipe

PLAIN = ["day 1", "50%", "a%20b", "c+d", "été"]
NAMES = [*PLAIN, "x[1]{2}", "why?"]


def write(folder, suffix, text, names=NAMES):
    os.makedirs(folder)
    for name in names:
        with open(f"{folder}/{name}{suffix}", "w") as f:
            f.write(text)
    return sorted(f"{os.path.basename(folder)}/{n}{suffix}" for n in names)


@pytest.fixture
def regions(tmp_path):
    return write(tmp_path / "stage" / "in", ".csv", "region_id,region_name\n1,Europe\n2,Asia\n")


def test_loads_and_reports(spark, tmp_path, regions):
    stage = str(tmp_path / "stage")
    area = StagingArea(spark, str(tmp_path / "area"), REGIONS)
    result = area.load(stage, list_stage(spark, stage, checksum=False), "2026-03-09 00:00:00")
    assert sorted((r.file, r.status, r.rows_loaded) for r in result.report.collect()) == [(n, "LOADED", 2) for n in regions]
    assert sorted((r.src_file, r.src_row) for r in area.rows().collect()) == [(n, i) for n in regions for i in (1, 2)]
    assert area.load(stage, list_stage(spark, stage, checksum=False), "2026-03-10 00:00:00").status == "NOTHING_TO_LOAD"


def test_listing_shows_files_without_bytes(spark, tmp_path, regions):
    (tmp_path / "stage" / "in" / "no bytes.csv").touch()
    os.utime(tmp_path / "stage" / "in" / "no bytes.csv", (1_700_000_000, 1_700_000_000))
    listed = {r.name: r for r in list_stage(spark, str(tmp_path / "stage")).withColumn("s", F.unix_seconds("last_modified")).collect()}
    assert sorted(listed) == sorted([*regions, "in/no bytes.csv"])
    empty = listed["in/no bytes.csv"]
    assert (empty.size, empty.md5, empty.s) == (0, "d41d8cd98f00b204e9800998ecf8427e", 1_700_000_000)


def test_pipes(spark, tmp_path):
    stage, out = str(tmp_path / "stage"), str(tmp_path / "out")
    regions = write(tmp_path / "stage" / "in", ".csv", "region_id,region_name\n1,Europe\n2,Asia\n", PLAIN)
    csv_pipe(spark, stage, "in/*.csv", REGIONS, out, f"{out}/check").awaitTermination(120)
    assert sorted((r.src_file, r.src_row) for r in spark.read.parquet(f"{out}/rows").collect()) == [(n, i) for n in regions for i in (1, 2)]
    names = write(tmp_path / "stage" / "docs", ".json", '[{"AuthorName": "A"}]', PLAIN)
    json_pipe(spark, stage, "docs/*.json", f"{out}/json", f"{out}/json-check").awaitTermination(120)
    assert sorted(r.file_name for r in spark.read.parquet(f"{out}/json/documents").collect()) == names

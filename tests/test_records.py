"""Large CSV and JSON files in splits of a few bytes, with texts that look like record ends."""

import json
import random

import pytest

from tierline.plans.large_files import load_json_arrays
from tierline.sources.stage import read_csv_lines

SETTINGS = {"spark.sql.files.maxPartitionBytes": "397", "spark.sql.files.openCostInBytes": "1"}


@pytest.fixture
def tiny_splits(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up_texts(n):
    """Random texts of marks, made up for these tests."""
    rng = random.Random(7)
    marks = ["a", "é", ",", '"', "\n", "\r", "\r\n", "{", "}", "[", "]", "\\", " "]
    texts = ["".join(rng.choices(marks, k=rng.randrange(60))) for _ in range(n)]
    return [*texts, "\n" * 2000, '}"{' * 500, None]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_records_over_split_limits(spark, tmp_path, tiny_splits, line_end):
    quoted = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    texts = made_up_texts(80)
    for name in ("a b.csv", "c.csv"):
        lines = ["id,text,last", *[f"{i},{quoted(t)},x{i}" for i, t in enumerate(texts)], "", ""]
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
    rows = read_csv_lines(spark, str(tmp_path), ["a b.csv", "c.csv"], ["id", "text", "last"], split_files=True)
    got = {(r.src_file, r.src_row): (r.id, r.text, r.last) for r in rows.collect()}
    assert got == {(f, i + 1): (str(i), t, f"x{i}") for f in ("a b.csv", "c.csv") for i, t in enumerate(texts)}


def test_json_objects_over_split_limits(spark, tmp_path, tiny_splits):
    texts = made_up_texts(80)
    objects = [{"id": i, "text": t, "parts": [{"text": t}, {}]} for i, t in enumerate(texts)]
    (tmp_path / "plain.json").write_text(json.dumps(objects, indent=1))
    (tmp_path / "short.json").write_text(" [ " + ",".join(json.dumps(o, ensure_ascii=False) for o in objects[:3]) + "]")
    (tmp_path / "none.json").write_text("[]\n")
    stage, area = str(tmp_path), str(tmp_path / "area")
    schema = "id bigint, text string, parts array<struct<text:string>>"
    load_json_arrays(spark, stage, ["plain.json"], area, schema)
    rows = load_json_arrays(spark, stage, ["short.json", "none.json"], area, schema).collect()
    assert len(rows) == len(texts) + 3
    assert all(r.id == r.element_index and r.text == texts[r.id] and [p.text for p in r.parts] == [texts[r.id], None] for r in rows)


def test_json_file_that_was_cut_off_adds_nothing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"id": 1}, {"id": 2}')
    (tmp_path / "whole.json").write_text('[{"id": 3}]')
    stage, area = str(tmp_path), str(tmp_path / "area")
    with pytest.raises(ValueError, match="cut.json"):
        load_json_arrays(spark, stage, ["cut.json", "whole.json"], area, "id bigint")
    assert [r.id for r in load_json_arrays(spark, stage, ["whole.json"], area, "id bigint").collect()] == [3]

"""CSV files keep text exactly: NULL, empty text, line breaks, quotes and spaces."""

import gzip
import os
import tempfile

from tierline.entities import LOCATIONS
from tierline.plans.hr_loads import staged_text
from tierline.sources.stage import StagingArea, list_stage, read_csv_lines
from tierline.streaming.pipes import csv_pipe

HEADER = "location_id,street_address,postal_code,city,state_province,country_id\n"
# Made-up lines with empty text, missing text and a line break inside quotes.
BODY = '1000,"Gate 1\nYard 2","",Trail ,,US\n1010,"Say ""hi""",99,"",,FR\n'
EXPECTED = [
    (1, 1000, "Gate 1\nYard 2", "", "Trail ", None, "US"),
    (2, 1010, 'Say "hi"', "99", "", None, "FR"),
]


def _stage(text):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/a.csv.gz", "wb") as file:
        file.write(gzip.compress(text.encode()))
    return root


def _rows(df):
    return sorted(map(tuple, df.select("src_row", *LOCATIONS.field_names).collect()))


def test_staged_text_loads_exactly(spark):
    root = _stage(HEADER + BODY)
    area = StagingArea(spark, f"{root}/area", LOCATIONS)
    area.load(f"{root}/in", list_stage(spark, f"{root}/in"), "2026-03-09 00:00:00")
    assert _rows(area.rows()) == EXPECTED


def test_another_file_format(spark):
    root = _stage("Locations|||||\nid|street|code|city|state|country\n1000|'a|''b'||Rome||IT\n")
    area = StagingArea(spark, f"{root}/area", LOCATIONS)
    options = {"sep": "|", "quote": "'"}
    area.load(f"{root}/in", list_stage(spark, f"{root}/in"), "2026-03-09 00:00:00", csv_options=options, header_lines=2)
    assert _rows(area.rows()) == [(1, 1000, "a|'b", None, "Rome", None, "IT")]
    text = staged_text(area, f"{root}/in", options, header_lines=2).first()
    assert (text.src_row, text.fields) == (1, ["1000", "a|'b", None, "Rome", None, "IT"])


def test_piped_text_loads_exactly(spark):
    root = _stage(HEADER + BODY)
    csv_pipe(spark, f"{root}/in", "*.csv.gz", LOCATIONS, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert _rows(spark.read.parquet(f"{root}/out/rows")) == EXPECTED


def test_plain_files_without_line_breaks_split(spark):
    root = tempfile.mkdtemp()
    with open(f"{root}/b.csv", "w") as file:
        file.write(HEADER + "".join(f"{i},Elm,,Town,,CA\n" for i in range(500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_csv_lines(spark, root, ["b.csv"], LOCATIONS.field_names, {"multiLine": "false"})
        assert lines.rdd.getNumPartitions() > 1
        assert sorted((r.src_row, int(r.location_id)) for r in lines.collect()) == [(i + 1, i) for i in range(500)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

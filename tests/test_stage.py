import gzip
import os
import tempfile

from tierline.entities import LOCATIONS
from tierline.sources.stage import StagingArea, list_stage, read_csv_lines, select_files

# Made-up location extract lines with quoting, spaces and empty fields.
LINES_A = [
    "location_id,street_address,postal_code,city,state_province,country_id",
    '1000,"12 Main St, Suite 4",00123,Trail ,,US',
    '1010,"Say ""hi"" Rd",,Paris,Ile,FR',
    "1020,,99,Kyoto,,JP,extra",
]
LINES_B = ["location_id,street_address,postal_code,city,state_province,country_id"] + [
    f"{2000 + i},{i} Elm,{i:05d},Town{i},,CA" for i in range(500)
]


def _write(root, rel, lines, compress):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


def test_csv_lines_keep_text_and_number_rows(spark):
    root = tempfile.mkdtemp()
    _write(root, "stage/hr/locations/2026-03-01/a.csv.gz", LINES_A, True)
    _write(root, "stage/hr/locations/2026-03-02/b.csv", LINES_B, False)
    names = ["stage/hr/locations/2026-03-01/a.csv.gz", "stage/hr/locations/2026-03-02/b.csv"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_csv_lines(spark, root, names, LOCATIONS.field_names).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = {r.src_row: r for r in rows if r.src_file.endswith("a.csv.gz")}
    assert a[1].street_address == "12 Main St, Suite 4"
    assert a[1].postal_code == "00123"
    assert a[1].city == "Trail "
    assert a[1].state_province is None
    assert a[2].street_address == 'Say "hi" Rd'
    assert a[3].country_id == "JP"
    b = sorted((r.src_row, r.location_id) for r in rows if r.src_file.endswith("b.csv"))
    assert b == [(i + 1, str(2000 + i)) for i in range(500)]


def test_ledger_skips_loaded_files_force_and_truncate(spark):
    root = tempfile.mkdtemp()
    _write(root, "stage/hr/locations/2026-03-01/a.csv.gz", LINES_A, True)
    area = StagingArea(spark, os.path.join(root, "area"), LOCATIONS)
    listing = select_files(list_stage(spark, root, checksum=False), prefix="stage/hr/locations/")
    first = area.load(root, listing, "2026-03-09 00:00:00")
    assert first.status == "LOADED" and area.rows().count() == 3
    again = area.load(root, listing, "2026-03-09 00:00:00")
    assert again.status == "NOTHING_TO_LOAD" and area.rows().count() == 3
    area.load(root, listing, "2026-03-09 00:00:00", force=True)
    assert area.rows().count() == 6
    area.truncate()
    assert area.rows().count() == 0 and area.ledger().count() == 0
    area.load(root, listing, "2026-03-09 00:00:00")
    assert area.rows().count() == 3


def test_listing_md5_matches_bytes(spark):
    import hashlib

    root = tempfile.mkdtemp()
    _write(root, "stage/x/2026-03-01/a.csv", LINES_A, False)
    row = list_stage(spark, root).first()
    with open(os.path.join(root, "stage/x/2026-03-01/a.csv"), "rb") as fh:
        data = fh.read()
    assert row.name == "stage/x/2026-03-01/a.csv"
    assert row.size == len(data)
    assert row.md5 == hashlib.md5(data).hexdigest()

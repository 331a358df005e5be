import datetime as dt
import decimal

from pyspark.sql import functions as F

from tierline.entities import EMPLOYEES, LOCATIONS
from tierline.operators.staging import contract_violations, rejected_rows, staged_rows, type_lines


def _emp(spark, rows):
    cols = EMPLOYEES.field_names + ["src_file", "src_row"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" if c != "src_row" else "src_row bigint"
                                                 for c in cols))


GOOD = ["101", "Ann ", "Lee", "ALEE", "515.123.4567", "2006-11-15 00:00:00", " IT_PROG", "4800.5",
        ".4", "100", "50", "stage/hr/employees/2026-03-01/e.csv.gz", 1]


def test_good_line_types_and_keeps_text(spark):
    out = staged_rows(type_lines(_emp(spark, [GOOD]), EMPLOYEES, "2026-03-09 00:00:00")).first()
    assert out.employee_id == 101
    assert out.first_name == "Ann "
    assert out.job_id == " IT_PROG"
    assert out.hire_date == dt.date(2006, 11, 15)
    assert out.salary == decimal.Decimal("4800.50")
    assert out.commission_pct == decimal.Decimal("0.40")
    assert out.edw_create_timestamp == dt.datetime(2026, 3, 9)
    assert out.edw_updated_by == "EDW"
    # Raw texts joined without separator, hire date as YYYY-MM-DD.
    import hashlib
    raw = "Ann " + "Lee" + "ALEE" + "515.123.4567" + "2006-11-15" + " IT_PROG" + "4800.5" + ".4" + "100" + "50"
    assert out.md5_hash == hashlib.md5(raw.encode()).hexdigest()


def test_null_field_gives_null_hash(spark):
    row = list(GOOD)
    row[9] = None
    out = staged_rows(type_lines(_emp(spark, [row]), EMPLOYEES, "2026-03-09 00:00:00")).first()
    assert out.manager_id is None and out.md5_hash is None


def test_each_rule_and_first_failure(spark):
    def bad(idx, value, row_no):
        r = list(GOOD)
        r[idx] = value
        r[-1] = row_no
        return r

    rows = [
        bad(7, "N/A", 1),                      # salary not a number
        bad(7, "12,500", 2),                   # grouping comma
        bad(8, "1.0", 3),                      # commission overflows decimal(2,2)
        bad(5, "2025-02-30 00:00:00", 4),      # not a calendar day
        bad(2, "X" * 26, 5),                   # last name too long
        bad(0, "12.5", 6),                     # id not an integer
    ]
    rows.append(list(GOOD[:2]) + ["Y" * 26] + GOOD[3:7] + ["N/A"] + GOOD[8:12] + [7])  # two failures
    typed = type_lines(_emp(spark, rows), EMPLOYEES, "2026-03-09 00:00:00")
    got = {r.src_row: (r.column_name, r.rule) for r in rejected_rows(typed).collect()}
    assert got == {
        1: ("salary", "number"), 2: ("salary", "number"), 3: ("commission_pct", "precision"),
        4: ("hire_date", "date"), 5: ("last_name", "length"), 6: ("employee_id", "number"),
        7: ("last_name", "length"),
    }
    assert staged_rows(typed).count() == 0
    violations = contract_violations(_emp(spark, rows[-1:]), EMPLOYEES).collect()
    assert sorted((v.column_name, v.rule) for v in violations) == [("last_name", "length"), ("salary", "number")]


def test_not_null_rule(spark):
    cols = LOCATIONS.field_names + ["src_file", "src_row"]
    df = spark.createDataFrame([(None, "1 Way", "0123", "City", None, "US", "f", 1)],
                               ", ".join(f"{c} string" for c in cols[:-1]) + ", src_row bigint")
    v = contract_violations(df, LOCATIONS).collect()
    assert [(x.column_name, x.value, x.rule) for x in v] == [("location_id", None, "not_null")]
    out = staged_rows(type_lines(df.withColumn("location_id", F.lit("7")), LOCATIONS, "2026-03-09 00:00:00"))
    assert out.first().postal_code == "0123"

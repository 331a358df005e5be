import datetime as dt
import random

from tierline.operators.hierarchy import management_levels
from tierline.operators.snapshot import change_feed


def brute_change_feed(rows):
    dates = sorted({d for d, _, _ in rows})
    by_date = {d: {k: v for dd, k, v in rows if dd == d} for d in dates}
    out = set()
    for i, d in enumerate(dates):
        cur = by_date[d]
        prev = by_date[dates[i - 1]] if i else {}
        for k, v in cur.items():
            if k not in prev:
                out.add((d, k, "INSERT"))
            elif prev[k] != v:
                out.add((d, k, "UPDATE"))
        for k in prev:
            if k not in cur:
                out.add((d, k, "DELETE"))
    return out


def test_change_feed_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for day in range(1, 7):
        for key in range(40):
            if rnd.random() < 0.7:
                rows.append((dt.date(2026, 3, day), str(key), rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "extract_date date, employee_id string, v string")
    got = {(r.extract_date, r.employee_id, r.change_type) for r in change_feed(df, "employee_id", ["v"]).collect()}
    assert got == brute_change_feed(rows)


def test_management_levels_with_cycle_and_unknown_manager(spark):
    rows = [("1", None), ("2", "1"), ("3", "2"), ("4", "3"), ("5", "99"), ("6", "6"),
            ("7", "8"), ("8", "7"), ("9", "7")]
    df = spark.createDataFrame(rows, "employee_id string, manager_id string")
    got = {r.employee_id: (r.level, r.top_manager_id) for r in management_levels(df).collect()}
    assert got == {
        "1": (0, "1"), "2": (1, "1"), "3": (2, "1"), "4": (3, "1"), "5": (0, "5"), "6": (0, "6"),
        "7": (None, None), "8": (None, None), "9": (None, None),
    }

import pytest

from tierline.operators.runlog import alert_evaluations
from tierline.plans import runlog_jobs as J
from tests.oracle import assert_same_rows

CASES = [
    (J.task_run_final_state, J.FINAL_STATE_SQL),
    (J.task_failure_exists, J.FAILURE_EXISTS_SQL),
    (J.task_history_lookup, J.HISTORY_LOOKUP_SQL),
    (J.task_failure_report, J.FAILURE_REPORT_SQL),
    (J.alert_history, J.ALERT_HISTORY_SQL),
    (J.alert_history_by_name, J.ALERT_HISTORY_BY_NAME_SQL),
    (J.task_outages, J.OUTAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_runlog_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


def test_alert_history_is_newest_first(spark, sf_tiny):
    rows = J.alert_history(spark, sf_tiny).select("scheduled_time").collect()
    times = [r[0] for r in rows]
    assert times == sorted(times, reverse=True)
    assert len(times) == 18 * 144 + 1


def test_digest_escapes_and_orders(spark):
    import datetime as dt
    from tierline.operators.runlog import failure_digest
    from pyspark.sql import Row
    # Made-up failed runs for the test, with markup and quotes in the message.
    rows = [
        Row(run_id=2, database_name="DB", schema_name="S", name="t<2>", status_message="FAILED",
            error_code="E1", error_message="it's <broken> & \"bad\"",
            query_start_time=dt.datetime(2026, 3, 1, 10, 0, 0), completed_time=None,
            scheduled_time=dt.datetime(2026, 3, 1, 9, 0, 0)),
        Row(run_id=1, database_name="DB", schema_name="S", name="t1", status_message="FAILED",
            error_code=None, error_message=None,
            query_start_time=None, completed_time=None,
            scheduled_time=dt.datetime(2026, 3, 1, 8, 0, 0)),
    ]
    schema = ("run_id long, database_name string, schema_name string, name string, status_message string, "
              "error_code string, error_message string, query_start_time timestamp_ntz, "
              "completed_time timestamp_ntz, scheduled_time timestamp_ntz")
    out = failure_digest(spark.createDataFrame(rows, schema)).first()
    assert out.failures == 2
    html = out.html
    assert html.index("<td>t1</td>") < html.index("<td>t&lt;2&gt;</td>")
    assert "its &lt;broken&gt; &amp; &quot;bad&quot;" in html
    assert "<td>2026-03-01 10:00:00</td><td></td>" in html


def test_digest_with_no_failures_keeps_header(spark):
    from tierline.operators.runlog import failure_digest
    empty = spark.createDataFrame([], "run_id long, database_name string, schema_name string, name string, "
                                      "status_message string, error_code string, error_message string, "
                                      "query_start_time timestamp_ntz, completed_time timestamp_ntz, "
                                      "scheduled_time timestamp")
    out = failure_digest(empty).first()
    assert out.failures == 0
    assert out.html.count("<tr>") == 1


def test_digest_over_run_log_keeps_every_row_in_order(spark, sf_small):
    from tierline.operators import runlog as R

    as_of = R.utc_instant(J.DEFAULT_AS_OF)
    report = R.failure_report(spark.read.parquet(f"{sf_small}/task_runs.parquet"), as_of, 84,
                              "Asia/Kolkata", "HRW_ACCOUNT", keep_schedule=True)
    expected = [r.name for r in report.orderBy("scheduled_time", "run_id").collect()]
    out = R.failure_digest(report, chunks=4).first()
    assert out.failures == len(expected) == out.html.count("<tr>") - 1
    cells = [row.split("</td><td>")[2] for row in out.html.split("<tr><td>")[1:]]
    assert cells == expected


def test_alert_counts_a_failure_only_after_it_is_recorded(spark):
    # A made-up run, recorded 0.4 seconds after a tick.
    runs = spark.sql("""SELECT 1L AS run_id, 'FAILED' AS state, TIMESTAMP'2026-02-21 07:30:00' AS scheduled_time,
                        TIMESTAMP'2026-02-21 08:00:00.4' AS recorded_at""")
    ticks = alert_evaluations(spark, runs, "2026-02-21 08:00:00", "2026-02-21 08:10:00")
    assert [r.failures for r in ticks.collect()] == [1, 0]


def test_a_run_counts_once_whatever_times_it_was_logged_with(spark):
    rows = [(1, "t", "FAILED", f"2026-03-01 0{h}:00:00", "2026-03-01 01:00:00") for h in (0, 1, 1, 5)]
    runs = spark.createDataFrame(rows, "run_id long, name string, state string, s string, r string").selectExpr(
        "run_id", "name", "state", "CAST(s AS TIMESTAMP) AS scheduled_time", "CAST(r AS TIMESTAMP) AS recorded_at")
    found = alert_evaluations(spark, runs, "2026-03-01 00:00:00", "2026-03-01 12:00:00", every_minutes=60, lookback_hours=2)
    failing = {r.scheduled_time.hour: r.failures for r in found.selectExpr("CAST(scheduled_time AS TIMESTAMP_NTZ) AS scheduled_time", "failures").collect() if r.failures}
    assert failing == dict.fromkeys([1, 2, 3, 5, 6, 7], 1)

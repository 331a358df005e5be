"""Failure alerts over a run log that arrives in parts; the runs are made up for the test."""

import datetime as dt

from tierline.streaming.runlog_streams import RUN_SCHEMA, failure_alert_stream, failure_alerts

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def failed(run_id, scheduled, recorded, state="FAILED"):
    at = lambda hours: START + dt.timedelta(hours=hours)
    return (run_id, "db", "s", f"task {run_id}", state, "1", "no", at(scheduled), at(scheduled), at(recorded), at(recorded))


def test_a_run_alerts_once_over_restarts(spark, tmp_path):
    source, alerts, checkpoint = (str(tmp_path / n) for n in ("log", "alerts", "checkpoint"))
    batches = [
        [failed(9, 0, 1, "SUCCEEDED")],
        [failed(1, 0, 1), failed(1, 0, 2), failed(2, 0, 80)],
        [failed(1, 0, 71), failed(3, 70, 71)],
        [failed(4, 500, 501), failed(3, 70, 142), failed(3, 70, 143)],
        [failed(4, 500, 502)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        failure_alert_stream(spark, source, alerts, checkpoint).awaitTermination()
    found = {(r.run_id, r.alerted_at.timestamp()) for r in failure_alerts(spark, alerts).collect()}
    assert failure_alerts(spark, alerts).count() == 3
    assert found == {(i, (START + dt.timedelta(hours=h)).timestamp()) for i, h in ((1, 1), (3, 71), (4, 501))}

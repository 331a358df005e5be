"""Hourly failure counts of a stream do not depend on how its rows are batched."""

import os
import tempfile

import pytest

from tierline.operators.runlog import hourly_failures
from tierline.streaming.runlog_streams import RUN_SCHEMA, hourly_failure_result, hourly_failure_stream

# Made-up deliveries: run, state, scheduled hour and minute, recorded hour and minute.
RUNS = [
    [(1, "FAILED", "00:10", "00:20"), (2, "FAILED", "00:30", "00:40"), (2, "FAILED", "00:30", "00:50")],
    [(3, "FAILED", "05:10", "05:20"), (4, "SUCCEEDED", "05:10", "05:30")],
    [(5, "FAILED", "03:50", "05:40"), (6, "FAILED", "02:10", "05:50")],
    [(7, "FAILED", "05:30", "08:00"), (8, "FAILED", "05:40", "08:01")],
]


def _deliveries(spark, rows):
    made = spark.createDataFrame(rows, "run_id bigint, state string, planned string, noted string").selectExpr(
        "*", "'load' AS name", "to_timestamp('2026-03-01 ' || planned) AS scheduled_time",
        "to_timestamp('2026-03-01 ' || noted) AS recorded_at")
    return spark.createDataFrame([], RUN_SCHEMA).unionByName(made.drop("planned", "noted"), allowMissingColumns=True)


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3]], [[0], [1], [2], [3]], [[0], [2], [1], [3]]],
                         ids=["one batch", "a batch each", "two swapped"])
def test_counts_do_not_depend_on_batches(spark, batches):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/source")
    for batch in batches:
        rows = [row for part in batch for row in RUNS[part]]
        _deliveries(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/source")
        hourly_failure_stream(spark, f"{root}/source", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    counts = hourly_failure_result(spark, f"{root}/out")
    got = sorted((r.window_start.hour, r.failed_runs) for r in counts.collect())
    assert got == [(0, 2), (3, 1), (5, 2)]
    everything = _deliveries(spark, [row for part in RUNS for row in part])
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, hourly_failures(everything).collect()))

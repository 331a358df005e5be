"""Run-log jobs over the ``task_runs`` table."""

from __future__ import annotations

from tierline.operators import runlog as R
from tierline.session import table

# The run log covers 2026-02-20 to 2026-03-10; reports look back from its end by default.
DEFAULT_AS_OF = "2026-03-10 00:00:00"


def _runs(spark, data_dir):
    return table(spark, data_dir, "task_runs")


def task_failure_report(spark, data_dir, as_of: str = DEFAULT_AS_OF, lookback_hours: int = 84,
                        zone: str = "Asia/Kolkata", account: str = "HRW_ACCOUNT"):
    return R.failure_report(_runs(spark, data_dir), R.utc_instant(as_of), lookback_hours, zone, account)


def task_failure_digest(spark, data_dir, as_of: str = DEFAULT_AS_OF, lookback_hours: int = 84,
                        zone: str = "Asia/Kolkata", account: str = "HRW_ACCOUNT"):
    report = R.failure_report(_runs(spark, data_dir), R.utc_instant(as_of), lookback_hours, zone,
                              account, keep_schedule=True)
    return R.failure_digest(report)


def task_failure_exists(spark, data_dir, as_of: str = DEFAULT_AS_OF, lookback_hours: int = 72):
    return R.failure_exists(_runs(spark, data_dir), R.utc_instant(as_of), lookback_hours)


def task_history_lookup(spark, data_dir, start: str = "2026-03-01 00:00:00", name: str | None = None,
                        pattern: str | None = "EMP"):
    return R.history_lookup(_runs(spark, data_dir), R.utc_instant(start), name, pattern)


def alert_history(spark, data_dir, start: str = "2026-02-20 00:00:00", end: str = "2026-03-10 00:00:00"):
    return R.alert_evaluations(spark, _runs(spark, data_dir), start, end)


def alert_history_by_name(spark, data_dir, start: str = "2026-02-20 00:00:00", end: str = "2026-03-10 00:00:00",
                          alert_name: str | None = None):
    """Evaluations of the overall alert and of one alert per task, or of the one named."""
    ticks = R.alert_evaluations(spark, _runs(spark, data_dir), start, end, per_task=True)
    return ticks if alert_name is None else ticks.filter(ticks["name"] == alert_name)


def task_outages(spark, data_dir):
    """When each task was failing, for how many runs, and which run ended it."""
    return R.outages(R.final_states(_runs(spark, data_dir)))


def task_run_final_state(spark, data_dir):
    return R.final_states(_runs(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each job returns with its default parameters.

FINAL_STATE_SQL = """
SELECT run_id, database_name, schema_name, name, state, error_code, error_message,
       scheduled_time, query_start_time, completed_time, recorded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY run_id
      ORDER BY recorded_at DESC NULLS LAST, (state IS DISTINCT FROM 'EXECUTING') DESC,
               completed_time DESC NULLS LAST, database_name DESC NULLS LAST, schema_name DESC NULLS LAST,
               name DESC NULLS LAST, state DESC NULLS LAST, error_code DESC NULLS LAST, error_message DESC NULLS LAST,
               scheduled_time DESC NULLS LAST, query_start_time DESC NULLS LAST) AS rn
  FROM task_runs)
WHERE rn = 1
"""

FAILURE_EXISTS_SQL = """
SELECT TIMESTAMPTZ '2026-03-10 00:00:00+00' AS as_of,
       EXISTS (SELECT 1 FROM task_runs
               WHERE state = 'FAILED'
                 AND scheduled_time BETWEEN TIMESTAMPTZ '2026-03-10 00:00:00+00' - INTERVAL 72 HOUR
                                        AND TIMESTAMPTZ '2026-03-10 00:00:00+00') AS has_failure
"""

HISTORY_LOOKUP_SQL = """
SELECT run_id, database_name, schema_name, name, state, error_code, error_message,
       scheduled_time, query_start_time, completed_time, recorded_at
FROM task_runs
WHERE scheduled_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND contains(lower(name), 'emp')
"""

FAILURE_REPORT_SQL = """
SELECT run_id, database_name, schema_name, name, state AS status_message, error_code, error_message,
       timezone('Asia/Kolkata', query_start_time) AS query_start_time,
       timezone('Asia/Kolkata', completed_time) AS completed_time,
       'HRW_ACCOUNT' AS account
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY recorded_at, database_name DESC NULLS LAST, schema_name DESC NULLS LAST,
                                       name DESC NULLS LAST, error_code DESC NULLS LAST, error_message DESC NULLS LAST,
                                       scheduled_time DESC NULLS LAST, query_start_time DESC NULLS LAST,
                                       completed_time DESC NULLS LAST) AS rn
  FROM task_runs
  WHERE state = 'FAILED'
    AND scheduled_time BETWEEN TIMESTAMPTZ '2026-03-10 00:00:00+00' - INTERVAL 84 HOUR
                           AND TIMESTAMPTZ '2026-03-10 00:00:00+00')
WHERE rn = 1
"""

ALERT_HISTORY_SQL = """
WITH ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-20 00:00:00+00',
                                TIMESTAMPTZ '2026-03-10 00:00:00+00', INTERVAL 10 MINUTE)) AS t),
failed AS (SELECT run_id, scheduled_time, recorded_at FROM task_runs WHERE state = 'FAILED'),
hits AS (
  SELECT t, count(DISTINCT run_id) AS failures
  FROM ticks JOIN failed
    ON failed.recorded_at <= t AND failed.scheduled_time <= t
   AND failed.scheduled_time >= t - INTERVAL 72 HOUR
  GROUP BY t)
SELECT ticks.t AS scheduled_time, 'TASK_FAILURE_ALERT' AS name,
       CASE WHEN coalesce(failures, 0) > 0 THEN 'TRIGGERED' ELSE 'CONDITION_FALSE' END AS state,
       coalesce(failures, 0) AS failures
FROM ticks LEFT JOIN hits USING (t)
ORDER BY scheduled_time DESC
"""

ALERT_HISTORY_BY_NAME_SQL = """
WITH ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-20 00:00:00+00',
                                TIMESTAMPTZ '2026-03-10 00:00:00+00', INTERVAL 10 MINUTE)) AS t),
watched AS (
  SELECT 'TASK_FAILURE_ALERT' AS alert, * FROM task_runs
  UNION ALL SELECT 'TASK_FAILURE_ALERT_' || name, * FROM task_runs WHERE name IS NOT NULL),
hits AS (
  SELECT alert, t, count(DISTINCT run_id) AS failures
  FROM ticks JOIN watched w
    ON w.recorded_at <= t AND w.scheduled_time <= t AND w.scheduled_time >= t - INTERVAL 72 HOUR
  WHERE state = 'FAILED'
  GROUP BY ALL)
SELECT t AS scheduled_time, alert AS name,
       CASE WHEN failures > 0 THEN 'TRIGGERED' ELSE 'CONDITION_FALSE' END AS state, coalesce(failures, 0) AS failures
FROM (SELECT DISTINCT alert FROM watched) CROSS JOIN ticks LEFT JOIN hits USING (alert, t)
ORDER BY t DESC
"""

OUTAGES_SQL = f"""
WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY database_name, schema_name, name
                               ORDER BY scheduled_time NULLS FIRST, run_id) AS place,
         row_number() OVER (PARTITION BY database_name, schema_name, name, state
                            ORDER BY scheduled_time NULLS FIRST, run_id) AS place_in_state
  FROM ({FINAL_STATE_SQL}) WHERE state IN ('FAILED', 'SUCCEEDED')),
series AS (
  SELECT database_name, schema_name, name, min(place) AS first, max(place) AS last
  FROM runs WHERE state = 'FAILED'
  GROUP BY database_name, schema_name, name, place - place_in_state)
SELECT f.run_id AS first_run_id, f.database_name, f.schema_name, f.name, f.scheduled_time AS started_at,
       last - first + 1 AS failed_runs, n.run_id AS recovered_run_id, n.completed_time AS recovered_at
FROM series s
JOIN runs f ON f.place = s.first AND f.name IS NOT DISTINCT FROM s.name
  AND f.schema_name IS NOT DISTINCT FROM s.schema_name AND f.database_name IS NOT DISTINCT FROM s.database_name
LEFT JOIN runs n ON n.place = s.last + 1 AND n.name IS NOT DISTINCT FROM s.name
  AND n.schema_name IS NOT DISTINCT FROM s.schema_name AND n.database_name IS NOT DISTINCT FROM s.database_name
"""

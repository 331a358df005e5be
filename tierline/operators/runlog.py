"""Run-log analytics over scheduled task runs.

A run log has one row per delivery of a run's state: run_id, database_name,
schema_name, name, state, error_code, error_message, scheduled_time,
query_start_time, completed_time and recorded_at.  Runs are logged while
executing and again in their final state, and some rows are delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.text import html_escape, strip_quotes
from tierline.functions.timeutil import instant_of_utc, wallclock_in

RUN_COLUMNS = [
    "run_id", "database_name", "schema_name", "name", "state", "error_code", "error_message",
    "scheduled_time", "query_start_time", "completed_time", "recorded_at",
]
ALERT_NAME = "TASK_FAILURE_ALERT"


def utc_instant(text: str) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' UTC wall-clock text as an instant."""
    return instant_of_utc(F.to_timestamp_ntz(F.lit(text)))


def in_lookback(as_of: Column, hours: int) -> Column:
    """as_of - hours <= scheduled_time <= as_of, both bounds included."""
    lo = F.timestamp_add("HOUR", F.lit(-hours), as_of)
    return (F.col("scheduled_time") >= lo) & (F.col("scheduled_time") <= as_of)


def failed_in_window(runs: DataFrame, as_of: Column, hours: int) -> DataFrame:
    return runs.filter((F.col("state") == "FAILED") & in_lookback(as_of, hours))


def first_delivery_order() -> Column:
    """Greatest wins: earliest recorded_at, then the other columns in turn (NULL lowest)."""
    return F.struct(
        (F.lit(0) - F.unix_micros(F.col("recorded_at"))), "database_name", "schema_name", "name", "error_code",
        "error_message", "scheduled_time", "query_start_time", "completed_time", "state",
    )


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per run: its first delivery among ``rows`` (see ``first_delivery_order``)."""
    return rows.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in RUN_COLUMNS if c != "run_id"]), first_delivery_order()).alias("_r")
    ).select("run_id", "_r.*")


def failure_report(runs: DataFrame, as_of: Column, hours: int, zone: str, account: str | None,
                   keep_schedule: bool = False) -> DataFrame:
    """One row per failed run in the window, start and end shown in ``zone``."""
    one = first_deliveries(failed_in_window(runs, as_of, hours))
    cols = [
        "run_id", "database_name", "schema_name", "name",
        F.col("state").alias("status_message"), "error_code", "error_message",
        wallclock_in(F.col("query_start_time"), zone).alias("query_start_time"),
        wallclock_in(F.col("completed_time"), zone).alias("completed_time"),
        F.lit(account).cast("string").alias("account"),
    ]
    if keep_schedule:
        cols.append("scheduled_time")
    return one.select(*cols)


DIGEST_HEADER = [
    "Database", "Schema", "Task Name", "Status", "Error Code", "Error Message",
    "Query Start Time", "Query Completed Time",
]


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(c), F.lit("")), F.lit("</td>"))


def failure_digest(report: DataFrame, chunks: int | None = None) -> DataFrame:
    """Fold report rows (with scheduled_time) into one HTML table and a count.

    Rows are formatted where they lie, range-partitioned by (scheduled_time,
    run_id) and concatenated per partition in order; only the ordered
    per-partition chunks meet in the final aggregate, which builds the one
    HTML value.
    """
    fmt = "yyyy-MM-dd HH:mm:ss"
    row_html = F.concat(
        F.lit("<tr>"),
        _cell(F.col("database_name")), _cell(F.col("schema_name")), _cell(F.col("name")),
        _cell(strip_quotes(F.col("status_message"))), _cell(F.col("error_code")),
        _cell(strip_quotes(F.col("error_message"))),
        _cell(F.date_format("query_start_time", fmt)), _cell(F.date_format("completed_time", fmt)),
        F.lit("</tr>"),
    )
    n = chunks or report.sparkSession.sparkContext.defaultParallelism
    rows = report.select("scheduled_time", "run_id", row_html.alias("html"))
    ordered = rows.repartitionByRange(n, "scheduled_time", "run_id")
    parts = ordered.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min(F.struct("scheduled_time", "run_id")).alias("first"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("scheduled_time", "run_id", "html"))),
            lambda r: r["html"]), "").alias("chunk"),
        F.count(F.lit(1)).alias("n"),
    )
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in DIGEST_HEADER) + "</tr>"
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "chunk"))),
                                    lambda c: c["chunk"]), "")
    return parts.agg(
        F.concat(F.lit("<table border=\"1\">" + header), F.coalesce(body, F.lit("")),
                 F.lit("</table>")).alias("html"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures"),
    )


def failure_exists(runs: DataFrame, as_of: Column, hours: int) -> DataFrame:
    """One row: as_of and whether any run failed in the window."""
    return failed_in_window(runs, as_of, hours).agg(
        F.coalesce(F.max(F.lit(True)), F.lit(False)).alias("has_failure")
    ).select(as_of.alias("as_of"), "has_failure")


def history_lookup(runs: DataFrame, start: Column, name: str | None = None,
                   pattern: str | None = None) -> DataFrame:
    cond = F.col("scheduled_time") >= start
    if name is not None:
        cond = cond & (F.col("name") == F.lit(name))
    if pattern is not None:
        cond = cond & F.lower(F.col("name")).contains(F.lit(pattern.lower()))
    return runs.filter(cond).select(*RUN_COLUMNS)


def alert_evaluations(spark: SparkSession, runs: DataFrame, start: str, end: str,
                      every_minutes: int = 10, lookback_hours: int = 72, per_task: bool = False) -> DataFrame:
    """The failure alert evaluated at every tick from ``start`` to ``end``, newest first.

    With ``per_task`` there is also one alert for each task name, which watches
    only the runs of that name.

    A failed run counts at tick t when one of its FAILED rows was recorded by t
    and t - lookback <= scheduled_time <= t.  Per run that is one interval of
    ticks, or several if it was logged with several scheduled times.  Each adds
    +1 where it opens and -1 after it closes; a running sum over the tick grid gives the count.  Only one row per tick
    and alert ever meets in a single task.
    """
    step = every_minutes * 60
    t0 = spark.range(1).select(F.unix_seconds(utc_instant(start))).first()[0]
    t1 = spark.range(1).select(F.unix_seconds(utc_instant(end))).first()[0]
    n_ticks = (t1 - t0) // step + 1
    alerts = spark.range(1).select(F.lit(ALERT_NAME).alias("alert"))
    watched = runs.withColumn("alert", F.lit(ALERT_NAME))
    if per_task:
        own = runs.filter("name IS NOT NULL").withColumn("alert", F.concat(F.lit(f"{ALERT_NAME}_"), "name"))
        alerts = alerts.unionByName(own.select("alert").distinct())
        watched = watched.unionByName(own)
    earlier = Window.partitionBy("alert", "run_id").orderBy("k_lo", "k_hi").rowsBetween(Window.unboundedPreceding, -1)
    per_run = (
        watched.filter(F.col("state") == "FAILED")
        .groupBy("alert", "run_id", "scheduled_time")
        .agg(F.min("recorded_at").alias("first_recorded"))
        .select(
            "alert", "run_id",
            (F.unix_micros(F.greatest("first_recorded", "scheduled_time")) / 1_000_000).alias("lo"),
            (F.unix_micros("scheduled_time") / 1_000_000 + lookback_hours * 3600).alias("hi"),
        )
        .select(
            "alert", "run_id",
            F.greatest(F.ceil((F.col("lo") - t0) / step), F.lit(0)).cast("long").alias("k_lo"),
            F.least(F.floor((F.col("hi") - t0) / step), F.lit(n_ticks - 1)).cast("long").alias("k_hi"),
        )
        # Each interval of a run leaves out the ticks that earlier ones cover.
        .withColumn("k_lo", F.greatest("k_lo", F.coalesce(F.max("k_hi").over(earlier) + 1, F.lit(0))))
        .filter(F.col("k_lo") <= F.col("k_hi"))
    )
    deltas = (
        per_run.select("alert", F.explode(F.array(
            F.struct(F.col("k_lo").alias("k"), F.lit(1).alias("d")),
            F.struct((F.col("k_hi") + 1).alias("k"), F.lit(-1).alias("d")),
        )).alias("e"))
        .select("alert", "e.*")
        .groupBy("alert", "k").agg(F.sum("d").alias("d"))
    )
    ticks = alerts.select("alert", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_ticks - 1).cast("long"))).alias("k"))
    grid = ticks.join(deltas, ["alert", "k"], "left")
    running = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(
        Window.partitionBy("alert").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        grid.select("alert", "k", running.cast("long").alias("failures"))
        .select(
            F.timestamp_seconds(F.lit(t0) + F.col("k") * step).alias("scheduled_time"),
            F.col("alert").alias("name"),
            F.when(F.col("failures") > 0, "TRIGGERED").otherwise("CONDITION_FALSE").alias("state"),
            "failures",
        )
        .orderBy(F.desc("scheduled_time"))
    )


def final_state_order() -> Column:
    """Greatest wins: recorded_at, then a final state, then completed_time (NULL lowest).

    Rows still tied are ordered by their remaining columns, so the choice is
    deterministic.
    """
    return F.struct(
        "recorded_at", ~F.col("state").eqNullSafe("EXECUTING"), "completed_time", "database_name", "schema_name",
        "name", "state", "error_code", "error_message", "scheduled_time", "query_start_time",
    )


def final_states(runs: DataFrame) -> DataFrame:
    """One row per run: latest recorded_at; ties go to a final state, then the latest completion."""
    order = final_state_order()
    rest = [c for c in RUN_COLUMNS if c != "run_id"]
    return (
        runs.groupBy("run_id")
        .agg(F.max_by(F.struct(*rest), order).alias("_r"))
        .select("run_id", "_r.*")
    )


def outages(states: DataFrame) -> DataFrame:
    """Unbroken series of failed runs per task, each with the run that ended it.

    ``states`` has one row per run.  A failed run and the success that follows
    it have equally many successes of their task before them.
    """
    task = ["database_name", "schema_name", "name"]
    before = Window.partitionBy(*task).orderBy("scheduled_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    failed, succeeded = F.col("state") == "FAILED", F.col("state") == "SUCCEEDED"
    series = states.filter(failed | succeeded).withColumn("successes", F.count_if(succeeded).over(before))
    return series.groupBy(*task, "successes").agg(
        F.min(F.when(failed, F.struct("scheduled_time", "run_id"))).alias("first"),
        F.count_if(failed).alias("failed_runs"),
        F.max(F.when(succeeded, F.struct("run_id", "completed_time"))).alias("recovery"),
    ).filter("failed_runs > 0").select(
        F.col("first.run_id").alias("first_run_id"), *task, F.col("first.scheduled_time").alias("started_at"), "failed_runs",
        F.col("recovery.run_id").alias("recovered_run_id"), F.col("recovery.completed_time").alias("recovered_at"),
    )


def timely_failures(runs: DataFrame, late_hours: int = 2) -> DataFrame:
    """Failed runs with their UTC hour of scheduled_time, leaving out rows recorded too late."""
    timely = runs.filter(F.col("state") == "FAILED").withColumn("w", F.window("scheduled_time", "1 hour")).filter(
        F.col("recorded_at") <= F.col("w.end") + F.expr(f"INTERVAL {late_hours} HOURS")
    )
    return timely.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name",
                         "run_id").distinct()


def per_hour_and_task(failures: DataFrame) -> DataFrame:
    """Distinct runs of ``timely_failures`` per hour and task."""
    return failures.groupBy("window_start", "window_end", "name").agg(
        F.count_distinct("run_id").alias("failed_runs")).filter("failed_runs > 0")


def hourly_failures(runs: DataFrame, late_hours: int = 2) -> DataFrame:
    """Failed runs per UTC hour of scheduled_time and task, ignoring rows recorded too late."""
    return per_hour_and_task(timely_failures(runs, late_hours))

"""Streaming jobs over the run log: failure alerts, hourly failure counts, run state.

The run log arrives as Parquet files of run-log rows in a folder.  Every job
writes each micro-batch under its batch id with overwrite, so a batch that is
replayed after a restart replaces its own output and nothing is counted or
alerted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.runlog import RUN_COLUMNS, final_states, first_deliveries, per_hour_and_task, timely_failures
from tierline.session import FileSystem
from tierline.sources.tables import VersionedTable

RUN_SCHEMA = (
    "run_id bigint, database_name string, schema_name string, name string, state string, "
    "error_code string, error_message string, scheduled_time timestamp, query_start_time timestamp, "
    "completed_time timestamp, recorded_at timestamp"
)
ALERT_COLUMNS = ["run_id", "name", "database_name", "schema_name", "error_code", "error_message",
                 "scheduled_time", "alerted_at"]
ALERT_SCHEMA = ("run_id bigint, name string, database_name string, schema_name string, error_code string, "
                "error_message string, scheduled_time timestamp, alerted_at timestamp, day string, batch bigint")


def run_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(stream: DataFrame, fn, checkpoint: str, trigger: str, interval: str):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(
        processingTime=interval)
    return writer.start()


def failure_alert_stream(spark: SparkSession, source: str, alerts_root: str, checkpoint: str,
                         lookback_hours: int = 72, trigger: str = "available_now",
                         interval: str = "5 seconds", max_files_per_trigger: int | None = None):
    """Append one alert per failed run, at its first FAILED row recorded within the lookback.

    Per batch the earliest eligible row of each run is kept, runs alerted in
    earlier batches are removed with an anti join, and the rest are written to
    ``alerts_root/day=<day of the alert>/batch=<id>``.  All rows of a run carry the
    same scheduled_time, so it can't have alerted before that: only the alerts
    since the earliest scheduled_time of a batch's failures are read, however
    many there are by then.
    """
    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        eligible = batch.filter(
            (F.col("state") == "FAILED")
            & (F.col("recorded_at") <= F.timestamp_add("HOUR", F.lit(lookback_hours), F.col("scheduled_time")))
        )
        firsts = first_deliveries(eligible).withColumnRenamed("recorded_at", "alerted_at").persist()
        try:
            # A day more, for clocks that differ.
            since = firsts.agg(_day(F.min("scheduled_time") - F.expr("INTERVAL 1 DAY"))).first()[0]
            if since is None:
                return
            earlier = _alerts_since(session, alerts_root, since).filter(F.col("batch") < batch_id)
            new = firsts.join(earlier.select("run_id"), "run_id", "left_anti")
            new.select(*ALERT_COLUMNS, _day(F.col("alerted_at")).alias("day"), F.lit(batch_id).alias("batch")).write.partitionBy(
                "day", "batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(alerts_root)
        finally:
            firsts.unpersist()

    return _start(run_stream(spark, source, max_files_per_trigger), alert_batch, checkpoint, trigger, interval)


def _day(at: Column) -> Column:
    """The UTC day of a moment as text, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")).cast("string")


def _alerts_since(spark: SparkSession, alerts_root: str, day: str) -> DataFrame:
    days = [d for d in FileSystem(spark, alerts_root).list_dirs(alerts_root) if d.startswith("day=") and d >= f"day={day}"]
    if not days:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).option("basePath", alerts_root).parquet(*[f"{alerts_root}/{d}" for d in days])


def failure_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """All alerts written so far."""
    return _alerts_since(spark, alerts_root, "").select(*ALERT_COLUMNS)


FAILURE_SCHEMA = "window_start timestamp, window_end timestamp, name string, run_id bigint, day int"
HOUR_SCHEMA = "window_start timestamp, window_end timestamp, name string, failed_runs bigint"
HOUR_MICROS = 3_600_000_000


def hourly_failure_stream(spark: SparkSession, source: str, output_root: str, checkpoint: str,
                          late_hours: int = 2, trigger: str = "available_now", interval: str = "5 seconds",
                          max_files_per_trigger: int | None = None):
    """Failed runs per UTC hour of scheduled_time and task, each hour written once, when it is final.

    A row counts if it was recorded at most ``late_hours`` after its hour's end.
    Rows arrive in recorded order, so an hour is final once a row recorded later
    than that has arrived.  Every batch adds its failures to
    ``output_root/failures`` and writes the hours that became final with it to
    ``output_root/hours/batch=<id>``.  A batch that is replayed adds the same
    failures again, which changes no count of distinct runs.
    """
    late = late_hours * HOUR_MICROS

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        day = F.floor(F.unix_seconds("window_start") / 86400).cast("int")
        timely_failures(batch, late_hours).withColumn("day", day).write.mode("append").partitionBy("day").parquet(
            f"{output_root}/failures")
        before = _newest_record(session, output_root, batch_id)
        newest = batch.agg(F.unix_micros(F.greatest(F.max("recorded_at"), F.timestamp_micros(F.lit(before)))).alias("at"))
        newest.write.mode("overwrite").parquet(f"{output_root}/newest/batch={batch_id}")
        now = _newest_record(session, output_root, batch_id + 1)
        final = _failures(session, output_root, late, before).filter(F.unix_micros("window_end") + late < F.lit(now))
        per_hour_and_task(final).write.mode("overwrite").parquet(f"{output_root}/hours/batch={batch_id}")

    return _start(run_stream(spark, source, max_files_per_trigger), count_batch, checkpoint, trigger, interval)


def _newest_record(spark: SparkSession, output_root: str, batch_id: int) -> int | None:
    """The latest recorded_at, in microseconds, that the batches before ``batch_id`` have seen."""
    done = [int(d.split("=")[1]) for d in FileSystem(spark, output_root).list_dirs(f"{output_root}/newest")]
    last = max((d for d in done if d < batch_id), default=None)
    return None if last is None else spark.read.schema("at bigint").parquet(f"{output_root}/newest/batch={last}").first()[0]


def _failures(spark: SparkSession, output_root: str, late: int, open_at: int | None) -> DataFrame:
    """Stored failures of the hours that were still open when ``open_at`` was the latest record."""
    rows = spark.read.schema(FAILURE_SCHEMA).parquet(f"{output_root}/failures")
    if open_at is None:
        return rows
    first_day = (open_at - late - HOUR_MICROS) // (24 * HOUR_MICROS)
    return rows.filter((F.col("day") >= first_day) & (F.unix_micros("window_end") + late >= open_at))


def hourly_failure_result(spark: SparkSession, output_root: str, late_hours: int = 2) -> DataFrame:
    """All hours of a stream that has ended: those written as final and those that were still open."""
    newest = _newest_record(spark, output_root, 1 << 62)
    still_open = per_hour_and_task(_failures(spark, output_root, late_hours * HOUR_MICROS, newest))
    columns = ["window_start", "window_end", "name", "failed_runs"]
    if newest is None:
        return still_open.select(columns)
    final = spark.read.schema(HOUR_SCHEMA).parquet(f"{output_root}/hours/*")
    return final.select(columns).unionByName(still_open.select(columns))


def run_state_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                     trigger: str = "available_now", interval: str = "5 seconds",
                     max_files_per_trigger: int | None = None, compact_every: int = 20):
    """Upsert each run's latest state into a run state table.

    Each micro-batch writes the latest row of every run in it under
    ``state_root/changes/batch=<id>``; every ``compact_every`` batches the changes
    are folded into a new published snapshot.  ``run_state_table`` reads the
    snapshot plus later changes and keeps each run's latest row, whatever order
    the rows arrived in.  Work per batch is in proportion to the batch.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        final_states(batch).write.mode("overwrite").parquet(f"{state_root}/changes/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact_run_state(batch.sparkSession, state_root, batch_id)

    return _start(run_stream(spark, source, max_files_per_trigger), upsert, checkpoint, trigger, interval)


def _state_parts(spark: SparkSession, state_root: str, upto: int | None = None):
    snapshots = VersionedTable(spark, f"{state_root}/snapshots")
    snap = snapshots.latest()
    batches = sorted(int(d.split("=")[1]) for d in FileSystem(spark, state_root).list_dirs(
        f"{state_root}/changes") if d.startswith("batch="))
    after = int(snap) if snap is not None else -1
    todo = [b for b in batches if b > after and (upto is None or b <= upto)]
    return snapshots, snap, todo


def run_state_table(spark: SparkSession, state_root: str, upto: int | None = None) -> DataFrame:
    """Current row per run: the latest snapshot upserted with the changes written after it."""
    snapshots, snap, todo = _state_parts(spark, state_root, upto)
    parts = [snapshots.read(snap).select(*RUN_COLUMNS)] if snap is not None else []
    parts += [spark.read.parquet(f"{state_root}/changes/batch={b}").select(*RUN_COLUMNS) for b in todo]
    if not parts:
        return spark.createDataFrame([], RUN_SCHEMA)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return final_states(merged) if len(parts) > 1 else merged


def compact_run_state(spark: SparkSession, state_root: str, upto: int) -> None:
    """Fold changes up to batch ``upto`` into a new snapshot (idempotent for the same ``upto``)."""
    snapshots = VersionedTable(spark, f"{state_root}/snapshots")
    version = f"{upto:012d}"
    if not snapshots.is_published(version):
        snapshots.write(run_state_table(spark, state_root, upto), version)


# Reference SQL (DuckDB): what the streams hold after the whole run log has arrived.

FAILURE_ALERTS_SQL = """
SELECT run_id, name, database_name, schema_name, error_code, error_message, scheduled_time,
       recorded_at AS alerted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY recorded_at, database_name DESC NULLS LAST, schema_name DESC NULLS LAST,
                                       name DESC NULLS LAST, error_code DESC NULLS LAST, error_message DESC NULLS LAST,
                                       scheduled_time DESC NULLS LAST, query_start_time DESC NULLS LAST,
                                       completed_time DESC NULLS LAST) AS rn
  FROM task_runs
  WHERE state = 'FAILED' AND recorded_at <= scheduled_time + INTERVAL 72 HOUR)
WHERE rn = 1
"""

HOURLY_FAILURES_SQL = """
SELECT date_trunc('hour', scheduled_time) AS window_start,
       date_trunc('hour', scheduled_time) + INTERVAL 1 HOUR AS window_end,
       name, count(DISTINCT run_id) AS failed_runs
FROM task_runs
WHERE state = 'FAILED' AND recorded_at <= date_trunc('hour', scheduled_time) + INTERVAL 3 HOUR
GROUP BY ALL
"""

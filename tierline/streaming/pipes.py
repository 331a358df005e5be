"""File pipes: Structured Streaming loads of staged files, once per file.

The streaming file source records every file it has read in its checkpoint,
so a restarted query never loads a file twice and a file with a new name (a
resent extract) loads again.  Each micro-batch is typed and written by
``foreachBatch`` under its batch id with overwrite, so a batch replayed after
a failure replaces its own output instead of duplicating it.

``trigger="available_now"`` gives a refresh-on-request pipe (load what has
arrived, then stop); a processing-time trigger gives a continuously running
pipe.

Names of streamed files must be free of ``*?[]{}``: Spark's file source takes
them for patterns, and may then read other files twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.operators import documents as D
from tierline.functions.timeutil import utc_wallclock
from tierline.operators.staging import rejected_rows, staged_rows, type_lines
from tierline.session import FileSystem
from tierline.sources.stage import CSV_OPTIONS, file_name, qualified


def _watched(spark: SparkSession, root_uri: str, glob: str) -> tuple[str, dict[str, str]]:
    """Path and options of a stream over the files that match ``glob``.

    The last part of the pattern goes to a filter of names, so Spark lists each
    folder once and not every file by itself.
    """
    folder, _, names = f"{root_uri}/{glob}".rpartition("/")
    if re.search(r"[*?\[{]", folder) or FileSystem(spark, folder).exists(folder):
        return folder, {"pathGlobFilter": names}
    return f"{folder}/{names}", {}  # A stream may start before its folder is there only if its path is a pattern.


def _number_lines(batch: DataFrame, fields: list[str], root_uri: str) -> DataFrame:
    """src_file and 1-based src_row for a micro-batch of CSV lines (see sources.stage)."""
    scan = batch.withColumn("_rid", F.monotonically_increasing_id())
    splits = scan.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # One row per input split of the micro-batch, bounded by the files per trigger.
    return scan.join(F.broadcast(splits), ["_path", "_block"]).select(
        *fields,
        file_name("_path", root_uri).alias("src_file"),
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("src_row"),
        F.col("_mtime").alias("landed_at"),
    )


def csv_pipe(spark: SparkSession, stage_root: str, glob: str, entity: Entity, output_root: str,
             checkpoint: str, trigger: str = "available_now", interval: str = "2 seconds",
             max_files_per_trigger: int = 1000):
    """Start a pipe loading new CSV files matching ``glob`` under ``stage_root`` into staging.

    Output: ``output_root/rows/batch=<id>`` (typed lines with audit and lineage
    columns; both edw timestamps record the batch's load time) and
    ``output_root/rejects/batch=<id>``.  Returns the streaming query.
    """
    root_uri = qualified(spark, stage_root)
    schema = ", ".join(f"`{f}` string" for f in entity.field_names)
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS).option("maxFilesPerTrigger", max_files_per_trigger)
    path, names = _watched(spark, root_uri, glob)
    stream = reader.options(**names).csv(path).select(
        *entity.field_names,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    fields = entity.field_names

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _number_lines(batch, fields, root_uri)
        load_ts = utc_wallclock(F.current_timestamp())
        typed = type_lines(lines, entity, load_ts, keep=("landed_at",)).persist()
        try:
            staged_rows(typed).write.mode("overwrite").parquet(f"{output_root}/rows/batch={batch_id}")
            rejected_rows(typed).write.mode("overwrite").parquet(f"{output_root}/rejects/batch={batch_id}")
        finally:
            typed.unpersist()

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(
        processingTime=interval)
    return writer.start()


def json_pipe(spark: SparkSession, stage_root: str, glob: str, output_root: str, checkpoint: str,
              trigger: str = "available_now", interval: str = "2 seconds"):
    """Start a pipe loading new JSON files into the semi-structured table, once each.

    Output: ``output_root/documents/batch=<id>`` (file_name, element_index,
    json_data) and ``output_root/rejects/batch=<id>`` (files that do not parse).
    """
    root_uri = qualified(spark, stage_root)
    path, names = _watched(spark, root_uri, glob)
    stream = spark.readStream.options(**names).text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_path"), F.col("value").alias("body"),
    ).select(
        file_name("_path", root_uri).alias("file_name"),
        "body",
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_bodies(batch).persist()
        try:
            D.elements(parsed).write.mode("overwrite").parquet(f"{output_root}/documents/batch={batch_id}")
            D.unparsable(parsed).write.mode("overwrite").parquet(f"{output_root}/rejects/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(
        processingTime=interval)
    return writer.start()

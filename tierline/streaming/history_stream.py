"""Streaming type-2 history: merge each micro-batch of staged lines into a stored history.

The stream reads new Parquet files of a staging table.  A batch writes the
versions that it closes and the buckets of open versions that it changes, not the
whole history.  Late lines correct the keys that they touch, so the history is the
same in whatever order files arrive.  The history remembers the last batch it
holds, so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.functions.text import extract_date_of
from tierline.sources.history_store import HistoryStore


def staging_schema(entity: Entity) -> str:
    types = ", ".join(f"`{f.name}` {f.spark_type}" for f in entity.fields)
    return (types + ", md5_hash string, edw_updated_by string, edw_create_timestamp timestamp_ntz, "
            "edw_update_timestamp timestamp_ntz, src_file string, src_row bigint, landed_at timestamp")


def history_stream(spark: SparkSession, staging_glob: str, history_root: str, checkpoint: str,
                   entity: Entity, change: str = "any", trigger: str = "available_now",
                   interval: str = "5 seconds", buckets: int = 8):
    """Keep the ``HistoryStore`` at ``history_root`` current; ``buckets`` is fixed by its first batch."""
    schema = staging_schema(entity)
    stream = spark.readStream.schema(schema).parquet(staging_glob)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = batch.persist()
        try:
            days = lines.select(extract_date_of(F.col("src_file")).alias("day"))
            now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            HistoryStore(session, history_root, entity, buckets).merge_lines(
                lines, session.read.schema(schema).parquet(staging_glob), days, batch_id + 1, now, change)
        finally:
            lines.unpersist()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(
        processingTime=interval)
    return writer.start()

"""Loads of single large export files, each read by many tasks at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.entities import DOCUMENTS
from tierline.sources.records import json_elements
from tierline.sources.stage import StagingArea, file_name, file_paths, list_stage, qualified
from tierline.sources.tables import PublishedState

PAGE_SCHEMA = "page_id bigint, url string, html string"


def load_document_export(spark: SparkSession, stage_root: str, area_root: str, load_ts: str) -> DataFrame:
    """Append the documents of new CSV files to their staging table; returns it with each record's place in its file."""
    area = StagingArea(spark, area_root, DOCUMENTS)
    area.load(stage_root, list_stage(spark, stage_root, checksum=False), load_ts, split_files=True)
    return area.rows().select(*DOCUMENTS.field_names, F.col("src_row").alias("file_row_seq"))


def load_json_arrays(spark: SparkSession, stage_root: str, names: list[str], table_root: str, schema: str) -> DataFrame:
    """Append the objects of the named files, which hold one JSON array each, to a staging table; returns the table.

    Every object becomes a row of ``schema`` with its file and its 0-based place in
    the array.  If an object isn't valid JSON, or a file ends before its array does,
    the load fails and the table stays as it was.
    """
    states = PublishedState(spark, table_root.rstrip("/"))
    run = states.latest({"run": 0})["run"] + 1
    folder = f"{table_root.rstrip('/')}/rows"
    is_object = F.col("text").startswith("{")
    json_elements(spark, file_paths(spark, stage_root, names)).select(
        file_name("_path", qualified(spark, stage_root)).alias("src_file"),
        F.col("record").alias("element_index"),
        F.when(is_object, F.from_json("text", schema, {"mode": "FAILFAST"})).alias("element"),
        F.when(~is_object, F.col("text")).alias("rest"),
        F.when(is_object, "element").otherwise("end").alias("part"),
    ).write.partitionBy("part").mode("overwrite").parquet(f"{folder}/run={run}")
    stored = spark.read.schema(
        f"src_file string, element_index bigint, element struct<{schema}>, rest string, run int, part string").parquet(folder)
    whole = {r.src_file for r in stored.where((F.col("run") == run) & (F.col("part") == "end") & (F.col("rest") == "]")).select("src_file").collect()}
    broken = sorted(set(names) - whole)
    if broken:
        raise ValueError(f"not a whole JSON array of objects: {', '.join(broken)}")
    states.publish({"run": run})
    return stored.where((F.col("run") <= run) & (F.col("part") == "element")).select("src_file", "element_index", "element.*")


# Reference SQL (DuckDB): the loads give back the rows that were exported in key order.
DOCUMENT_EXPORT_SQL = """
SELECT doc_id, text, lang, source, n_chars, row_number() OVER (ORDER BY doc_id) AS file_row_seq FROM documents
"""

PAGE_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY page_id) - 1 AS element_index, page_id, url, html FROM pages
"""

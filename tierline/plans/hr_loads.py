"""Load jobs: staged HR extract files into staging areas, with every load mode.

Each job takes the stage root (the folder holding ``stage/hr/<entity>/...``)
and the root of the staging area it writes, so it runs unchanged on any file
system Spark can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.entities import ALL_ENTITIES, Entity
from tierline.sources.stage import (
    StagingArea, first_error, list_stage, read_csv_lines, select_files,
)
from tierline.operators.staging import type_lines

STAGING_COLUMNS = ["md5_hash", "edw_updated_by", "edw_create_timestamp", "edw_update_timestamp",
                   "src_file", "src_row"]


def entity_prefix(entity: Entity) -> str:
    return f"stage/hr/{entity.name}/"


def staging_columns(entity: Entity) -> list[str]:
    return [*entity.field_names, *STAGING_COLUMNS]


def staging_load(spark: SparkSession, stage_root: str, area_root: str, entity: Entity, load_ts: str,
                 force: bool = False, on_error: str = "continue", prefix: str | None = None,
                 pattern: str | None = None, visible_at: str | None = None,
                 csv_options: dict | None = None, header_lines: int = 1) -> StagingArea:
    """Load the entity's staged files not loaded before; returns the staging area."""
    area = StagingArea(spark, area_root, entity)
    listing = list_stage(spark, stage_root, checksum=False)
    candidates = select_files(listing, prefix=prefix or entity_prefix(entity), pattern=pattern,
                              visible_at=visible_at)
    area.load(stage_root, candidates, load_ts, force=force, on_error=on_error, csv_options=csv_options,
              header_lines=header_lines)
    return area


def staged_table(area: StagingArea) -> DataFrame:
    return area.rows().select(*staging_columns(area.entity))


def staged_text(area: StagingArea, stage_root: str, csv_options: dict | None = None,
                header_lines: int = 1) -> DataFrame:
    """The lines of a staging area as their files give them: feed, src_file, src_row and the fields' raw text."""
    names = [r.file for r in area.ledger().select("file").distinct().collect()]
    raw = read_csv_lines(area.spark, stage_root, names, area.entity.field_names, csv_options, header_lines=header_lines)
    return raw.join(area.rows().select("src_file", "src_row"), ["src_file", "src_row"], "left_semi").select(
        F.lit(area.entity.feed).alias("feed"), "src_file", "src_row", F.array(*area.entity.field_names).alias("fields"))


def load_all_entities(spark: SparkSession, stage_root: str, area_root: str, load_ts: str) -> dict:
    """Load every entity's pending files; one staging area per entity under ``area_root``."""
    return {e.name: staging_load(spark, stage_root, f"{area_root}/{e.staging_table}", e, load_ts)
            for e in ALL_ENTITIES}


def abort_on_error_load(spark: SparkSession, stage_root: str, area_root: str, entity: Entity,
                        load_ts: str) -> DataFrame:
    """Load all files in one statement that stops at the first bad value.

    Returns one row: status, rows_loaded and the first failing file, line and column.
    """
    area = StagingArea(spark, area_root, entity)
    candidates = select_files(list_stage(spark, stage_root, checksum=False), prefix=entity_prefix(entity))
    result = area.load(stage_root, candidates, load_ts, on_error="abort")
    if result.status == "LOAD_FAILED":
        return result.report
    loaded = area.rows().filter(F.col("load_id") == result.load_id)
    return loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.lit("LOADED").alias("status"), "rows_loaded",
        F.lit(None).cast("string").alias("first_error_file"),
        F.lit(None).cast("bigint").alias("first_error_line"),
        F.lit(None).cast("string").alias("first_error_column"),
    )


def load_report(spark: SparkSession, stage_root: str, area_root: str, entity: Entity,
                load_ts: str) -> DataFrame:
    """Per-file result of one load in continue mode."""
    area = StagingArea(spark, area_root, entity)
    candidates = select_files(list_stage(spark, stage_root, checksum=False), prefix=entity_prefix(entity))
    return area.load(stage_root, candidates, load_ts, on_error="continue").report


def first_failing_line(spark: SparkSession, stage_root: str, entity: Entity, names: list[str]) -> DataFrame:
    raw = read_csv_lines(spark, stage_root, names, entity.field_names)
    return first_error(type_lines(raw, entity, "1970-01-01 00:00:00"))

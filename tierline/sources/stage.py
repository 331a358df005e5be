"""Staged files: listing, selection, CSV reading with lineage, and loads with a ledger.

A *stage* is a folder of extract files; a file's name is its path relative to
the stage root.  Loads read CSV files into raw text lines tagged with
``src_file`` and ``src_row`` (1-based line number after the header), type them
with ``tierline.operators.staging`` and append them to a staging area.

Row numbers come from the scan itself: every input split is read by one task,
so ``monotonically_increasing_id`` numbers a split's lines consecutively.  A
small table of per-split counts gives each split its offset within its file,
so numbering lines costs no shuffle of the data and works for split plain
files as well as unsplittable gzip files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.entities import Entity
from tierline.functions.text import extract_date_of
from tierline.functions.timeutil import instant_of_utc
from tierline.operators.joins import broadcast_if_small
from tierline.operators.staging import type_lines
from tierline.session import FileSystem
from tierline.sources.records import csv_records
from tierline.sources.tables import no_rows

# An empty field is NULL and a quoted empty field is empty text.  Spark tells them
# apart only if the text that stands for NULL is not itself empty.
NULL_FIELD = "\u0001NULL\u0001"

# With multiLine a quoted field may hold line breaks, and a file is read by one
# task.  Loads of large plain files pass split_files=True, or multiLine=false if no
# field holds line breaks.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_FIELD,
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports file paths."""
    fs = FileSystem(spark, path)
    p = fs._p(path)
    return str(fs._fs.makeQualified(p).toString()).rstrip("/")


def _relative(path: Column, root_uri: str) -> Column:
    prefix = root_uri + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def file_name(uri: str, root_uri: str) -> Column:
    """A file's name below the stage root, from a column like ``_metadata.file_path``.

    Spark gives such paths percent-encoded, with a plus sign left as it is.
    """
    return _relative(F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B"))), root_uri)


def file_paths(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """Paths of named files for a reader, which would take ``*?[]{}`` for patterns."""
    root_uri = qualified(spark, root)
    return [f"{root_uri}/" + re.sub(r"([*?\[\]{}\\])", r"\\\1", n) for n in names]


def list_stage(spark: SparkSession, root: str, checksum: bool = True) -> DataFrame:
    """One row per file under ``root``: name (relative path), size, md5, last_modified.

    The checksum reads each file's bytes on an executor; without it only file
    metadata is read, and files without any bytes, which give a load no lines,
    are left out.
    """
    root_uri = qualified(spark, root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    if checksum:
        files = files.unionByName(_empty_files(files))
    cols = [
        _relative(F.col("path"), root_uri).alias("name"),
        F.col("length").alias("size"),
    ]
    if checksum:
        cols.append(F.md5(F.col("content")).alias("md5"))
    else:
        cols.append(F.lit(None).cast("string").alias("md5"))
    cols.append(F.col("modificationTime").alias("last_modified"))
    return files.select(*cols)


def _empty_files(files: DataFrame) -> DataFrame:
    """The files without bytes among those a binary scan lists but skips."""
    spark = files.sparkSession
    listed = {unquote(uri): uri for uri in files.inputFiles()}
    with_bytes = {r.path for r in files.select("path").collect()}
    rows = []
    for path in sorted(p for p in listed if p not in with_bytes and p.replace("file:///", "file:/", 1) not in with_bytes):
        fs = FileSystem(spark, path)
        rows.append((path.replace("file:///", "file:/", 1), fs._fs.getFileStatus(fs._p(path)).getModificationTime()))
    return spark.createDataFrame(rows, "path string, ms long").select(
        "path", F.timestamp_millis("ms").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content"))


def select_files(listing: DataFrame, prefix: str | None = None, pattern: str | None = None,
                 names: list[str] | None = None, visible_at: str | None = None) -> DataFrame:
    """Files chosen by path prefix, a regular expression matching the whole name, a list, or arrival.

    ``visible_at`` ('YYYY-MM-DD HH:MM:SS', UTC) keeps files modified by then.
    """
    out = listing
    if prefix:
        out = out.filter(F.col("name").startswith(prefix))
    if pattern:
        out = out.filter(F.col("name").rlike(f"^(?:{pattern})$"))
    if names is not None:
        out = out.filter(F.col("name").isin(list(names)))
    if visible_at is not None:
        out = out.filter(F.col("last_modified") <= instant_of_utc(F.to_timestamp_ntz(F.lit(visible_at))))
    return out


def scan_csv(spark: SparkSession, root: str, names: list[str], fields: list[str],
             options: dict | None = None) -> DataFrame:
    """The raw scan of the named CSV files, each line tagged with its split and a scan id.

    ``options`` replace those of ``CSV_OPTIONS``; quotes in a field are doubled
    unless they name another escape.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    given = options or {}
    opts = {**CSV_OPTIONS, "escape": given.get("quote", CSV_OPTIONS["escape"]), **given}
    return (
        spark.read.schema(schema).options(**opts).csv(file_paths(spark, root, names))
        .select(
            *fields,
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_modification_time").alias("file_mtime"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    )


SPLIT_ROWS_BROADCAST = 1_000_000


def split_bound(spark: SparkSession, sizes: list[int]) -> int:
    """An upper bound on the input splits Spark makes of files with these sizes.

    A split is never smaller than min(maxPartitionBytes, openCostInBytes), so a
    file yields at most ceil(size / that) splits (one if it is compressed).
    """
    smallest = min(_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m")),
                   _bytes(spark.conf.get("spark.sql.files.openCostInBytes", "4m")))
    return sum(max(1, -(-int(n) // max(smallest, 1))) for n in sizes)


def _bytes(text: str) -> int:
    """A Spark byte-size setting ('134217728b', '128m', '4194304') in bytes."""
    t = text.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30,
             "t": 1 << 40, "tb": 1 << 40}
    for suffix in sorted(units, key=len, reverse=True):
        if t.endswith(suffix) and t[: -len(suffix)].strip().isdigit():
            return int(t[: -len(suffix)]) * units[suffix]
    return int(t)


def number_lines(scan: DataFrame, root_uri: str, fields: list[str], max_splits: int | None = None) -> DataFrame:
    """Lines of a ``scan_csv`` scan with src_file (relative) and 1-based src_row.

    ``max_splits`` is a known bound on the number of input splits; when it is
    small the split table is broadcast without counting it first.
    """
    splits = scan.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # One row per input split: bounded by input bytes / split size.
    if max_splits is not None and max_splits <= SPLIT_ROWS_BROADCAST:
        small = F.broadcast(splits)
    else:
        small = broadcast_if_small(splits, max_rows=SPLIT_ROWS_BROADCAST)
    lines = scan.join(small, ["_path", "_block"])
    return lines.select(
        *fields,
        file_name("_path", root_uri).alias("src_file"),
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("src_row"),
        "file_size",
        "file_mtime",
    )


def split_csv_lines(spark: SparkSession, root: str, names: list[str], fields: list[str], options: dict) -> DataFrame:
    """All lines of the named CSV files, header lines too, read in as many tasks as the files have splits.

    Quoted fields may hold line breaks.  Quotes in a field must be doubled.
    """
    quote = options.get("quote", CSV_OPTIONS["quote"])
    if options.get("escape", quote) != quote:
        raise ValueError("files are only split if quotes in a field are doubled")
    parsing = {**CSV_OPTIONS, **options, "escape": quote, "header": "false", "lineSep": "\n"}
    schema = ", ".join(f"`{f}` string" for f in fields)
    return csv_records(spark, file_paths(spark, root, names), quote).select(
        F.from_csv("text", F.lit(schema), parsing).alias("_line"),
        file_name("_path", qualified(spark, root)).alias("src_file"),
        (F.col("record") + 1).alias("src_row"), "file_size", "file_mtime",
    ).select("_line.*", "src_file", "src_row", "file_size", "file_mtime")


def read_csv_lines(spark: SparkSession, root: str, names: list[str], fields: list[str],
                   options: dict | None = None, sizes: list[int] | None = None, header_lines: int = 1,
                   split_files: bool = False) -> DataFrame:
    """Raw text lines of the named CSV files with src_file, src_row, size and mtime.

    ``header_lines`` lines at the top of each file are left out and not counted.
    ``sizes`` (bytes per file, when known from a listing) bound the number of
    splits without an extra pass over the files.  ``split_files`` reads a large
    plain file in several tasks; that takes a second pass and a shuffle.
    """
    if not names:
        schema = ", ".join(f"`{f}` string" for f in fields)
        return spark.createDataFrame([], schema + ", src_file string, src_row bigint, "
                                     "file_size bigint, file_mtime timestamp")
    if split_files:
        lines = split_csv_lines(spark, root, names, fields, options or {})
    else:
        bound = split_bound(spark, sizes) if sizes is not None else None
        options = {**(options or {}), "header": str(header_lines == 1).lower()}
        lines = number_lines(scan_csv(spark, root, names, fields, options), qualified(spark, root), fields, bound)
    if header_lines > 1 or (split_files and header_lines):
        lines = lines.filter(F.col("src_row") > header_lines).withColumn("src_row", F.col("src_row") - header_lines)
    return lines


@dataclass
class LoadResult:
    load_id: int
    files: list[str]
    report: DataFrame | None
    status: str = "LOADED"
    skipped: DataFrame | None = None


class StagingArea:
    """A staging table, its set-aside lines and its load ledger, kept together.

    Layout under ``root``: ``g<generation>/lines`` partitioned by ``load_id`` and
    ``line_status`` ('typed', 'rejected', or 'skipped_file' for all lines of a
    file a skip-file load set aside), and ``g<generation>/ledger`` partitioned
    by ``load_id``.  A load writes all its lines in one pass under its load
    number and the ledger last, so a retried load overwrites its own partition.
    Truncating starts a new generation: table and ledger empty together, by
    creating one marker folder, and nothing is deleted.  Withdrawn files are
    listed in ``g<generation>/withdrawn`` with the last load they were part of;
    table and ledger leave them out, and a later load may take them again.
    """

    GENERATIONS = "_generations"

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entity = entity
        self.fs = FileSystem(spark, self.root)

    @property
    def generation(self) -> int:
        marks = [int(d) for d in self.fs.list_dirs(f"{self.root}/{self.GENERATIONS}") if d.isdigit()]
        return max(marks, default=1)

    def _dir(self, part: str) -> str:
        return f"{self.root}/g{self.generation:06d}/{part}"

    def truncate(self) -> None:
        """Empty the table and its ledger together by starting a new generation."""
        self.fs.mkdirs(f"{self.root}/{self.GENERATIONS}/{self.generation + 1:06d}")

    def _load_ids(self, part: str) -> list[int]:
        return [int(d.split("=", 1)[1]) for d in self.fs.list_dirs(self._dir(part)) if d.startswith("load_id=")]

    def _read(self, part: str, schema: str, name: str, kept: bool = True) -> DataFrame:
        """A table of the area, read with its known schema (no inference pass).

        ``name`` is its column of file names; rows of withdrawn files are left out, or with ``kept=False`` all others.
        """
        if not self._load_ids(part):
            return no_rows(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(self._dir(part))
        if not self.fs.exists(self._dir("withdrawn")):
            return rows if kept else rows.limit(0)
        gone = self.spark.read.schema("gone string, day string, until int").parquet(self._dir("withdrawn"))
        return rows.join(gone, (rows[name] == gone["gone"]) & (rows["load_id"] <= gone["until"]), "left_anti" if kept else "left_semi")

    def withdraw(self, day: str) -> DataFrame:
        """Take the files of an extract date out of table and ledger; returns their typed lines, also if repeated."""
        of_day = lambda name: extract_date_of(F.col(name)) == F.lit(day).cast("date")
        files = self.ledger().where(of_day("file")).select(F.col("file").alias("gone")).distinct().checkpoint()
        if not files.isEmpty():
            files.write.mode("overwrite").parquet(f"{self._dir('withdrawn')}/day={day}/until={self.next_load_id() - 1}")
        return self.lines(kept=False).where(of_day("src_file") & (F.col("line_status") == "typed"))

    def _typed_schema(self) -> str:
        types = ", ".join(f"`{f.name}` {f.spark_type}" for f in self.entity.fields)
        return types + (", md5_hash string, edw_updated_by string, edw_create_timestamp timestamp_ntz, "
                        "edw_update_timestamp timestamp_ntz, src_file string, src_row bigint, "
                        "landed_at timestamp")

    def lines(self, kept: bool = True) -> DataFrame:
        """Every loaded line: typed columns, fail_column, fail_rule, load_id and line_status."""
        return self._read("lines", self._typed_schema() + ", fail_column string, fail_rule string, "
                          "load_id int, line_status string", "src_file", kept)

    def rows(self) -> DataFrame:
        """The staging table: typed lines with audit and lineage columns, landed_at and load_id.

        ``landed_at`` is the staged file's modification time.
        """
        return self.lines().filter(F.col("line_status") == "typed").drop(
            "fail_column", "fail_rule", "line_status")

    def rejects(self) -> DataFrame:
        """Lines set aside: file, line, first failing column and rule."""
        return self.lines().filter(F.col("fail_column").isNotNull()).select(
            "src_file", "src_row", F.col("fail_column").alias("column_name"),
            F.col("fail_rule").alias("rule"), "load_id")

    def ledger(self) -> DataFrame:
        return self._read("ledger", "file string, size bigint, mtime timestamp, loaded_at timestamp_ntz, "
                          "load_id int", "file")

    def skipped_files(self) -> DataFrame:
        """Files a 'skip_file' load set aside whole because a line failed typing."""
        return self.lines().filter(F.col("line_status") == "skipped_file").select("src_file", "load_id").distinct()

    def next_load_id(self) -> int:
        return max(self._load_ids("ledger"), default=0) + 1

    def pending(self, candidates: DataFrame, force: bool = False) -> DataFrame:
        """Candidate files not yet in the ledger (same name, size and modification time)."""
        if force:
            return candidates
        seen = self.ledger().select(
            F.col("file").alias("name"), F.col("size"), F.col("mtime").alias("last_modified")
        )
        return candidates.join(seen, ["name", "size", "last_modified"], "left_anti")

    def load(self, stage_root: str, candidates: DataFrame, load_ts, force: bool = False,
             on_error: str = "continue", csv_options: dict | None = None, header_lines: int = 1,
             split_files: bool = False) -> LoadResult:
        """Load candidate files once.

        ``csv_options`` (Spark's names, such as sep or quote) and ``header_lines``
        describe files in another format than ``CSV_OPTIONS`` with one header line.
        ``split_files`` reads large plain files in parallel.
        on_error: 'continue' sets failing lines aside; 'skip_file' sets whole files
        with any failing line aside; 'abort' appends nothing when any line fails.
        """
        if on_error not in ("continue", "skip_file", "abort"):
            raise ValueError("on_error must be 'continue', 'skip_file' or 'abort'")
        todo = self.pending(candidates, force).select("name", "size", "last_modified")
        listed = todo.collect()
        names = [r.name for r in listed]
        load_id = self.next_load_id()
        if not names:
            return LoadResult(load_id, [], None, "NOTHING_TO_LOAD")
        raw = read_csv_lines(self.spark, stage_root, names, self.entity.field_names, csv_options,
                             sizes=[r.size for r in listed], header_lines=header_lines, split_files=split_files)
        typed = type_lines(raw, self.entity, load_ts, keep=("file_mtime",)).withColumnRenamed(
            "file_mtime", "landed_at")
        failing = F.col("_failure").isNotNull()
        status = F.when(failing, F.lit("rejected"))
        if on_error == "abort":
            first = first_error(typed)
            if first.count() > 0:
                return LoadResult(load_id, names, first, "LOAD_FAILED")
        elif on_error == "skip_file":
            bad = typed.filter(failing).select("src_file", F.lit(True).alias("_bad_file")).distinct()
            typed = typed.join(bad, "src_file", "left")
            status = F.when(F.col("_bad_file"), F.lit("skipped_file"))
        part = f"{self._dir('lines')}/load_id={load_id}"
        typed.select(
            *[c for c in typed.columns if c not in ("_failure", "_bad_file")],
            F.col("_failure.column").alias("fail_column"),
            F.col("_failure.rule").alias("fail_rule"),
            status.otherwise(F.lit("typed")).alias("line_status"),
        ).write.partitionBy("line_status").mode("overwrite").parquet(part)
        todo.select(
            F.col("name").alias("file"), "size", F.col("last_modified").alias("mtime"),
            (load_ts if not isinstance(load_ts, str) else F.to_timestamp_ntz(F.lit(load_ts)))
            .alias("loaded_at"),
        ).write.mode("overwrite").parquet(f"{self._dir('ledger')}/load_id={load_id}")
        written = self.spark.read.schema(self._typed_schema() + ", fail_column string, fail_rule string, "
                                          "line_status string").parquet(part).withColumn(
            "_failure", F.when(F.col("fail_column").isNotNull(),
                               F.struct(F.col("fail_column").alias("column"), F.col("fail_rule").alias("rule"))))
        skipped = self.skipped_files().filter(F.col("load_id") == load_id) if on_error == "skip_file" else None
        return LoadResult(load_id, names, file_report(written, todo), "LOADED", skipped)


def file_report(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Per-file load result of written lines: a line counts as loaded if its status is 'typed'."""
    failing = F.col("_failure").isNotNull()
    per_file = typed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(F.col("line_status") == "typed").alias("rows_loaded"),
        F.count_if(failing).alias("errors_seen"),
        F.min_by(F.struct("src_row", "_failure"), F.when(failing, F.col("src_row"))).alias("_first"),
    )
    out = files.select(F.col("name").alias("src_file")).join(per_file, "src_file", "left")
    parsed = F.coalesce(F.col("rows_parsed"), F.lit(0))
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0))
    errors = F.coalesce(F.col("errors_seen"), F.lit(0))
    has_err = errors > 0
    return out.select(
        F.col("src_file").alias("file"),
        F.when(errors == 0, "LOADED").when(loaded == 0, "LOAD_FAILED").otherwise("PARTIALLY_LOADED")
        .alias("status"),
        parsed.alias("rows_parsed"),
        loaded.alias("rows_loaded"),
        parsed.alias("error_limit"),
        errors.alias("errors_seen"),
        F.when(has_err, F.format_string(
            "Value in column %s breaks the %s rule", F.col("_first._failure.column"),
            F.col("_first._failure.rule"))).alias("first_error"),
        F.when(has_err, F.col("_first.src_row")).alias("first_error_line"),
        F.lit(None).cast("bigint").alias("first_error_character"),
        F.when(has_err, F.col("_first._failure.column")).alias("first_error_column_name"),
    )


def first_error(typed: DataFrame) -> DataFrame:
    """The first failing line by (src_file, src_row), as a one-row abort report (empty if none)."""
    failing = typed.filter(F.col("_failure").isNotNull())
    return failing.agg(
        F.min(F.struct("src_file", "src_row", F.col("_failure.column").alias("column"))).alias("_f"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0).select(
        F.lit("LOAD_FAILED").alias("status"),
        F.lit(0).cast("bigint").alias("rows_loaded"),
        F.col("_f.src_file").alias("first_error_file"),
        F.col("_f.src_row").alias("first_error_line"),
        F.col("_f.column").alias("first_error_column"),
    )

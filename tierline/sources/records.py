"""Records of large text files, read in parallel although a record may hold line breaks.

A plain file is read in splits, and each split as pieces that end at one character:
CSV lines at line feeds, JSON at closing braces.  Whether such a character ends a
record depends on everything before it: on open quotes and, for JSON, on open
braces.  So the file is read twice.  The first pass sums up every split for both
cases, starting within quotes or not.  Adding up these few rows in file order gives
the true state at the start of each split.  The second pass numbers the records from
there and brings the pieces of each together.

Only small numbers go to Python; the text stays in Spark.  No task holds more than a
batch of pieces and single records, however large the file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPLIT = ["_path", "_block"]
MARKS = ["_quotes", "_outside", "_inside", "_full"]
SUMMARY = "_path string, _block bigint, _quoted int, _flips int, _rise bigint, _ends map<bigint,bigint>"


def _pieces(spark: SparkSession, paths: list[str], end: str) -> DataFrame:
    return spark.read.option("lineSep", end).text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _walk(marks: list[np.ndarray], quoted: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """After each piece: within quotes or not, the depth of braces, and whether a record can end there."""
    quotes, outside, inside, full = marks
    after = (quoted + np.cumsum(quotes)) % 2
    before = np.concatenate(([quoted], after[:-1]))
    return after, depth + np.cumsum(np.where(before == 1, inside, outside)), (after == 0) & (full == 1)


def _runs(split: np.ndarray) -> list[slice]:
    """The stretches of a batch that belong to one split each."""
    edges = [0, *(np.flatnonzero(np.diff(split)) + 1).tolist(), len(split)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def _summaries(batches):
    """Per split and starting case: change of quotes and depth, and possible record ends by relative depth."""
    import pyarrow as pa

    names = [part.split()[0] for part in SUMMARY.split(", ")]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.map_(pa.int64(), pa.int64())]
    schema = pa.schema(list(zip(names, types)))

    def rows(key, cases):
        columns = zip(*[(*key, start, (after + start) % 2, depth, list(ends.items()))
                        for start, (after, depth, ends) in enumerate(cases)])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema=schema)

    current, cases = None, []
    for batch in batches:
        split = batch.column("_split").to_numpy()
        marks = [batch.column(m).to_numpy() for m in MARKS]
        for run in _runs(split):
            key = (batch.column("_path")[run.start].as_py(), batch.column("_block")[run.start].as_py())
            if key != current:
                if current:
                    yield rows(current, cases)
                current, cases = key, [(0, 0, Counter()), (1, 0, Counter())]
            for start, (quoted, depth, ends) in enumerate(cases):
                after, depths, can_end = _walk([m[run] for m in marks], quoted, depth)
                levels, counts = np.unique(depths[can_end], return_counts=True)
                ends.update(dict(zip(levels.tolist(), counts.tolist())))
                cases[start] = (int(after[-1]), int(depths[-1]), ends)
    if current:
        yield rows(current, cases)


def _split_starts(marked: DataFrame) -> DataFrame:
    """For every split: within quotes or not, the depth, and the records ended before it."""
    cases = marked.select(*SPLIT, "_split", *MARKS).mapInArrow(_summaries, SUMMARY)
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("bigint")
    # A split flips the state of quotes or not, whichever state it starts in.
    flips = cases.where("_quoted = 0").select(*SPLIT, (sum_before("_flips") % 2).cast("int").alias("_quoted"))
    true_case = cases.join(flips, [*SPLIT, "_quoted"]).withColumn("_depth", sum_before("_rise"))
    ends = F.coalesce(F.try_element_at("_ends", -F.col("_depth")), F.lit(0))
    return true_case.withColumn("_here", ends).select(*SPLIT, "_quoted", "_depth", sum_before("_here").alias("_before"))


@F.pandas_udf(LongType())
def _record_number(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    """The 0-based record that each piece belongs to, for pieces in file order within their split."""
    current, quoted, depth, ended = None, 0, 0, 0
    for series in batches:
        split, *marks, quoted_at, depth_at, before = [s.to_numpy() for s in series]
        out = np.empty(len(split), np.int64)
        for run in _runs(split):
            if split[run.start] != current:
                current, quoted, depth, ended = (int(a[run.start]) for a in (split, quoted_at, depth_at, before))
            after, depths, can_end = _walk([m[run] for m in marks], quoted, depth)
            ends = can_end & (depths == 0)
            total = ended + np.cumsum(ends)
            out[run] = total - ends
            quoted, depth, ended = int(after[-1]), int(depths[-1]), int(total[-1])
        yield pd.Series(out)


def _records(pieces: DataFrame, end: str) -> DataFrame:
    """(_path, file_size, file_mtime, record, text) from pieces with their marks.

    The table of split starts has one row of a few numbers per input split, so
    it is broadcast: about 10 MB for 10 TB of files.
    """
    marked = pieces.withColumn("_split", F.xxhash64(*SPLIT))
    numbered = marked.join(F.broadcast(_split_starts(marked)), SPLIT).withColumn(
        "record", _record_number.asNondeterministic()("_split", *MARKS, "_quoted", "_depth", "_before"))
    parts = F.array_sort(F.collect_list(F.struct("_block", "_rid", "value")))
    return numbered.groupBy("_path", "file_size", "file_mtime", "record").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), end).alias("text"))


def csv_records(spark: SparkSession, paths: list[str], quote: str = '"') -> DataFrame:
    """The records of CSV files as text, numbered from 0 within their file; header lines count.

    Quotes within a quoted field are doubled.  Blank lines between records are left
    out, and a record's own line end, with or without a carriage return, is removed.
    """
    lines = _pieces(spark, paths, "\n")
    blank = F.col("value").isin("", "\r")
    marked = lines.select("*", _count(F.col("value"), quote).alias("_quotes"), F.lit(0).alias("_outside"),
                          F.lit(0).alias("_inside"), F.when(blank, 0).otherwise(1).alias("_full"))
    text = F.regexp_replace(F.regexp_replace("text", r"\A[\r\n]+", ""), r"\r\z", "")
    return _records(marked, "\n").withColumn("text", text).where("text <> ''")


def json_elements(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The objects of files that hold one JSON array each, as text, numbered from 0 within their file.

    After its last object a file gives one more record, with what follows it: ``]``
    for a whole file.
    """
    pieces = _pieces(spark, paths, "}")
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    opened = lambda text: _count(F.regexp_replace(text, r'"[^"]*+"?+', ""), "{")
    quotes = _count(plain, '"')
    # The brace that ends a piece closes an object unless it stands within quotes.
    marked = pieces.select(
        "*", quotes.alias("_quotes"), (opened(plain) - (1 - quotes % 2)).alias("_outside"),
        (opened(F.concat(F.lit('"'), plain)) - quotes % 2).alias("_inside"), F.lit(1).alias("_full"))
    text = F.regexp_replace("text", r"\A[\s,\[]+", "")
    rest = F.regexp_replace(text, r"\s+\z", "")
    return _records(marked, "}").withColumn("text", F.when(text.startswith("{"), F.concat(text, F.lit("}"))).otherwise(rest))

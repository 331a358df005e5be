"""Packing of tokenised documents from the histogram of their lengths.

Whole sequences are cut off every document first.  What is left is shorter than
a sequence, so all of it is described by a histogram with one count per length,
however many documents there are.  The histogram is packed shortest pack first:
the longest length goes into the packs with the most room, as many at once as
there are both documents of that length and packs of that kind.  A length that
no pack can take whole is cut, so no room is left over.

Documents then find their places by rank: the r-th document of a length belongs
to the step that placed the ranks around r.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.packing import SEPARATOR, tokens_of, vocabulary
from tierline.llm.tables import stored

CAPACITY = 1024
#: Whole sequences are numbered from here on, by partition; packed ones from 0.
WHOLE = 1 << 40


class Placement(NamedTuple):
    """Documents ``rank`` to ``rank + count`` of length ``tail`` put ``length`` tokens into one pack each, from ``pack`` on."""

    tail: int
    rank: int
    count: int
    start: int
    length: int
    pack: int
    offset: int


def shortest_pack_first(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Place all lengths of a histogram, the longest first, into packs that all become full.

    All packs have ``capacity`` tokens but a few at the end: what is left over goes into packs of
    different powers of two, which need no padding either.
    """
    full, rest = divmod(sum(length * count for length, count in histogram.items()), capacity)
    sizes = [(capacity, full)] + [(1 << bit, 1) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    packs, number = [], 0  # kinds of packs: room, first pack, packs, tokens inside
    for size, count in sizes:
        if count:
            packs.append((-size, number, count, 0))
            number += count
    lengths = [(-length, length, 0, count, 0) for length, count in histogram.items() if count]
    heapq.heapify(packs)
    heapq.heapify(lengths)
    placed = []
    while lengths:
        length, tail, rank, count, start = heapq.heappop(lengths)
        room, pack, alike, inside = heapq.heappop(packs)
        n, taken = min(count, alike), min(-length, -room)
        placed.append(Placement(tail, rank, n, start, taken, pack, inside))
        if n < count:
            heapq.heappush(lengths, (length, tail, rank + n, count - n, start))
        if taken < -length:
            heapq.heappush(lengths, (length + taken, tail, rank, n, start + taken))
        if n < alike:
            heapq.heappush(packs, (room, pack + n, alike - n, inside))
        if taken < -room:
            heapq.heappush(packs, (room + taken, pack, n, inside + taken))
    return placed


def _tokenised(docs: DataFrame, ranks_file: str | None, capacity: int) -> DataFrame:
    """Token ids of each document, and its rank among those of its partition with an equally long rest."""
    files = docs.sparkSession.sparkContext.broadcast(vocabulary(ranks_file))

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, part = tokens_of(*files.value), TaskContext.get().partitionId()
        seen, whole = array("q", [0]) * capacity, 0
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = tokens.of(text or "") + SEPARATOR
                pieces, tail = divmod(len(ids) // 4, capacity)
                rows.append((ids, len(ids) // 4, tail, part, seen[tail], whole))
                seen[tail] += 1
                whole += pieces
            out = pd.DataFrame(rows, columns=["tokens", "doc_tokens", "tail", "part", "nth", "whole"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, tokens binary, doc_tokens long, tail int, part int, nth long, whole long"
    return stored(docs.select("doc_id", "text").mapInPandas(tokenise, schema), "histogram_packing")


def pack_by_histogram(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens without padding.

    A document is its token ids and a closing 0; a null text is empty.  Every
    sequence is full, except a few at the end whose lengths are powers of two.
    Returns one row per piece: doc_id, start in the document, length, tokens
    (binary, little-endian unsigned 32-bit ids), doc_tokens (of the whole
    document), sequence_id and offset in the sequence.  Rows with equal or null
    ids are packed one by one; no rows give no pieces.

    ``ranks_file`` names the vocabulary, see ``packing.vocabulary``.  The driver
    sees one count per length.
    """
    spark = docs.sparkSession
    texts = _tokenised(docs, ranks_file, capacity)
    counts = texts.where("tail > 0").groupBy("tail", "part").agg(F.count("*").alias("n"))
    histogram = {r.tail: r.n for r in counts.groupBy("tail").agg(F.sum("n").alias("n")).collect()}
    placed = spark.createDataFrame(
        shortest_pack_first(histogram, capacity), "tail int, rank long, count long, start long, length long, pack long, offset long"
    )

    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # Only the steps that meet a partition's own ranks go to its documents.  Their number depends on ``capacity`` alone.
    own = ranges.join(F.broadcast(placed), "tail").where("rank < first + n AND first < rank + count").groupBy("tail", "part").agg(
        F.first("first").alias("first"), F.collect_list(F.struct("rank", "count", "start", "length", "pack", "offset")).alias("steps")
    )
    rank = F.col("first") + F.col("nth")
    wholes = (F.col("doc_tokens") / capacity).cast("long")
    piece = lambda start, length, sequence, offset: F.struct(
        start.cast("long").alias("start"), length.cast("long").alias("length"), sequence.cast("long").alias("sequence_id"),
        offset.cast("long").alias("offset"),
    )
    whole_pieces = F.when(wholes > 0, F.transform(F.sequence(F.lit(0).cast("long"), wholes - 1), lambda k: piece(
        k * capacity, F.lit(capacity), (F.col("part") + 1) * F.lit(WHOLE) + F.col("whole") + k, F.lit(0))))
    tail_pieces = F.transform(
        F.filter("steps", lambda s: (s["rank"] <= rank) & (rank < s["rank"] + s["count"])),
        lambda s: piece(wholes * capacity + s["start"], s["length"], s["pack"] + rank - s["rank"], s["offset"]),
    )
    return texts.join(own, ["tail", "part"], "left").select(
        "doc_id", "doc_tokens", "tokens", F.explode(F.concat(F.coalesce(whole_pieces, F.array()), F.coalesce(tail_pieces, F.array()))).alias("p")
    ).select(
        "doc_id", "p.start", "p.length",
        F.substr("tokens", (F.col("p.start") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int")).alias("tokens"),
        "doc_tokens", "p.sequence_id", "p.offset",
    )

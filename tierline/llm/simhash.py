"""Near-duplicate groups from 64-bit SimHash fingerprints.

Two fingerprints can only be close in Hamming distance if the bit counts of
their segments are close in Manhattan distance.  Fingerprints are therefore
embedded as 32 counts of two bits each, and laid on a grid: the segments form
bands, and a distance of at most ``max_bits`` leaves at least ``bands -
max_bits`` bands without any difference.  Each choice of that many bands names
a grid cell, so close fingerprints always meet in a cell, where the exact
distance decides.

Only distinct fingerprints enter the grid.  A cell passes on a spanning forest
of its links rather than all pairs, so a large group of near copies costs about
as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.components import components
from tierline.llm.tables import stored

HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
SMALL_CELL = 16
BLOCK = 1 << 16


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it.

    Words are what ASCII white space leaves, A-Z in lower case; repeated
    shingles count as often as they occur.  A text with fewer than ``width``
    words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first[at : at + BLOCK], last[at : at + BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def grid_cells(fingerprint: Column, max_bits: int, bands: int) -> Column:
    """Keys of the grid cells of a fingerprint's segment bit counts."""
    if not max_bits < bands <= SEGMENTS:
        raise ValueError("the grid needs more bands than differing bits, and at most one band a segment")
    shifted = F.shiftrightunsigned(fingerprint, 1)
    one = fingerprint.bitwiseXOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    two = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    counts = F.shiftleft(two, 1).bitwiseOR(one)
    masks = [sum(3 << 2 * s for s in range(SEGMENTS) if s * bands // SEGMENTS == b) for b in range(bands)]
    chosen = combinations(masks, bands - max_bits)
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(_signed(sum(own))))) for i, own in enumerate(chosen)])


def spanning_links(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect whatever is connected within ``max_bits``, at most one for each value."""
    found, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                queue.extend(reached)
                found.append(np.column_stack([np.full(len(reached), at), reached]))
    return found


def cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within each cell of rows sorted by cell."""
    edges = np.flatnonzero(np.diff(cells)) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(cells)]))
    large = ends - starts > SMALL_CELL
    found = [x for a, b in zip(starts[large], ends[large]) for x in spanning_links(prints[a:b], max_bits)]
    small = ~np.repeat(large, ends - starts)
    cells, prints = cells[small], prints[small]
    for step in range(1, SMALL_CELL):
        near = (cells[step:] == cells[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
        found.append(np.column_stack([prints[:-step][near], prints[step:][near]]))
    return np.concatenate(found) if found else np.empty((0, 2), np.uint64)


def links(prints: DataFrame, max_bits: int = 4, bands: int = 6) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_bits`` of each other into groups.

    More ``bands`` make more but smaller cells: with 6 a cell holds about one
    fingerprint in 35,000, with 8 (and 4 bits) one in 6 million.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, own = np.empty(0, np.int64), np.empty(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def emit(cells: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            pairs = cell_links(cells, own, max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            cells, own = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(cells):
                continue
            if held and cells[-1] == held[0][0][0]:
                held.append((cells, own))  # the open cell goes on
                continue
            cut = int(np.searchsorted(cells, cells[-1]))
            held.append((cells[:cut], own[:cut]))
            yield emit(*(np.concatenate(x) for x in zip(*held)))
            held = [(cells[cut:], own[cut:])]
        if held:
            yield emit(*(np.concatenate(x) for x in zip(*held)))

    cells = prints.select(F.explode(grid_cells(F.col("fingerprint"), max_bits, bands)).alias("cell"), "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def near_groups(docs: DataFrame, width: int = 4, max_bits: int = 4, bands: int = 6) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links of at most ``max_bits`` differing bits reach.  Documents
    without words, null texts included, share fingerprint 0 and are linked like
    any other.  A null doc_id never names a group unless the group has no other.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(links(distinct, max_bits, bands))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group; rows without an id stay."""
    groups = near_groups(docs, width, max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

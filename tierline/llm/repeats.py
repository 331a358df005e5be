"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if any string of ``length`` bytes that covers it starts at another
place too.  Comparing the strings at all places would move many times the size
of the corpus, so each string names an anchor first: the one of its short parts
with the smallest hash.  Equal strings name equal anchors, and neighbouring
strings mostly share theirs, so there is about one anchor for 140 bytes.

* An anchor that occurs once belongs to strings that occur once.
* The stretch of text around an anchor, made of all strings that name it, often
  repeats as a whole.  Then all its strings do.
* Only where stretches around equal anchors differ, at the edges of repeated
  passages, are the strings themselves compared, one copy of each stretch.
  Before that, hashes of growing contexts tell how far to either side of the
  anchor a stretch can agree with any other, and rule out most strings.

Copies are counted, never paired, so a passage that a third of all documents
share costs no more than any other text of its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import stored

#: The seed of Spark's own xxhash64.
HASH_SEED = 42
LENGTH = 400
PART = 128
SEGMENT = 1 << 19
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 20
ANCHOR = pa.struct([(name, pa.int64()) for name in ("anchor", "stretch", "at")])
#: ``at`` holds the first string start of a stretch, and in so many bits each how far its last one and the anchor are from there.
REACH_BITS = 9
#: Contexts on either side of an anchor grow by this many bytes.
STEP = 34
STEPS = (LENGTH - PART) // STEP


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(BASE, SEGMENT + LENGTH + 1)
_DOWN = _powers(pow(BASE, -1, 1 << 64), SEGMENT + LENGTH + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of all parts of a string of at most ``SEGMENT + LENGTH`` bytes, modulo 2 to the 64."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=self.sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _DOWN[starts])

    def windows(self, size: int) -> np.ndarray:
        count = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:count]) * _DOWN[:count])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def segments(size: int, length: int = LENGTH) -> Iterator[tuple[int, int]]:
    """Parts of a text that together hold every string of ``length`` bytes once."""
    for start in range(0, size - length + 1, SEGMENT):
        yield start, min(size, start + SEGMENT + length - 1)


def anchors(data: np.ndarray, length: int = LENGTH, part: int = PART) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash and packed places for each run of strings with one anchor."""
    found = []
    for start, end in segments(len(data), length):
        hashes = Hashes(data[start:end])
        own = hashes.windows(part)
        places = np.arange(len(own), dtype=np.uint64)
        ranked = (own >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places
        chosen = _sliding_min(ranked, length - part + 1) & np.uint64((1 << PLACE_BITS) - 1)
        cuts = np.flatnonzero(np.diff(chosen)) + 1
        first, last = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(chosen)])) - 1
        at = chosen[first].astype(np.int64)
        stretch = hashes.at(first, last + length) ^ _mixed((at - first).astype(np.uint64))
        packed = (first + start) << 2 * REACH_BITS | (last - first) << REACH_BITS | (at - first)
        found.append((own[at].view(np.int64), stretch.view(np.int64), packed))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in ANCHOR)
    return tuple(np.concatenate(x) for x in zip(*found))


def _places(at: Column) -> list[Column]:
    """First and last string start and anchor place from their packed form."""
    first, reach = F.shiftright(at, 2 * REACH_BITS), F.lit((1 << REACH_BITS) - 1)
    last, place = F.shiftright(at, REACH_BITS).bitwiseAND(reach), at.bitwiseAND(reach)
    return [first.alias("first"), (first + last).alias("last"), (first + place).alias("place")]


def _anchored(docs: DataFrame) -> DataFrame:
    """One row per document with its bytes' count and digest, its anchors, and a number of its own."""

    def run(index: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index << 40
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            found = [anchors(np.frombuffer(t, np.uint8)) for t in texts]
            columns = [np.concatenate(c) for c in zip(*found)]
            fields = [pa.array(c) for c in columns]
            offsets = np.cumsum([0] + [len(f[0]) for f in found]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(ANCHOR)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.arange(len(texts)) + number), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    pa.array(np.array([xxhash.xxh64_intdigest(t, HASH_SEED) for t in texts], np.uint64).view(np.int64)), lists,
                ],
                ["doc_id", "row", "n_bytes", "sha256", "mark", "anchors"],
            )
            number += len(texts)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(TaskContext.get().partitionId(), (b for b in batches if b.num_rows))

    kind = docs.schema["doc_id"].dataType.simpleString()
    anchor = "struct<anchor: bigint, stretch: bigint, at: bigint>"
    return docs.select("doc_id", "text").mapInArrow(
        numbered, f"doc_id {kind}, row long, n_bytes long, sha256 string, mark long, anchors array<{anchor}>"
    )


def _with_text(docs: DataFrame, rows: DataFrame, lists: DataFrame) -> DataFrame:
    """The texts of the documents that ``lists`` (row, parts) names, with row and parts."""
    wanted = rows.join(lists, "row").select(F.col("doc_id").alias("own_id"), F.col("mark").alias("own_mark"), "row", "parts")
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"))
    same = texts["doc_id"].eqNullSafe(wanted["own_id"]) & (texts["mark"] == wanted["own_mark"])
    return texts.join(wanted, same).select("row", "text", "parts")


BY_ITSELF, ASKS, KNOWN = 0, 1, 2
BLOCK = 1 << 20
HASHED = "state long, row long, at long, key long"


def _context_hashes(data: np.ndarray, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of an anchor with each context to its left and right, as far as the stretch goes, and their numbers."""
    place, low, high = part["place"], part["first"], part["last"] + LENGTH
    hashes, steps = Hashes(data[low:high]), np.arange(1, STEPS + 1) * STEP
    left = place - low - steps
    right = place - low + PART + steps
    left, right = left[left >= 0], right[right <= high - low]
    here = np.full(len(left), place - low + PART), np.full(len(right), place - low)
    key = np.concatenate((hashes.at(left, here[0]), ~hashes.at(here[1], right)))
    return key, 2 * STEPS * place + np.concatenate((np.arange(len(left)), STEPS + np.arange(len(right))))


def _string_hashes(data: np.ndarray, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of a stretch that its shared contexts allow, and where they start."""
    place, shared = part["place"], part["shared"]
    left = (sum(s < STEPS for s in shared) + 1) * STEP - 1
    right = (sum(s >= STEPS for s in shared) + 1) * STEP - 1
    first, last = max(part["first"], place - left), min(part["last"], place + PART + right - LENGTH)
    if first > last:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return Hashes(data[first : last + LENGTH]).windows(LENGTH), np.arange(first, last + 1)


def _hashed(hashes_of: Callable[[np.ndarray, dict], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """Hash the given stretches of each text; equal hashes within a block of stretches are settled at once.

    A block sends each hash once, so what a very common passage gives arrives
    as often as there are blocks, not documents.
    """

    def block(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        state, row, at, key = (np.concatenate(c) for c in zip(*held))
        _, first, group, size = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        repeated = size[group] > 1
        known, sent = repeated & (state == ASKS), np.sort(first)
        state = np.where(repeated, BY_ITSELF, state)
        columns = [np.concatenate((c[sent], d[known])) for c, d in ((row, row), (at, at), (key, row))]
        states = np.concatenate((state[sent], np.full(known.sum(), KNOWN)))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (states, *columns)], ["state", "row", "at", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, text, parts in zip(*(batch.column(i) for i in range(3))):
                data, row = np.frombuffer(text.as_py().encode(), np.uint8), row.as_py()
                for part in parts.as_py():
                    key, at = hashes_of(data, part)
                    held.append((np.full(len(key), ASKS if part["alone"] else BY_ITSELF), np.full(len(key), row), at, key.view(np.int64)))
                    size += len(key)
            if size >= BLOCK:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, the places that ask and whose hash isn't the only one of its kind."""
    key_before, asked = None, None
    for batch in batches:
        state, row, at, key = (batch.column(i).to_numpy() for i in range(4))
        done = state == KNOWN
        out = [np.column_stack((row[done], at[done]))]
        key, row, at, state = key[~done], row[~done], at[~done], state[~done]
        if len(key):
            again = np.concatenate(([key[0] == key_before], key[1:] == key[:-1]))
            if again[0] and asked is not None:
                out.append(np.array([asked]))
            repeated = again | np.concatenate((again[1:], [False]))
            chosen = repeated & (state == ASKS)
            out.append(np.column_stack((row[chosen], at[chosen])))
            key_before = key[-1]
            asked = (row[-1], at[-1]) if state[-1] == ASKS and not repeated[-1] else None
        found = np.concatenate(out)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["row", "at"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the repeated stretches of each text and digest what they leave."""
    for batch in batches:
        rows, spans, digests = [], [], []
        for row, text, parts in zip(*(batch.column(i) for i in range(3))):
            data, merged = text.as_py().encode(), []
            for first, end in sorted((p["first"], p["last"] + LENGTH) for p in parts.as_py()):
                if merged and first <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": first, "end": end})
            edges = [0] + [x for s in merged for x in (s["start"], s["end"])] + [len(data)]
            kept = hashlib.sha256()
            for a, b in zip(edges[::2], edges[1::2]):
                kept.update(data[a:b])
            rows.append(row.as_py())
            spans.append(merged)
            digests.append(kept.hexdigest())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, kind), pa.array(digests, pa.string())], ["row", "removed", "kept_sha256"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Byte ranges of every document that 400-byte strings found elsewhere cover.

    Returns doc_id, n_bytes, removed (array of start and end, in bytes of the
    UTF-8 text, neither touching nor overlapping) and kept_sha256, the digest
    of the bytes outside those ranges.  Strings don't reach over the end of a
    document.  A null text is empty; texts under 400 bytes keep everything; of
    rows repeated in full each one counts as a place.
    """
    rows = stored(_anchored(docs), "repeats")
    places = rows.select("row", F.explode("anchors").alias("a")).select("row", "a.*")
    stretches = places.groupBy("anchor", "stretch").agg(F.count("*").alias("times"), F.min(F.struct("row", "at")).alias("one"))
    differing = stretches.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    notable = stored(
        stretches.join(differing.select("anchor", F.lit(True).alias("differs")), "anchor", "left").where("times > 1 or differs"), "repeats"
    )
    compared = notable.where("differs").select("one.row", *_places(F.col("one.at")), (F.col("times") == 1).alias("alone"))
    meet = lambda hashed: hashed.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, "row long, at long")
    asked = compared.withColumn("alone", F.lit(True)).groupBy("row").agg(F.collect_list(F.struct("first", "last", "place", "alone")).alias("parts"))
    contexts = meet(_with_text(docs, rows, asked).mapInArrow(_hashed(_context_hashes), HASHED)).distinct()
    shared = contexts.groupBy("row", F.floor(F.col("at") / (2 * STEPS)).alias("place")).agg(
        F.collect_list(F.pmod("at", F.lit(2 * STEPS))).alias("shared")
    )
    limited = compared.join(shared, ["row", "place"]).groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "place", "alone", "shared")).alias("parts")
    )
    single = meet(_with_text(docs, rows, limited).mapInArrow(_hashed(_string_hashes), HASHED))
    whole = places.join(notable.where("times > 1").select("anchor", "stretch"), ["anchor", "stretch"])
    by_stretch = whole.groupBy("row").agg(F.collect_list("at").alias("stretches"))
    by_string = single.groupBy("row").agg(F.collect_list("at").alias("strings"))
    none = F.array().cast("array<struct<first: bigint, last: bigint>>")
    stretches = F.transform("stretches", lambda at: F.struct(*_places(at)[:2]))
    strings = F.transform("strings", lambda at: F.struct(at.alias("first"), at.alias("last")))
    covered = by_stretch.join(by_string, "row", "full").select(
        "row", F.concat(F.coalesce(stretches, none), F.coalesce(strings, none)).alias("parts")
    )
    changed = _with_text(docs, rows, covered).mapInArrow(
        _without, "row long, removed array<struct<start: bigint, end: bigint>>, kept_sha256 string"
    ).dropDuplicates(["row"])
    return rows.select("row", "doc_id", "n_bytes", "sha256").join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )

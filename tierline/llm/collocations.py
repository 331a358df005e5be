"""Collocations: phrases that occur far more often than their parts would suggest.

Phrases are counted the way of dynamic itemset counting.  The documents lie in
shards that are scanned one after another, over and over.  Words are counted from
the start.  As soon as both parts of a longer phrase (all its words but the last,
all but the first) have shown to be frequent, the phrase is counted too, from the
next shard on, whatever shard that is, and until the scan comes round to that
shard again.  So no length waits for a shorter one to be finished, and of the many
long phrases only those with frequent parts are ever counted.

A phrase that is frequent in the whole corpus has its share of the threshold in at
least one shard; that share opens the longer phrases around it.  Open phrases are
kept as a bit field of fixed size.  When it fills up, some phrases are counted in
vain, but none is missed: a phrase counts in a shard the first time that the field
lets it through, and counts are of the phrases themselves.

Most phrases are rare, so there are nearly as many counts as words in the corpus.
They move between tasks packed, many phrases to a row, and are added up by columns.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.tables import stored
from tierline.session import new_work_dir

#: Characters that end a piece; a phrase lies within one piece.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = re.compile(b"[" + BREAKS + b"]")
PLAIN = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
#: Bytes of text that are counted at once; longer texts are cut between pieces.
BLOCK = 1 << 22
#: The bit field has two to this power bits.
FIELD_BITS = 26
#: Bytes of a shard's text for each part that its phrases are dealt into; a task adds up one part.
PART_BYTES = 1 << 22
#: Phrases of one part, joined by line ends, and as many counts of 8 bytes.
PACKED = "lang string, size int, part int, phrases binary, n binary"
MIX, MIX_AGAIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _blocks(texts: Iterable[bytes], enough: int = BLOCK) -> Iterator[bytes]:
    """The texts, joined or cut at the ends of pieces to about ``enough`` bytes."""
    held, size = [], 0
    for text in texts:
        at = 0
        while at <= len(text):
            end = BREAK.search(text, at + enough)
            held.append(text[at : end.start()] if end else text[at:])
            size += len(held[-1])
            at = end.end() if end else len(text) + 1
            if size >= enough:
                yield b".".join(held)
                held, size = [], 0
    yield b".".join(held)


def _field_places(hashes: np.ndarray, field_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each phrase in the bit field."""
    rest = np.uint64(64 - field_bits)
    return hashes >> rest, (hashes * MIX_AGAIN) >> rest


def _is_open(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    first, second = ((field[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) for p in _field_places(hashes, len(field).bit_length() + 5))
    return (first & second).astype(bool)


def _is_open_where(field: np.ndarray | None, hashes: np.ndarray, where: np.ndarray) -> np.ndarray:
    """``_is_open`` at the places where it can matter, false elsewhere."""
    found = np.zeros(len(where), bool)
    if field is not None:
        at = np.flatnonzero(where)
        found[at] = _is_open(field, hashes[at])
    return found


def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def _distinct(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different phrase of ``size`` words among those that start ``at``, and how many there are of it."""
    ids = codes[at]
    for k in range(1, size):
        ids = (ids if k == 1 else pd.factorize(ids)[0]) << 32 | codes[at + k]
    number = pd.factorize(ids)[0]
    counts = np.bincount(number)
    place = np.empty(len(counts), np.int64)
    place[number] = at
    return place, counts


def _phrases(block: bytes, lang: str, longest: int, field: np.ndarray, before: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Length, phrases, counts and hashes in ``block`` of what ``field`` lets through and ``before`` did not."""
    spaced = pa.array([block.lower().translate(PLAIN).replace(b".", b" . ")], pa.large_binary())
    found = pc.split_pattern(spaced, " ").flatten().dictionary_encode()
    index = found.dictionary.to_pylist()
    codes = found.indices.to_numpy().astype(np.int64)
    if b"" in index:
        codes = codes[codes != index.index(b"")]
    is_word = np.array([n not in (b".", b"") for n in index])
    decoded = [n.decode("utf-8", "replace") for n in index]
    names, word_hashes = pa.array(decoded), np.array([_word_hash(n) for n in decoded], np.uint64)
    words, inside = word_hashes[codes], is_word[codes]
    hashes = (word_hashes + np.uint64(_word_hash(lang))) * MIX
    # Single words are looked up once each and not at every place.
    now, was = (_is_open_where(f, hashes, is_word)[codes] for f in (field, before))
    hashes = hashes[codes]
    chosen = inside if before is None else np.zeros_like(inside)
    for size in range(1, longest + 1):
        if size > 1:
            open_now, open_before = now[:-1] & now[1:], was[:-1] & was[1:]
            chosen = open_now & ~open_before
            hashes = (hashes[:-1] + words[size - 1 :]) * MIX
            if size < longest:
                now = _is_open_where(field, hashes, open_now)
                was = _is_open_where(before, hashes, open_before)
        at, counts = _distinct(codes, np.flatnonzero(chosen), size)
        if len(at):
            yield size, pc.binary_join_element_wise(*[names.take(pa.array(codes[at + k])) for k in range(size)], " "), counts, hashes[at]


def _pack(lang: str, size: int, phrases: pa.Array, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row for each different ``part``."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts, len(order)).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), phrases.take(pa.array(order))), "\n")
    n = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(ends * np.int32(8)), pa.py_buffer(counts[order].astype(np.int64))])
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, len(parts)), pa.array(np.full(len(parts), size, np.int32)), pa.array(parts.astype(np.int32)), joined.cast(pa.binary()), n],
        ["lang", "size", "part", "phrases", "n"],
    )


def _unpack(phrases: list[bytes], counts: list[bytes]) -> pa.Table:
    """The phrases of some rows and their counts."""
    names = pc.split_pattern(pa.array([b"\n".join(phrases)], pa.large_binary()), "\n").flatten()
    return pa.table({"phrase": names, "n": np.frombuffer(b"".join(counts), np.int64)})


def _add_up(packed: DataFrame, parts: int) -> DataFrame:
    """The packed counts with each phrase once.  Every task holds the phrases of one part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[list[bytes], list[bytes]]] = {}
        for batch in batches:
            *keys, phrases, counts = (c.to_pylist() for c in batch.columns)
            for key, names, n in zip(zip(*keys), phrases, counts):
                own = held.setdefault(key, ([], []))
                own[0].append(names)
                own[1].append(n)
        while held:
            (lang, size, part), own = held.popitem()
            total = _unpack(*own).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
            names, n = total["phrase"].combine_chunks(), total["n_sum"].to_numpy()
            yield _pack(lang, size, names.cast(pa.string()), n, np.full(len(n), part))

    return packed.repartitionById(parts, "part").mapInArrow(add, PACKED)


def _rows(packed: DataFrame, least: Callable[[int], int]) -> DataFrame:
    """Lang, size, phrase and n of phrases with ``least(size)`` or more occurrences."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sizes, _, phrases, counts = (c.to_pylist() for c in batch.columns)
            for lang, size, names, n in zip(langs, sizes, phrases, counts):
                found = _unpack([names], [n])
                found = found.filter(pc.greater_equal(found["n"], least(size))).combine_chunks()
                for part in found.to_batches():
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(part)), pa.array(np.full(len(part), size, np.int32)), part["phrase"].cast(pa.string()), part["n"]],
                        ["lang", "size", "phrase", "n"],
                    )

    return packed.mapInArrow(rows, "lang string, size int, phrase string, n long")


def _count(texts: DataFrame, longest: int, field: np.ndarray, before: np.ndarray | None, parts: int) -> DataFrame:
    """``_phrases`` of all texts of a shard, added up, packed and stored."""
    packed = [None if f is None else zlib.compress(f, 1) for f in (field, before)]
    fields = texts.sparkSession.sparkContext.broadcast(packed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, was = (None if f is None else np.frombuffer(zlib.decompress(f), np.uint64) for f in fields.value)
        for batch in batches:
            of_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                of_lang.setdefault(lang, []).append(text)
            for lang, own in of_lang.items():
                for block in _blocks(own):
                    for size, phrases, counts, hashes in _phrases(block, lang, longest, now, was):
                        yield _pack(lang, size, phrases, counts, (hashes * MIX_AGAIN >> np.uint64(32)) % np.uint64(parts))

    found = texts.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, PACKED)
    counted = stored(_add_up(found, parts), "collocations")
    fields.destroy()
    return counted


def _opened(phrases: DataFrame, field_bits: int) -> np.ndarray:
    """The bit field of ``phrases``.  It is put together by Spark and has the same size however many there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                value = _word_hash(lang)
                for word in phrase.split(" "):
                    value = (value + _word_hash(word)) * int(MIX) & 0xFFFFFFFFFFFFFFFF
                hashes.append(value)
            at = np.concatenate(_field_places(np.array(hashes, np.uint64), field_bits))
            bits = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], ["cell", "bits"])

    cells = phrases.select("lang", "phrase").mapInArrow(places, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    field = np.zeros(1 << (field_bits - 6), np.uint64)
    field[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return field


def phrase_counts(docs: DataFrame, min_count: int = 30, longest: int = 4, shards: int = 4, field_bits: int = FIELD_BITS) -> DataFrame:
    """Exact counts of all words, and of all phrases of up to ``longest`` words with ``min_count`` or more, per language.

    Returns lang, size (words), phrase and n.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "collocations")
    docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"),
    ).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (shards * PART_BYTES)
    field, scanned_with = np.zeros(1 << (field_bits - 6), np.uint64), [None] * shards
    counts, shard, unchanged = [], 0, 0
    while unchanged < shards:
        before = scanned_with[shard]
        if before is not None and np.array_equal(before, field):
            unchanged += 1
        else:
            unchanged = 0
            found = _count(texts.where(F.col("shard") == shard), longest, field, before, parts)
            counts.append(found)
            scanned_with[shard] = field
            field = field | _opened(_rows(found.where(F.col("size") < longest), lambda size: -(-min_count // shards)), field_bits)
        shard = (shard + 1) % shards
    return _rows(_add_up(reduce(DataFrame.unionByName, counts), parts), lambda size: 1 if size == 1 else min_count)


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, shards: int = 4,
                 field_bits: int = FIELD_BITS) -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    Texts are in lower case (A to Z only), pieces end at punctuation and line
    ends, words at blanks and tabs.  Candidates have 2 to ``longest`` words and
    ``min_count`` or more occurrences.  Cut in two, a phrase with ``a``
    occurrences and parts with ``l`` and ``r`` scores 2,000,000 a / (l + r),
    rounded down; its weakest cut counts, of equals the first.  A candidate is
    dropped if a longer one around it has at least 80 % of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of that language) and score.
    A null text is empty, a null language ``und``; no words give no rows.
    """
    counts = stored(phrase_counts(docs, min_count, longest, shards, field_bits), "collocations")
    words = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= min_count).withColumnRenamed("n", "a")
    phrases = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.col("size")

    longer = phrases.where("size > 2").select(
        "lang", F.explode(F.array_distinct(F.array(part(1, size - 1), part(2, size - 1)))).alias("phrase"), F.col("a").alias("around")
    ).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    # A phrase two words longer is never more frequent than the one between.
    lone = phrases.join(longer, ["lang", "phrase"], "left").where(
        "around IS NULL OR 100 * CAST(around AS DECIMAL(20, 0)) < 80 * CAST(a AS DECIMAL(20, 0))")

    named = lambda text, count: frequent.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    cuts = lone.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest")
    ).join(named("first", "l"), ["lang", "first"]).join(named("rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )


#: What ``collocations`` gives with its defaults, for DuckDB.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\n\x0B\x0C\r]')) AS piece
  FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
sized AS (SELECT lang, w, unnest([1, 2, 3, 4]) AS size FROM split),
grams AS (
  SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
  FROM sized WHERE len(w) >= size),
counts AS (SELECT lang, size, phrase, count(*) AS a FROM grams GROUP BY ALL),
totals AS (SELECT lang, sum(a) AS n FROM counts WHERE size = 1 GROUP BY lang),
frequent AS (SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE a >= 30),
inner_phrases AS (
  SELECT lang, a, array_to_string(w[i:i + k - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, size - k + 2)) AS i FROM (SELECT *, unnest(range(2, size)) AS k FROM frequent WHERE size > 2))),
inside AS (SELECT lang, phrase, max(a) AS around FROM inner_phrases GROUP BY ALL),
cuts AS (
  SELECT f.*, unnest(range(1, size)) AS k FROM frequent f LEFT JOIN inside i USING (lang, phrase)
  WHERE size > 1 AND (around IS NULL OR 100 * around < 80 * f.a)),
scored AS (
  SELECT c.lang, c.phrase, c.a, c.k, x.a AS l, y.a AS r, (2000000 * c.a::HUGEINT) // (x.a + y.a) AS score
  FROM cuts c JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[1:c.k], ' ')
              JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[c.k + 1:], ' ')),
weakest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM weakest)
SELECT lang, rank, phrase, a, l, r, n, CAST(score AS BIGINT) AS score FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""

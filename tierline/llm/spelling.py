"""Spelling variants: words one edit apart, each led to the common form it is likely meant to be.

Comparing all words with each other is out of the question, and so is listing
all words one edit away from each word: there are too many letters.  So letters
are first reduced to a few symbols.  Words one edit apart are then equal or one
edit apart as reduced words too, and a reduced word has few neighbours.  All of
them are generated and looked up among the reduced words of the vocabulary, and
what is found is verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import stored

RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8
#: Keys that are made at once.
BLOCK = 1 << 20
#: A reduced word s0, s1, ... has the key s0 + s1 * B + s2 * B**2 ... in 64 bits; equal words have equal keys.
B = np.uint64(0x9E3779B97F4A7C15)
B_INVERSE = np.uint64(pow(int(B), -1, 1 << 64))


def word_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, with A to Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(RUN), F.lit(0))


def _reduced(words: list[str]) -> np.ndarray:
    """Equally long words as rows of symbols from 1; a letter's symbol is its code point modulo ``SYMBOLS``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
    return (letters % SYMBOLS + 1).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(length, B)]).cumprod(dtype=np.uint64)


def _neighbourhood(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and keys of the reduced words themselves and of all that are one edit away, each once."""
    rows, length = symbols.shape
    power = _powers(length)
    sums = np.zeros((rows, length + 1), np.uint64)
    np.cumsum(symbols * power[:length], axis=1, dtype=np.uint64, out=sums[:, 1:])
    whole = sums[:, -1:]
    yield np.arange(rows), whole[:, 0]
    # Of equal symbols in a row only the first is deleted, and a symbol is never put before its like:
    # that would give a word that another position gives too.
    step = max(1, BLOCK // rows)
    for a in range(0, length + 1, step):
        b, end = min(a + step, length), min(a + step, length + 1)
        here, before = symbols[:, a:b], sums[:, a:end]
        if b > a:
            first = np.ones(here.shape, bool)
            first[:, (a == 0):] = here[:, (a == 0):] != symbols[:, max(a, 1) - 1 : b - 1]
            row, at = np.nonzero(first)
            yield row, (before[:, : b - a] + (whole - sums[:, a + 1 : b + 1]) * B_INVERSE)[row, at]
        for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
            row, at = np.nonzero(here != symbol)
            yield row, (whole + (symbol - here) * power[a:b])[row, at]
            other = np.ones(before.shape, bool)
            other[:, : b - a] = here != symbol
            row, at = np.nonzero(other)
            yield row, (before + symbol * power[a:end] + (whole - before) * B)[row, at]


def _keys(words: DataFrame, around: bool) -> DataFrame:
    """``id`` and ``key`` of every reduced word, with ``around`` also those of its neighbours."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["word"].to_pylist()
            of_length: dict[int, list[int]] = {}
            for i, word in enumerate(texts):
                of_length.setdefault(len(word), []).append(i)
            for members in of_length.values():
                own = ids[members]
                for row, key in _neighbourhood(_reduced([texts[i] for i in members])):
                    yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(key.view(np.int64))], ["id", "key"])
                    if not around:
                        break

    return words.select("id", "word").mapInArrow(keys, "id long, key long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``id`` and ``near_id`` of words that differ by one inserted, deleted or replaced character, both ways round.

    ``vocabulary`` has distinct words (``word``) with an ``id`` each.
    """
    words = vocabulary.select("id", "word")
    other = words.select(F.col("id").alias("near_id"), F.col("word").alias("near_word"))
    reduced = _keys(words, around=False).withColumnRenamed("id", "near_id")
    found = _keys(words, around=True).join(reduced, "key").where("id != near_id").select("id", "near_id")
    return found.join(words, "id").join(other, "near_id").where(F.levenshtein("word", "near_word", 1) == 1).select("id", "near_id")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until the end; each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("on")), "spelling")
        reached = moved.select("word", "root")
        if moved.where("on").isEmpty():
            return reached


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spelling variants of a corpus, given one row per occurrence of a word (``word``).

    Words are those with at least ``min_length`` characters and ``min_count``
    occurrences; nulls are left out.  A word's form is the most frequent word
    one edit away (of equals the first in code-point order), if that is at least
    ``ratio`` times as frequent.  Returns word, form, root (the last of the forms
    of forms; the word itself without a form), n (occurrences), n_near (words one
    edit away) and form_n.  No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counted.withColumn("id", F.monotonically_increasing_id()), "spelling")
    near = near_words(vocabulary).join(vocabulary.select(F.col("id").alias("near_id"), F.col("word").alias("form"), F.col("n").alias("form_n")), "near_id")
    best = near.groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    )
    common = F.col("best.form_n") >= ratio * F.col("n")
    formed = stored(vocabulary.join(best, "id", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form_n")).alias("form_n"),
    ), "spelling")
    return formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, **options) -> DataFrame:
    """``group_variants`` over the words of the column ``text``."""
    return group_variants(docs.select(F.explode(word_runs(F.col("text"))).alias("word")), **options)

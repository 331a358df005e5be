"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  The vectors of three
letters in a row, shifted by their place, are multiplied into one vector for
the trigram; a document is the sum of its trigrams, and a language the sum of
its documents.  Random vectors in this many dimensions are almost orthogonal,
so the cosine between a document and a language tells how alike their trigrams
are, and text in none of the languages scores near zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 7
PIECE = 1 << 18
TRIGRAMS = 1 << 12
UNKNOWN = "und"
#: Cosines of unrelated vectors mostly stay below this: two standard deviations.
CHANCE = 2 / DIMENSIONS**0.5
#: Short texts share few trigrams with any profile: with so many letters, half of ``CHANCE`` is asked for.
HALF_LETTERS = 250


class Profiles(NamedTuple):
    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1 << 14)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([SEED, letter]).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _symbols(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one space for whatever stands between them."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, 32)
    codes = np.concatenate(([32], codes, [32]))
    return codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]


def _add_pieces(vectors: np.ndarray, owners: list[int], pieces: list[np.ndarray]) -> None:
    """Add the trigram vectors of ``pieces`` to the rows ``owners`` of ``vectors``."""
    symbols = np.concatenate(pieces)
    alphabet, coded = np.unique(symbols, return_inverse=True)
    ends = np.cumsum([len(p) for p in pieces])
    grams = (coded[:-2] * len(alphabet) + coded[1:-1]) * len(alphabet) + coded[2:]
    row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])[:-2]
    inside = np.ones(len(grams), bool)
    inside[np.concatenate((ends[:-1] - 1, ends[:-1] - 2))] = False  # trigrams that cross into the next piece
    found, place = np.unique(grams[inside], return_inverse=True)
    letters = np.stack([_letter_vector(int(a)) for a in alphabet])
    shifted = [np.roll(letters, by, axis=1) for by in (2, 1, 0)]
    row, order = row[inside], len(found)
    counts = np.bincount(row * order + place, minlength=len(pieces) * order).reshape(len(pieces), order).astype(np.float32)
    sums = np.zeros((len(pieces), DIMENSIONS), np.float32)
    for at in range(0, order, TRIGRAMS):
        first, rest = np.divmod(found[at : at + TRIGRAMS], len(alphabet) ** 2)
        second, third = np.divmod(rest, len(alphabet))
        bound = shifted[0][first] * shifted[1][second] * shifted[2][third]
        sums += counts[:, at : at + TRIGRAMS] @ bound.astype(np.float32)
    np.add.at(vectors, owners, sums)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector for each text, of length 1, or 0 where a text has no letters."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    owners: list[int] = []
    pieces: list[np.ndarray] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            piece = _symbols(text[max(0, at - 2) : at + PIECE])
            if len(piece) < 3:
                continue
            owners.append(i)
            pieces.append(piece)
            held += len(piece)
            if held >= PIECE:
                _add_pieces(vectors, owners, pieces)
                owners, pieces, held = [], [], 0
    if pieces:
        _add_pieces(vectors, owners, pieces)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def learn_profiles(labelled: DataFrame, per_language: int = 2000) -> Profiles:
    """Profiles of the values of ``lang``, from about ``per_language`` documents each.

    The sample is drawn by a hash of doc_id, so it is the same in every run.
    Rows without a language or text teach nothing.  Without any usable row
    there are no languages, and every document comes out as unknown.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch["text"].tolist())
            for lang, rows in batch.groupby("lang").indices.items():
                total[lang] = total.get(lang, 0) + vectors[rows].sum(axis=0, dtype=np.float64)
        yield pd.DataFrame({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    parts = usable.where(draw < share[F.col("lang")]).select("text", "lang").mapInPandas(bundle, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector")).orderBy("lang").collect()
    vectors = np.array([[x["value"] for x in r["vector"]] for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r["lang"] for r in rows], np.divide(vectors, norms, out=vectors, where=norms > 0))


def language_of(text: Column, profiles: Profiles) -> Column:
    """Struct of the most similar language and its cosine, as ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letters is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors = text_vectors(texts.tolist())
            known = vectors.any(axis=1)
            if not profiles.languages:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            cosines = vectors @ profiles.vectors.T
            best = np.array(profiles.languages, object)[cosines.argmax(axis=1)]
            yield pd.DataFrame({
                "lang": np.where(known, best, UNKNOWN),
                "score": np.where(known, cosines.max(axis=1).clip(0, 1), 0.0).astype(float),
            })

    return identify.asNondeterministic()(text)  # so that a filter on the result doesn't run it again


def keep_identified(docs: DataFrame, per_language: int = 2000) -> DataFrame:
    """``docs`` without texts in no known language, and with missing values of ``lang`` filled in.

    The languages are those that ``docs`` itself labels, so a labelled text is
    dropped only if it has no letters.  One without a label is also dropped if
    it is no more like any language than random letters are; how much likeness
    is asked for grows with the number of letters.
    """
    found = docs.select(F.struct("*").alias("doc"), language_of(docs["text"], learn_profiles(docs, per_language)).alias("found"))
    letters = F.length(F.regexp_replace("doc.text", r"\P{L}+", ""))
    alike = (F.col("found.score") >= CHANCE * letters / (letters + HALF_LETTERS)) | F.col("doc.lang").isNotNull()
    kept = found.where((F.col("found.lang") != UNKNOWN) & alike)
    return kept.select(*[
        (F.coalesce("doc.lang", "found.lang") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns
    ])

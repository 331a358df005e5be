"""Find benchmark items in documents, with spelling and wording slightly changed.

An item that occurs with at most ``k`` edits, cut into ``k + 1`` pieces, leaves
at least one piece unchanged.  One automaton finds all pieces of all items in a
single pass over a text; around each hit, Myers' bit-parallel algorithm
computes the edit distance of the whole item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
BLOCK_CHARS = 1 << 22
WORD = re.compile(r"\S+")
#: Scripts from here on, such as Thai and Chinese, mostly don't put spaces between words.
UNSPACED = "\u0e00"
MATCHES = "array<struct<item_id: bigint, start: int, end: int, distance: int>>"


def normal(text: str | None) -> str:
    """Lower-case text with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, distance = full, 0, len(item)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        down = same | less
        across = (((same & more) + more) ^ more) | same
        up, low = less | (full & ~(across | more)), more & across
        distance += bool(up & top) - bool(low & top)
        best = min(best, (distance, at))
        up, low = up << 1, low << 1
        more, less = (low | ~(down | up)) & full, up & down & full
    return best


class Finder:
    """Finds items in texts; items that are blank never match."""

    def __init__(self, items: tuple[tuple[int, str], ...], rate: float):
        self.items = [(i, t, int(len(t) * rate)) for i, t in ((i, normal(t)) for i, t in items) if t]
        by_piece: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, item, errors) in enumerate(self.items):
            for offset, piece in pieces(item, errors):
                by_piece[piece].append((number, offset + len(piece) - 1))
        self.pieces = ahocorasick.Automaton()
        for piece, found in by_piece.items():
            self.pieces.add_word(piece, found)
        if by_piece:
            self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[dict]:
        """Each place where an item occurs, with its first and last word included, as offsets in ``text``."""
        if not self.items or not text:
            return []
        plain = normal(text)
        begins: dict[int, set[int]] = defaultdict(set)
        for end, found in self.pieces.iter(plain):
            for number, offset in found:
                begins[number].add(end - offset)
        verified = []
        for number, starts in begins.items():
            item_id, item, errors = self.items[number]
            reach = -1
            for start in sorted(starts):
                if start <= reach:
                    continue
                reach = start + 2 * errors  # one window holds all hits that the same occurrence can give
                low = max(0, start - errors)
                window = plain[low : reach + len(item) + errors]
                distance, end = best_match(item, window)
                if distance <= errors:
                    _, size = best_match(item[::-1], window[:end][::-1])
                    first, last = low + end - size, low + end
                    if self._at_word_limit(plain, first, errors) and self._at_word_limit(plain, last, errors):
                        verified.append((item_id, first, last, distance))
        return self._in_text(text, plain, verified) if verified else []

    @staticmethod
    def _at_word_limit(plain: str, at: int, errors: int) -> bool:
        """Whether a word begins or ends at ``at``, or as near as the edits of a match may shift it."""
        near = plain[max(0, at - errors - 1) : at + errors + 1]
        within = lambda a, b: a.isalnum() and b.isalnum() and max(a, b) < UNSPACED
        return at <= errors or at + errors >= len(plain) or not all(map(within, near, near[1:]))

    @staticmethod
    def _in_text(text: str, plain: str, verified: list[tuple[int, int, int, int]]) -> list[dict]:
        words = [m.span() for m in WORD.finditer(text)]
        word_at = lambda at: min(plain.count(" ", 0, at), len(words) - 1)
        return [
            {"item_id": i, "start": words[word_at(a)][0], "end": words[word_at(max(a, b - 1))][1], "distance": d}
            for i, a, b, d in sorted(set(verified), key=lambda x: (x[1], x[0] is None, x[0] or 0))
        ]


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], rate: float) -> Finder:
    return Finder(items, rate)


def _search(items: tuple[tuple[int, str], ...], rate: float):
    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = _finder(items, rate)
        for texts in batches:
            yield pd.Series([finder.matches(t) for t in texts], dtype=object)

    return search.asNondeterministic()  # so that a filter on the result doesn't run it again


def benchmark_matches(text: Column, benchmark: DataFrame, rate: float = ERROR_RATE) -> Column:
    """Array of the ``benchmark`` items (item_id, text) that occur in ``text``, and where.

    Items match from word to word, not inside longer words.  An item may differ in up to ``rate`` of its characters, besides letter case
    and white space.  The array is empty where nothing matches and for null or
    empty texts.  A large benchmark is matched in blocks of about 4 million
    characters, so its size doesn't matter to the memory of a task.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS)
    found = [F.array().cast(MATCHES)]
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = tuple(sorted({(r["item_id"], r["text"]) for r in rows}, key=str))
        found.append(_search(items, rate)(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """One row for each benchmark item in a document: doc_id, item_id, start, end and edit distance."""
    found = docs.select("doc_id", benchmark_matches(docs["text"], benchmark, rate).alias("found"))
    return found.select("doc_id", F.explode("found").alias("match")).select("doc_id", "match.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = docs.select(F.struct("*").alias("doc"), benchmark_matches(docs["text"], benchmark, rate).alias("found"))
    return found.where(F.size("found") == 0).select("doc.*")

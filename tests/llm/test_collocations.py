"""Collocations against SQL, and against plain counting on made-up texts."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.oracle import assert_same_rows
from tierline.llm import collocations as C
from tierline.llm import jobs


def test_documents_like_sql(spark, sf_tiny):
    assert_same_rows(jobs.phrase_collocations(spark, sf_tiny), sf_tiny, C.COLLOCATIONS_SQL)


def expected(rows, min_count, longest, top):
    counts = {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        found = []
        for p, a in own.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if len(p) < 2 or a < min_count or any(len(q) > len(p) and n >= min_count and 100 * n >= 80 * a and inside(q) for q, n in own.items()):
                continue
            score, k = min((Fraction(2_000_000 * a, own[p[:k]] + own[p[k:]]).__floor__(), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        total = sum(n for p, n in own.items() if len(p) == 1)
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, p.decode(), -a, l, r, total, -score


@pytest.mark.parametrize("enough", [1, 7, 1000])
def test_blocks_keep_pieces_whole(enough):
    texts = [b"", b"one two. three", b"four,five;six", b".", b"no break at all"]
    pieces = lambda parts: [p for part in parts for p in C.BREAK.split(part) if p]
    assert pieces(C._blocks(texts, enough)) == pieces(texts)


@pytest.mark.parametrize("field_bits", [26, 7])
def test_made_up_texts(spark, field_bits):
    """With 7 bits the field lets nearly all phrases through."""
    draw = random.Random(2)
    phrases = ["in the end", "New York City hall", "a a a a", "été ÉTÉ", "on  the\tother hand", "x", "the", "of, course", "end\r\n"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choice(phrases) + draw.choice(["", "", ".", "!"]) for _ in range(draw.randint(0, 40)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), (None, " \t\n"), ("de", "one"), ("en", "in the end " * 5000), rows[3], rows[3]]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = C.collocations(frame, min_count=6, longest=4, top=30, shards=3, field_bits=field_bits).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 6, 4, 30))
    assert C.collocations(frame.limit(0)).count() == 0


def test_phrases_are_added_up_over_shards_and_parts(spark, monkeypatch):
    monkeypatch.setattr(C, "PART_BYTES", 100)
    texts = ["red green blue", "green blue. red", "green blue été"] * 20 + ["rare word"]
    frame = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    found = [tuple(r) for r in C.phrase_counts(frame, min_count=20, longest=2, shards=2).collect()]
    assert sorted(found) == sorted([
        ("en", 1, "red", 40), ("en", 1, "green", 60), ("en", 1, "blue", 60), ("en", 1, "été", 20), ("en", 1, "rare", 1), ("en", 1, "word", 1),
        ("en", 2, "red green", 20), ("en", 2, "green blue", 60), ("en", 2, "blue été", 20),
    ])

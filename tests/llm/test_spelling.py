"""Spelling variants against comparing all words with each other, on made-up words."""

import random
from collections import Counter

import numpy as np
import pytest

from tierline.llm import spelling


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :]


def expected(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return rows


def test_variants_of_made_up_words(spark):
    draw = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(draw.choice("abeinrstéü") for _ in range(draw.randint(2, 9)))
        times = draw.choice([3, 40, 300])
        for _ in range(draw.randint(1, 6)):
            words += [word] * times
            times = max(2, times // draw.choice([1, 4, 6]))
            at, letter = draw.randrange(len(word)), draw.choice("abxé")
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]) or "a"
    words += [None, "", "abc" * 3000] * 5 + ["abc" * 2999 + "ab"] * 40  # very long words one edit apart
    frame = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(3)
    for options in ((3, 3, 4), (6, 5, 5)):
        found = spelling.group_variants(frame, *options).collect()
        want = expected(words, *options)
        assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("block", [1, 40, 1 << 20])
def test_each_neighbour_once(monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "SYMBOLS", 3)
    words = ["aabca", "ccccc", "abcab"]
    found = {i: [] for i in range(len(words))}
    for rows, keys in spelling._neighbourhood(spelling._reduced(words)):
        for row, key in zip(rows, keys):
            found[row].append(int(key))
    for i, word in enumerate(words):
        near = {word} | {word[:k] + word[k + 1 :] for k in range(5)} | {word[:k] + c + word[k + 1 :] for k in range(5) for c in "abc"}
        near |= {word[:k] + c + word[k:] for k in range(6) for c in "abc"}
        keys = {int((spelling._reduced([w]) * spelling._powers(len(w))[: len(w)]).sum(dtype=np.uint64)) for w in near}
        assert len(keys) == len(near) and sorted(found[i]) == sorted(keys)


def test_texts(spark):
    texts = ["The Spelling, spelling SPELLINGÉ spelling", None, "", "12 . x"]
    frame = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    found = spelling.spelling_variants(frame, min_count=1, ratio=3).collect()
    assert {tuple(r) for r in found} == {("spelling", None, "spelling", 3, 1, None), ("spellingÉ", "spelling", "spelling", 1, 1, 3)}
    assert spelling.spelling_variants(frame.limit(0)).count() == 0

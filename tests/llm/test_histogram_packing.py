"""Packing without padding: every document comes back whole, every sequence is full."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.test_corpus_operators import docs, rows  # noqa: F401
from tierline.llm import histogram_packing as P
from tierline.llm import packing


@pytest.mark.parametrize("capacity", [1024, 50])
def test_round_trip(docs, rows, capacity):
    pieces = P.pack_by_histogram(docs, capacity=capacity).collect()
    tokens = packing.Tokens(*packing.vocabulary())
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id, p.doc_tokens].append((p.start, bytes(p.tokens)))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0
    wanted = defaultdict(int)
    for doc_id, text, *_ in rows:
        ids = tokens.of(text or "") + packing.SEPARATOR
        wanted[doc_id, ids] += 1
    for (doc_id, ids), times in wanted.items():
        own = found[doc_id, len(ids) // 4]
        assert sum(len(t) for _, t in own) == times * len(ids)
        assert all(t == ids[4 * start : 4 * start + len(t)] for start, t in own)
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in wanted.items())


def test_empty_table(docs):
    assert P.pack_by_histogram(docs.limit(0)).count() == 0


def test_counts_are_used_up():
    draw = np.random.default_rng(3)
    for _ in range(20):
        counts = {int(length): int(n) for length, n in zip(draw.integers(1, 64, 20), draw.integers(0, 10**6, 20))}
        placed = defaultdict(int)
        for p in P.shortest_pack_first(counts, 64):
            placed[p.tail] += p.count * p.length
        assert placed == {length: length * n for length, n in counts.items() if n}

"""Best-fit packing of tokenised documents into training sequences.

Each partition tokenises its documents and packs them by best fit.  Full and
nearly full sequences are final at once.  What a partition leaves open goes up
a tree: the open sequences of neighbouring partitions are packed again as
whole items, until one node is left.

Best fit leaves at most one sequence that is half empty or more, and only such
a one can go into another.  A node therefore hands on its emptiest sequence and
as many others as its parent has children, which bounds the work of every node
whatever the lengths are.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm.tables import stored

CAPACITY = 2048
SEPARATOR = b"\0\0\0\0"
FAN_IN = 16
POOL_BYTES = 1 << 27
WORDS = 1 << 19
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that the split may join with white space on either side.
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")
#: White space on which tiktoken may run out of stack; its split fails on some 500,000 characters.
ENDLESS_SPACE = 50_000


class Tokens(dict):
    """Token ids of words after a space, as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: bytes, tokenizer: str = ""):
        super().__init__()
        self.tokenizer = tokenizer
        added = [(t["content"], t["id"]) for t in json.loads(tokenizer)["added_tokens"]] if tokenizer else []
        table = {b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(added))
        self.added = [token for token, _ in added]

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.ids(" " + word)
        if len(word) < 32 and len(self) < WORDS:
            self[word] = found
        return found

    def of(self, text: str) -> bytes:
        """Ids of a text.  Words are looked up one by one, as no token reaches over a single space.

        Added tokens, such as ``<|endoftext|>``, have their own ids wherever a text holds them.
        """
        if self.tokenizer and len(text) >= ENDLESS_SPACE and any(
            m.end() - m.start() >= ENDLESS_SPACE for m in re.finditer(r"\s+", text)
        ):
            return array("I", Tokenizer.from_str(self.tokenizer).encode(text, add_special_tokens=False).ids).tobytes()
        if any(token in text for token in self.added):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        if WIDE_SPACE.search(text):
            return self.ids(text)
        first, *words = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def tokens_of(ranks: bytes, tokenizer: str) -> Tokens:
    """The vocabulary of a worker process, built once."""
    return Tokens(ranks, tokenizer)


def vocabulary(ranks_file: str | None = None) -> tuple[bytes, str]:
    """A vocabulary as ranks, and the text of the tokenizer file of the same name beside it (empty if there is none).

    By default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    tokenizer_file = os.path.splitext(ranks_file)[0] + ".json"
    if not os.path.exists(tokenizer_file):
        return ranks, ""
    with open(tokenizer_file, encoding="utf-8") as f:
        return ranks, f.read()


def best_fit(lengths: Iterable[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of item numbers: the longest item first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    sizes = list(lengths)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = rooms >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= sizes[item]
        with_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def _packed(items: list[dict], last: bool) -> Iterator[dict]:
    """Sequences of best-fit ``items`` (each a sequence itself); all but the emptiest are final."""
    sequences = []
    for members in best_fit(i["length"] for i in items):
        own, pieces, at = [items[m] for m in members], [], 0
        for item in own:
            pieces += [{**p, "offset": p["offset"] + at} for p in item["pieces"]]
            at += item["length"]
        sequences.append({**own[0], "length": at, "tokens": b"".join(i["tokens"] for i in own), "pieces": pieces})
    sequences.sort(key=lambda s: s["length"])
    for place, sequence in enumerate(sequences):
        yield {**sequence, "open": not last and place <= FAN_IN and sequence["length"] < CAPACITY}


def _schema(doc_id: str) -> str:
    piece = f"struct<doc_id: {doc_id}, piece: int, start: bigint, length: bigint, offset: bigint>"
    return f"sequence_id long, length long, tokens binary, pieces array<{piece}>, open boolean, node long"


def pack(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens.

    A document is its token ids and a closing 0; a null text is empty.  Longer
    ones are cut into full pieces, after a first piece of what is left over.
    Returns one row per sequence: sequence_id, length, tokens (binary,
    little-endian unsigned 32-bit ids) and pieces, an array of doc_id, piece
    number, start in the document, length and offset in the sequence.  Rows
    with equal or null ids are packed one by one like all others; no rows give
    no sequences.

    ``ranks_file`` names the vocabulary, see ``vocabulary``.
    """
    files = docs.sparkSession.sparkContext.broadcast(vocabulary(ranks_file))
    schema = _schema(docs.schema["doc_id"].dataType.simpleString())

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, node = tokens_of(*files.value), TaskContext.get().partitionId()
        number, held, pool = node << 40, 0, []
        for batch in batches:
            full = []
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids = tokens.of(text or "") + SEPARATOR
                total, start = len(ids) // 4, 0
                end = (total - 1) % CAPACITY + 1
                for piece in range((total + CAPACITY - 1) // CAPACITY):
                    item = {
                        "sequence_id": number, "length": end - start, "tokens": ids[4 * start : 4 * end], "open": False, "node": node,
                        "pieces": [{"doc_id": doc_id, "piece": piece, "start": start, "length": end - start, "offset": 0}],
                    }
                    number += 1
                    (full if end - start == CAPACITY else pool).append(item)
                    held += 4 * (end - start) * (end - start < CAPACITY)
                    start, end = end, end + CAPACITY
            if full:
                yield pd.DataFrame(full)
            if held > POOL_BYTES:
                yield from _frames(_packed(pool, last=False))
                held, pool = 0, []
        yield from _frames(_packed(pool, last=False))

    def merge(own: pd.DataFrame) -> pd.DataFrame:
        items = own.to_dict("records")
        return pd.DataFrame(list(_packed(items, last=bool(own["last"].iloc[0]))), columns=[c for c in own.columns if c != "last"])

    level = stored(docs.select("doc_id", "text").mapInPandas(local, schema), "packing")
    done = level.where("not open")
    nodes = (level.agg(F.max("node")).first()[0] or 0) + 1
    while True:
        nodes = -(-nodes // FAN_IN)
        raised = level.where("open").withColumns({"node": F.floor(F.col("node") / FAN_IN), "last": F.lit(nodes == 1)})
        level = stored(raised.groupBy("node").applyInPandas(merge, schema), "packing")
        done = done.unionByName(level.where("not open"))
        if nodes == 1:
            return done.drop("open", "node")


def _frames(rows: Iterator[dict], size: int = 2000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held)
            held = []
    if held:
        yield pd.DataFrame(held)

"""The corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import os
import random
import textwrap
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm import (
    decontaminate, exact_dedup, language, licenses, packing, pseudonyms, repeats, sharding, simhash, url_lists,
)
from tierline.llm.components import components

SCHEMA = "doc_id long, text string, lang string, kept string, row string"
WORDS = "the of and to in that was for on are with as his they be at one have this from".split()


def prose(seed, count):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "er", "ing", "s"]) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, empty texts, repeated rows, a null id and a long text."""
    base = [prose(i, 150) for i in range(8)]
    texts = base + [base[0], base[0].replace(" ", "\n "), base[1] + " end", None, "", " \t\n", "one two", "12 34", prose(99, 30_000)]
    made = [(i, t, "en" if t else None, "x", "y") for i, t in enumerate(texts)]
    return [*made, made[2], (None, base[3], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def squeezed(text):
    return "".join((text or "").translate({c: None for c in (9, 10, 11, 12, 13, 32)}))


@pytest.mark.parametrize("min_rows", [256, 1])
def test_exact_copies(docs, rows, min_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[squeezed(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    share = 1000 if min_rows > 1 else 100  # the second case sends every repeated text the way of frequent ones
    found = exact_dedup.copy_groups(docs, min_rows, share).collect()
    assert len(found) == len(rows)
    for r in found:
        group = groups[squeezed(r.doc.text)]
        assert (r.keep_id, r.group_size) == (min(group)[3], len(group))
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_shards_take_only_what_is_new(docs, rows):
    placed = sharding.assign_shards(docs, sharding.even_tree(8), sharding.even_tree(9), parts=4).collect()
    assert len(placed) == len(rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_weights(spark):
    tree = [sharding.Shard(0, 0, 0, 1.0), sharding.Shard(0, 1, 1, 3.0), sharding.Shard(1, 2, 2, 4.0)]
    heavier = [*tree[:2], sharding.Shard(1, 2, 2, 8.0)]
    keys = spark.range(8000).select(sharding.place(F.col("id"), tree).alias("a"), sharding.place(F.col("id"), heavier).alias("b"))
    counts = {r.a: r["count"] for r in keys.groupBy("a").count().collect()}
    assert [round(counts[i] / 1000) for i in range(3)] == [1, 3, 4]
    assert keys.where("a != b and b != 2").count() == 0


def test_near_groups(docs, rows):
    prints = {t: simhash.fingerprint(t) for _, t, *_ in rows}
    ids = [(i, prints[t]) for i, t, *_ in rows]
    group = {n: n for n in range(len(ids))}
    for a, b in combinations(range(len(ids)), 2):
        if (ids[a][1] ^ ids[b][1]).bit_count() <= 4:
            old, new = group[b], group[a]
            group = {n: new if g == old else g for n, g in group.items()}
    least = {g: min(ids[n][0] for n in group if group[n] == g and ids[n][0] is not None) for g in set(group.values())}
    want = sorted((str(ids[n][0]), f"{ids[n][1]:016x}", least[g]) for n, g in group.items())
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()) == want
    assert simhash.drop_near_copies(docs).columns == docs.columns


def test_close_fingerprints_are_linked(spark):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 30, np.uint64)
    values = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(40):
            values.add(c ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 5), replace=False)))
    values = sorted(values)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    root = {int(np.int64(r.node).view(np.uint64)): r.root for r in components(simhash.links(frame)).collect()}
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 4:
            named = lambda v: root.get(v, int(np.uint64(v).view(np.int64)))
            assert named(a) == named(b)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, 70: 60}
    assert components(links.where("a = 5 and b = 5")).count() == 0


def test_language(spark, docs, empty):
    other = lambda i: " ".join(random.Random(i).choice(["zug", "und", "über", "schön", "nicht", "ach"]) for _ in range(60))
    labelled = [(i, prose(i, 60), "en") for i in range(30)] + [(100 + i, other(i), "de") for i in range(30)]
    profiles = language.learn_profiles(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    tests = [(prose(500, 50), "en"), (other(500), "de"), (None, "und"), ("", "und"), ("12 34 !", "und")]
    frame = spark.createDataFrame(tests, "text string, want string")
    for r in frame.select("want", language.language_of(F.col("text"), profiles).alias("f")).collect():
        assert r.f.lang == r.want and 0 <= r.f.score <= 1
    assert language.learn_profiles(empty).languages == []
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.where("lang is null or text is null").count() == 0


def test_short_texts_in_a_known_language_stay(spark):
    words = ["A.", "Avec.", "Quiz", "Jump!", "Fjord", "A.\nBy kind luck."]
    foreign = " ".join(random.Random(i).choice(["λόγος", "ψυχή", "ξένος", "φως"]) for i in range(600))
    rows = [(i, prose(i, 60), "en") for i in range(30)] + [(100 + i, w, "en") for i, w in enumerate(words)]
    rows += [(200 + i, w, None) for i, w in enumerate(words)] + [(300, foreign, None), (301, "12 34", "en")]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(r.doc_id for r in kept) == [r[0] for r in rows[:-2]] and {r.lang for r in kept} == {"en"}


def test_long_texts_are_profiled_whole():
    long = prose(3, 90_000)
    whole, half = language.text_vectors([long, long[: len(long) // 2]])
    assert whole @ half < 1 and whole @ half > 0.99


def test_packing_is_a_round_trip(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for _, t, *_ in rows)
    pieces, sequences = defaultdict(list), packing.pack(docs).collect()
    for s in sequences:
        ids, at = np.frombuffer(bytes(s.tokens), "<u4"), 0
        assert len(ids) == s.length <= 2048
        for p in s.pieces:
            assert p.offset == at
            at += p.length
            pieces[p.doc_id, p.piece].append((p.start, tuple(ids[p.offset : at].tolist())))
        assert at == s.length
    assert sum(len(p) for p in pieces.values()) == sum(len(s.pieces) for s in sequences)
    single = {i for i, *_ in rows if [r[0] for r in rows].count(i) == 1}
    joined = [sum((pieces[i, n][0][1] for n in range(sum(1 for k in pieces if k[0] == i))), ()) for i in single]
    assert all(j in want for j in joined)
    least = -(-sum(map(len, want)) // 2048)
    assert least <= len(sequences) <= least + 1  # whole documents can't always fill every sequence


@pytest.mark.parametrize("text", ["a  b", "a   b", "a \n b", "a\n \n b ", " a\n ", "it's  \n\n ok", "  ", "  x", "a   b"])
def test_words_tokenise_like_whole_texts(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        tokens = packing.Tokens(f.read())
    assert tokens.of(text) == tokens.ids(text)


def test_added_tokens_have_their_own_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    texts = [end, f"one{end}two", f"one {end} two", f"a \n {end}\n b", f"{end}{end}  x", f"it's  {end[:-1]} and {end}", "<|endof text|>"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {}
    for s in packing.pack(frame).collect():
        ids = np.frombuffer(bytes(s.tokens), "<u4").tolist()
        found.update({p.doc_id: ids[p.offset : p.offset + p.length] for p in s.pieces})
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}


@pytest.mark.parametrize("character", [" ", "\n", "\u2003", "!", "a"])
def test_endless_runs(character):
    text = f"one {character * 1_000_000}two"
    want = Tokenizer.from_str(packing.vocabulary()[1]).encode(text, add_special_tokens=False).ids
    assert packing.Tokens(*packing.vocabulary()).of(text) == np.array(want, "<u4").tobytes()


def test_best_fit():
    assert sorted(map(sorted, packing.best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]


def test_leaks(spark, docs, empty):
    item, other = prose(1000, 40), prose(1001, 40)
    edited = item.replace("e", "3", 3)
    texts = [f"{prose(5, 80)}\n{item.upper()} {prose(6, 80)}", prose(7, 50) + " " + edited, prose(8, 90), None, "", item[: len(item) // 2]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(frame, bench).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1].distance == 0 and found[1, 1].distance == 3
    assert texts[0][found[0, 1].start : found[0, 1].end] == item.upper()
    assert decontaminate.drop_leaks(frame, bench).count() == 4
    assert decontaminate.find_leaks(frame, bench.limit(0)).count() == 0


def test_items_match_from_word_to_word(spark):
    texts = ["Yesterday", "oh yes, that", "eyes", "YES", "他说天气很好吗", "polyester yes"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Yes"), (2, "天气很好")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, texts[r.doc_id][r.start : r.end]) for r in decontaminate.find_leaks(frame, bench).collect()}
    assert found == {(1, 1, "yes,"), (3, 1, "YES"), (4, 2, texts[4]), (5, 1, "yes")}


def test_edit_distance():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    draw = random.Random(4)
    for _ in range(200):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(a, 20))) for a in (1, 0))
        assert decontaminate.best_match(item, text)[0] == plain(item, text)


def test_licenses(spark):
    mit = "Copyright 2020 Somebody\n\n" + ".\n".join(licenses.SENTENCES[s] for s in ("mit-grant", "mit-keep-notice", "mit-as-is", "mit-liability"))
    texts = {
        mit: ["MIT"], "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file": ["Apache-2.0"],
        "No mark before\nReleased under the MIT License\nand more": ["MIT"], "A licence is mentioned.": [], "": [], None: [],
        "This work is licensed under the GNU General\nPublic License, version 3. SPDX-License-Identifier: MIT": ["GPL-3.0-only", "MIT"],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(frame).collect()}
    assert found == dict(enumerate(texts.values()))


def test_wrapped_license_texts(spark):
    names = {
        "mit": ("mit-grant", "mit-keep-notice", "mit-as-is", "mit-liability"), "isc": ("isc-grant",), "mpl": ("mpl-terms",),
        "bsd2": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"), "bsd3": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"),
        "apache": ("apache-grant", "apache-comply", "apache-as-is"), "gpl2": ("gpl2-later",), "gpl3": ("gpl3-later",),
    }
    want = {"mit": "MIT", "isc": "ISC", "mpl": "MPL-2.0", "bsd2": "BSD-2-Clause", "bsd3": "BSD-3-Clause", "apache": "Apache-2.0",
            "gpl2": "GPL-2.0-or-later", "gpl3": "GPL-3.0-or-later"}
    rows = []
    for short, sentences in names.items():
        for width in range(40, 90):
            wrapped = [textwrap.fill(licenses.SENTENCES[s] + (";" if s == "apache-grant" else "."), width) for s in sentences]
            for holder in ("the copyright holder", "Some Company, Inc.", "the University of Somewhere"):
                text = "\n".join(wrapped).replace("the copyright\nholder nor", "the copyright holder nor").replace("the copyright holder nor", f"{holder} nor")
                rows.append((len(rows), text.replace("\n", "\n# " if width % 2 else "\n"), want[short], list(sentences)))
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Some Company Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED."""
    rows.append((len(rows), bsd, "BSD-3-Clause", list(names["bsd3"])))
    frame = spark.createDataFrame(rows, "doc_id long, text string, want string, named array<string>")
    found = {r.doc_id: r for r in licenses.scan_licenses(frame).collect()}
    for doc_id, _, licence, sentences in rows:
        assert (found[doc_id].licenses, found[doc_id].sentences) == ([licence], sentences)


def test_pseudonyms(spark):
    # Made-up numbers: valid ones first, then ones that fail their check.
    values = ["4111 1111 1111 1111", "+1 (515) 555-5321", "152.143.123.131", "1999-02-28", "078-05-1120", "4111 1111 1111 1112", "1999-02-30"]
    texts = [f"a {v}, b {v}" for v in values] + ["nothing", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r for r in pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect()]
    assert [r.text for r in found[5:]] == texts[5:]
    for r, was in zip(found[:5], texts):
        first, second = r.replaced
        assert first == second and r.text == f"a {first.value}, b {first.value}" != was


def test_phone_numbers_with_any_area_code(spark):
    # Made-up numbers.
    numbers = ["+1 (017) 555-7713", "(123) 055-0000", "000-000-0000", "1-999-199-9999", "515.555.5321"]
    frame = spark.createDataFrame([(i, f"call {n}.") for i, n in enumerate(numbers)], "doc_id long, text string")
    found = pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect()
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    for r, was in zip(found, numbers, strict=True):
        (new,) = r.replaced
        assert new.kind == "phone" and new.value != was and shape(new.value) == shape(was) and r.text == f"call {new.value}."


def test_cards_between_other_digits(spark):
    # Made-up texts with card numbers that are published for tests; the last one has 19 digits.
    card, amex, plain, long = "4111 1111 1111 1111", "3782 822463 10005", "5500000000000004", "6304 1234 1234 1234 127"
    texts = {
        f"{card} 12/26": [card], f"{card} 123": [card], f"{amex} 1234": [amex], f"{plain} 12/26 123": [plain], f"no. 12 {card} 1": [card],
        f"{card} {card} 10.0.0.1": [card, card, "10.0.0.1"], f"{card.replace(' ', '-')}-123": [card.replace(" ", "-")], long: [long],
        f"{card} 555 123 4567": [card, "555 123 4567"], "4111 1111 1111 1112 123": [],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r, (was, values) in zip(pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect(), texts.items(), strict=True):
        assert len(r.replaced) == len(values)
        for value, new in zip(values, r.replaced):
            assert new.value != value and len(new.value) == len(value) or new.kind == "ipv4"
            was = was.replace(value, new.value, 1)
        assert r.text == was


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(17 * 23).select(
        pseudonyms.permuted(F.floor(F.col("id") / 23), F.pmod("id", F.lit(23)), F.lit(17), F.lit(23), "k", "t").alias("p")
    )
    assert pairs.distinct().count() == 17 * 23 and pairs.where("p.a >= 17 or p.b >= 23").count() == 0


def test_url_lists_as_of(spark):
    changes = spark.createDataFrame(
        [("bad.org", "spam", True, "2025-01-10"), ("bad.org", "spam", False, "2025-02-10"), ("ok.org/ads/", "ads", True, "2025-01-01"), (None, "x", True, "2025-01-01")],
        "pattern string, category string, listed boolean, day string",
    ).select("pattern", "category", "listed", F.to_timestamp("day").alias("changed_at"))
    rows = [
        ("http://www.bad.org/x", "2025-01-09", False), ("http://www.bad.org/x", "2025-01-10", True), ("http://www.bad.org/x", "2025-01-10", True),
        ("https://BAD.org", "2025-02-10", False), ("https://ok.org/ads/1", "2025-03-01", True), ("https://ok.org/news", "2025-03-01", False),
        ("https://notbad.org/", "2025-01-15", False), (None, "2025-01-15", False), ("junk", None, False),
    ]
    captures = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, day string, want boolean")
    judged = url_lists.filter_captures(captures.select("page_id", "url", F.to_timestamp("day").alias("fetched_at")), changes)
    assert {r.page_id: r.blocked for r in judged.collect()} == {i: r[2] for i, r in enumerate(rows)}


def test_repeated_passages(docs, rows):
    seen = defaultdict(int)
    for _, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] += 1
    want = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        marks = bytearray(len(data))
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                marks[i : i + 400] = b"\1" * 400
        left = hashlib.sha256(bytes(c for c, m in zip(data, marks) if not m)).hexdigest()
        want.append((str(doc_id), len(data), sum(marks), len(marks.replace(b"\0", b" ").split()), left))
    found = repeats.repeated_passages(docs).collect()
    sizes = lambda r: (sum(s.end - s.start for s in r.removed), len(r.removed))
    assert sorted((str(r.doc_id), r.n_bytes, *sizes(r), r.kept_sha256) for r in found) == sorted(want)


def test_empty_tables(spark, empty):
    bench = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    results = [
        exact_dedup.copy_groups(empty), sharding.assign_shards(empty, sharding.even_tree(2), sharding.even_tree(3)), simhash.near_groups(empty),
        language.keep_identified(empty), packing.pack(empty), decontaminate.find_leaks(empty, bench), licenses.scan_licenses(empty),
        pseudonyms.pseudonymise(empty, "key"), repeats.repeated_passages(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_checksums_of_pieces(spark, tmp_path, docs):
    from tierline.llm import jobs

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.packed_pieces(spark, str(tmp_path)).where("doc_id = 12").collect()
    assert [(r.length, r.ids_crc32) for r in rows] == [(1, zlib.crc32(b"\0\0\0\0"))]

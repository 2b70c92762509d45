"""Exact duplicates against grouping in plain Python, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from headway.llm import copies


@pytest.mark.parametrize("limit", [32 << 20, 200])
def test_equals_grouping(spark, monkeypatch, limit):
    monkeypatch.setattr(copies, "TRIE_BYTES", limit)
    rng = random.Random(limit)
    base = ["abc def", "abcdef", "ab\tc\x0bd ef ", "abcde", "", None, " \n", "é x", "éx", "x" * 50000]
    texts = [rng.choice(base) for _ in range(300)] + ["".join(rng.choices("ab ", k=rng.randint(0, 9))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, keep_id string, hash long").repartition(5)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in copies.exact_copies(docs).collect()}
    assert got == want


def test_trie_holds_each_string_once():
    rng = random.Random(1)
    trie, want = copies.Trie(), defaultdict(list)
    for i in range(2000):
        key = bytes(rng.choices(b"ab", k=rng.randint(0, 8)))
        owner = (-rng.randint(0, 3), i)
        trie.add(key, owner, 1)
        want[key].append(owner)
    assert {k: (o, n) for k, o, n in trie.take_all()} == {k: (min(v), len(v)) for k, v in want.items()}
    assert not list(trie.take_all())


def test_empty_table(spark):
    assert copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

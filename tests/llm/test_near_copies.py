"""Near duplicates against all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from headway.llm import near_copies


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts: dict, size: int, percent: int) -> dict:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = list(texts)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, size, percent):
    rng = random.Random(size)
    words = ["".join(rng.choices("abcdeÉf", k=4)) for _ in range(300)]
    texts: list = [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "a b c", "a b  c", "É x y", "é x y"]
    for family in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    texts += [texts[20].upper(), texts[20], texts[21]]
    docs = spark.createDataFrame([(i * 7 % 1009, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a int")
    want = brute_force({i * 7 % 1009: t for i, t in enumerate(texts)}, size, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, size, percent).collect()}
    assert got == want


def test_pages_of_one_template_just_below_the_limit(spark):
    """Many made-up pages overlap by 0.82; planted pairs among them by a little more than 0.85."""
    rng = random.Random(5)
    template = [f"t{i}" for i in range(270)]
    own = iter(range(10**9))
    page = lambda: template + [f"u{next(own)}" for _ in range(32)]
    texts = [page() for _ in range(1500)]
    planted = {}
    for i in rng.sample(range(1500), 100):
        # 25 of some 300 shingles differ on each side.
        planted[len(texts)] = i
        texts.append(texts[i][:-23] + [f"u{next(own)}" for _ in range(23)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    one, two = (shingles(" ".join(texts[i]), 3) for i in next(iter(planted.items())))
    other = shingles(" ".join(texts[0 if 0 not in planted.values() else 1]), 3)
    assert 0.85 <= len(one & two) / len(one | two) < 0.87 and 0.79 < len(one & other) / len(one | other) < 0.85
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, 3, 85).collect()}
    assert got == {i: planted.get(i, i) for i in range(len(texts))}


def test_texts_of_unlike_pairs_stay_where_they_are(spark):
    """Made-up sets of many sizes: none that overlaps enough is left out, and hardly any that clearly doesn't stays."""
    rng = random.Random(9)
    rows, pairs, overlap = [], [], {}
    for k in range(400):
        n = rng.choice([1, 5, 40, 127, 129, 500, 2100])
        one = {rng.getrandbits(64) for _ in range(n)}
        two = set(sorted(one)[rng.randint(0, n // 3):]) | {rng.getrandbits(64) for _ in range(rng.randint(0, n // 8))}
        sets = np.array(sorted(one) + sorted(two), np.uint64)
        bits = near_copies._parities(sets, np.array([0, len(one), len(sets)]))
        rows += [(2 * k, len(one), bits[0]), (2 * k + 1, len(two), bits[1])]
        pairs.append((2 * k, 2 * k + 1))
        overlap[2 * k] = n, len(one & two) / len(one | two)
    left = {r.a for r in near_copies.possible(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(
        rows, "doc_id long, n_shingles int, parity binary"), 85).collect()}
    assert {a for a, (_, share) in overlap.items() if share >= 0.85} <= left
    unlike = {a for a, (n, share) in overlap.items() if n >= 127 and share < 0.8}
    assert len(unlike) > 50 and len(unlike & left) < len(unlike) / 20


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

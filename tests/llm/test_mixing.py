"""Source mixing against a plain simulation, on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from headway.llm import mixing


def brute_targets(sizes: dict, weights=(1, 2, 3), repeats=3) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def tables(rng):
    hot = [("hot", 400)] + [(s, rng.randint(1, 40)) for s in ("b", "é", "Z", None, "a", "tiny")]
    return [(s, rng.choice([None, "", " one ", "word " * rng.randint(1, 90)])) for s, n in hot for _ in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken(spark, seed):
    rows = [(i, s, t, 5) for i, (s, t) in enumerate(tables(random.Random(seed)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long").drop("size")
    got = mixing.taken(mixing.sizes_in_words(docs)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t, _ in rows}
    per = defaultdict(int)
    for i, s, _, _ in rows:
        per[s] += size[i]
    want = brute_targets(per)
    words = defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == per[r.source] and 0 <= r.times <= 3
        assert r.target == pytest.approx(want[r.source])
        words[r.source] += r.times * r.size
    for s in per:
        assert abs(words[s] - want[s]) <= 45.001


def test_mix_takes_turns_and_keeps_columns(spark):
    rows = [(i, s, "word " * 10, "mine") for i, s in enumerate(["a"] * 300 + ["b"] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, finish string")
    mixed = mixing.mix(docs, weights=(1, 3)).collect()
    assert mixed[0].asDict().keys() == {"doc_id", "source", "text", "finish"} and mixed[0].finish == "mine"
    half = mixed[:len(mixed) // 2]
    assert sum(r.source == "b" for r in half) / len(half) == pytest.approx(0.75, abs=0.01)
    assert mixed == mixing.mix(docs.repartition(7), weights=(1, 3)).collect()


def test_finish_times_give_the_order_of_the_mix(spark):
    rows = [(i, s, "word " * (i % 7 + 1)) for i, s in enumerate(["a"] * 90 + ["b"] * 40 + ["c"] * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = mixing.taken(mixing.sizes_in_words(docs)).collect()
    for r in taken:
        rounds = [k for k in range(3) if k * r.source_size + r.before + r.size / 2 <= r.target]
        assert r.finishes == pytest.approx([(k * r.source_size + r.before + r.size) / r.weight for k in rounds])
        # The end of the mix lies at most half a document before the last finish.
        assert all(at <= r.finish + r.size / 2 / r.weight + 1e-9 for at in r.finishes)
    assert {r.times for r in taken} >= {0, 1, 3}
    order = sorted((at, r.doc_id) for r in taken for at in r.finishes)
    assert [r.doc_id for r in mixing.mix(docs).collect()] == [i for _, i in order]


def test_without_rows_or_words(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.taken(mixing.sizes_in_words(empty)).count() == 0 and mixing.mix(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, "a", " ")], "doc_id long, source string, text string")
    assert {r.times for r in mixing.taken(mixing.sizes_in_words(blank)).collect()} == {0}

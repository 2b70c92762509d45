"""Exact search, hard negatives and whitening against plain numpy, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import negatives, search, whitening, whole

ODD = [None, [], [None, 1.0, 1.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0], [1.0, 2.0]]


def made_up(seed: int, n: int, size: int = 6) -> list[list[float]]:
    """Vectors around a few centres, every fifth an exact copy of the one before, so that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((4, size))
    rows = [(centres[rng.integers(4)] + rng.standard_normal(size) * 0.3).tolist() for _ in range(n)]
    for i in range(5, n, 5):
        rows[i] = rows[i - 1]
    return rows


def integers(vector, scale):
    return np.floor(np.array(vector, float) * scale).astype(np.int64)


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(whole, "QUERIES", 7)
    monkeypatch.setattr(whole, "ROWS", 50)


def test_search_equals_all_scores(spark, small_cells):
    rows = list(enumerate([*made_up(1, 230), *ODD[:5], [0.0] * 6, [1e30] * 6]))
    # Extra columns carry names that the search uses itself.
    data = [(i, v, i, "x") for i, v in rows] + [(None, [1.0] * 6, 0, "x")]
    got = search.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>, size int, block string"),
                         F.col("vec_id") % 10 == 0, k=4).collect()
    good = {i: np.clip(np.array(v) * 1024, -whole.LARGEST, whole.LARGEST) for i, v in rows if v and len(v) == 6}
    good = {i: np.floor(v).astype(np.int64) for i, v in good.items()}
    want = set()
    for q in [i for i in good if i % 10 == 0]:
        best = sorted((-int(x @ good[q]), i) for i, x in good.items() if i != q)[:4]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_with_weak_terms():
    """One component decides most of the score, so the others are probed for few rows."""
    rng = np.random.default_rng(2)
    query = np.array([1000, 1, 1, 1, 1, 1, 1, 1])
    terms = rng.integers(-100, 100, (8, 5000))
    terms[0, :10] = 90
    scores, ids = search.best(query, terms, np.arange(5000), -1, 3)
    all_scores = query @ terms
    order = np.lexsort((np.arange(5000), -all_scores))[:3]
    assert ids.tolist() == order.tolist() and scores.tolist() == all_scores[order].tolist()


def test_few_rows_and_empty_tables(spark):
    kind = "vec_id long, embedding array<float>, label int"
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1)], kind)
    assert [tuple(r) for r in search.nearest(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 512)]
    assert negatives.hard_negatives(two, F.col("vec_id") == 0).count() == 0
    none = spark.createDataFrame([], kind)
    assert search.nearest(none, F.lit(True)).count() == 0
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert whitening.whiten(none.select("vec_id", F.col("embedding").cast("array<long>").alias("whole"))).count() == 0


def test_hard_negatives_equal_all_scores(spark, small_cells):
    rng = np.random.default_rng(3)
    # Half of the rows carry one label.
    rows = [(i, v, None if i % 31 == 0 else int(max(0, rng.integers(-3, 4)))) for i, v in enumerate([*made_up(4, 260), *ODD])]
    got = negatives.hard_negatives(spark.createDataFrame(
        [(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, place string"), F.col("vec_id") % 7 == 0)
    good = {i: (integers(v, 256), label) for i, v, label in rows if v and len(v) == 6 and label is not None}
    want = set()
    for a in [i for i in good if i % 7 == 0]:
        ranked = sorted((-int(x @ good[a][0]), i) for i, (x, _) in good.items() if i != a)
        same = [(i, -s) for s, i in ranked if good[i][1] == good[a][1]][:5]
        for positive, score in same:
            fit = [(i, -s) for s, i in ranked if good[i][1] != good[a][1] and 50 * score <= -100 * s <= 95 * score]
            want |= {(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(fit[:3], 1)}
    found = got.collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 300


def test_tree_ranges_hold_and_skip_candidates():
    """Anchors close to each other pass on ranges that leave out most candidates."""
    rng = np.random.default_rng(5)
    anchors = rng.integers(-1000, 1000, (1, 8)) + rng.integers(-9, 10, (40, 8))
    x = rng.integers(-1000, 1000, (3000, 8))
    order, parents = negatives.spanning_tree(anchors)
    assert sorted(order) == list(range(40)) and all(p < i for i, p in enumerate(parents))
    scored = 0

    def wanted(i, low, high):
        exact = x @ anchors[order[i]]
        assert (low <= exact).all() and (exact <= high).all()
        return np.flatnonzero(high >= np.sort(exact)[-20])

    for i, rows, scores in negatives.walk(anchors[order], parents, x, wanted):
        assert (scores == x[rows] @ anchors[order[i]]).all()
        scored += len(rows)
    assert scored < 40 * 3000 / 4


@pytest.mark.parametrize("n,size,repeat", [(300, 12, 1), (40, 30, 1), (12, 3, 4)])
def test_whitening_equals_eigenvectors(spark, n, size, repeat):
    rng = np.random.default_rng(size)
    x = (rng.standard_normal((n, size)) * np.linspace(500, 50, size)).astype(np.int64) + 100_000
    rows = [(i, x[i].tolist()) for i in range(n)] * repeat + [(-1, None), (-2, []), (-3, [None] * size), (-4, [5] * (size + 1))]
    got = whitening.whiten(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, whole array<long>, n int"), 5)
    got = got.repartition(1).collect()
    total, k = n * repeat, min(5, size)
    y = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == total * k
    for row in got:
        e, axis = values[row.component - 1], axes[:, row.component - 1]
        assert abs(abs(row.whitened) - abs(y[row.vec_id] @ axis) / e ** 0.5) < 1e-6
        assert abs(row.explained - e / values.sum()) < 1e-9 and row.identity_error < 1e-9
        away = [total * int(c) - repeat * int(s) for c, s in zip(x[row.vec_id], x.sum(axis=0))]
        assert row.n == total and row.deviation == sum(a * a for a in away)


def test_whitening_without_variance(spark):
    kind = "vec_id long, whole array<long>"
    assert whitening.whiten(spark.createDataFrame([(1, [3, 4])], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, [3, 4]) for i in range(9)], kind)).count() == 0
    # One direction holds all variance, and deviations beyond 64 bits are null.
    got = whitening.whiten(spark.createDataFrame([(1, [0, 7]), (2, [2 ** 33, 7])], kind)).collect()
    assert [(r.vec_id, r.component, r.deviation, abs(round(r.whitened, 6))) for r in sorted(got)] == [
        (1, 1, None, 1.0), (2, 1, None, 1.0)]

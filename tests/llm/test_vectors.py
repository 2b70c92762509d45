"""Near-duplicate vectors against all pairs, on made-up and stored vectors."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from headway.llm import vectors
from tests.conftest import data_root


def brute_force(rows: dict) -> dict:
    good = {i: np.array(v, float) for i, v in rows.items()
            if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links = {i: set() for i in rows}
    for size in {len(v) for v in good.values()}:
        ids = np.array([i for i, v in good.items() if len(v) == size])
        x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
        for a, b in zip(*np.nonzero(x @ x.T >= 0.95)):
            if a != b:
                links[int(ids[a])].add(int(ids[b]))
    out, seen = {}, set()
    for i in sorted(rows):
        if i in seen:
            continue
        todo, group = [i], {i}
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        out |= {j: (len(links[j]), i) for j in group}
    return out


@pytest.mark.parametrize("block", [1024, 16])
def test_equals_all_pairs_with_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(block)
    rows: list = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0, 0.0], [2.0, 0.0]]
    for family in range(30):
        center = rng.standard_normal(8)
        rows += [(center + rng.standard_normal(8) * rng.choice([0, 0.1, 0.3])).tolist() for _ in range(rng.integers(1, 30))]
    data = [(i * 3 % 1999, v, "x") for i, v in enumerate(rows)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>, links string")).collect()}
    want = brute_force({i: v for i, v, _ in data})
    assert set(got) == set(want)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())


def test_recall_near_the_limit(spark):
    """Stored embeddings, each with a few disturbed copies made for the test."""
    stored = spark.read.parquet(os.path.join(data_root(), "sf0.01", "embeddings.parquet")).collect()
    rng = np.random.default_rng(5)
    rows = {}
    for r in stored:
        x = np.array(r.embedding, float)
        for k in range(4):
            noise = rng.standard_normal(len(x)) * np.linalg.norm(x) / len(x) ** 0.5 * 0.2
            rows[r.vec_id * 4 + k] = (x + noise * (k > 0)).tolist()
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").repartition(4)).collect()}
    want = brute_force(rows)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values()) > 0


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

"""Summaries with exact percentiles against numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.functions.stats import summarize


def expected(values: list[float]) -> tuple:
    if not values:
        return (0, None, None, None, None, None)
    return (len(values), min(values), np.mean(values), *np.percentile(values, [50, 99]), max(values))


def test_equals_numpy(spark):
    rng = random.Random(11)
    groups = {
        "wide": [rng.uniform(-50, 500) for _ in range(3000)] + [None] * 9,
        # Both medians' neighbours are heavy, and lie in different seconds.
        "two heavy neighbours": [29.999999] * 2000 + [30.0] * 2000,
        "within a second": [30 + rng.randrange(50) / 1e6 for _ in range(2001)],
        "one row": [1.25],
        "no value": [None, None],
        None: [-0.5, -0.25, 4.0, 4.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in values]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: tuple(r)[1:] for r in summarize(df, ["k"], F.col("v")).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        assert got[k] == pytest.approx(expected([v for v in values if v is not None]), abs=1e-9), k
    overall = tuple(summarize(df, [], F.col("v")).first())
    assert overall == pytest.approx(expected([v for _, v in rows if v is not None]), abs=1e-9)


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert summarize(df, ["k"], F.col("v")).count() == 0
    assert tuple(summarize(df, [], F.col("v")).first()) == expected([])

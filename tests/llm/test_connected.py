"""Connected ids against a plain search, on links of several shapes."""

from __future__ import annotations

import random

import pytest

from headway.llm import common


def searched(links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each id reaches, if it is smaller than the id itself."""
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out: dict[int, int] = {}
    for first in sorted(near):
        todo = [first] if first not in out else []
        while todo:
            one = todo.pop()
            if one not in out:
                out[one] = first
                todo += near[one]
    return {i: root for i, root in out.items() if i != root}


@pytest.mark.parametrize("merged", ["true", "false"])
def test_equals_a_search(spark, merged):
    """With all links in one task, and with few in each of many."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    rng = random.Random(7)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((5, k) for k in range(2000, 2050)), (2049, 3000), (3, 3), (9, 8), (8, 9), (9, 8)]
    links += [(rng.randrange(4000, 4200), rng.randrange(4000, 4200)) for _ in range(110)]
    edges = spark.createDataFrame(links, "a long, b long").repartition(5)
    spark.conf.set(setting, merged)
    try:
        found = common.connected(edges).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.id: r.component for r in found} == searched(links)


def test_no_links(spark):
    assert common.connected(spark.createDataFrame([], "a long, b long")).count() == 0

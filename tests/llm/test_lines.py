"""Line deduplication on small made-up documents."""

from __future__ import annotations

import random
import time

import numpy as np

from headway.llm import lines


def test_alignment_is_a_common_subsequence():
    rng = random.Random(0)
    for size in (3, 40, 400):
        for _ in range(60):
            a = [rng.randrange(size) for _ in range(rng.randint(0, 30))]
            b = [rng.randrange(size) for _ in range(rng.randint(0, 30))]
            pairs = lines.patience(a, b)
            assert all(a[i] == b[j] for i, j in pairs)
            assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
            assert lines.patience(a, a) == [(i, i) for i in range(len(a))]


def test_lines_that_repeat_without_end_align_in_seconds():
    begun = time.time()
    ha, ho = 7, 9
    pairs = lines.patience([1] + [ha] * 100_000 + [2], [ha] * 60_000 + [3, ha])
    assert len(pairs) >= 60_000 and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    pairs = lines.patience([ha, ho, ho] * 30_000 + [ha], [ho, ha] + [ho, ho, ha] * 20_000 + [ho])
    assert len(pairs) >= 60_000
    assert time.time() - begun < 20


def test_long_run_is_common_and_cannot_be_extended():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (np.array([rng.randrange(3) for _ in range(rng.randint(0, 40))], np.uint64) for _ in range(2))
        found = lines.long_run(a, b)
        assert (found is None) == (not set(a.tolist()) & set(b.tolist()))
        if found:
            i, j, n = found
            assert n and a[i:i + n].tolist() == b[j:j + n].tolist()
            assert i == 0 or j == 0 or a[i - 1] != b[j - 1]
            assert i + n == len(a) or j + n == len(b) or a[i + n] != b[j + n]


def test_later_documents_lose_shared_blocks(spark):
    unique = iter(range(10**6))
    own = lambda n: [f"line number {next(unique)} with some words of its own" for _ in range(n)]
    one, two, third = own(6), own(6), own(5)
    texts = {
        1: one + two, 2: own(2) + one[1:5] + own(1), 3: third + two[2:5] + ["", ""], 4: one + two,
        5: own(1) + ["short"] + own(1), 6: ["short"] + own(2), 7: [""], 8: third + one[:3], 9: own(1) * 5,
    }
    rows = [(i, "\n".join(t), 3) for i, t in texts.items()] + [(10, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    got = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    left = {i: t for i, t in texts.items()}
    left[2] = texts[2][:2] + texts[2][6:]
    left[3] = third + ["", ""]
    left[4], left[8] = [], []
    assert {i: r.text for i, r in got.items()} == {**{i: "\n".join(t) for i, t in left.items()}, 10: None}
    assert {i: r.n_removed for i, r in got.items() if r.n_removed} == {2: 4, 3: 3, 4: 12, 8: 8}
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_every_shared_block_has_a_partner(spark):
    x, y, long, short = "x" * 60, "y" * 60, "z" * 110, "s" * 20
    # The lines of a block occur first in different documents, or only its long line occurs earlier.
    texts = [[x, "1"], [y, "2"], ["3", x, y], [x, y, "4"], [long, "5"], ["6", long, short, ""], [long, short, "", "7"],
             ["8", short, long], [x], [y, x]]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    left = texts[:3] + [["4"], texts[4], ["6", short, ""], ["7"], ["8", short], [x], [y, x]]
    assert got == {i: "\n".join(t) for i, t in enumerate(left, 1)}

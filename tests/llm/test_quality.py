"""The n-gram model against a direct computation, and how it tells good texts from bad."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from headway.llm import common, quality
from tests.conftest import data_root


def test_probabilities_add_up_and_equal_a_direct_model(spark):
    texts = ["abracadabra abba", "a cab", "drab crab", "bad cad", "abracadabra"] * 2 + ["dab"]
    docs = spark.createDataFrame([(i, "xx", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    model = quality.train(docs, docs.select("doc_id", "lang"))
    for context in (b"\n\n\n\n", b"abra", b"zzzz", b" cab"):
        key = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert np.exp(model.log("xx", key)).sum() == pytest.approx(1)
    # The shortest model: continuation counts of single bytes with their discounts.
    grams = Counter(p[i:i + 5] for t in texts for p in ["\n\n\n\n" + t] for i in range(len(t)))
    level = set(grams)
    for size in (4, 3, 2):
        level = {g[-size:] for g in level}
    n = Counter(g[-1] for g in level)
    of = Counter(n.values())
    y = of[1] / (of[1] + 2 * of[2]) if of[1] and of[2] else None
    sure = all(of[k] for k in (1, 2, 3, 4))
    d = [0.5, 0.75, 0.9] if not sure else [max(0.05, k - (k + 1) * y * of[k + 1] / of[k]) for k in (1, 2, 3)]
    less = {c: min(d[min(k, 3) - 1], k) for c, k in n.items()}
    total = sum(n.values())
    key = np.array([(ord("z") << 8) + ord(c) for c in n], np.uint64)
    want = [(n[c] - less[c]) / total + sum(less.values()) / total / 256 for c in n]
    assert np.exp(model.log("xx", key)) == pytest.approx(want)


def test_keeps_good_texts_and_drops_bad_ones(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = {r.doc_id: r for r in common.read(spark, folder, "labels").collect()}
    kept = defaultdict(list)
    for r in quality.judged_documents(spark, folder).collect():
        if r.doc_id in labels:
            kept[labels[r.doc_id].quality].append(r.kept)
    assert np.mean(kept[1]) > 0.97 and np.mean(kept[0]) < 0.4


def test_keeps_good_texts_that_no_model_has_seen(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = common.read(spark, folder, "documents")
    trusted = quality.trusted_documents(spark, folder)
    hidden = trusted.where("pmod(hash(doc_id), 4) = 0")
    got = quality.judged(docs, trusted.subtract(hidden)).join(hidden, "doc_id").toPandas()
    few = got[got["lang"] != "en"]
    assert len(few) > 15 and few["kept"].mean() > 0.85 and got["kept"].mean() > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "good text"), (2, "en", "good text here"), (3, "en", None), (4, "en", ""),
                                  (5, "xx", "good text"), (6, "en", "good text here")], "doc_id long, lang string, text string")
    ids = lambda *i: spark.createDataFrame([(x, "en") for x in i], "doc_id long, lang string")
    got = {r.doc_id: r.kept for r in quality.judged(docs, ids(2, 6, 3, 99)).collect()}
    assert got[2] and got[6] and not got[3] and not got[4] and len(got) == 6
    got = {r.doc_id: r.kept for r in quality.judged(docs, ids(99)).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True, 6: True}
    assert quality.judged(docs.limit(0), ids(1)).count() == 0
    # One trusted text sets no limit.
    got = {r.doc_id: r.kept for r in quality.judged(docs, ids(2)).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True, 6: True}

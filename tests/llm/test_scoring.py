"""Scores of a held-out part of the stored texts, and exact token counts."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from headway.llm import common, scoring
from tests.conftest import data_root


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


@pytest.fixture(scope="module")
def scored(spark):
    folder = os.path.join(data_root(), "sf0.01")
    texts = {r.doc_id: r.text for r in common.read(spark, folder, "documents").collect()}
    return texts, {r.doc_id: r for r in scoring.scored_documents(spark, folder).collect()}


def test_counts_and_base_score_are_exact(scored):
    texts, got = scored
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    count = Counter(t for i, text in texts.items() if not held[i] for t in tokens(text))
    total, kinds = sum(count.values()), len(count)
    assert set(got) == set(texts)
    for i, text in texts.items():
        own = tokens(text)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[i], len(own), sum(count[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own))


def test_held_out_texts_take_few_bits(scored):
    texts, got = scored
    rows = [r for r in got.values() if r.held_out]
    assert all(r.score < 0 for r in rows)
    plain = {r.doc_id: scoring.plain(texts[r.doc_id]) for r in rows}
    bits = sum(r.bits_per_byte * len(plain[r.doc_id]) for r in rows)
    # Held-out texts don't learn from each other, so each is compressed by itself.
    assert bits < 0.8 * 8 * sum(len(zlib.compress(text, 9)) for text in plain.values())
    # Token frequencies alone give all unknown words one price; with few of them the model is better.
    known = [r for r in rows if r.n_known >= 0.93 * r.n_tokens]
    assert sum(r.score for r in known) > sum(r.base_score for r in known)


def test_bit_predictions_add_up_to_one():
    rng = np.random.default_rng(0)
    mixer = scoring.Mixer(rng.integers(0, 65536, scoring.ORDER * scoring.SLOTS).astype(np.uint16))
    mixer.refine(rng.integers(1, 9, (2, len(mixer.weights) * scoring.STEPS)).cumsum(0)[::-1].astype(float))
    context = np.uint64(int.from_bytes(b"abcd", "big") << 8)
    assert (10 ** mixer.log10(context + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1, abs=1e-3)


def test_odd_texts_and_no_training(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "A  b\n", 0), (4, "x" * 200000, 0)],
                                 "doc_id long, text string, n int")
    for condition in ("true", "false"):
        got = {r.doc_id: r for r in scoring.score(docs, condition).collect()}
        assert [got[i].n_tokens for i in (1, 2, 3, 4)] == [1, 1, 3, 2]
        assert got[1].score == got[2].score < 0 and all(math.isfinite(r.score) for r in got.values())
    assert scoring.score(docs.limit(0), "true").count() == 0

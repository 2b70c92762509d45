"""Repeat removal against a brute-force search over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from headway.llm import repeats


def brute_force(texts: dict[int, bytes], window: int) -> dict[int, bytes]:
    seen: dict[bytes, int] = {}
    for text in texts.values():
        for i in range(len(text) - window + 1):
            seen[text[i:i + window]] = seen.get(text[i:i + window], 0) + 1
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        out[doc] = bytes(b for b, g in zip(text, gone) if not g)
    return out


def made_up_texts(seed: int, window: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(40) for _ in range(4)] + ["x" * (window - 1), "y" * window]
    texts: list[str | None] = [None, "", "a", "ab " * 150, "z" * 500, prose(3000)]
    for _ in range(60):
        texts.append(" ".join(rng.choice([prose(rng.randint(0, 60)), rng.choice(passages)])
                              for _ in range(rng.randint(1, 5))))
    texts += [texts[10], texts[10], texts[5][:9000] + "!" + texts[5][9000:]]
    return texts


@pytest.mark.parametrize("window", [64, 200])
@pytest.mark.parametrize("small_shards", [False, True])
def test_equals_brute_force(spark, monkeypatch, window, small_shards):
    if small_shards:
        # Several shards for one anchor, pieces of a text and batches of a shard.
        monkeypatch.setattr(repeats, "SHARD_STRETCHES", 2)
        monkeypatch.setattr(repeats, "PIECE_BYTES", 2500)
        monkeypatch.setattr(repeats, "SHARD_BYTES", 1500)
    texts = made_up_texts(window, window)
    docs = spark.createDataFrame([(i, t, "extra", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, spans long")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, window).collect()}
    want = brute_force({i: (t or "").encode() for i, t in enumerate(texts)}, window)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert any(r.spans for r in got.values())
    for i, r in got.items():
        assert r.n_bytes - sum(e - b for b, e in r.spans) == len(want[i])


def test_suffix_array_and_common_prefixes():
    texts = [b"banana", b"ananas", b"", b"bananabanana", b"a"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    room = ends[owner] - np.arange(len(data))
    order = repeats.suffix_array(data, room)
    suffixes = [bytes(data[i:i + room[i]]) for i in order]
    assert suffixes == sorted(suffixes)
    shared = repeats.common_prefixes(data, order, ends - lengths, lengths, room)
    for before, at, one, two in zip(order, order[1:], suffixes, suffixes[1:]):
        assert shared[at] == next((k for k, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_an_anchor_may_fill_several_batches(monkeypatch):
    """Rows of one anchor that go on over whole batches after the shard is full are still searched together."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    rng = random.Random(5)
    text = lambda: rng.randbytes(300)
    passage = rng.randbytes(250)
    texts = [text() for _ in range(12)]
    texts[0], texts[9] = passage + texts[0], texts[9] + passage
    rows = pd.DataFrame({"anchor": [7] * 10 + [8] * 2, "shard": 0, "shards": 1, "whole": False,
                         "doc_id": range(12), "first": 0, "text": texts})
    batches = [rows.iloc[i:i + 2] for i in range(0, 12, 2)]
    found = pd.concat(repeats._shards(200)(iter(batches)))
    assert sorted(zip(found["doc_id"], found["first"], found["last"])) == [(0, 0, 50), (9, 300, 350)]

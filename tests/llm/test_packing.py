"""Packing is an exact round trip within its limits, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from headway.llm import packing

ODD = ["", " ", "  two  gaps ", "it's  they'll 12 3", "a\n b", "a \nb", " x y", "tab\t x", "<|endoftext|> <|endoftext|>", "a <|endoftext|> b", "<|endoftext|>c", "<|endoftext",
       "word " * 3000, "x" * 5000, "é ü 漢字 🙂 🙂", "end\n", "\x1c \x1f a", "a  b"]


def folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    words = packing.Words(os.path.join(folder(), packing.TOKENIZER_FILE))
    rng = random.Random(0)
    mixed = ["".join(rng.choices(["a", "bc", " ", " ", "\n", "'s", "1", "é", ".", "\t"], k=30)) for _ in range(500)]
    for text in ODD + mixed + mixed:
        assert np.frombuffer(words(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("limits", [(64, None, None), (64, 3, 40), (1024, None, None)])
def test_round_trip_within_limits(spark, limits):
    tokens, pieces, loss = limits
    rng = random.Random(tokens)
    path = os.path.join(folder(), packing.TOKENIZER_FILE)
    rows = [(i, rng.choice([None, "", "Question about trains? " * rng.randint(1, 20)]),
             rng.choice([None, *ODD, "made up answer " * rng.randint(1, 90)]), "x") for i in range(400)]
    examples = spark.createDataFrame(rows, "doc_id long, prompt string, text string, ids string").repartition(3)
    got = packing.pack(examples, path, tokens, pieces, loss).collect()
    words = packing.Words(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, prompt, text, _ in rows:
        parts = sorted(by_doc[i], key=lambda r: r.start)
        ids = words(prompt or "") + words(text or "") + bytes(4)
        assert b"".join(bytes(p.ids) for p in parts) == ids
        assert all(p.doc_tokens == len(ids) // 4 for p in parts)
        assert sum(p.loss_tokens for p in parts) == (len(ids) - len(words(prompt or ""))) // 4
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        total = sum(p.length for p in parts)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert total <= tokens and len(parts) <= (pieces or tokens) and sum(p.loss_tokens for p in parts) <= (loss or tokens)
        padding += 0 if total & (total - 1) == 0 else tokens - total
    if loss is None:
        assert padding == 0


def test_very_short_documents_leave_no_padding(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'one two' AS text").repartition(2)
    sizes = defaultdict(int)
    for r in packing.pack_table(docs, folder()).collect():
        sizes[r.sequence_id] += r.length
    assert sum(sizes.values()) == 9000 and all(n & (n - 1) == 0 for n in sizes.values())
    assert sum(n == 1024 for n in sizes.values()) >= 7


def test_empty_table(spark):
    assert packing.pack_table(spark.createDataFrame([], "doc_id long, text string"), folder()).count() == 0

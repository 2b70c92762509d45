"""Packing of tokenised examples into training sequences of a fixed length.

A sequence has room for so many tokens, pieces of examples and tokens that
bear loss. Each task keeps one open window of pieces and fills sequences from
it by the dot product of a piece's needs with the room that is left; a piece
that is longer than the room is cut, so that sequences end up full. The last
tokens of a task go to sequences as long as powers of two, which need no
padding. No data moves between tasks.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary's byte-pair encoding splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Its token that ends a text. Where a text holds its name, that stands for the token.
END = "<|endoftext|>"
# Pieces from which a sequence is filled, at least.
WINDOW = 256
# Distinct words whose tokens a worker remembers.
REMEMBERED_WORDS = 800_000


class Words:
    """Token ids of texts, as little-endian 32-bit bytes.

    The tokenizer never joins text across a single space that stands between
    two visible characters, so a text is cut there and the tokens of each
    word are remembered together with the space before it.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = struct.pack("<I", len(ranks))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        return self.end.join(map(self._plain, text.split(END)))

    def _plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        missing = set(rest).difference(self.known)
        if not first or first[-1].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in missing):
            return self._with_wide_gaps(first, rest)
        long = {}
        for word in missing:
            (self.known if len(word) < 64 else long)[word] = self.encode(" " + word)
        get = self.known.__getitem__ if not long else lambda w: long.get(w) or self.known[w]
        return self.encode(first) + b"".join(map(get, rest))

    def _with_wide_gaps(self, first: str, rest: list[str]) -> bytes:
        """Words that have more white space than one space beside them are encoded together."""
        parts, run = [], [first]
        for word in rest:
            if run[-1] and not run[-1][-1].isspace() and word and not word[0].isspace():
                parts.append(" ".join(run))
                run = ["", word]
            else:
                run.append(word)
        return b"".join(map(self.encode, [*parts, " ".join(run)]))


@lru_cache(maxsize=2)
def _words(path: str) -> Words:
    return Words(path)


class Packer:
    """Fills sequences from a window of pieces under three limits.

    A piece is ``(example, start, length, free)``: its tokens before ``free``,
    counted from the start of the example, bear no loss.
    """

    def __init__(self, tokens: int, pieces: int, loss: int) -> None:
        self.limits = np.array([tokens, pieces, loss], float)
        # Pieces of one token each may be needed to fill a sequence.
        self.slots = np.zeros((max(WINDOW, tokens) + 1, 3))
        self.open: dict[int, tuple[int, int, int, int]] = {}
        self.spare = list(range(len(self.slots)))[::-1]
        self.tokens = self.used = 0

    def ready(self) -> bool:
        """Whether the window has enough pieces to choose from, and tokens for a whole sequence."""
        return len(self.open) >= WINDOW and self.tokens >= self.limits[0]

    def add(self, example: int, start: int, n: int, free: int) -> None:
        slot = self.spare.pop()
        self.tokens += n
        self.used = max(self.used, slot + 1)
        self._put(slot, example, start, n, free)

    def _put(self, slot: int, example: int, start: int, n: int, free: int) -> None:
        self.open[slot] = (example, start, n, free)
        self.slots[slot] = (n, 1, max(0, start + n - max(start, free)))

    def fill(self, length: int) -> list[tuple[int, int, int]]:
        """One sequence of at most ``length`` tokens: ``(example, start, length)`` of its pieces."""
        most = np.minimum(self.limits, [length, np.inf, length])
        left, taken, need = most.copy(), [], self.slots[:self.used]
        while left[0] > 0 and left[1] > 0 and self.open:
            fits = (need <= left).all(axis=1) & (need[:, 1] > 0)
            # The piece whose needs lie most along the room that is left.
            score = np.where(fits, need @ (left / most ** 2), -1.0)
            slot = int(np.argmax(score))
            if score[slot] < 0:
                # None fits whole: cut the one that fills the most.
                heads = {k: int(min(n, left[0], max(0, free - start) + left[2]))
                         for k, (_, start, n, free) in self.open.items()}
                slot = max(heads, key=heads.get)
                if not heads[slot]:
                    break
                example, start, size, free = self.open[slot]
                n = heads[slot]
                self._put(slot, example, start + n, size - n, free)
            else:
                example, start, n, free = self.open.pop(slot)
                need[slot] = 0
                self.spare.append(slot)
            taken.append((example, start, n))
            self.tokens -= n
            left -= (n, 1, max(0, start + n - max(start, free)))
        return taken


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, loss_tokens long, ids binary")


def _packed(path: str, tokens: int, pieces: int, loss: int, with_ids: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _words(path)
        packer = Packer(tokens, pieces, loss)
        texts: dict[int, list] = {}         # doc_id, ids, first token that bears loss, tokens not yet placed
        sequence = TaskContext.get().partitionId() << 40
        number, rows = 0, []

        def place(taken: list[tuple[int, int, int]]) -> None:
            nonlocal sequence
            offset = 0
            for example, start, n in taken:
                doc, ids, free, _ = held = texts[example]
                part = ids[4 * start:4 * (start + n)]
                rows.append((doc, start, n, zlib.crc32(part), len(ids) // 4, sequence, offset,
                             max(0, start + n - max(start, free)), part if with_ids else None))
                offset += n
                held[3] -= n
                if not held[3]:
                    del texts[example]
            sequence += 1

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[x.split()[0] for x in _PIECES.split(", ")])
            rows.clear()
            return out

        for batch in frames:
            for doc, prompt, text in batch.itertuples(index=False, name=None):
                free = encode(prompt) if prompt else b""
                ids = free + (encode(text) if text else b"") + bytes(4)
                n = len(ids) // 4
                texts[number] = [doc, ids, len(free) // 4, n]
                start = 0
                while n - start >= tokens and tokens <= loss:
                    place([(number, start, tokens)])
                    start += tokens
                if start < n:
                    packer.add(number, start, n - start, len(free) // 4)
                number += 1
                while packer.ready():
                    place(packer.fill(tokens))
            yield frame()
        while packer.open:
            place(packer.fill(tokens if packer.tokens >= tokens else 1 << (packer.tokens.bit_length() - 1)))
        yield frame()
    return run


def pack(examples: DataFrame, tokenizer: str, tokens: int = 1024, pieces: int | None = None,
         loss_tokens: int | None = None, with_ids: bool = True) -> DataFrame:
    """Place every token of ``examples`` in one sequence of at most ``tokens`` tokens.

    ``examples`` has ``doc_id``, ``text`` and, if wanted, ``prompt``: text
    that comes first and bears no loss. Each example ends with token 0. A
    sequence takes at most ``pieces`` pieces and ``loss_tokens`` tokens that
    bear loss; neither is limited by default. A null or empty text is its end token alone; other columns are
    not read. ``tokenizer`` is the path of a tokenizer file, which every
    executor must have. Returns one row for each piece: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset, loss_tokens, ids``,
    where ``ids`` are 32-bit little-endian numbers, or null without ``with_ids``.
    """
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string")
    return examples.select("doc_id", prompt.alias("prompt"), "text").mapInPandas(
        _packed(tokenizer, tokens, pieces or tokens, loss_tokens or tokens, with_ids), _PIECES)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens.

    ``tokenizers`` is the folder of the tokenizer file; the environment
    variable ``TOKENIZER_DIR`` names it by default.
    """
    return pack_table(common.read(spark, sf_dir, "documents"), tokenizers)


def pack_table(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack(docs.select("doc_id", "text"), os.path.join(folder, TOKENIZER_FILE), with_ids=False).drop("ids")

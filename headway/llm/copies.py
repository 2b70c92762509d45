"""Exact duplicates: texts that are equal once their white space is gone.

Each task puts whole texts into a compressed radix trie, whose terminal nodes
hold the copy to keep and a count, so a task sends any text on only once.
Texts then meet in partitions by length and content hash, where a second trie
decides on full byte strings which are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common

SPACE = " \t\n\v\f\r"
# Text that a task's trie holds before its largest subtree is sent on.
TRIE_BYTES = 32 << 20


def _shared(a: bytes, b: bytes) -> int:
    """Bytes that two strings have in common at their start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Compressed radix trie from byte strings to an owner and a count.

    The better owner has the longer original, then the smaller id. A node is
    ``[edges, terminal]``; an edge has its label and the node below it.
    """

    def __init__(self) -> None:
        self.root: list = [{}, None]
        self.sizes: dict[int, int] = {}

    def add(self, key: bytes, owner: tuple[int, int], count: int) -> None:
        """``owner``: minus the length of the original, and its id."""
        node, at = self.root, 0
        while at < len(key):
            edge = node[0].get(key[at])
            if edge is None:
                leaf: list = [{}, None]
                node[0][key[at]] = [key[at:], leaf]
                self.sizes[key[0]] = self.sizes.get(key[0], 0) + len(key) - at
                node = leaf
                break
            label, below = edge
            if key.startswith(label, at):
                at += len(label)
                node = below
                continue
            n = _shared(label, key[at:at + len(label)])
            middle: list = [{label[n]: [label[n:], below]}, None]
            node[0][key[at]] = [label[:n], middle]
            node, at = middle, at + n
        old = node[1]
        node[1] = (owner, count) if old is None else (min(old[0], owner), old[1] + count)

    def held(self) -> int:
        return sum(self.sizes.values())

    def take_largest(self) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        """Remove the largest subtree below the root and return its strings."""
        first = max(self.sizes, key=self.sizes.get)
        del self.sizes[first]
        label, node = self.root[0].pop(first)
        yield from self._walk(label, node)

    def take_all(self) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        yield from self._walk(b"", self.root)
        self.__init__()

    @staticmethod
    def _walk(prefix: bytes, node: list) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        todo = [(prefix, node)]
        while todo:
            prefix, (edges, terminal) = todo.pop()
            if terminal is not None:
                yield prefix, *terminal
            todo += [(prefix + label, below) for label, below in edges.values()]


_TEXTS = "length long, hash long, text binary, chars long, doc_id long, copies long"


def _frames(items: Iterator[tuple[bytes, tuple[int, int], int]]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for text, (chars, doc), n in items:
        rows.append((len(text), int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True),
                     text, -chars, doc, n))
        size += len(text)
        if size > common.BATCH_BYTES:
            yield pd.DataFrame(rows, columns=["length", "hash", "text", "chars", "doc_id", "copies"])
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["length", "hash", "text", "chars", "doc_id", "copies"])


def _once_per_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trie = Trie()
    for frame in frames:
        for doc, text in zip(frame["doc_id"].tolist(), frame["text"]):
            text = text or ""
            trie.add(text.encode().translate(None, SPACE.encode()), (-len(text), doc), 1)
        while trie.held() > TRIE_BYTES:
            yield from _frames(trie.take_largest())
    yield from _frames(trie.take_all())


def _owners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by length and hash; the strings of one such cell share a trie."""
    trie, cell, out = Trie(), None, []

    def close() -> None:
        out.extend((hashlib.sha256(text).hexdigest(), doc, n) for text, (_, doc), n in trie.take_all() if n > 1)

    for frame in frames:
        for length, hashed, text, chars, doc, n in frame.itertuples(index=False, name=None):
            if (length, hashed) != cell:
                close()
                cell = (length, hashed)
            trie.add(bytes(text), (-chars, doc), n)
        yield pd.DataFrame(out, columns=["text_sha256", "keep_id", "group_size"])
        out.clear()
    close()
    yield pd.DataFrame(out, columns=["text_sha256", "keep_id", "group_size"])


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are not
    read. Texts are equal if they are identical without white space; a null
    text is an empty one. Of equal texts the one with the most characters
    stays, then the smallest ``doc_id``. Returns one row for each document:
    ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    docs = docs.select("doc_id", "text")
    groups = (docs.mapInPandas(_once_per_task, _TEXTS).repartition("length", "hash")
              .sortWithinPartitions("length", "hash")
              .mapInPandas(_owners, "text_sha256 string, keep_id long, group_size long"))
    bare = F.translate(F.coalesce("text", F.lit("")), SPACE, "")
    hashed = docs.select("doc_id", F.sha2(bare.cast("binary"), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")


def copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies(common.read(spark, sf_dir, "documents"))

"""Line deduplication by aligning documents that share lines.

Each run of lines that is just long enough for a block names the earliest
document that has it, so a document gets a partner for every passage it
repeats, and a run that very many documents share still makes one pair for
each of them. A document and its partner are
aligned with a patience diff, which anchors on lines that are rare enough to
occur once in both, and on the longest runs of lines where there are none.
Common blocks go from the later document. The earliest document with a passage
keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common
from headway.sources.tables import broadcast_if_small

# Characters that a common block must have.
BLOCK_CHARS = 100
# Numbers of removed lines that are sent to every task at most; beyond that the texts are shuffled.
SENT_LINES = 4_000_000
# An odd number and its inverse modulo 2 ** 64, whose powers tell the places in a run apart.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def long_run(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int] | None:
    """A long run of lines in both: where it starts in ``a`` and in ``b``, and its length.

    Runs are doubled in length as long as the sides share any, so lines that
    repeat without end take no longer than others. Of the longest ones found,
    the first in ``a`` is taken and extended as far as both sides agree.
    """
    one, two, size, found = a, b, 1, None
    while len(one) and len(two):
        shared = np.flatnonzero(np.isin(one, two))
        if not len(shared):
            break
        i = int(shared[0])
        found = i, int(np.flatnonzero(two == one[i])[0]), size
        one, two = (h[:-size] * np.uint64(_BASE) + (h[size:] ^ (h[size:] >> np.uint64(31))) for h in (one, two))
        size *= 2
    if found is None:
        return None
    i, j, size = found
    n = min(i, j)
    before = np.flatnonzero(a[i - n:i][::-1] != b[j - n:j][::-1])
    back = int(before[0]) if len(before) else n
    n = min(len(a) - i, len(b) - j)
    after = np.flatnonzero(a[i:i + n] != b[j:j + n])
    return i - back, j - back, back + (int(after[0]) if len(after) else n)


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of equal lines, rising in both: lines that occur once in each side are matched first."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            out.append((m, n))
        if i == m or j == n:
            continue
        once_a, once_b = Counter(a[i:m]), Counter(b[j:n])
        place = {line: k for k, line in enumerate(b[j:n], j) if once_b[line] == 1}
        both = [(k, place[line]) for k, line in enumerate(a[i:m], i) if once_a[line] == 1 and line in place]
        if not both:
            found = long_run(*(np.array(side, np.int64).view(np.uint64) for side in (a[i:m], b[j:n])))
            if found and found[2]:
                x, y, size = i + found[0], j + found[1], found[2]
                out += zip(range(x, x + size), range(y, y + size))
                todo += [(i, x, j, y), (x + size, m, y + size, n)]
            continue
        # The longest rising run of anchors, by piles of cards.
        tops: list[int] = []
        piles: list[int] = []
        under: list[int] = []
        for k, (_, y) in enumerate(both):
            at = bisect_left(tops, y)
            under.append(piles[at - 1] if at else -1)
            tops[at:at + 1], piles[at:at + 1] = [y], [k]
        k, anchors = piles[-1], []
        while k >= 0:
            anchors.append(both[k])
            k = under[k]
        out += anchors
        for x, y in anchors:
            todo.append((x + 1, m, y + 1, n))
            m, n = x, y
        todo.append((i, m, j, n))
    return sorted(out)


def _runs(least: int):
    """Digests of each document's shortest runs of ``least`` characters from each line on and up to each line.

    Every line of a longer block is in such a run that lies within the block.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            n = frame["lines"].str.len().to_numpy(np.int64)
            lines = np.concatenate(frame["lines"].to_list()).view(np.uint64)
            chars = np.concatenate([[0], np.cumsum(np.concatenate(frame["sizes"].to_list()), dtype=np.int64)])
            end = np.cumsum(n)
            doc = np.repeat(np.arange(len(n)), n)
            power, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(lines), x, np.uint64))) for x in (_BASE, _INVERSE))
            sums = np.append(np.uint64(0), np.cumsum(lines * power[:-1]))
            at = np.arange(len(lines))
            to = np.searchsorted(chars, chars[:-1] + least)
            since = np.searchsorted(chars, chars[1:] - least, side="right") - 1
            down, up = to <= end[doc], since >= (end - n)[doc]
            first, last = np.concatenate([at[down], since[up]]), np.concatenate([to[down], at[up] + 1])
            found = pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[doc[first]],
                                  "run": ((sums[last] - sums[first]) * inverse[first]).view(np.int64)})
            yield found.drop_duplicates()
    return run


def _aligned(least: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, mine, sizes, other in zip(frame["doc_id"], frame["lines"], frame["sizes"], frame["other"]):
                block: list[int] = []
                last = (-2, -2)
                for pair in [*patience(mine.tolist(), other.tolist()), (-2, -2)]:
                    if pair != (last[0] + 1, last[1] + 1):
                        if block and sum(sizes[k] for k in block) >= least:
                            out.append((doc, block))
                        block = []
                    block.append(pair[0])
                    last = pair
            yield pd.DataFrame(out, columns=["doc_id", "gone"])
    return run


def remove_repeated_lines(docs: DataFrame, least: int = BLOCK_CHARS) -> DataFrame:
    """Each document without the blocks of lines that an earlier one has.

    ``docs`` needs a unique ``doc_id``, by which documents are ordered, and
    ``text``; other columns are not read. A block is a run of lines that also
    follow each other in a partner and have ``least`` characters or more.
    Repeats within a document stay. A null text stays null. Returns
    ``doc_id, text, n_lines, n_removed``.
    """
    # A block needs characters, so that empty lines alone never make one.
    least = max(1, least)
    docs = docs.select("doc_id", "text")
    split = F.split("text", "\n")
    rows = common.store(docs.where("text is not null").select(
        "doc_id", F.transform(split, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(split, lambda x: F.length(x)).alias("sizes")), "lines")
    each = common.store(rows.mapInPandas(_runs(least), "doc_id long, run long"), "runs")
    first = common.store(each.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                         .where("owner < last").select("run", "owner"), "first-runs")
    pairs = common.store(each.join(first, "run").where("owner < doc_id").select("doc_id", "owner").distinct(), "partners")
    # Most documents have no partner: only the lines of the others are moved.
    paired = pairs.select("doc_id").union(pairs.select("owner")).distinct()
    rows = common.store(rows.join(broadcast_if_small(paired), "doc_id"), "paired-lines")
    partner = rows.select(F.col("doc_id").alias("owner"), F.col("lines").alias("other"))
    blocks = pairs.join(rows, "doc_id").join(partner, "owner").select("doc_id", "lines", "sizes", "other").mapInPandas(
        _aligned(least), "doc_id long, gone array<int>")
    gone = common.store(blocks.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")),
                        "repeated-lines")
    if (gone.agg(F.sum(F.size("gone") + 4)).first()[0] or 0) <= SENT_LINES:
        gone = F.broadcast(gone)
    kept = F.filter(split, lambda x, i: ~F.array_contains("gone", i))
    return docs.join(gone, "doc_id", "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def repeated_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has in the same run."""
    out = remove_repeated_lines(common.read(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_removed", F.length("text").alias("chars_left"),
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))

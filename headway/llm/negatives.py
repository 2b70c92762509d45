"""Hard negatives for contrastive training, by bounds along a spanning tree of the anchors.

For an anchor ``c`` with parent ``p`` in the tree, the score of a candidate
``x`` lies within ``|c - p| * |x|`` of its score at the parent. Candidates
whose range misses what the anchor looks for are left out; only the others
are scored anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm import common, whole

# Room for rounding in the ranges, as a share of the largest possible score.
SLACK = 1e-9

_POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
_NEGATIVES = pa.schema([*_POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shortest tree that connects all rows of ``x``: rows in walking order, and the place of each one's parent.

    Parents come before their children; the first row has parent -1. The
    child with the most rows below it comes last, so that a walk which forgets
    a parent at its last child never holds more than a few of them.
    """
    n, square = len(x), (x * x).sum(axis=1).astype(float)
    nearest, above, joined = np.full(n, np.inf), np.full(n, -1), []
    outside, last = np.ones(n, bool), 0
    for _ in range(n):
        outside[last] = False
        joined.append(last)
        away = square + square[last] - 2.0 * (x @ x[last])
        closer = outside & (away < nearest)
        nearest[closer], above[closer] = away[closer], last
        last = int(np.argmin(np.where(outside, nearest, np.inf)))
    below, children = np.ones(n, np.int64), [[] for _ in range(n)]
    for row in reversed(joined[1:]):
        below[above[row]] += below[row]
        children[above[row]].append(row)
    order, place, parents, waiting = [], np.zeros(n, np.int64), [], [joined[0]]
    while waiting:
        row = waiting.pop()
        place[row] = len(order)
        order.append(row)
        parents.append(place[above[row]] if above[row] >= 0 else -1)
        waiting += sorted(children[row], key=lambda child: -below[child])
    return np.array(order), np.array(parents)


def _in_tree(anchors: pa.Table) -> pa.Table:
    order, parents = spanning_tree(whole.matrix(anchors["whole"]))
    return anchors.take(order).append_column("place", pa.array(np.arange(len(order)), pa.int32())).append_column(
        "parent", pa.array(parents, pa.int32()))


def walk(anchors: np.ndarray, parents: np.ndarray, x: np.ndarray,
         wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores of the rows of ``x`` that each anchor wants, given the range that each score lies in.

    ``wanted(i, low, high)`` returns the rows that anchor ``i`` looks at. The
    first anchor is scored with all rows, for the others to start from.
    """
    length = np.sqrt((x * x).sum(axis=1).astype(float))
    last_child, held = {int(p): i for i, p in enumerate(parents)}, {}
    for i, (anchor, parent) in enumerate(zip(anchors, parents.tolist())):
        if parent < 0:
            low = high = (x @ anchor).astype(float)
        else:
            low, high = held[parent] if last_child[parent] != i else held.pop(parent)
            edge = np.sqrt(float(((anchor - anchors[parent]) ** 2).sum()))
            reach = length * (edge + SLACK * (edge + np.sqrt(float((anchor * anchor).sum())) + 1))
            low, high = low - reach, high + reach
        rows = wanted(i, low, high)
        scores = x[rows] @ anchor
        if i in last_child:
            low, high = low.copy(), high.copy()
            low[rows] = high[rows] = scores
            held[i] = low, high
        yield i, rows, scores


def _positives(k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return _POSITIVES.empty_table()
        anchors = anchors.sort_by("place")
        own, label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()

        def wanted(i, low, high):
            same = np.flatnonzero((labels == label[i]) & (ids != own[i]))
            if len(same) <= k:
                return same
            # k rows surely reach this score, so that lower ones can't be among the first k.
            return same[high[same] >= -np.partition(-low[same], k - 1)[k - 1]]

        out = []
        for i, near, scores in walk(whole.matrix(anchors["whole"]), anchors["parent"].to_numpy(),
                                    whole.matrix(rows["whole"]), wanted):
            first = np.lexsort((ids[near], -scores))[:k]
            out.append(pa.table([np.full(len(first), own[i]), ids[near[first]], scores[first]], schema=_POSITIVES))
        return pa.concat_tables(out)
    return run


def _negatives(k: int, least: int, most: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return _NEGATIVES.empty_table()
        anchors = anchors.sort_by("place")
        own, label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        # The lowest and highest whole score that each positive allows.
        windows = [[(-(-least * p["score"] // 100), most * p["score"] // 100) for p in of] for of in positives]

        def wanted(i, low, high):
            if not windows[i]:
                return np.zeros(0, np.int64)
            bottom, top = min(w[0] for w in windows[i]), max(w[1] for w in windows[i])
            return np.flatnonzero((labels != label[i]) & (high >= bottom) & (low <= top))

        out = []
        for i, near, scores in walk(whole.matrix(anchors["whole"]), anchors["parent"].to_numpy(),
                                    whole.matrix(rows["whole"]), wanted):
            order = np.lexsort((ids[near], -scores))
            near, scores = near[order], scores[order]
            for positive, (bottom, top) in zip(positives[i], windows[i]):
                start = int(np.searchsorted(-scores, -top))
                chosen = slice(start, max(start, min(start + k, int(np.searchsorted(-scores, -bottom, "right")))))
                n = len(scores[chosen])
                out.append(pa.table([np.full(n, own[i]), np.full(n, positive["vec_id"]), np.full(n, positive["score"]),
                                     ids[near[chosen]], scores[chosen]], schema=_NEGATIVES))
        return pa.concat_tables(out)
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as rows of its own label.

    ``vectors`` has a unique ``vec_id``, ``embedding``, an array of numbers,
    and a whole ``label``; ``is_anchor`` says which rows are anchors. An
    anchor's positives are the ``positives`` best-scoring other rows of its
    label. For each of them, the best ``negatives`` rows of other labels are
    returned whose score is ``least`` to ``most`` per cent of the positive's;
    fewer, or none, if there are no more. Components are scaled and rounded
    down first (``whole.scaled``), scores are exact inner products, and ties
    go to the smaller ``vec_id``. Rows without id or label and vectors that are
    null or empty or hold a null or non-finite component take no part; vectors
    of different length never meet. Returns ``anchor_id, positive_id, rank``
    (from 1), ``negative_id, positive_score, negative_score``.
    """
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole.is_sound(F.col("embedding")))
    rows = common.store(sound.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        whole.scaled(F.col("embedding"), scale).alias("whole"), F.size("embedding").alias("size"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "mining-rows")
    anchors = whole.in_blocks(rows.where("anchor").drop("anchor"))
    rows = rows.drop("anchor")
    anchors = common.store(anchors.groupBy("size", "block").applyInArrow(
        _in_tree, "vec_id long, label long, whole array<int>, size int, block int, place int, parent int"), "anchor-tree")

    near = whole.compared(anchors, rows, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct(F.col("positive_id").alias("vec_id"), F.col("positive_score").alias("score"))).alias("positives"))

    # An anchor without positives stays in the tree, as others hang on it.
    anchors = common.store(anchors.join(near, "vec_id", "left").withColumn(
        "positives", F.coalesce("positives", F.array().cast("array<struct<vec_id:long,score:long>>"))), "anchor-positives")
    found = whole.compared(anchors, rows, _negatives(negatives, least, most),
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

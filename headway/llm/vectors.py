"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it catches the vectors that point far enough along
it. Directions are sums of two random code words, one for each half of a
rotated vector, so a million of them come from two thousand words, and the
best directions of a vector are decoded from the best words of its halves.
Vectors at a small angle share filters, and only such pairs are compared.

The level that a direction must exceed is each vector's own: its best
``LIST`` directions in every code. A fixed level would leave some vectors
without any filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common

# Independent codes, and the best directions that a vector takes of each.
CODES, LIST = 4, 6
# Vectors that a filter catches on average, if they are spread evenly.
CAUGHT = 48
# Vectors that are compared at once.
BLOCK = 1024


@lru_cache(maxsize=8)
def _code(code: int, size: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Code words for both halves of vectors with ``size`` components, rotated at random."""
    rng = np.random.default_rng([code, size, words])
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    half = (size + 1) // 2
    one, two = rng.standard_normal((words, half)), rng.standard_normal((words, size - half))
    return turn[:, :half] @ one.T, turn[:, half:] @ two.T


def filters(vectors: np.ndarray, words: int) -> np.ndarray:
    """The directions that each unit vector exceeds its level in, one row for each vector."""
    out = []
    for code in range(CODES):
        scores = [vectors @ side for side in _code(code, vectors.shape[1], words)]
        # A sum among the best LIST has both parts among the best LIST of their sides.
        n = min(LIST, words)
        best = [np.argsort(-s, axis=1, kind="stable")[:, :n] for s in scores]
        top = [np.take_along_axis(s, b, 1) for s, b in zip(scores, best)]
        sums = (top[0][:, :, None] + top[1][:, None, :]).reshape(len(vectors), -1)
        chosen = np.argsort(-sums, axis=1, kind="stable")[:, :LIST]
        first, second = (np.take_along_axis(b, i, 1) for b, i in zip(best, (chosen // n, chosen % n)))
        out.append((code * words + first) * words + second)
    return np.concatenate(out, axis=1).astype(np.int64)


def unit(rows: pd.Series) -> np.ndarray:
    """Vectors of equal length in double precision, scaled to length 1."""
    x = np.array(rows.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _caught(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["embedding"].str.len()):
                found = filters(unit(same["embedding"]), words)
                n = found.shape[1]
                order = np.repeat(np.arange(len(same)), n)
                yield pd.DataFrame({"size": size, "filter": found.ravel(), "item": same["item"].to_numpy()[order],
                                    "copies": same["copies"].to_numpy()[order],
                                    "embedding": same["embedding"].to_numpy()[order],
                                    "filters": [found[i] for i in order]})
    return run


def _links(limit: float):
    def cell(rows: pd.DataFrame) -> pd.DataFrame:
        """Links within one filter, or between two blocks of it, that no smaller shared filter has."""
        x, own = unit(rows["embedding"]), np.stack(rows["filters"].to_numpy())
        here, side = rows["filter"].iloc[0], rows["side"].to_numpy()
        across = rows["one"].iloc[0] != rows["two"].iloc[0]
        a, b = np.nonzero(np.triu(x @ x.T >= limit, 1))
        if across:
            keep = side[a] != side[b]
            a, b = a[keep], b[keep]
        keep = np.ones(len(a), bool)
        for i in range(0, len(a), 1 << 15):
            p, q = own[a[i:i + (1 << 15)]], own[b[i:i + (1 << 15)]]
            earlier = (p[:, :, None] == q[:, None, :]).any(axis=2) & (p < here)
            keep[i:i + (1 << 15)] = ~earlier.any(axis=1)
        a, b = a[keep], b[keep]
        copies, ids = rows["copies"].to_numpy(np.int64), rows["item"].to_numpy(np.int64)
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root = ids.copy()
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            if (root == before).all():
                break
        linked = links > 0
        return pd.DataFrame({"item": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell; a cell may go over several batches."""
        key, held = ["size", "filter", "one", "two"], None
        for frame in frames:
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            if not len(rows):
                continue
            values = rows[key].to_numpy()
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
            for i, j in zip(cuts, cuts[1:]):
                if j - i > 1:
                    yield cell(rows.iloc[i:j])
            held = rows.iloc[cuts[-1]:]
        if held is not None and len(held) > 1:
            yield cell(held)
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is ``cosine`` or more, and what they connect.

    ``vectors`` has a unique ``vec_id`` and ``embedding``, an array of
    numbers; other columns are not read. A vector that is null, empty, zero
    or holds a null or non-finite component links with nothing, and vectors
    of different length never link. Every link returned is exact; the search
    may miss a few. Returns one row for each vector: ``vec_id, n_links,
    component_id`` (the smallest ``vec_id`` it reaches) and ``kept``.
    """
    number = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists(number, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, number).alias("embedding"))
    rows = rows.withColumns({"h1": F.xxhash64(F.lit(1), "embedding"), "h2": F.xxhash64(F.lit(2), "embedding")})
    classes = rows.where("embedding is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("item"), F.count("*").alias("copies"))
    classes = common.store(classes, "vector-classes")
    items = rows.select(F.col("vec_id").alias("item"), "embedding").join(classes.select("item", "copies"), "item")

    words = max(2, int(np.ceil((classes.count() * LIST / CAUGHT) ** 0.5)))
    caught = common.store(items.mapInPandas(
        _caught(words), "size long, filter long, item long, copies long, embedding array<double>, filters array<long>"),
        "caught")
    # A filter with very many vectors is compared block by block.
    large = caught.groupBy("size", "filter").count().where(F.col("count") > BLOCK).select(
        "size", "filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    cells = caught.join(large, ["size", "filter"], "left").withColumn(
        "side", F.pmod(F.xxhash64("item"), F.coalesce("blocks", F.lit(1))).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    cells = cells.withColumns({"one": F.least("side", "other"), "two": F.greatest("side", "other")})
    found = common.store(cells.drop("blocks", "other").repartition("size", "filter", "one", "two")
                         .sortWithinPartitions("size", "filter", "one", "two")
                         .mapInPandas(_links(cosine), "item long, links long, root long"), "vector-links")

    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    parts = common.connected(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    classes = classes.join(links, "item", "left").join(parts.withColumnRenamed("id", "item"), "item", "left")
    out = rows.select("vec_id", "embedding", "h1", "h2").join(classes, ["h1", "h2"], "left")
    sound = F.col("embedding").isNotNull() & F.col("item").isNotNull()
    component = F.when(sound, F.coalesce("component", "item")).otherwise(F.col("vec_id"))
    n = F.when(sound, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return out.select("vec_id", n.cast("long").alias("n_links"), component.alias("component_id"),
                      (component == F.col("vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others, whatever their labels."""
    return near_vectors(common.read(spark, sf_dir, "embeddings"))

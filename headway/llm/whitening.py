"""Whitening by block Golub-Kahan-Lanczos bidiagonalisation.

With ``Y`` the centred rows, products ``Y v`` and ``Y' u`` alternate, a few
vectors at a time, and each result is made orthogonal to all before it. The
small matrix that links the two bases is block bidiagonal; its singular
values and vectors are those of ``Y``.

Left vectors are as long as the table, so none is stored: each is ``Y c`` for a
short ``c``. One pass over the rows thus does both products, ``Y'(Y c)``, and
the driver holds only matrices of the vectors' length squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import common, whole

# Share of the largest singular value below which a direction counts as empty.
EMPTY = 1e-7
# Share of the largest singular value that a wanted component may be off by.
SETTLED = 1e-13


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``part`` gives for all batches of ``rows``, one array of fixed length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(whole.matrix(pa.chunked_array([batch["whole"]]))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = rows.select("whole").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus their mean; the difference is taken in whole numbers, so nothing is lost."""
    return (n * x - sums) / n


def _independent(square: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """From ``P'P``: the matrix that makes the columns of ``P`` orthonormal, and the one that turns them back."""
    values, turn = np.linalg.eigh((square + square.T) / 2)
    keep = values > max(EMPTY ** 2 * max(largest, values.max(initial=0)), 0)
    size = np.sqrt(values[keep])
    return turn[:, keep] / size, size[:, None] * turn[:, keep].T


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of ``Y`` and their right vectors, as columns.

    ``product(c)`` returns ``Y'(Y c)``. Fewer come back if ``Y`` has fewer that
    are not zero. The search ends when they no longer move or all directions
    are used.
    """
    new = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(k, size))))[0]
    right, left, images = new, np.zeros((size, 0)), np.zeros((size, 0))
    small, largest = np.zeros((0, 0)), 0.0
    while True:
        # Left side: Y v, orthogonal to the left vectors so far. Twice is enough.
        short, image = new, product(new)
        links = np.zeros((left.shape[1], new.shape[1]))
        for _ in range(2):
            along = left.T @ image
            short, image, links = short - left @ along, image - images @ along, links + along
        largest = max(largest, float(np.abs(short.T @ image).max()))
        scale, back = _independent(short.T @ image, largest)
        small = np.block([[small, links], [np.zeros((back.shape[0], small.shape[1])), back]])
        left, images = np.hstack([left, short @ scale]), np.hstack([images, image @ scale])
        _, values, turn = np.linalg.svd(small, full_matrices=False)

        # Right side: Y' u, orthogonal to the right vectors so far.
        rest = images[:, images.shape[1] - back.shape[0]:]
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        ends, sizes, _ = np.linalg.svd(rest, full_matrices=False)
        new = ends[:, sizes > EMPTY * largest ** 0.5][:, :size - right.shape[1]]
        wanted = turn[:k]
        if not new.shape[1] or sizes.max(initial=0) * np.abs(wanted[:, -back.shape[1]:]).max(initial=0) <= SETTLED * values[0]:
            keep = values[:k] > EMPTY * values.max(initial=0)
            return values[:k][keep], (right @ wanted.T)[:, keep]
        right = np.hstack([right, new])


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Rows along their main components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``whole``, an array of whole numbers; other
    columns are not read, and repeated rows count as often as they occur. A null
    or empty vector, or one that holds a null, is left out. So are vectors
    whose length is not the most frequent one (of equally frequent ones, the
    greatest). Returns one row for each vector and component: ``vec_id,
    component`` (from 1, by falling variance), ``n`` (rows), ``deviation`` (the
    sum over dimensions of ``(n * x - sum)`` squared; null beyond 64 bits),
    ``whitened, explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity, at most). Components without variance are left out: equal rows or
    a single one give no result.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sound = vectors.where(F.coalesce((F.size("whole") > 0) & F.forall("whole", lambda c: c.isNotNull()), F.lit(False)))
    rows = common.store(sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("whole").cast("array<long>")
                                     .alias("whole"), F.size("whole").alias("size")), "whitening-rows")
    usual = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, size, rows = usual["count"], usual["size"], rows.where(F.col("size") == usual["size"])
    sums = _total(rows, lambda x: x.sum(axis=0), "long")
    variance = float(_total(rows, lambda x: np.array([(centred(x, n, sums) ** 2).sum()]))[0])

    def product(c: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = centred(x, n, sums)
            return y.T @ (y @ c)
        return _total(rows, part).reshape(c.shape)

    values, axes = bidiagonalise(product, size, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scale = axes * (n ** 0.5 / values)
    error = float(np.abs(scale.T @ product(scale) / n - np.eye(len(values))).max())
    explained = values ** 2 / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = whole.matrix(pa.chunked_array([batch["whole"]]))
            away = n * x - sums
            if float(np.abs(away).max()) ** 2 * size < 2 ** 62:
                deviation = (away * away).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2 ** 63 else None for d in (away.astype(object) ** 2).sum(axis=1)]
            m = len(x)
            yield pa.record_batch([
                pa.array(np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), k), pa.int64()),
                pa.array(np.tile(np.arange(1, k + 1), m), pa.int32()), pa.array(np.full(m * k, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(((away / n) @ scale).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "whole").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 8 main components, as whole numbers far from zero."""
    rows = common.read(spark, sf_dir, "embeddings").where(whole.is_sound(F.col("embedding")))
    return whiten(rows.select("vec_id", F.transform(whole.scaled(F.col("embedding"), 1024), lambda c: c + 100_000)
                              .alias("whole")))

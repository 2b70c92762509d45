"""Exact search for the highest inner products by MaxScore.

A component is a search term, and its postings are that component of every
row. The terms of a query are ordered by the most that they can add to any
score. The weakest ones, which together stay below the k-th best score found
so far, are non-essential: a row needs the others to get in. So only the
essential postings are read for every row, and the non-essential ones are
probed for the rows that can still reach the k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm import common, whole

# Non-essential terms that are probed before the rows are looked through again.
PROBED = 4

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def best(query: np.ndarray, terms: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` rows with the highest inner products, ties to the smaller id.

    ``terms`` has a row for each component and a column for each of ``ids``;
    the row with id ``own`` takes no part.
    """
    most = np.maximum(np.maximum(query * terms.max(axis=1), query * terms.min(axis=1)), 0)
    order = np.argsort(most, kind="stable")
    reach = np.concatenate([[0], np.cumsum(most[order])])
    scores = found = np.zeros(0, np.int64)
    start, step = 0, 8 * k
    while start < len(ids):
        end = min(len(ids), start + step)
        least = scores[-1] if len(scores) == k else None
        weak = 0 if least is None else int(np.searchsorted(reach[1:], least))
        essential = order[weak:]
        rows, part = np.arange(start, end), query[essential] @ terms[essential, start:end]
        while weak and len(rows):
            open_ = part + reach[weak] >= least
            rows, part = rows[open_], part[open_]
            probed = order[max(0, weak - PROBED):weak]
            part = part + query[probed] @ terms[np.ix_(probed, rows)]
            weak -= len(probed)
        if least is not None:
            rows, part = rows[part >= least], part[part >= least]
        other = ids[rows] != own
        scores, found = np.concatenate([scores, part[other]]), np.concatenate([found, ids[rows[other]]])
        first = np.lexsort((found, -scores))[:k]
        scores, found = scores[first], found[first]
        # The k-th best rises slowly after a while, so later steps may be longer.
        start, step = end, 2 * step
    return scores, found


def _searched(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            terms, ids = np.ascontiguousarray(whole.matrix(rows["whole"]).T), rows["vec_id"].to_numpy()
            for own, query in zip(queries["vec_id"].to_pylist(), whole.matrix(queries["whole"])):
                scores, found = best(query, terms, ids, own, k)
                out.append(pa.table([np.full(len(found), own), found, scores], schema=_FOUND))
        return pa.concat_tables(out) if out else _FOUND.empty_table()
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query, among all other rows.

    ``vectors`` has a unique ``vec_id`` and ``embedding``, an array of
    numbers; ``is_query`` says which rows are queries. Other columns are not
    read. Components are scaled and rounded down first (``whole.scaled``), so
    scores are whole and exact; equal scores go to the smaller ``vec_id``.
    Vectors that are null or empty or hold a null or non-finite component take
    no part, nor do rows without an id, and vectors of different length never
    meet. A query with fewer than ``k`` others gets them all. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    sound = vectors.where(F.col("vec_id").isNotNull() & whole.is_sound(F.col("embedding")))
    rows = common.store(sound.select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.scaled(F.col("embedding"), scale).alias("whole"),
        F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks")), "search-rows")
    queries = whole.in_blocks(rows.where("asks").drop("asks"))
    found = whole.compared(queries, rows.drop("asks"), _searched(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 best matches among all embeddings for every hundredth one."""
    return nearest(common.read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)

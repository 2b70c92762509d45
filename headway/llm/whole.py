"""Vectors of whole numbers, and a set of queries compared with all rows in cells of bounded size.

Whole numbers make scores exact: equal scores are equal on every machine, and
ties are decided by id alone.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Queries and rows that meet in one cell, on average.
QUERIES, ROWS = 4096, 16384
# Tasks that the cells are dealt to at most; a task works on its cells one after the other.
TASKS = 20_000
# Scaled components end at this size, so that a score of 4,096 of them fits 64 bits a hundred times.
LARGEST = 1 << 21


def is_sound(vector: Column) -> Column:
    """Whether a vector has components and none of them is null or not finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c) < float("inf"))), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale`` in double precision, rounded down, at most ``LARGEST`` in size."""
    return F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length, one in each row; there has to be one."""
    return column.combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def in_blocks(queries: DataFrame) -> DataFrame:
    """Deal queries with a ``vec_id`` to blocks of about ``QUERIES``, numbered in ``block``."""
    blocks = max(1, ceil(queries.count() / QUERIES))
    return queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))


def compared(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
             schema: str) -> DataFrame:
    """What ``search`` returns for every block of queries with every part of the rows.

    Both tables have a unique ``vec_id`` and ``size``, the length of the
    vector; only equal lengths meet. ``queries`` come from ``in_blocks``. A
    cell holds a bounded number of rows of either table, whatever they
    contain, so no value of a column can make a task large.
    """
    blocks = (queries.agg(F.max("block")).first()[0] or 0) + 1
    parts = max(1, ceil(rows.count() / ROWS))
    key, tasks = ["size", "block", "part"], min(TASKS, blocks * parts)
    left = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return left.repartition(tasks, *key).groupBy(*key).cogroup(
        right.repartition(tasks, *key).groupBy(*key)).applyInArrow(search, schema)

"""What the training-data operators share: reading, cutting lineage, small row helpers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import run_dir
from headway.sources.tables import read_named

# Bytes that a task hands to a Python worker at once.
BATCH_BYTES = 8 << 20

# Links between ids that a task connects in memory at once.
TASK_LINKS = 1 << 20
# Tasks whose connected links go to one task of the pass that follows.
MERGED_TASKS = 16

# The white space that separates words; every other character belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A stored table; rows reach Python workers in batches bounded by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return read_named(spark, sf_dir, name)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The written table cuts the lineage and survives lost executors; every
    reader after it starts from the files.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lowered(text):
    """A column with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string or binary column end to end, and where each begins.

    Returns the bytes and ``len(column) + 1`` offsets; a null is an empty text.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def groups_of(starts: np.ndarray, weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose weights add up to about ``limit`` (one item at least)."""
    i, n = 0, len(weights)
    total = np.concatenate([[0], np.cumsum(weights)])
    while i < n:
        j = max(i + 1, int(np.searchsorted(total, total[i] + limit, side="right")) - 1)
        yield i, j
        i = j


def _closer(pairs: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``(hi, lo)`` with ``hi > lo``."""
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = pairs.select(F.col("lo").alias("u"), "hi").join(least, "u").select("hi", F.col("m").alias("lo")).distinct()
    root = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = large.join(root, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(
        root.select("hi", F.col("m").alias("lo")))
    return small.where("hi <> lo").distinct()


def _stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``(hi, lo)`` that connect the same ids, each with the smallest it reaches within the task's links."""
    held, size = [], 0

    def joined() -> pd.DataFrame:
        ids, ends = np.unique(pd.concat(held)[["hi", "lo"]].to_numpy(), return_inverse=True)
        one, two = ends.reshape(-1, 2).T
        root = np.arange(len(ids))
        while (root[one] != root[two]).any():
            a, b = root[one], root[two]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        low = root != np.arange(len(ids))
        return pd.DataFrame({"hi": ids[low], "lo": ids[root[low]]})

    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= TASK_LINKS:
            yield joined()
            held, size = [], 0
    if size:
        yield joined()


def connected(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest id reachable from each id over undirected ``(a, b)`` links.

    Returns ``(id, component)`` for every id that reaches a smaller one.
    ``edges`` should be a written table. Tasks connect the links that they
    read, then each task of a second pass connects what several of them left,
    a bounded number of links at a time. Between tasks, a large-star and a
    small-star step hang a node's neighbours on the smallest of them, so
    components of any shape shrink to stars in a logarithmic number of steps.
    Each of these is two aggregations by key and a join on it, which lets Spark
    combine and split a node with very many links; no component is ever
    gathered in one place.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    while True:
        pairs = store(pairs.mapInPandas(_stars, "hi long, lo long"), label)
        merged = pairs.coalesce(max(1, len(pairs.inputFiles()) // MERGED_TASKS))
        pairs = store(merged.mapInPandas(_stars, "hi long, lo long"), label)
        # All is done once every id hangs on one other, which hangs on none.
        ends = pairs.select(F.col("hi").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            pairs.select("lo", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if not ends.where("up > 1 or up = 1 and down = 1").count():
            return pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        pairs = store(_closer(pairs), label)

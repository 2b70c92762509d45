"""Consecutive row numbers over a total order, computed without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], scratch_path: str,
                      name: str = "rn") -> DataFrame:
    """Number all rows of ``df`` 1, 2, 3, ... in ``order``, in parallel.

    A window without a partition would sort every row in one task. Here a
    range-partitioned sort spreads the rows over many tasks, each row is
    tagged with its task and position, and the tagged rows are written to
    ``scratch_path`` so the positions stay fixed even if a task is rerun.
    Per-task row counts, one row per task, give each task's offset.
    ``order`` must be total (include a unique tie-breaker) for a
    deterministic numbering.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_pos"))
    tagged.write.mode("errorifexists").parquet(scratch_path)
    tagged = spark.read.parquet(scratch_path)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per task of the sort: small by construction.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(name))

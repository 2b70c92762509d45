"""Keep one row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

_UNORDERABLE = ("variant", "map", "binary")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the smallest by ``order_by``, nulls last.

    The remaining columns are appended to the order as tie-breakers, so the
    survivor is the same on every run. Spark plans ``row_number() = 1`` as a
    partial group limit before the shuffle, so a key repeated across many
    partitions ships at most one row per map partition, not all its copies.
    """
    used = set(keys) | set(order_by)
    tie_breakers = [c for c in df.columns
                    if c not in used and df.schema[c].dataType.typeName() not in _UNORDERABLE]
    order = [F.col(c).asc_nulls_last() for c in list(order_by) + tie_breakers]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .filter(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))

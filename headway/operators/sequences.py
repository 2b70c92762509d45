"""Ordered-sequence operators that stay parallel when one key is very large.

A window over a whole key puts all of that key's rows in one task. These
helpers split each key's timeline into fixed time buckets, do the ordered
work inside each (key, bucket) in parallel, and stitch neighbouring buckets
together through per-bucket summaries, which are few (one per bucket of
time) whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from headway.functions.times import floor_bucket


def _bucket(ts: str, seconds: int) -> Column:
    return floor_bucket(F.col(f"`{ts}`"), seconds)


def gap_runs(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int) -> DataFrame:
    """Group rows into runs: a new run starts when ``ts`` jumps by more than the gap.

    Returns one row per (keys, run) with ``run_start``, ``run_end`` and
    ``n_rows``. Rows are first folded into gap-wide buckets with a partial
    aggregation: neighbours inside one bucket are less than a gap apart, so
    a bucket never splits. Only the bucket summaries are then ordered.
    Rows with a null ``ts`` are left out.
    """
    gap_us = gap_seconds * 1_000_000
    buckets = (df.filter(F.col(ts).isNotNull())
               .groupBy(*keys, _bucket(ts, gap_seconds).alias("_b"))
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    order = Window.partitionBy(*keys).orderBy("_b")
    prev = F.lag("_last").over(order)
    starts = F.when(prev.isNull() | ((F.unix_micros("_first") - F.unix_micros(prev)) > gap_us), 1) \
              .otherwise(0)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (buckets.withColumn("_s", starts)
            .withColumn("_run", F.sum("_s").over(running))
            .groupBy(*keys, "_run")
            .agg(F.min("_first").alias("run_start"), F.max("_last").alias("run_end"),
                 F.sum("_n").cast("long").alias("n_rows"))
            .drop("_run"))


def consecutive_gaps(df: DataFrame, keys: Sequence[str], ts: str,
                     bucket_seconds: int = 86_400) -> DataFrame:
    """Seconds between each row and the next one of the same key, ordered by ``ts``.

    One row per gap: the keys and ``gap_s`` (fractional). Gaps inside a
    (key, day) bucket come from a window over that bucket alone; the gap
    across a bucket boundary comes from the previous non-empty bucket's
    last time, found by ordering the per-bucket summaries.
    """
    b = df.filter(F.col(ts).isNotNull()).withColumn("_b", _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(ts)
    within = (b.withColumn("_prev", F.lag(ts).over(inner))
              .filter(F.col("_prev").isNotNull())
              .select(*keys, ((F.unix_micros(ts) - F.unix_micros("_prev")) / F.lit(1e6)).alias("gap_s")))
    summaries = b.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    order = Window.partitionBy(*keys).orderBy("_b")
    across = (summaries.withColumn("_prev", F.lag("_last").over(order))
              .filter(F.col("_prev").isNotNull())
              .select(*keys, ((F.unix_micros("_first") - F.unix_micros("_prev")) / F.lit(1e6)).alias("gap_s")))
    return within.unionByName(across)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with nulls equal, keeping the left side's key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _neighbour(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str], prefix: str,
               bucket_seconds: int, forward: bool) -> DataFrame:
    keys = list(keys)
    b = df.withColumn("_b", _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(ts)
    shift = F.lead if forward else F.lag
    edge = (F.row_number().over(inner.orderBy(F.col(ts).desc())) if forward
            else F.row_number().over(inner))
    tagged = b.select("*", *[shift(c).over(inner).alias(f"{prefix}{c}") for c in cols],
                      (edge == 1).alias("_edge"))
    pick = F.min_by if forward else F.max_by
    summary = b.groupBy(*keys, "_b").agg(pick(F.struct(*[F.col(c) for c in cols]), ts).alias("_end"))
    order = Window.partitionBy(*keys).orderBy("_b")
    across = summary.select(*keys, "_b", (F.lead if forward else F.lag)("_end").over(order).alias("_across"))
    joined = _null_safe_join(tagged, across, keys + ["_b"])
    return joined.select(
        *df.columns,
        *[F.when(F.col("_edge"), F.col(f"_across.{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for c in cols])


def previous_in_order(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                      prefix: str = "prev_", bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``prefix + col``: the value of ``col`` on the previous row of the same key by ``ts``.

    Exact, like ``lag`` over the whole key, but each task orders only one
    (key, day) bucket; the first row of a bucket takes the last row of the
    previous non-empty bucket from per-bucket summaries. ``ts`` must be
    unique within a key and not null.
    """
    return _neighbour(df, keys, ts, cols, prefix, bucket_seconds, forward=False)


def next_in_order(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                  prefix: str = "next_", bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``prefix + col``: the value of ``col`` on the next row of the same key by ``ts``."""
    return _neighbour(df, keys, ts, cols, prefix, bucket_seconds, forward=True)


def carry_forward(df: DataFrame, keys: Sequence[str], ts: str, col: str, name: str,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``name``: the last non-null ``col`` at or before each row of the same key by ``ts``."""
    keys = list(keys)
    b = df.withColumn("_b", _bucket(ts, bucket_seconds))
    running = Window.partitionBy(*keys, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    within = b.withColumn("_within", F.last(col, ignorenulls=True).over(running))
    summary = b.groupBy(*keys, "_b").agg(F.max_by(col, F.when(F.col(col).isNotNull(), F.col(ts))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = _null_safe_join(within, carry, keys + ["_b"])
    return joined.select(*df.columns, F.coalesce("_within", "_carry").alias(name))

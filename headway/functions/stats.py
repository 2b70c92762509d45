"""The summary used by every profile: count, min, mean, median, p99 and max."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from headway.session import run_dir


def summary_aggs(value: Column, prefix: str = "", suffix: str = "",
                 approx: bool = False, accuracy: int = 10_000,
                 names: tuple[str, ...] = ("n", "min", "avg", "p50", "p99", "max"),
                 as_double: bool = True) -> list[Column]:
    """Aggregate expressions for a summary of ``value`` (nulls ignored).

    Exact percentiles interpolate linearly between closest ranks and are
    asked for in one call, so one buffer per group serves both. The exact
    buffer holds each distinct value of a group with its count; for
    unbounded domains pass ``approx=True`` for a bounded sketch instead.
    """
    n, mn, avg, p50, p99, mx = names
    if approx:
        pct = F.percentile_approx(value, F.array(F.lit(0.5), F.lit(0.99)), accuracy)
    else:
        pct = F.percentile(value, F.array(F.lit(0.5), F.lit(0.99)))
    low, high = F.min(value), F.max(value)
    if as_double:
        low, high = low.cast("double"), high.cast("double")
    p50_col, p99_col = F.get(pct, 0), F.get(pct, 1)
    if approx and as_double:
        p50_col, p99_col = p50_col.cast("double"), p99_col.cast("double")
    return [
        F.count(value).alias(prefix + n + suffix),
        low.alias(prefix + mn + suffix),
        F.avg(value).alias(prefix + avg + suffix),
        p50_col.alias(prefix + p50 + suffix),
        p99_col.alias(prefix + p99 + suffix),
        high.alias(prefix + mx + suffix),
    ]


def summarize(df: DataFrame, keys: Sequence[str], value: Column,
              names: tuple[str, ...] = ("n", "min", "avg", "p50", "p99", "max"),
              approx: bool = False, accuracy: int = 10_000, written: bool = False) -> DataFrame:
    """One summary row per group ``keys`` (or one row overall), percentiles exact.

    Values are seconds with fractions. Rows are first counted per whole
    second, which tells in which seconds the needed ranks lie. Only inside
    those are distinct values counted, at most a million for microseconds,
    however many rows a group has. Nulls are ignored; a null key is a group.
    ``approx=True`` uses a bounded quantile sketch instead.
    ``written=True`` says ``df`` is already a stored table, cheap to read twice.
    """
    keys = list(keys)
    if approx:
        return df.groupBy(*keys).agg(*summary_aggs(value, approx=True, accuracy=accuracy, names=names))
    spark = df.sparkSession
    values = df.select(*keys, value.cast("double").alias("_value"))
    if not written:
        path = run_dir(spark, "summary_values")
        values.write.parquet(path)
        values = spark.read.parquet(path)
    values = values.withColumn("_second", F.floor("_value"))

    group = Window.partitionBy(*keys)
    seconds = values.groupBy(*keys, "_second").agg(
        F.count("_value").alias("_rows"), F.min("_value").alias("_min"), F.max("_value").alias("_max"),
        F.sum("_value").alias("_sum"))
    seconds = seconds.select(
        *keys, "_second", "_rows", F.sum("_rows").over(group).alias("_n"), F.min("_min").over(group).alias("_min"),
        F.max("_max").over(group).alias("_max"), F.sum("_sum").over(group).alias("_sum"),
        (F.sum("_rows").over(group.orderBy("_second")) - F.col("_rows")).alias("_before"))

    # Where each percentile lies among the sorted values, counted from 0.
    places = [F.lit(p) * (F.col("_n") - 1) for p in (0.5, 0.99)]
    ranks = [side(place) for place in places for side in (F.floor, F.ceil)]

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_rows"))

    # A few rows for each group, written so that their size is known when they are joined.
    path = run_dir(spark, "summary_seconds")
    seconds.where(reduce(or_, map(holds, ranks)) | (F.col("_n") == 0)).drop("_rows").write.parquet(path)
    wanted = spark.read.parquet(path).withColumnsRenamed({c: f"_of_{c}" for c in [*keys, "_second"]})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_second"]])
    about = ["_n", "_min", "_max", "_sum"]
    distinct = values.join(wanted, same).groupBy(*keys, "_second", "_before", *about, "_value").agg(
        F.count("_value").alias("_rows"))
    inside = Window.partitionBy(*keys, "_second").orderBy("_value")
    distinct = distinct.withColumn("_before", F.col("_before") + F.sum("_rows").over(inside) - F.col("_rows"))
    found = distinct.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in about],
        *[F.max(F.when(holds(rank), F.col("_value"))).alias(f"_rank{k}") for k, rank in enumerate(ranks)])
    p50, p99 = (F.col(f"_rank{k}") + (place - F.floor(place)) * (F.col(f"_rank{k + 1}") - F.col(f"_rank{k}"))
                for k, place in zip((0, 2), places))
    results = (F.coalesce("_n", F.lit(0)).cast("long"), F.col("_min"), F.try_divide("_sum", "_n"), p50, p99, F.col("_max"))
    return found.select(*keys, *[column.alias(name) for column, name in zip(results, names)])

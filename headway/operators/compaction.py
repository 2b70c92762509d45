"""Rewrite a partitioned table into fewer, larger files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from headway.sources.tables import broadcast_if_small


def plan_compaction(df: DataFrame, partition_cols: Sequence[str],
                    rows_per_file: int = 1_000_000) -> DataFrame:
    """Spread each table partition over just enough writer tasks.

    Each partition (for example one ingest hour) is counted, then split into
    ``ceil(rows / rows_per_file)`` buckets by a hash of the row,
    and the data is shuffled on (partition, bucket). Every bucket is written
    by one task as one file, so a partition gets that many files however
    many small files it had, and a very large hour is still spread over many
    tasks instead of landing on one. Rows, repeats and null partitions are
    kept as they are.
    """
    cols = list(partition_cols)
    sizes = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
               .select(*cols, F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
                       .cast("long").alias("_files")))
    sizes = broadcast_if_small(sizes)
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(sizes[c])
        cond = term if cond is None else cond & term
    joined = df.join(sizes, cond, "inner").select(df["*"], sizes["_files"])
    bucket = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    return (joined.withColumn("_bucket", bucket)
                  .repartition(*[F.col(c) for c in cols], F.col("_bucket"))
                  .drop("_bucket", "_files"))


def compact(df: DataFrame, path: str, partition_cols: Sequence[str],
            rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to a new ``path``, partitioned, in files of about ``rows_per_file`` rows."""
    (plan_compaction(df, partition_cols, rows_per_file)
     .write.mode("errorifexists")
     .option("maxRecordsPerFile", rows_per_file)
     .partitionBy(*partition_cols)
     .parquet(path))

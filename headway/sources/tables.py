"""Batch reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway import config, schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan of a file or folder, with partition discovery.

    Works on any Hadoop URI (local disk, HDFS, object stores). Filters and
    column selections applied later reach the scan as pushed filters and a
    pruned read schema.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """The line list from a CSV seed with a header, typed by its declared schema."""
    return spark.read.schema(schemas.LINE_CATALOG).option("header", True).csv(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected message text read back unchanged, one row per message, as ``value_str``."""
    from headway.operators.ingest import original_text

    return spark.read.option("lineSep", "\n").text(path).select(original_text().alias("value_str"))


def count_rows_cheaply(df: DataFrame, limit: int) -> int:
    """Rows of ``df``, counting no further than ``limit + 1``."""
    return df.limit(limit + 1).count()


def broadcast_if_small(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast only after checking its size.

    The check reads at most ``max_rows + 1`` rows. A larger side is left
    unmarked, so Spark shuffles both sides instead of shipping it to
    every task.
    """
    from pyspark.sql import functions as F

    if count_rows_cheaply(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before a CPU-heavy parse, when the input is too coarse.

    A large table arrives in many splits and is parsed in parallel as it is
    read, so it is returned unchanged. An input in fewer splits than the
    cluster has cores (a small table, or one file that cannot be split) would
    otherwise be parsed by a handful of tasks; it is dealt round-robin over
    the cores first, which costs a shuffle of exactly that small input.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores)

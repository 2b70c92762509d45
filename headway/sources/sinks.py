"""Batch sinks: replace a table and read it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headway.sources.store import replace_table

# Tables this process has written; only these may be replaced.
_WRITTEN_HERE: set[str] = set()


def write_mode(path: str) -> str:
    """``overwrite`` for a table this process wrote earlier, else ``errorifexists``.

    Replacing a table deletes its files first, so it is only done to tables
    written in this run; an existing folder from elsewhere is never removed,
    and writing over it fails instead.
    """
    return "overwrite" if path.rstrip("/") in _WRITTEN_HERE else "errorifexists"


def remember_written(path: str) -> None:
    _WRITTEN_HERE.add(path.rstrip("/"))


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    expected_rows: int | None = None) -> DataFrame:
    """Write the Parquet table at ``path`` (replacing this run's earlier version) and read it back.

    The row count is read back from the written files (Parquet footers);
    when ``expected_rows`` is given, a mismatch fails the job.
    """
    writer = df.write.mode(write_mode(path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    remember_written(path)
    spark = df.sparkSession
    written = spark.read.schema(df.schema).parquet(path)
    n = written.count()
    if expected_rows is not None and n != expected_rows:
        raise RuntimeError(f"{path}: wrote {n} rows, expected {expected_rows}")
    return written.select(*df.columns)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view, or replace the table ``name`` below ``root`` and view that.

    Cheap projections stay views and are recomputed by each reader; an
    expensive step such as a dedupe is written once (``kind='table'``) so
    the tests and marts that read it do not repeat the shuffle.
    """
    spark: SparkSession = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table" or root is None:
        raise ValueError("kind must be 'view', or 'table' with a root")
    replace_table(spark, root, name, df).createOrReplaceTempView(name)
    return spark.table(name)


def publish_messages(messages: DataFrame, topic: str | None = None, format: str = "kafka",
                     path: str | None = None, options: dict | None = None) -> None:
    """Write keyed messages (``key``, ``value`` and ``topic`` columns) to a bus or to files.

    With Kafka each row goes to its ``topic`` column's topic (or ``topic``
    when given); the spark-sql-kafka package must be on the classpath and
    ``options`` carry the bootstrap servers. Any other format appends the
    message columns to ``path``.
    """
    writer = messages.select("key", "value", "topic").write.options(**(options or {}))
    if format == "kafka":
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.format("kafka").save()
        return
    writer.mode("append").format(format).save(path)

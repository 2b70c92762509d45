"""Message-bus sources: a bounded read of everything retained, or a stream.

In production the bus is Kafka (``format='kafka'``); the spark-sql-kafka
package must be on the classpath and ``options`` carry the bootstrap
servers. Any other format reads stored records with the same transport
columns (key, value, topic, partition, offset, timestamp, timestampType)
from ``path``, which is how saved topic dumps are replayed.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway import schemas


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for a path that may name a single file.

    A file stream watches a folder; a path naming one file becomes its
    folder plus a filter on the file's name. The file system decides which
    it is, so local paths and object stores behave alike.
    """
    base = os.path.basename(path.rstrip("/"))
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    except Exception:
        # Without a JVM gateway (Spark Connect), a name with an extension is taken as a file.
        is_file = "." in base and not base.startswith(".")
    if is_file:
        return path.rstrip("/")[: -len(base)].rstrip("/") or "/", base
    return path, None


def read_message_batch(spark: SparkSession, topic: str, format: str = "kafka",
                       path: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Bounded read of every retained message of ``topic``."""
    opts = dict(options or {})
    if format == "kafka":
        return (spark.read.format("kafka").options(**opts)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load())
    reader = spark.read.format(format).schema(schemas.MESSAGE_RECORD).options(**opts)
    return reader.load(path).filter(F.col("topic") == topic)


def read_message_stream(spark: SparkSession, topic: str, format: str = "kafka",
                        path: str | None = None, max_per_trigger: int = 200_000,
                        max_files_per_trigger: int = 200,
                        options: Mapping[str, str] | None = None) -> DataFrame:
    """Rate-limited subscription to ``topic`` that first replays the backlog.

    With Kafka, each micro-batch takes at most ``max_per_trigger`` offsets,
    starting from the earliest retained one. With stored records, each
    micro-batch takes at most ``max_files_per_trigger`` new files; the
    declared schema lets the stream start before any file exists.
    """
    opts = dict(options or {})
    if format == "kafka":
        return (spark.readStream.format("kafka").options(**opts)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("maxOffsetsPerTrigger", str(max_per_trigger))
                .load())
    folder, name = _split(spark, path)
    reader = (spark.readStream.format(format).schema(schemas.MESSAGE_RECORD)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).options(**opts))
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder).filter(F.col("topic") == topic)


def read_table_stream(spark: SparkSession, path: str, schema, max_files: int = 200) -> DataFrame:
    """Parquet files of a table read incrementally, ``max_files`` per micro-batch."""
    folder, name = _split(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)

"""Load each landed bronze file once into the raw table, as one object per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from headway import schemas
from headway.sources.messages import read_table_stream
from headway.streaming.triggers import AVAILABLE_NOW


def load_raw(spark: SparkSession, source: str, dest: str, checkpoint: str,
             loaded_at: Column | None = None, max_files: int = 200,
             trigger: Mapping[str, object] = AVAILABLE_NOW) -> StreamingQuery:
    """Append every new Parquet file under ``source`` to the raw table at ``dest``.

    Each row becomes a VARIANT object of the 20 message fields (nulls kept,
    partition columns left out), with the load clock ``loaded_at`` (the
    micro-batch time by default) and the path of the file it came from.
    The checkpoint remembers which files were loaded, so a backfill and
    later runs over new files load every file exactly once, and a rerun
    loads nothing. A source written by a streaming sink is listed through
    the sink's log, so files the sink never committed are not loaded.
    """
    stream = read_table_stream(spark, source, schemas.BRONZE_ARRIVALS, max_files)
    clock = loaded_at if loaded_at is not None else F.current_timestamp()
    raw = stream.select(
        F.to_variant_object(F.struct(*[F.col(c) for c in schemas.MESSAGE_COLUMNS])).alias("raw"),
        clock.cast("timestamp").alias("loaded_at"),
        F.col("_metadata.file_path").alias("source_file"),
    )
    return (raw.writeStream.queryName("raw_load")
            .format("parquet")
            .option("path", dest)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start())

"""Streamed landing of a feed: accepted rows to bronze, the rest to quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from headway.operators.ingest import quarantine_text, to_bronze
from headway.streaming.triggers import every


@dataclass(frozen=True)
class BronzePaths:
    """Where one feed lands. Each sink keeps its own checkpoint."""

    bronze: str
    quarantine: str
    bronze_checkpoint: str
    quarantine_checkpoint: str

    @classmethod
    def under(cls, root: str, feed: str) -> "BronzePaths":
        return cls(
            bronze=f"{root}/bronze/{feed}",
            quarantine=f"{root}/quarantine/{feed}",
            bronze_checkpoint=f"{root}/checkpoints/bronze_{feed}",
            quarantine_checkpoint=f"{root}/checkpoints/quarantine_{feed}",
        )


def write_bronze(bronze: DataFrame, path: str, checkpoint: str,
                 trigger: Mapping[str, object] = every("5 minutes"), name: str = "bronze") -> StreamingQuery:
    """Append accepted rows as Parquet partitioned by ingest ``date`` and ``hour``."""
    return (bronze.writeStream.queryName(name)
            .format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .partitionBy("date", "hour")
            .outputMode("append")
            .trigger(**trigger)
            .start())


def write_quarantine(bad: DataFrame, path: str, checkpoint: str,
                     trigger: Mapping[str, object] = every("10 seconds"),
                     name: str = "quarantine") -> StreamingQuery:
    """Append rejected message text, one message per line, unchanged."""
    return (quarantine_text(bad).writeStream.queryName(name)
            .format("text")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start())


def stream_bronze(messages: DataFrame, schema: StructType, paths: BronzePaths,
                  bronze_trigger: Mapping[str, object] = every("5 minutes"),
                  quarantine_trigger: Mapping[str, object] = every("10 seconds"),
                  name: str = "arrivals") -> tuple[StreamingQuery, StreamingQuery]:
    """Route one parsed message stream to two sinks.

    Accepted rows are appended as Parquet partitioned by ingest ``date`` and
    ``hour``; rejected message text is appended to a text sink. Each sink has
    its own trigger and checkpoint, so a restart resumes from the last
    committed offsets with no gap and no duplicate: the file sinks' commit
    logs make every micro-batch land exactly once for readers of the folder.
    """
    good, bad = to_bronze(messages, schema)
    return (write_bronze(good, paths.bronze, paths.bronze_checkpoint, bronze_trigger, f"bronze_{name}"),
            write_quarantine(bad, paths.quarantine, paths.quarantine_checkpoint, quarantine_trigger,
                             f"quarantine_{name}"))

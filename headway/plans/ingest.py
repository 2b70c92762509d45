"""Jobs of the landing layer: bronze from messages, quarantine, compaction, profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from headway import config, schemas
from headway.operators import ingest, profiling
from headway.operators.compaction import compact, plan_compaction
from headway.session import prepare, run_dir
from headway.sources.messages import read_message_batch, read_message_stream
from headway.sources.sinks import overwrite_table
from headway.sources.tables import read_quarantine, spread_for_parsing, table_path
from headway.streaming.bronze import BronzePaths, stream_bronze
from headway.streaming.triggers import AVAILABLE_NOW, run_to_end

# Feed name -> (topic, message schema, bronze schema).
FEEDS = {
    "arrivals": (config.ARRIVALS_TOPIC, schemas.ARRIVAL_MESSAGE, schemas.BRONZE_ARRIVALS),
    "line_status": (config.LINE_STATUS_TOPIC, schemas.LINE_STATUS_MESSAGE, schemas.BRONZE_LINE_STATUS),
    "disruptions": (config.DISRUPTIONS_TOPIC, schemas.DISRUPTION_MESSAGE, schemas.BRONZE_DISRUPTIONS),
}


def messages_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_messages")


def land_feed_stream(spark: SparkSession, data_dir: str, feed: str, root: str | None = None,
                     max_files_per_trigger: int = 200) -> BronzePaths:
    """Land one feed from the stored message records with the streaming job.

    Both sinks run with an ``availableNow`` trigger: they take everything
    retained, in capped micro-batches, and stop. Passing the ``root`` of an
    earlier run resumes from its checkpoints and lands only new messages.
    """
    prepare(spark)
    topic, msg_schema, _ = FEEDS[feed]
    paths = BronzePaths.under(root or run_dir(spark, f"land_{feed}"), feed)
    stream = read_message_stream(spark, topic, format="parquet", path=messages_path(data_dir),
                                 max_files_per_trigger=max_files_per_trigger)
    run_to_end(*stream_bronze(stream, msg_schema, paths, AVAILABLE_NOW, AVAILABLE_NOW, name=feed))
    return paths


def read_bronze(spark: SparkSession, path: str, feed: str = "arrivals") -> DataFrame:
    """A landed bronze folder read through its sink log, with the declared schema."""
    bronze_schema = FEEDS[feed][2]
    return spark.read.schema(bronze_schema).parquet(path).select(*bronze_schema.fieldNames())


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream arrival messages to bronze (by ingest date and hour) and quarantine."""
    paths = land_feed_stream(spark, data_dir, "arrivals")
    return read_bronze(spark, paths.bronze)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected side of arrival ingest, read back from its text sink."""
    paths = land_feed_stream(spark, data_dir, "arrivals")
    return read_quarantine(spark, paths.quarantine)


def status_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-status messages landed as their own bronze table, with a quarantine."""
    paths = land_feed_stream(spark, data_dir, "line_status")
    return read_bronze(spark, paths.bronze, "line_status")


def disruption_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruption messages landed as their own bronze table; routes and stops kept as JSON text."""
    paths = land_feed_stream(spark, data_dir, "disruptions")
    return read_bronze(spark, paths.bronze, "disruptions")


def bronze_backfill_batch(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Bounded batch read of all retained arrival messages into a partitioned bronze table.

    Gives the same multiset of rows as the stream. The quarantined text is
    written alongside, and the table's row count is read back and checked
    against the parse.
    """
    prepare(spark)
    topic, msg_schema, _ = FEEDS["arrivals"]
    root = run_dir(spark, "backfill_arrivals")
    messages = read_message_batch(spark, topic, format="parquet", path=messages_path(data_dir))
    parsed = ingest.parse_messages(spread_for_parsing(messages), msg_schema)
    # Both outputs come from one parse. The parsed rows are kept for the two
    # writes; a lost executor's share is recomputed from the retained messages.
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = ingest.split_quarantine(parsed, msg_schema)
        ingest.quarantine_text(bad).write.text(f"{root}/quarantine")
        good = ingest.add_ingest_partitions(good)
        expected = good.count()
        # Each ingest hour is written by just enough tasks for well-sized files,
        # instead of every task writing a small file into every hour it holds.
        sized = plan_compaction(good, ("date", "hour"), rows_per_file)
        return overwrite_table(sized, f"{root}/bronze", partition_by=("date", "hour"),
                               expected_rows=expected)
    finally:
        parsed.unpersist()


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-topic messages per parsed event type, null type included."""
    prepare(spark)
    messages = read_message_batch(spark, config.ARRIVALS_TOPIC, format="parquet",
                                  path=messages_path(data_dir))
    return profiling.event_type_counts(ingest.parse_messages(messages, schemas.TIMING_MESSAGE))


def _timing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    messages = read_message_batch(spark, config.ARRIVALS_TOPIC, format="parquet",
                                  path=messages_path(data_dir))
    return ingest.parse_messages(messages, schemas.TIMING_MESSAGE).select("msg.*")


def skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-ingest skew of arrival messages, exact percentiles."""
    return profiling.skew_summary(_timing_rows(spark, data_dir))


def skew_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-ingest skew of arrival messages, percentiles from a bounded sketch."""
    return profiling.skew_summary(_timing_rows(spark, data_dir), approx=True)


def bronze_compaction(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the bronze table into fewer, larger files at a new path.

    Only committed files are read (a sink folder is read through its log).
    The source is left untouched and the rewrite's row count must equal it.
    """
    prepare(spark)
    source = spark.read.schema(schemas.BRONZE_ARRIVALS).parquet(table_path(data_dir, "bronze_arrivals"))
    return compact_table(source, run_dir(spark, "bronze_compacted"), rows_per_file)


def compact_table(source: DataFrame, dest: str, rows_per_file: int = 1_000_000) -> DataFrame:
    expected = source.count()
    compact(source, dest, ("date", "hour"), rows_per_file)
    out = source.sparkSession.read.schema(source.schema).parquet(dest).select(*source.columns)
    n = out.count()
    if n != expected:
        raise RuntimeError(f"compaction wrote {n} rows, source has {expected}")
    return out

"""Jobs over saved API responses: normalise, reject, suppress repeats, publish."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway import config
from headway.operators import payloads as ops
from headway.session import prepare, run_dir
from headway.sources.payloads import read_payloads
from headway.sources.sinks import overwrite_table, publish_messages
from headway.sources.tables import read_named, spread_for_parsing


def _elements(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    responses = read_named(prepare(spark), data_dir, "api_responses").filter(F.col("feed") == feed)
    return read_payloads(spread_for_parsing(responses), feed)


def _arrivals(spark, data_dir):
    lines = read_named(spark, data_dir, "line_catalog")
    return ops.normalize_arrivals(_elements(spark, data_dir, "arrivals"), lines)


def _statuses(spark, data_dir):
    return ops.explode_line_status(_elements(spark, data_dir, "line_status"))


def _disruptions(spark, data_dir):
    return ops.normalize_disruptions(_elements(spark, data_dir, "disruptions"))


def normalize_arrival_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved arrival responses to flat arrival messages of polled lines."""
    ok, _ = _arrivals(spark, data_dir)
    return ok.drop("response_id")


def explode_line_status_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved line-status responses to one row per status entry."""
    ok, _ = _statuses(spark, data_dir)
    return ok.drop("response_id")


def normalize_disruption_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved disruption responses to disruption rows."""
    ok, _ = _disruptions(spark, data_dir)
    return ok.drop("response_id")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the three normalisers reject, with the reason."""
    _, a = _arrivals(spark, data_dir)
    _, s = _statuses(spark, data_dir)
    _, d = _disruptions(spark, data_dir)
    return a.unionByName(s).unionByName(d)


def first_seen_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-status rows whose content was not seen before."""
    ok, _ = _statuses(spark, data_dir)
    return ops.first_seen(ok).drop("response_id")


def first_seen_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruption rows whose content was not seen before."""
    ok, _ = _disruptions(spark, data_dir)
    return ops.first_seen(ok).drop("response_id")


def _messages(spark, data_dir) -> DataFrame:
    arrivals, _ = _arrivals(spark, data_dir)
    statuses, _ = _statuses(spark, data_dir)
    disruptions, _ = _disruptions(spark, data_dir)
    return (ops.to_messages(arrivals, config.ARRIVALS_TOPIC)
            .unionByName(ops.to_messages(ops.first_seen(statuses), config.LINE_STATUS_TOPIC))
            .unionByName(ops.to_messages(ops.first_seen(disruptions), config.DISRUPTIONS_TOPIC)))


def publish_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON messages of all three feeds, written to a message sink folder."""
    messages = _messages(spark, data_dir).drop("response_id")
    path = run_dir(spark, "published_messages")
    publish_messages(messages, format="parquet", path=path)
    return spark.read.schema("key binary, value binary, topic string").parquet(path)


def publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved response: messages produced and records skipped as invalid or already seen.

    Each feed's bodies are parsed once: the normalised rows and rejects are
    kept for the counts that follow (a lost executor's share is recomputed
    from the responses).
    """
    prepare(spark)
    responses = read_named(spark, data_dir, "api_responses").select("response_id", "feed")
    arrivals, arrival_rejects = _arrivals(spark, data_dir)
    statuses, status_rejects = _statuses(spark, data_dir)
    disruptions, disruption_rejects = _disruptions(spark, data_dir)
    kept_frames = [arrivals.select("response_id").persist(StorageLevel.MEMORY_AND_DISK),
                   statuses.persist(StorageLevel.MEMORY_AND_DISK),
                   disruptions.persist(StorageLevel.MEMORY_AND_DISK)]
    arrival_ids, statuses, disruptions = kept_frames
    try:
        def per_response(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("response_id").agg(F.count(F.lit(1)).alias(name))

        first_statuses = ops.first_seen(statuses).select("response_id")
        first_disruptions = ops.first_seen(disruptions).select("response_id")
        produced = per_response(arrival_ids.unionByName(first_statuses).unionByName(first_disruptions),
                                "_produced")
        normalised = per_response(statuses.select("response_id").unionByName(disruptions.select("response_id")),
                                  "_normalised")
        kept = per_response(first_statuses.unionByName(first_disruptions), "_kept")
        rejects = per_response(arrival_rejects.unionByName(status_rejects).unionByName(disruption_rejects)
                               .select("response_id"), "_rejected")
        zero = F.lit(0).cast("long")
        counts = (responses
                  .join(produced, "response_id", "left")
                  .join(normalised, "response_id", "left")
                  .join(kept, "response_id", "left")
                  .join(rejects, "response_id", "left")
                  .select("response_id", "feed",
                          F.coalesce("_produced", zero).alias("n_produced"),
                          (F.coalesce("_rejected", zero) + F.coalesce("_normalised", zero)
                           - F.coalesce("_kept", zero)).alias("n_skipped")))
        return overwrite_table(counts, run_dir(spark, "publish_counts"))
    finally:
        for frame in kept_frames:
            frame.unpersist()

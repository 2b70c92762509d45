"""The live view: each polled line's last hour beside its official status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from headway import config
from headway.operators.status import status_intervals
from headway.sources.tables import broadcast_if_small


def live_line_scores(arrivals: DataFrame, unattributable: DataFrame, statuses: DataFrame, lines: DataFrame, now: Column,
                     span_seconds: int = 3600) -> DataFrame:
    """One row per polled line of ``lines``, also without data.

    Trains seen shortly before ``now`` may still be running, so the scores
    cover the ``span_seconds`` up to ``as_of``, when all arrivals are complete.
    Without arrivals the counts are 0 and the completed share is null: no
    data is not the same as no completed train. The status is the latest one
    at or before ``now``.
    """
    seconds = lambda n: F.make_dt_interval(secs=F.lit(n))
    polled = lines.where(F.col("mode") == config.POLLED_MODE).select("line_id", "line_name").distinct()
    as_of = now - seconds(config.SETTLE_SECONDS)
    recent = lambda ts: (F.col(ts) > as_of - seconds(span_seconds)) & (F.col(ts) <= as_of)

    scores = arrivals.where(recent("last_event_seen")).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("completed")).alias("n_completed"),
        F.percentile(F.when(F.col("completed"), F.col("delay_s")), F.lit(0.5)).alias("p50_delay_s"))
    unknown = unattributable.where(recent("event_ts")).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_unattributable"))
    latest = status_intervals(statuses.where(F.col("ingested_at") <= now)).where(F.col("_until").isNull())

    rows = broadcast_if_small(polled)
    for part in (scores, unknown, latest):
        rows = rows.join(part, "line_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.select(
        "line_id", "line_name", as_of.alias("as_of"), count("n_total"), count("n_completed"),
        (F.lit(100.0) * F.col("n_completed") / F.col("n_total")).alias("completed_pct"), "p50_delay_s",
        count("n_unattributable"), "status_severity", "status_severity_description", "status_ts")

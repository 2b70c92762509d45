"""Collection runs of the poller, windows cut by their edges, and lines that fell silent in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from headway import config
from headway.functions.times import seconds_between
from headway.operators.sequences import gap_runs
from headway.sources.tables import broadcast_if_small

EDGE_SECONDS = 600


def collection_runs(bronze: DataFrame, gap_seconds: int = config.SESSION_GAP_SECONDS) -> DataFrame:
    """Periods when the poller ran: ingest times grouped into runs split by gaps.

    The whole table is one timeline, so a plain window would put every row
    in one task; the runs are built from gap-wide bucket summaries instead,
    at most one per ten minutes of history.
    """
    return gap_runs(bronze, [], "ingested_at", gap_seconds).select("run_start", "run_end", "n_rows")


def in_run(df: DataFrame, ts: str, runs: DataFrame, lead_seconds: int = 0) -> DataFrame:
    """Add ``run_start`` and ``run_end`` of the run that holds ``ts``, or null.

    A run reaches from ``lead_seconds`` before its start to its end. Runs are
    listed once per hour they span and joined on the hour, so no row is compared
    with every run.
    """
    hour_us = 3_600_000_000
    lo = F.col("run_start") - F.make_dt_interval(secs=F.lit(lead_seconds))
    spans = broadcast_if_small(runs.select(
        "run_start", "run_end", lo.alias("_from"),
        F.explode(F.sequence(F.floor(F.unix_micros(lo) / hour_us),
                             F.floor(F.unix_micros("run_end") / hour_us))).alias("_hour")))
    rows = df.withColumn("_row_hour", F.floor(F.unix_micros(ts) / hour_us))
    return rows.join(spans, (F.col("_row_hour") == F.col("_hour")) & F.col(ts).between(F.col("_from"), F.col("run_end")),
                     "left").drop("_row_hour", "_hour", "_from")


def edge_truncated_windows(windows: DataFrame, runs: DataFrame, edge_seconds: int = EDGE_SECONDS) -> DataFrame:
    """Flag reliability windows within ``edge_seconds`` of the start or end of a run.

    A window belongs to the run with ``run_start - edge <= window_start <=
    run_end``; runs are more than a gap apart, so there is at most one.
    """
    edge = F.make_dt_interval(secs=F.lit(edge_seconds))
    joined = in_run(windows.select("window_start", "window_end", "line_id", "naptan_id"), "window_start", runs, edge_seconds)
    truncated = (F.col("run_start").isNull()
                 | (F.col("window_start") < F.col("run_start") + edge)
                 | (F.col("window_end") > F.col("run_end") - edge))
    return joined.select("window_start", "line_id", "naptan_id", truncated.alias("truncated"))


def line_feed_gaps(bronze: DataFrame, lines: DataFrame, min_gap_seconds: int = config.SESSION_GAP_SECONDS) -> DataFrame:
    """Stretches in which the poller ran, but a polled line of ``lines`` delivered nothing.

    Each run's start and end count as signs of life of every line, so a line
    without any row is silent for the whole run. A silence lasts longer than
    ``min_gap_seconds``. Rows are folded into stretches without such a gap
    first; only those are put in order.
    """
    runs = collection_runs(bronze).select("run_start", "run_end")
    polled = lines.where(F.col("mode") == config.POLLED_MODE).select("line_id", "line_name").distinct()
    seen = in_run(bronze.where(F.col("ingested_at").isNotNull()).join(
        broadcast_if_small(polled), "line_id", "left_semi").select("line_id", "ingested_at"), "ingested_at", runs)
    alive = gap_runs(seen.withColumnsRenamed({"run_start": "of_run", "run_end": "_end"}), ["line_id", "of_run"],
                     "ingested_at", min_gap_seconds).select(
        "line_id", F.col("of_run").alias("run_start"), F.col("run_start").alias("since"), F.col("run_end").alias("until"))
    # The line list is short: every run gets all of it.
    listed = runs.withColumn("line_id", F.explode(polled.agg(F.collect_list("line_id")).scalar()))
    edges = listed.select("line_id", "run_start", F.explode(F.array("run_start", "run_end")).alias("since"))
    order = Window.partitionBy("line_id", "run_start").orderBy("since", "until")
    silences = alive.unionByName(edges.withColumn("until", F.col("since"))).withColumn(
        "gap_start", F.lag("until").over(order)).withColumn("gap_s", seconds_between("gap_start", "since"))
    return silences.where(F.col("gap_s") > min_gap_seconds).join(broadcast_if_small(polled), "line_id").select(
        "line_id", "line_name", "run_start", "gap_start", F.col("since").alias("gap_end"), "gap_s")

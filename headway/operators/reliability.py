"""Reliability reports over arrivals: windows, marts and drift summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from headway import config
from headway.operators.arrivals import add_delay, chain_buckets, flag_completed, fold_into_buckets


def _completed_delay() -> Column:
    return F.when(F.col("completed"), F.col("delay_s"))


def _delay_percentiles(value: Column) -> Column:
    # One exact buffer per group serves both percentiles. Delays are whole
    # seconds, so the buffer holds at most one entry per distinct second.
    return F.percentile(value, F.array(F.lit(0.5), F.lit(0.99)))


def window_reliability(arrivals: DataFrame, window_seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Reliability per line and station in tumbling, epoch-aligned windows.

    An arrival belongs to the window holding its ``last_event_seen``.
    Counts cover every arrival; a null ``completed`` counts only in
    ``n_total``. The five delay statistics cover completed arrivals and stay
    null, not zero, when a window has none.
    """
    delay = _completed_delay()
    pct = _delay_percentiles(delay)
    duration = f"{window_seconds} seconds"
    return (
        arrivals
        .groupBy(F.window("last_event_seen", duration).alias("w"), "line_id", "naptan_id")
        .agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if(F.col("completed")).alias("n_completed"),
            F.count_if(~F.col("completed")).alias("n_incomplete"),
            F.avg(delay).alias("avg_delay_s"),
            F.min(delay).alias("min_delay_s"),
            F.max(delay).alias("max_delay_s"),
            pct.alias("_pct"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "line_id", "naptan_id", "n_total", "n_completed", "n_incomplete",
            "avg_delay_s", "min_delay_s", "max_delay_s",
            F.get("_pct", 0).alias("p50_delay_s"),
            F.get("_pct", 1).alias("p99_delay_s"),
        )
    )


def window_totals(windows: DataFrame) -> DataFrame:
    """Audit row: window count and the sums that must equal the arrival table's."""
    return windows.agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.coalesce(F.sum("n_completed"), F.lit(0)).cast("long").alias("sum_completed"),
        F.coalesce(F.sum("n_total"), F.lit(0)).cast("long").alias("sum_total"),
    )


def reliability_mart(arrivals: DataFrame, by: Sequence[Column]) -> DataFrame:
    """Arrivals, completed share and drift statistics per group ``by``.

    Percentiles are computed from the arrivals of each group, never rolled
    up from finer groups, and stay null when no completed arrival exists.
    """
    delay = _completed_delay()
    pct = _delay_percentiles(delay)
    agg = arrivals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.avg(delay).alias("avg_delay_s"),
        pct.alias("_pct"),
    )
    names = [c for c in agg.columns if c not in ("n_total", "n_completed", "avg_delay_s", "_pct")]
    return agg.select(
        *names, "n_total", "n_completed",
        (F.lit(100.0) * F.col("n_completed") / F.col("n_total")).alias("completed_pct"),
        "avg_delay_s",
        F.get("_pct", 0).alias("p50_delay_s"),
        F.get("_pct", 1).alias("p99_delay_s"),
    )


def reliability_by_hour_of_day(arrivals: DataFrame) -> DataFrame:
    """Mart by line, station and UTC hour of day; all days fold together."""
    return reliability_mart(arrivals, [F.col("line_id"), F.col("naptan_id"),
                                       F.hour("last_event_seen").alias("hour_of_day")])


def daily_line_reliability(arrivals: DataFrame) -> DataFrame:
    """Mart by line and UTC day of ``last_event_seen``."""
    return reliability_mart(arrivals, [F.col("line_id"), F.to_date("last_event_seen").alias("day")])


def delay_summary(arrivals: DataFrame, outlier_s: int = config.OUTLIER_DELAY_S) -> DataFrame:
    """Drift summary over completed arrivals, outliers above ``outlier_s`` and the completed share."""
    delay = _completed_delay()
    pct = _delay_percentiles(delay)
    n_all = F.count(F.lit(1))
    return arrivals.agg(
        F.count(delay).alias("n"),
        F.min(delay).alias("min_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        pct.alias("_pct"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(delay > F.lit(outlier_s)).alias("n_over_hour"),
        F.when(n_all > 0, F.lit(100.0) * F.count_if(F.col("completed")) / n_all).alias("completed_pct"),
    ).select(
        "n", "min_delay_s", "avg_delay_s",
        F.get("_pct", 0).alias("p50_delay_s"), F.get("_pct", 1).alias("p99_delay_s"),
        "max_delay_s", "n_over_hour", "completed_pct",
    )


def gap_sensitivity(predictions: DataFrame, gap_minutes: Sequence[int] = (5, 10, 15),
                    outlier_s: int = config.OUTLIER_DELAY_S,
                    threshold_s: int = config.COMPLETED_THRESHOLD_S) -> DataFrame:
    """Arrival counts, median drift and outliers for each candidate session gap.

    The predictions are folded once into buckets as wide as the smallest
    gap, which never split a session of any of the gaps; each gap then
    chains those bucket summaries, so the predictions are read one time.
    """
    buckets = fold_into_buckets(predictions, min(gap_minutes) * 60)
    return gap_sensitivity_from_buckets(buckets, gap_minutes, outlier_s, threshold_s)


def gap_sensitivity_from_buckets(buckets: DataFrame, gap_minutes: Sequence[int] = (5, 10, 15),
                                 outlier_s: int = config.OUTLIER_DELAY_S,
                                 threshold_s: int = config.COMPLETED_THRESHOLD_S) -> DataFrame:
    """``gap_sensitivity`` from bucket summaries no wider than the smallest gap."""
    parts = []
    for g in gap_minutes:
        arrivals = add_delay(flag_completed(chain_buckets(buckets, g * 60), threshold_s))
        delay = _completed_delay()
        parts.append(arrivals.agg(
            F.lit(g).cast("int").alias("gap_minutes"),
            F.count(F.lit(1)).alias("n_arrivals"),
            F.count_if(F.col("completed")).alias("n_completed"),
            F.percentile(delay, F.lit(0.5)).alias("p50_delay_s"),
            F.count_if(delay > F.lit(outlier_s)).alias("n_outliers"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_reliability_ranking(arrivals: DataFrame) -> DataFrame:
    """Lines ranked by completed share over all their arrivals (ties by line id).

    One row per line: the mart columns plus ``rank`` (1 = most reliable).
    The ranking orders one row per line, so it never grows with the data.
    """
    from pyspark.sql import Window

    mart = reliability_mart(arrivals, [F.col("line_id")])
    order = Window.orderBy(F.col("completed_pct").desc_nulls_last(), F.col("line_id").asc_nulls_first())
    return mart.select(F.rank().over(order).cast("int").alias("rank"), *mart.columns)


def station_reliability(arrivals: DataFrame) -> DataFrame:
    """Reliability per station across all lines, to find stations that hold every line back."""
    delay = _completed_delay()
    pct = _delay_percentiles(delay)
    agg = arrivals.groupBy("naptan_id").agg(
        F.count_distinct("line_id").alias("n_lines"),
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.avg(delay).alias("avg_delay_s"),
        pct.alias("_pct"),
    )
    return agg.select(
        "naptan_id", "n_lines", "n_total", "n_completed",
        (F.lit(100.0) * F.col("n_completed") / F.col("n_total")).alias("completed_pct"),
        "avg_delay_s", F.get("_pct", 0).alias("p50_delay_s"), F.get("_pct", 1).alias("p99_delay_s"))

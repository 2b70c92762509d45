"""What passengers notice: how evenly trains come, and how far forecasts can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway.functions.times import whole_seconds
from headway.operators.arrivals import match_arrivals
from headway.operators.runs import EDGE_SECONDS, in_run
from headway.operators.sequences import consecutive_gaps


def headway_regularity(predictions: DataFrame, arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds between the trains that reached each platform, and the mean wait they mean for passengers.

    ``predictions`` carry ``platform_name``; an arrival's platform is that of
    its latest one. Headways are only taken within a run of the poller. A
    passenger who comes at random is more likely to hit a long headway than a
    short one: the mean wait is the sum of squared headways over twice their
    sum. ``wait_ratio`` compares it with even service, which has 1. Both are
    null where all headways are 0.
    """
    reached = match_arrivals(predictions, arrivals.where("completed")).where("is_latest").select(
        "line_id", "naptan_id", F.trim("platform_name").alias("platform"), F.col("event_ts").alias("seen"))
    reached = in_run(reached, "seen", runs, EDGE_SECONDS).where(F.col("run_start").isNotNull())
    platform = ["line_id", "naptan_id", "platform"]
    gap, wait = F.col("gap_s"), F.col("avg_wait_s")
    found = consecutive_gaps(reached, [*platform, "run_start"], "seen").groupBy(*platform).agg(
        F.count(gap).alias("n_headways"), F.avg(gap).alias("avg_headway_s"), F.max(gap).alias("max_headway_s"),
        F.try_divide(F.sum(gap * gap), 2 * F.sum(gap)).alias("avg_wait_s"))
    return found.withColumn("wait_ratio", F.try_divide(wait, F.col("avg_headway_s") / 2))


def forecast_accuracy(predictions: DataFrame, arrivals: DataFrame, step_minutes: int = 5) -> DataFrame:
    """How far forecasts were off, per line and by how many minutes ahead they were made.

    The last forecast of a train that arrived stands for its true arrival;
    all earlier ones are measured against it. Errors are positive when the
    train came later than forecast. They are whole seconds, so the exact
    percentiles hold one entry for each distinct second of a group.
    """
    known = arrivals.where(F.col("completed") & F.col("last_expected").isNotNull())
    made = match_arrivals(predictions, known, "inner", "last_expected").where(
        ~F.col("is_latest") & F.col("expected_arrival_ts").isNotNull() & F.col("time_to_station").isNotNull())
    error = whole_seconds("last_expected") - whole_seconds("expected_arrival_ts")
    horizon = (F.floor(F.col("time_to_station") / (60 * step_minutes)) * step_minutes).cast("int")
    off = F.abs("error_s")
    return made.select("line_id", horizon.alias("horizon_min"), error.alias("error_s")).groupBy("line_id", "horizon_min").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.avg("error_s").alias("avg_error_s"),
        F.percentile(off, F.lit(0.5)).alias("p50_abs_error_s"), F.percentile(off, F.lit(0.9)).alias("p90_abs_error_s"),
        (F.lit(100.0) * F.count_if(off <= 60) / F.count(F.lit(1))).alias("pct_within_60"))

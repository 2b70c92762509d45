"""Line status over time: periods of equal severity and the status behind each arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from headway.operators.dedupe import keep_first
from headway.operators.sequences import carry_forward, next_in_order, previous_in_order
from headway.sources.tables import broadcast_if_small

_HOUR_US = 3_600_000_000


def polled_severity(statuses: DataFrame) -> DataFrame:
    """One row per line and poll: the highest severity reported in that poll."""
    return (statuses.filter(F.col("status_severity").isNotNull())
            .groupBy("line_id", "ingested_at")
            .agg(F.max("status_severity").alias("status_severity")))


def line_status_periods(statuses: DataFrame) -> DataFrame:
    """Per line, the runs of consecutive polls with the same severity.

    Each period ends at the first poll of the next one (null for the last),
    so Good, Minor, Good gives three periods. A line is a large key, so the
    previous poll, the period each poll belongs to and the next period are
    all found per (line, day) with day boundaries stitched from per-day
    summaries; no task orders a line's whole history.
    """
    polls = polled_severity(statuses)
    with_prev = previous_in_order(polls, ["line_id"], "ingested_at", ["status_severity"])
    changed = F.coalesce(F.col("prev_status_severity") != F.col("status_severity"), F.lit(True))
    starts = with_prev.withColumn("_start", F.when(changed, F.col("ingested_at")))
    tagged = carry_forward(starts, ["line_id"], "ingested_at", "_start", "period_start")
    periods = (tagged.groupBy("line_id", "period_start")
               .agg(F.first("status_severity").alias("status_severity"),
                    F.count(F.lit(1)).cast("long").alias("n_polls")))
    ended = next_in_order(periods, ["line_id"], "period_start", ["period_start"])
    return ended.select("line_id", "status_severity", "period_start",
                        F.col("next_period_start").alias("period_end"), "n_polls")


def status_intervals(statuses: DataFrame) -> DataFrame:
    """Each line's status rows as intervals ``[status_ts, next status_ts)``.

    Within one poll the row with the highest severity stands for the line
    (ties by description). The last interval is open.
    """
    top = keep_first(statuses.withColumn("_neg", -F.col("status_severity")),
                     ["line_id", "ingested_at"], ["_neg", "status_severity_description"])
    top = top.select("line_id", "status_severity", "status_severity_description", "ingested_at")
    nxt = next_in_order(top, ["line_id"], "ingested_at", ["ingested_at"])
    return nxt.select("line_id", "status_severity", "status_severity_description",
                      F.col("ingested_at").alias("status_ts"), F.col("next_ingested_at").alias("_until"))


def arrivals_with_line_status(arrivals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each arrival with the line status in effect when it was last seen.

    An as-of lookup: the latest status of the same line at or before
    ``last_event_seen``. Status intervals are listed once per hour they
    cover and joined on (line, hour) plus the time range, so every arrival
    meets only the few intervals of its own hour and no arrival is shuffled
    when the intervals are small enough to broadcast.
    """
    intervals = status_intervals(statuses)
    newest = arrivals.select(F.max("last_event_seen")).scalar()
    until = F.coalesce(F.col("_until"), F.greatest(F.col("status_ts"), newest))
    spans = intervals.select(
        "*", F.explode(F.sequence(F.floor(F.unix_micros("status_ts") / _HOUR_US),
                                  F.floor(F.unix_micros(until) / _HOUR_US))).alias("_hour"))
    spans = broadcast_if_small(spans.withColumnRenamed("line_id", "_line"))
    a = arrivals.withColumn("_hour", F.floor(F.unix_micros("last_event_seen") / _HOUR_US))
    cond = ((a["line_id"] == spans["_line"]) & (a["_hour"] == spans["_hour"])
            & (a["last_event_seen"] >= spans["status_ts"])
            & (spans["_until"].isNull() | (a["last_event_seen"] < spans["_until"])))
    return a.join(spans, cond, "left").select(
        "line_id", "vehicle_id", "naptan_id", "session_start", "completed", "delay_s",
        "status_severity", "status_severity_description", "status_ts")


def reliability_drops(windows: DataFrame, below_pct: float = 50.0) -> DataFrame:
    """The 5-minute windows in which less than ``below_pct`` of a line's arrivals completed."""
    return (windows.groupBy("line_id", "window_start")
            .agg(F.sum("n_total").alias("n_total"), F.sum("n_completed").alias("n_completed"))
            .filter(F.col("n_total") > 0)
            .filter(F.lit(100.0) * F.col("n_completed") / F.col("n_total") < below_pct)
            .select("line_id", F.col("window_start").alias("drop_start")))


def disruption_lead_time(disruptions: DataFrame, windows: DataFrame, drop_below_pct: float = 50.0) -> DataFrame:
    """Per disruption, seconds from its announcement to the line's next reliability drop.

    A drop is a 5-minute window of the line whose completed share falls
    below ``drop_below_pct`` (with at least one arrival). The next drop may
    come at any distance: it is the first one left on the day of the
    announcement, or else the first of the next day that has any. Every
    disruption row gives one result, also rows that are equal.
    """
    drops = reliability_drops(windows, drop_below_pct).withColumn("_day", F.to_date("drop_start"))
    announced = (disruptions.filter(F.col("line_id").isNotNull() & F.col("event_ts").isNotNull())
                 .select("line_id", "event_ts", F.to_date("event_ts").alias("_day")).distinct())
    # One row per line and day, so the ordering below is over days and not over windows.
    days = (drops.select("line_id", "_day", "drop_start")
            .unionByName(announced.select("line_id", "_day", F.lit(None).cast("timestamp").alias("drop_start")))
            .groupBy("line_id", "_day").agg(F.min("drop_start").alias("_first")))
    later = Window.partitionBy("line_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("line_id", "_day", F.min("_first").over(later).alias("_later"))
    same_day = (announced.join(drops, ["line_id", "_day"]).filter(F.col("drop_start") >= F.col("event_ts"))
                .groupBy("line_id", "event_ts").agg(F.min("drop_start").alias("_today")))
    found = (announced.join(days, ["line_id", "_day"], "left").join(same_day, ["line_id", "event_ts"], "left")
             .select("line_id", "event_ts", F.coalesce("_today", "_later").alias("next_drop_start")))
    return disruptions.select("line_id", "category", "event_ts").join(found, ["line_id", "event_ts"], "left").select(
        "line_id", "category", F.col("event_ts").alias("announced_at"), "next_drop_start",
        ((F.unix_micros("next_drop_start") - F.unix_micros("event_ts")) / F.lit(1e6)).alias("lead_time_s"))


def _changes_and_nearby_arrivals(arrivals: DataFrame, statuses: DataFrame,
                                 window_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Severity changes per line, and arrivals within ``window_seconds`` either side of one.

    Each change is listed once per hour its two windows touch (at most
    three), and arrivals are matched on (line, hour) plus the time range,
    so an arrival meets only the changes of its own hour.
    """
    periods = line_status_periods(statuses)
    changes = (previous_in_order(periods, ["line_id"], "period_start", ["status_severity"])
               .filter(F.col("prev_status_severity").isNotNull())
               .select(F.col("line_id").alias("_line"), F.col("period_start").alias("change_at"),
                       F.col("prev_status_severity").alias("from_severity"),
                       F.col("status_severity").alias("to_severity")))
    span = F.make_dt_interval(secs=F.lit(window_seconds))
    hours = changes.select(
        "*", F.explode(F.sequence(
            F.floor(F.unix_micros(F.col("change_at") - span) / _HOUR_US),
            F.floor((F.unix_micros(F.col("change_at") + span) - 1) / _HOUR_US))).alias("_hour"))
    a = arrivals.select("line_id", "last_event_seen", "completed", "delay_s",
                        F.floor(F.unix_micros("last_event_seen") / _HOUR_US).alias("_hour"))
    near = a.join(broadcast_if_small(hours),
                  (a["line_id"] == hours["_line"]) & (a["_hour"] == hours["_hour"])
                  & (a["last_event_seen"] >= hours["change_at"] - span)
                  & (a["last_event_seen"] < hours["change_at"] + span), "inner")
    side = F.when(F.col("last_event_seen") < F.col("change_at"), "before").otherwise("after")
    return changes, near.select("_line", "change_at", "from_severity", "to_severity",
                                side.alias("_side"), "completed", "delay_s")


def line_status_change_impact(arrivals: DataFrame, statuses: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Arrivals in the hour before and the hour after each change of a line's polled severity.

    A change is the start of every status period but a line's first. For
    each change: the severities on either side, and for arrivals of that
    line whose ``last_event_seen`` falls in ``[change - 1 h, change)`` and in
    ``[change, change + 1 h)``: counts, completed share and median drift of
    completed arrivals.
    """
    # A line's arrivals of one hour in one task: every change then gets its counts from a few tasks and not from all.
    together = arrivals.repartition("line_id", F.floor(F.unix_micros("last_event_seen") / _HOUR_US))
    changes, near = _changes_and_nearby_arrivals(together, statuses, window_seconds)
    delay = F.when(F.col("completed"), F.col("delay_s"))
    stats = (near.groupBy("_line", "change_at", "_side")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("completed")).alias("c"),
                  F.percentile(delay, F.lit(0.5)).alias("p50")))
    wide = stats.groupBy("_line", "change_at").pivot("_side", ["before", "after"]).agg(
        F.first("n").alias("n"), F.first("c").alias("c"), F.first("p50").alias("p50"))
    out = changes.join(wide, ["_line", "change_at"], "left")
    cols = []
    for s in ("before", "after"):
        n = F.coalesce(F.col(f"{s}_n"), F.lit(0)).cast("long")
        cols += [n.alias(f"n_{s}"),
                 F.when(n > 0, F.lit(100.0) * F.coalesce(F.col(f"{s}_c"), F.lit(0)) / n).alias(f"completed_pct_{s}"),
                 F.col(f"{s}_p50").alias(f"p50_delay_s_{s}")]
    return out.select(F.col("_line").alias("line_id"), "change_at", "from_severity", "to_severity", *cols)


def status_change_impact_by_severity(arrivals: DataFrame, statuses: DataFrame,
                                     window_seconds: int = 3600) -> DataFrame:
    """The before/after comparison rolled up by (from, to) severity over all changes.

    Medians are taken over the arrivals themselves, never over per-change
    medians, which cannot be combined.
    """
    changes, near = _changes_and_nearby_arrivals(arrivals, statuses, window_seconds)
    n_changes = changes.groupBy("from_severity", "to_severity").agg(F.count(F.lit(1)).alias("n_changes"))
    delay = F.when(F.col("completed"), F.col("delay_s"))
    stats = near.groupBy("from_severity", "to_severity", "_side").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("completed")).alias("c"),
        F.percentile(delay, F.lit(0.5)).alias("p50"))
    wide = stats.groupBy("from_severity", "to_severity").pivot("_side", ["before", "after"]).agg(
        F.first("n").alias("n"), F.first("c").alias("c"), F.first("p50").alias("p50"))
    out = n_changes.join(wide, ["from_severity", "to_severity"], "left")
    cols = []
    for s in ("before", "after"):
        n = F.coalesce(F.col(f"{s}_n"), F.lit(0)).cast("long")
        cols += [n.alias(f"n_{s}"),
                 F.when(n > 0, F.lit(100.0) * F.coalesce(F.col(f"{s}_c"), F.lit(0)) / n).alias(f"completed_pct_{s}"),
                 F.col(f"{s}_p50").alias(f"p50_delay_s_{s}")]
    return out.select("from_severity", "to_severity", F.col("n_changes").cast("long"), *cols)

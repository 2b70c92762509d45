"""Falling reliability as an early warning of disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway import config
from headway.functions.times import seconds_between
from headway.operators.sequences import previous_in_order
from headway.operators.status import reliability_drops

# Severity of a line that runs well.
GOOD_SERVICE = 10


def alarms(windows: DataFrame, settle_seconds: int = config.SETTLE_SECONDS) -> DataFrame:
    """Neighbouring drops of a line as one alarm, raised when the first of them can be known.

    A window's arrivals are complete ``settle_seconds`` after its end.
    """
    drops = reliability_drops(windows)
    width = F.make_dt_interval(secs=F.lit(config.WINDOW_SECONDS))
    before = drops.select("line_id", (F.col("drop_start") + width).alias("drop_start"))
    return drops.join(before, ["line_id", "drop_start"], "left_anti").select(
        "line_id", (F.col("drop_start") + width + F.make_dt_interval(secs=F.lit(settle_seconds))).alias("raised_at"))


def declarations(periods: DataFrame) -> DataFrame:
    """When each line was officially declared disrupted after good service."""
    known = previous_in_order(periods, ["line_id"], "period_start", ["status_severity"])
    return known.where((F.col("status_severity") != GOOD_SERVICE) & (F.col("prev_status_severity") == GOOD_SERVICE)).select(
        "line_id", F.col("period_start").alias("declared_at"))


def early_warnings(windows: DataFrame, periods: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Per line, how many declared disruptions an alarm came before, how long before, and false alarms.

    An alarm warns of the declarations of its line within ``horizon_seconds``
    after it. Both are matched by line and stretch of time, so an alarm only
    meets declarations close to it. Lines without alarm and declaration are
    left out.
    """
    width = horizon_seconds * 1_000_000
    raised = alarms(windows).where(F.col("line_id").isNotNull())
    declared = declarations(periods).where(F.col("line_id").isNotNull())
    stretch = F.floor(F.unix_micros("raised_at") / width)
    pairs = raised.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1))).join(
        declared.withColumn("_stretch", F.floor(F.unix_micros("declared_at") / width)), ["line_id", "_stretch"]).where(
        (F.col("raised_at") < F.col("declared_at"))
        & (F.unix_micros("declared_at") - F.unix_micros("raised_at") <= width))
    warned = pairs.groupBy("line_id", "declared_at").agg(F.min("raised_at").alias("first_raised"))
    heard = pairs.select("line_id", "raised_at", F.lit(True).alias("heard")).distinct()

    of_declarations = declared.join(warned, ["line_id", "declared_at"], "left").groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_declarations"), F.count("first_raised").alias("n_warned"),
        F.percentile(seconds_between("first_raised", "declared_at"), F.lit(0.5)).alias("p50_lead_s"))
    of_alarms = raised.join(heard, ["line_id", "raised_at"], "left").groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_alarms"), F.count_if(F.col("heard").isNull()).alias("n_false_alarms"))
    none = F.lit(0).cast("long")
    return of_declarations.join(of_alarms, "line_id", "full").select(
        "line_id", *[F.coalesce(c, none).alias(c) for c in ("n_declarations", "n_warned")], "p50_lead_s",
        *[F.coalesce(c, none).alias(c) for c in ("n_alarms", "n_false_alarms")])

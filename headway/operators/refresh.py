"""Stored arrivals kept up to date: find what new rows touch, and rebuild only that."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType, BooleanType, DateType

from headway import config, schemas
from headway.operators.arrivals import ENTRY_KEY, PREDICTION_KEY, arrivals_from_predictions, match_arrivals, prediction_rows
from headway.operators.dedupe import keep_first
from headway.operators.reliability import window_reliability
from headway.sources.store import Store

_DAY = StructField("day", DateType())
PREDICTIONS = StructType([f for f in schemas.BRONZE_ARRIVALS.fields
                          if f.name in (*PREDICTION_KEY, "ingested_at", "time_to_station", "id", "expected_arrival")]
                         + [StructField("expected_arrival_ts", schemas.ARRIVALS["session_start"].dataType),
                            StructField("is_new", BooleanType()), _DAY])
STORED_ARRIVALS = StructType([*schemas.ARRIVALS.fields, StructField("changed_on", DateType()), _DAY])


def _same(left: DataFrame, right: DataFrame, columns) -> Column:
    """Equal in all ``columns``, nulls equal; the right side's carry a leading underscore."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[f"_{c}"])
    return cond


def _underscored(df: DataFrame, columns) -> list[Column]:
    return [F.col(c).alias(f"_{c}") for c in columns]


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.to_date(first), F.to_date(last)))


def merge_predictions(new: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per prediction of both sides; ``is_new`` where the new row is the one that stays.

    A stored row wins over an equal new one, so rows that come again change nothing.
    """
    both = stored.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return keep_first(both, PREDICTION_KEY, ["ingested_at", "time_to_station", "id"])


def touched_arrivals(arrivals: DataFrame, changes: DataFrame, gap_seconds: int) -> DataFrame:
    """The arrivals that a changed prediction belongs to, or comes near enough to join.

    Both sides are matched on the train, the station and the day, so a train
    with a long history is spread over its days.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    key = [*ENTRY_KEY, "session_start"]
    reach = arrivals.select("*", _days(F.col("session_start") - gap, F.col("last_event_seen") + gap).alias("_reached"))
    marks = changes.select(*_underscored(changes, PREDICTION_KEY), F.to_date("event_ts").alias("_on"))
    near = reach.join(marks, _same(reach, marks, ENTRY_KEY) & (F.col("_reached") == F.col("_on"))
                      & F.col("_event_ts").between(F.col("session_start") - gap, F.col("last_event_seen") + gap), "left_semi")
    return near.drop("_reached").dropDuplicates(key)


def refresh_arrivals(root: str, bronze: DataFrame, run_day: dt.date | None,
                     gap_seconds: int = config.SESSION_GAP_SECONDS) -> None:
    """Take new bronze rows into the predictions, arrivals and reliability windows stored below ``root``.

    Afterwards the stored arrivals are those that all rows taken so far give,
    and the windows those of the arrivals. Late rows and trips across midnight
    may add, extend, merge or remove arrivals of earlier runs. Only arrivals
    that a new or replaced prediction touches are built again; of the stored
    tables, only the days that change are written. ``changed_on`` is the
    ``run_day`` on which an arrival last changed; rows that were taken before
    change nothing. The three tables change together, so a run that fails
    can simply be repeated.
    """
    store = Store(bronze.sparkSession, root)
    new = prediction_rows(bronze).where(F.col("event_ts").isNotNull()).withColumn("day", F.to_date("event_ts"))
    # One value for each day of events in this run.
    days = [row.day for row in new.select("day").distinct().collect()]
    stored = store.read("predictions", PREDICTIONS, days=days).drop("is_new")
    predictions = store.write("predictions", merge_predictions(new, stored).select(*PREDICTIONS.fieldNames()))
    changes = predictions.where("is_new")
    # No arrival that ended more than a gap before the first change can be touched.
    since = changes.agg(F.to_date(F.min("event_ts") - F.make_dt_interval(secs=F.lit(gap_seconds)))).first()[0]
    if since is None:
        return

    stored = store.read("arrivals", STORED_ARRIVALS, since=since)
    touched = store.write("touched_arrivals", touched_arrivals(stored.drop("day"), changes, gap_seconds))
    start, end = touched.agg(F.to_date(F.min("session_start")), F.to_date(F.max("last_event_seen"))).first()
    earlier = predictions.where("not is_new")
    if start is not None:
        other = store.read("predictions", PREDICTIONS, since=start, but=days).where(F.col("day") <= F.lit(end))
        earlier = earlier.unionByName(other)
    rebuilt = arrivals_from_predictions(changes.unionByName(match_arrivals(earlier, touched, "left_semi")), gap_seconds)

    was = touched.select(*_underscored(touched, schemas.ARRIVAL_COLUMNS), F.col("changed_on").alias("_changed_on"))
    rebuilt = rebuilt.select(*schemas.ARRIVAL_COLUMNS)
    rebuilt = rebuilt.join(was, _same(rebuilt, was, schemas.ARRIVAL_COLUMNS), "left").select(
        *schemas.ARRIVAL_COLUMNS, F.when(F.col("_session_start").isNull(), F.lit(run_day).cast("date"))
        .otherwise(F.col("_changed_on")).alias("changed_on"), F.to_date("last_event_seen").alias("day"))
    rebuilt = store.write("rebuilt_arrivals", rebuilt)

    changed_days = [row.day for row in rebuilt.select("day").union(
        touched.select(F.to_date("last_event_seen").alias("day"))).distinct().collect()]
    key = [*ENTRY_KEY, "session_start"]
    stored = store.read("arrivals", STORED_ARRIVALS, days=changed_days)
    gone = touched.select(*_underscored(touched, key))
    arrivals = store.write("arrivals", stored.join(gone, _same(stored, gone, key), "left_anti").unionByName(rebuilt))
    # A window never crosses midnight, so the windows of a day need that day's arrivals only.
    windows = store.write("windows", window_reliability(arrivals).withColumn("day", F.to_date("window_start")))
    store.commit({"predictions": predictions, "arrivals": arrivals, "windows": windows},
                 {"predictions": days, "arrivals": changed_days, "windows": changed_days})

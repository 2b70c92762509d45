"""From bronze arrival rows to train arrivals: filter, dedupe, sessionise, drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from headway import config
from headway.functions.times import iso_to_ts, whole_seconds, floor_bucket
from headway.operators.dedupe import keep_first

ENTRY_KEY = list(config.ENTRY_KEY)
PREDICTION_KEY = list(config.PREDICTION_KEY)
# The columns the arrival job reads: the key, the survivor order, the forecast.
PREDICTION_COLUMNS = PREDICTION_KEY + ["ingested_at", "time_to_station", "id", "expected_arrival"]


def split_unattributable(df: DataFrame, placeholder: str = config.PLACEHOLDER_VEHICLE
                         ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, unattributable).

    Kept rows are ``arrival`` rows whose vehicle is known. Rows whose vehicle
    is the placeholder cannot be tied to a train and go aside, whatever their
    type. The split is deliberately not exhaustive: a null vehicle, or a
    non-arrival row with a real vehicle, lands on neither side.
    """
    vehicle = F.col("vehicle_id")
    unattributable = df.filter(vehicle == placeholder)
    kept = df.filter((vehicle != placeholder) & (F.col("event_type") == "arrival"))
    return kept, unattributable


def add_expected_ts(df: DataFrame) -> DataFrame:
    """``expected_arrival_ts``: the forecast parsed, null when unreadable."""
    return df.withColumn("expected_arrival_ts", iso_to_ts("expected_arrival"))


def dedupe_predictions(df: DataFrame) -> DataFrame:
    """One row per prediction (line, vehicle, station, event time), nulls equal.

    The same prediction arrives in several polls and sometimes on two
    platforms at once. The survivor is the earliest ingested copy, then the
    lowest countdown, then the lowest source id (nulls last), so reruns agree.
    """
    return keep_first(df, PREDICTION_KEY, ["ingested_at", "time_to_station", "id"])


def fold_into_buckets(predictions: DataFrame, bucket_seconds: int) -> DataFrame:
    """Summaries of each train's predictions per epoch-aligned bucket of event time.

    One row per (line, vehicle, station, bucket): first and last event
    time, the forecasts of the earliest and latest prediction (kept even
    when null), the lowest countdown and the count. This is a partial
    (map-side) aggregation, so a very busy key is reduced before any shuffle.
    Buckets no wider than a session gap never split a session of that gap:
    neighbours inside one bucket are always less than a bucket apart.
    """
    return (
        predictions
        .filter(F.col("event_ts").isNotNull())
        .withColumn("_bucket", floor_bucket("event_ts", bucket_seconds))
        .groupBy(*ENTRY_KEY, "_bucket")
        .agg(
            F.min("event_ts").alias("_first_ts"),
            F.max("event_ts").alias("_last_ts"),
            F.min_by("expected_arrival_ts", "event_ts").alias("_first_expected"),
            F.max_by("expected_arrival_ts", "event_ts").alias("_last_expected"),
            F.min("time_to_station").alias("_lowest"),
            F.count(F.lit(1)).alias("_n"),
        )
    )


def chain_buckets(buckets: DataFrame, gap_seconds: int) -> DataFrame:
    """Chain bucket summaries into sessions split where predictions pause over ``gap_seconds``.

    Only bucket rows are ordered per key, at most one per bucket of time,
    whatever the number of predictions behind them.
    """
    gap_us = gap_seconds * 1_000_000
    per_key = Window.partitionBy(*ENTRY_KEY).orderBy("_bucket")
    prev_last = F.lag("_last_ts").over(per_key)
    starts = F.when(
        prev_last.isNull()
        | ((F.unix_micros("_first_ts") - F.unix_micros(prev_last)) > F.lit(gap_us)), 1
    ).otherwise(0)
    running = per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = (
        buckets.withColumn("_starts", starts)
        .withColumn("_session", F.sum("_starts").over(running))
        .groupBy(*ENTRY_KEY, "_session")
        .agg(
            F.min("_first_ts").alias("session_start"),
            F.max("_last_ts").alias("last_event_seen"),
            F.min_by("_first_expected", "_first_ts").alias("first_expected"),
            F.max_by("_last_expected", "_last_ts").alias("last_expected"),
            F.min("_lowest").alias("lowest_tts"),
            F.sum("_n").alias("n_predictions"),
        )
    )
    return sessions.select(
        "session_start",
        (F.col("last_event_seen") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        *ENTRY_KEY,
        "first_expected", "last_expected",
        F.col("lowest_tts").cast("int").alias("lowest_tts"),
        "last_event_seen",
        F.col("n_predictions").cast("long").alias("n_predictions"),
    )


def build_arrivals(predictions: DataFrame, gap_seconds: int = config.SESSION_GAP_SECONDS) -> DataFrame:
    """Group each train's predictions at a station into arrivals (sessions).

    Predictions of one (line, vehicle, station) belong to one arrival until
    the next one comes more than ``gap_seconds`` after the previous one;
    exactly one gap apart still merges. Per arrival: first and last forecast
    by event time (kept even when null), lowest countdown, last event time,
    and the number of predictions.

    Plan: predictions are first folded into gap-wide buckets of event time
    with a partial (map-side) aggregation (``fold_into_buckets``). Only the
    bucket summaries, at most one per gap of time per key, are then ordered
    per key to chain buckets into sessions (``chain_buckets``). A train or
    station with a huge number of rows is therefore reduced before any
    shuffle, and no task ever sorts one key's raw rows.
    """
    return chain_buckets(fold_into_buckets(predictions, gap_seconds), gap_seconds)


def flag_completed(df: DataFrame, threshold_s: int = config.COMPLETED_THRESHOLD_S) -> DataFrame:
    """``completed``: the countdown got to ``threshold_s`` or lower (null if unknown)."""
    return df.withColumn("completed", F.col("lowest_tts") <= F.lit(threshold_s))


def delay_seconds(first: Column, last: Column) -> Column:
    return whole_seconds(last) - whole_seconds(first)


def add_delay(df: DataFrame) -> DataFrame:
    """``delay_s``: drift of the forecast from the first to the last prediction.

    Each side is cut to whole seconds before subtracting; a positive value
    means the train was forecast later and later. Null when either is null.
    """
    return df.withColumn("delay_s", delay_seconds(F.col("first_expected"), F.col("last_expected")))


def prediction_rows(bronze: DataFrame, *more: str) -> DataFrame:
    """The bronze rows that the arrival job works on, with the 8 of 22 columns that it reads and ``more``."""
    kept, _ = split_unattributable(bronze)
    return add_expected_ts(kept.select(*PREDICTION_COLUMNS, *more))


def kept_predictions(bronze: DataFrame, *more: str) -> DataFrame:
    """Bronze rows reduced to the predictions the arrival job works on.

    Only the columns the job reads are kept before the dedupe, so the shuffle
    carries no others.
    """
    return dedupe_predictions(prediction_rows(bronze, *more))


def arrivals_from_predictions(predictions: DataFrame, gap_seconds: int = config.SESSION_GAP_SECONDS,
                              threshold_s: int = config.COMPLETED_THRESHOLD_S) -> DataFrame:
    return add_delay(flag_completed(build_arrivals(predictions, gap_seconds), threshold_s))


def silver_arrivals(bronze: DataFrame, gap_seconds: int = config.SESSION_GAP_SECONDS,
                    threshold_s: int = config.COMPLETED_THRESHOLD_S) -> DataFrame:
    """Bronze arrival rows to one row per train arrival at a station."""
    return arrivals_from_predictions(kept_predictions(bronze), gap_seconds, threshold_s)


def match_arrivals(rows: DataFrame, arrivals: DataFrame, how: str = "inner", *columns: str) -> DataFrame:
    """Join rows with the arrival whose time from first to last prediction holds their ``event_ts``.

    Both are matched on train, station and day, nulls equal, before their
    times are compared, so a train's history is spread over its days. An inner
    join adds ``columns`` of the arrival and ``is_latest``, whether the row is
    as late as its last prediction.
    """
    spans = arrivals.select(
        *[F.col(c).alias(f"_{c}") for c in ENTRY_KEY], F.col("session_start").alias("_from"),
        F.col("last_event_seen").alias("_to"), *columns,
        F.explode(F.sequence(F.to_date("session_start"), F.to_date("last_event_seen"))).alias("_day"))
    holds = (F.to_date("event_ts") == F.col("_day")) & F.col("event_ts").between(F.col("_from"), F.col("_to"))
    for c in ENTRY_KEY:
        holds = holds & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = rows.join(spans, holds, how)
    if how != "inner":
        return joined
    return joined.withColumn("is_latest", F.col("event_ts") == F.col("_to")).drop(
        "_from", "_to", "_day", *[f"_{c}" for c in ENTRY_KEY])

"""Profiles of the feed used to choose keys, gaps and watermarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from headway import config
from headway.functions.stats import summarize, summary_aggs
from headway.functions.times import seconds_between
from headway.schemas import MESSAGE_COLUMNS


def event_type_counts(parsed_timing: DataFrame) -> DataFrame:
    """Messages per parsed ``event_type``; a null type is one group."""
    return parsed_timing.groupBy(F.col("msg.event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n"))


def add_skew(df: DataFrame) -> DataFrame:
    """``skew_s``: seconds from the source's event time to ingest, arrival rows only."""
    return (df.filter((F.col("event_type") == "arrival")
                      & F.col("event_ts").isNotNull() & F.col("ingested_at").isNotNull())
              .withColumn("skew_s", seconds_between("event_ts", "ingested_at")))


_SUMMARY = ("n", "min_s", "avg_s", "p50_s", "p99_s", "max_s")


def skew_summary(df: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Summary of ``skew_s``; the watermark delay must sit above its maximum.

    The exact form reads the skews twice; ``approx=True`` reads them once and
    uses a quantile sketch whose rank error is at most ``1/accuracy`` of n.
    """
    return summarize(add_skew(df), [], F.col("skew_s"), names=_SUMMARY, approx=approx, accuracy=accuracy)


def skew_by_line(bronze: DataFrame) -> DataFrame:
    """The skew summary per line (null line is one group)."""
    return summarize(add_skew(bronze), ["line_id"], F.col("skew_s"), names=_SUMMARY)


_VALUE_SUMMARY = ("n", "min_v", "avg_v", "p50_v", "p99_v", "max_v")


def attributable(bronze: DataFrame) -> DataFrame:
    v = F.col("vehicle_id")
    return bronze.filter(v.isNotNull() & (v != config.PLACEHOLDER_VEHICLE))


def lowest_countdown(bronze: DataFrame) -> DataFrame:
    """Lowest countdown per line, vehicle and station, without sessions."""
    return attributable(bronze).groupBy(*config.ENTRY_KEY).agg(
        F.min("time_to_station").alias("lowest_tts"))


def countdown_summary(lowest: DataFrame, threshold_s: int = config.COMPLETED_THRESHOLD_S) -> DataFrame:
    """Summary of lowest countdowns and the share of keys that got within ``threshold_s``."""
    keys = F.count(F.lit(1))
    return lowest.agg(
        *summary_aggs(F.col("lowest_tts"), names=_VALUE_SUMMARY),
        F.when(keys > 0, F.lit(100.0) * F.count_if(F.col("lowest_tts") <= threshold_s) / keys)
        .alias("pct_within_60"),
    )


def rows_per_id_summary(bronze: DataFrame) -> DataFrame:
    """How many rows share one source id (null id is one group), summarised over ids."""
    per_id = bronze.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.agg(*summary_aggs(F.col("rows"), names=_VALUE_SUMMARY))


def key_multiplicity(bronze: DataFrame, keys: Sequence[str] = config.PREDICTION_KEY) -> DataFrame:
    """Rows per candidate key (nulls equal), summarised, to choose the dedupe key."""
    per_key = attributable(bronze).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(*summary_aggs(F.col("rows"), names=_VALUE_SUMMARY))


def id_cardinalities(bronze: DataFrame) -> DataFrame:
    """Per source id: rows and distinct stations, event times and vehicles it covers."""
    return bronze.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("naptan_id").alias("n_stations"),
        F.count_distinct("event_ts").alias("n_event_times"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
    )


def unattributable_share(bronze: DataFrame) -> DataFrame:
    """Count and percentage of rows whose vehicle is the placeholder."""
    n = F.count(F.lit(1))
    hits = F.count_if(F.col("vehicle_id") == config.PLACEHOLDER_VEHICLE)
    return bronze.agg(n.alias("n_rows"), hits.alias("n_unattributable"),
                      F.when(n > 0, F.lit(100.0) * hits / n).alias("pct"))


def most_frequent(bronze: DataFrame, column: str = "id", k: int = 1) -> DataFrame:
    """The ``k`` values of ``column`` with the most rows; ties by value, null first.

    Counting is a partial aggregation; the top ``k`` is taken with a
    bounded per-partition heap (TakeOrderedAndProject), so no task sees
    more than ``k`` rows per partition.
    """
    counts = bronze.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col(column).asc_nulls_first()).limit(k)
    # The top rows are at most k; numbering them needs no shuffle of the data.
    w = Window.orderBy(F.col("n_rows").desc(), F.col(column).asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), column, "n_rows")


def prediction_timeline(bronze: DataFrame, predicate, n: int = 20) -> DataFrame:
    """The first ``n`` rows matching ``predicate`` in ingest order, numbered from 1."""
    first = ["ingested_at", "event_ts", "time_to_station", "platform_name"]
    # The other columns only break exact ties, so the numbering is stable.
    order = [F.col(c).asc_nulls_last() for c in first + [c for c in MESSAGE_COLUMNS if c not in first]]
    top = bronze.filter(predicate).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("seq"), *MESSAGE_COLUMNS)

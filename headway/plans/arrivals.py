"""Jobs of the arrival layer: silver arrivals, reliability windows and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.operators import arrivals as arr
from headway.operators import reliability as rel
from headway.operators.refresh import STORED_ARRIVALS, refresh_arrivals
from headway.session import prepare, run_dir, tables_dir
from headway.sources.sinks import overwrite_table
from headway.sources.store import Store, replace_table
from headway.sources.tables import read_named


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed arrival rows, as stored."""
    return read_named(prepare(spark), data_dir, "bronze_arrivals")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated predictions, written once so several reports can reuse them."""
    preds = arr.kept_predictions(bronze(spark, data_dir))
    return overwrite_table(preds, run_dir(spark, "predictions"))


def silver_arrivals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze to one row per train arrival at a station, replacing the stored silver table."""
    silver = arr.silver_arrivals(bronze(spark, data_dir))
    return replace_table(spark, tables_dir(spark, data_dir), "silver_arrivals", silver)


def silver_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored arrivals brought up to date by one run for each ingest day, with the day each last changed.

    The tables are those that the last call left, in whatever process it ran;
    days that were taken before change nothing. Rows without a date come
    with the first day.
    """
    rows, root = bronze(spark, data_dir), tables_dir(spark, data_dir)
    days = [row.date for row in rows.select("date").distinct().orderBy(F.col("date").asc_nulls_last()).collect()]
    for i, day in enumerate(day for day in days if day is not None or len(days) == 1):
        taken = F.col("date") == F.lit(day)
        refresh_arrivals(root, rows.where(taken | F.col("date").isNull() if i == 0 else taken), day)
    return Store(spark, root).read("arrivals", STORED_ARRIVALS).drop("day")


def window_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver arrivals to 5-minute reliability windows, replacing the stored table, with its rows counted back."""
    silver = silver_arrivals_batch(spark, data_dir)
    return replace_table(spark, tables_dir(spark, data_dir), "window_reliability", rel.window_reliability(silver))


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the window table against the silver table it came from."""
    silver = silver_arrivals_batch(spark, data_dir)
    windows = overwrite_table(rel.window_reliability(silver), run_dir(spark, "window_reliability"))
    return rel.window_totals(windows)


def unattributable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the arrival job: rows whose vehicle is the placeholder."""
    _, side = arr.split_unattributable(bronze(spark, data_dir))
    return side


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift summary over completed arrivals, drifts above an hour, and the completed share."""
    return rel.delay_summary(silver_arrivals_batch(spark, data_dir))


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, completed, median drift and outliers for session gaps of 5, 10 and 15 minutes.

    The bucket summaries of the predictions are written once and chained
    for each gap.
    """
    preds = arr.kept_predictions(bronze(spark, data_dir))
    buckets = overwrite_table(arr.fold_into_buckets(preds, 5 * 60), run_dir(spark, "prediction_buckets"))
    return rel.gap_sensitivity_from_buckets(buckets, (5, 10, 15))


def reliability_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability by line, station and UTC hour of day, all days folded together."""
    return rel.reliability_by_hour_of_day(silver_arrivals_batch(spark, data_dir))


def daily_line_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability by line and UTC day."""
    return rel.daily_line_reliability(silver_arrivals_batch(spark, data_dir))


def line_reliability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ranked by the share of their arrivals that completed, with drift statistics."""
    return rel.line_reliability_ranking(silver_arrivals_batch(spark, data_dir))


def station_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability per station across all the lines that serve it."""
    return rel.station_reliability(silver_arrivals_batch(spark, data_dir))

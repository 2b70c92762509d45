"""Reports on what the measured arrivals tell passengers and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.operators import platforms, runs
from headway.operators import reliability as rel
from headway.operators.agreement import compare_arrivals
from headway.operators.alarms import early_warnings
from headway.operators.arrivals import (arrivals_from_predictions, kept_predictions, silver_arrivals,
                                        split_unattributable)
from headway.operators.live import live_line_scores as live_scores
from headway.operators.payloads import explode_line_status
from headway.operators.status import line_status_periods
from headway.plans.arrivals import silver_arrivals_batch
from headway.plans.ingest import bronze_backfill_batch
from headway.plans.warehouse import earliest_predictions
from headway.session import prepare, run_dir, tables_dir
from headway.sources.payloads import read_payloads
from headway.sources.sinks import overwrite_table
from headway.sources.store import replace_table
from headway.sources.tables import read_named, read_seed


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(prepare(spark), data_dir, "bronze_arrivals")


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    statuses, _ = explode_line_status(read_payloads(read_named(spark, data_dir, "api_responses"), "line_status"))
    return statuses


def engine_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals rebuilt from the warehouse's raw table against those of the streaming branch, one by one."""
    predictions = earliest_predictions(spark, data_dir).withColumn("expected_arrival_ts", F.col("expected_arrival"))
    warehouse = replace_table(spark, tables_dir(spark, data_dir), "warehouse_arrivals", arrivals_from_predictions(predictions))
    return compare_arrivals(silver_arrivals(bronze_backfill_batch(spark, data_dir)), warehouse)


def disruption_early_warning(spark: SparkSession, data_dir: str, horizon_seconds: int = 3600) -> DataFrame:
    """Does measured reliability reveal a disruption before it is declared? Warnings and false alarms per line."""
    windows = rel.window_reliability(silver_arrivals(_bronze(spark, data_dir)))
    # Both are small and read more than once.
    windows = overwrite_table(windows, run_dir(spark, "windows"))
    periods = overwrite_table(line_status_periods(_statuses(spark, data_dir)), run_dir(spark, "status_periods"))
    return early_warnings(windows, periods, horizon_seconds)


def _predictions_and_arrivals(spark: SparkSession, data_dir: str, *more: str) -> tuple[DataFrame, DataFrame]:
    predictions = overwrite_table(kept_predictions(_bronze(spark, data_dir), *more), run_dir(spark, "predictions"))
    return predictions, arrivals_from_predictions(predictions)


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly trains follow each other at each platform, and how long passengers wait because of it."""
    predictions, arrivals = _predictions_and_arrivals(spark, data_dir, "platform_name")
    return platforms.headway_regularity(predictions, arrivals, runs.collection_runs(_bronze(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts can be trusted, per line and by how many minutes ahead they were made."""
    return platforms.forecast_accuracy(*_predictions_and_arrivals(spark, data_dir))


def line_feed_gaps(spark: SparkSession, data_dir: str, lines_csv: str | None = None, min_gap_seconds: int = 600) -> DataFrame:
    """Stretches in which the poller ran but a polled line delivered nothing.

    The line list is a CSV file with a header, or the stored ``line_catalog`` without one.
    """
    lines = read_named(spark, data_dir, "line_catalog") if lines_csv is None else read_seed(spark, lines_csv)
    return runs.line_feed_gaps(_bronze(spark, data_dir), lines, min_gap_seconds)


def live_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled line's latest complete hour beside its official status."""
    kept, unattributable = split_unattributable(_bronze(spark, data_dir))
    return live_scores(silver_arrivals_batch(spark, data_dir), unattributable, _statuses(spark, data_dir),
                       read_named(spark, data_dir, "line_catalog"), kept.agg(F.max("event_ts")).scalar())

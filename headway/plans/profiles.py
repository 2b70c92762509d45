"""Profiles of the landed feed, poller runs, line status and the order-ranking report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway import config
from headway.functions.stats import summarize
from headway.operators import profiling as prof
from headway.operators import reliability as rel
from headway.operators import runs, status
from headway.operators.arrivals import kept_predictions, silver_arrivals
from headway.operators.enrich import enrich_and_rank as rank_orders
from headway.operators.payloads import explode_line_status, normalize_disruptions
from headway.operators.sequences import consecutive_gaps
from headway.session import prepare, run_dir
from headway.sources.payloads import read_payloads
from headway.sources.sinks import overwrite_table
from headway.sources.tables import read_named


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(prepare(spark), data_dir, "bronze_arrivals")


def skew_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-ingest skew per line, to see whether a line needs a wider watermark."""
    return prof.skew_by_line(_bronze(spark, data_dir))


def prediction_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive predictions of one train at one station, per line."""
    gaps = overwrite_table(
        consecutive_gaps(kept_predictions(_bronze(spark, data_dir)), list(config.ENTRY_KEY), "event_ts"),
        run_dir(spark, "prediction_gaps"))
    summary = summarize(gaps, ["line_id"], F.col("gap_s"),
                        names=("n_gaps", "_min", "_avg", "p50_gap_s", "p99_gap_s", "max_gap_s"), written=True)
    over = gaps.groupBy("line_id").agg(
        F.count_if(F.col("gap_s") > F.lit(config.SESSION_GAP_SECONDS)).alias("n_over_10min"))
    joined = summary.join(over.withColumnRenamed("line_id", "_line"),
                          summary["line_id"].eqNullSafe(F.col("_line")), "left")
    return joined.select("line_id", "n_gaps", "p50_gap_s", "p99_gap_s", "max_gap_s", "n_over_10min")


def lowest_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest countdown per line, vehicle and station, without sessions."""
    return prof.lowest_countdown(_bronze(spark, data_dir))


def countdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of lowest countdowns and the share of keys within a minute."""
    return prof.countdown_summary(prof.lowest_countdown(_bronze(spark, data_dir)))


def rows_per_id_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bronze rows share one source id, summarised."""
    return prof.rows_per_id_summary(_bronze(spark, data_dir))


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per prediction key candidate, summarised."""
    return prof.key_multiplicity(_bronze(spark, data_dir))


def id_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, event times and vehicles covered by each source id."""
    return prof.id_cardinalities(_bronze(spark, data_dir))


def unattributable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of placeholder-vehicle rows."""
    return prof.unattributable_share(_bronze(spark, data_dir))


def most_frequent_ids(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` source ids with the most bronze rows."""
    return prof.most_frequent(_bronze(spark, data_dir), "id", k)


def prediction_timeline(spark: SparkSession, data_dir: str, id_value=None, entry=None, n: int = 20) -> DataFrame:
    """The rows of one source id, or of one (line, vehicle, station) entry, in ingest order.

    With neither given, the most frequent source id is shown.
    """
    bronze = _bronze(spark, data_dir)
    if entry is not None:
        cond = F.lit(True)
        for c, v in zip(config.ENTRY_KEY, entry):
            cond = cond & F.col(c).eqNullSafe(F.lit(v))
    else:
        target = F.lit(id_value) if id_value is not None else \
            prof.most_frequent(bronze, "id", 1).select("id").scalar()
        cond = F.col("id").eqNullSafe(target)
    return prof.prediction_timeline(bronze, cond, n)


def collection_runs(spark: SparkSession, data_dir: str, gap_seconds: int = config.SESSION_GAP_SECONDS) -> DataFrame:
    """Periods when the poller was running, from ingest times."""
    return runs.collection_runs(_bronze(spark, data_dir), gap_seconds)


def edge_truncated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability windows flagged when they sit near a collection run's edge."""
    bronze = _bronze(spark, data_dir)
    windows = overwrite_table(rel.window_reliability(silver_arrivals(bronze)), run_dir(spark, "windows"))
    return runs.edge_truncated_windows(windows, runs.collection_runs(bronze))


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = read_payloads(read_named(prepare(spark), data_dir, "api_responses"), "line_status")
    ok, _ = explode_line_status(elements)
    return ok.drop("response_id")


def line_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, periods of unchanged polled severity, recoveries included."""
    return status.line_status_periods(_statuses(spark, data_dir))


def arrivals_with_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival with the line status in effect when it was last seen."""
    arrivals = overwrite_table(silver_arrivals(_bronze(spark, data_dir)), run_dir(spark, "silver_arrivals"))
    return status.arrivals_with_line_status(arrivals, _statuses(spark, data_dir))


def line_status_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, completed share and median drift in the hour before and after each status change."""
    arrivals = overwrite_table(silver_arrivals(_bronze(spark, data_dir)), run_dir(spark, "silver_arrivals"))
    return status.line_status_change_impact(arrivals, _statuses(spark, data_dir))


def status_change_impact_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before/after reliability around status changes, rolled up by (from, to) severity."""
    arrivals = overwrite_table(silver_arrivals(_bronze(spark, data_dir)), run_dir(spark, "silver_arrivals"))
    return status.status_change_impact_by_severity(arrivals, _statuses(spark, data_dir))


def disruption_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each disruption's announcement to its line's next reliability drop."""
    elements = read_payloads(read_named(prepare(spark), data_dir, "api_responses"), "disruptions")
    disruptions, _ = normalize_disruptions(elements)
    windows = rel.window_reliability(silver_arrivals(_bronze(spark, data_dir)))
    return status.disruption_lead_time(disruptions, windows)


def enrich_and_rank(spark: SparkSession, data_dir: str, threshold: float = 250_000.0) -> DataFrame:
    """Orders above ``threshold`` with their customer's segment, numbered by amount."""
    prepare(spark)
    orders = read_named(spark, data_dir, "orders")
    customers = read_named(spark, data_dir, "customer")
    return rank_orders(orders, customers, threshold, run_dir(spark, "ranked_orders"))

"""Jobs of the warehouse branch: raw load, staging, predictions, data tests and audits.

Parameters that name a moment (``as_of``, ``since``, ``day``) default to a
moment read from the data itself, so a job over a fixed table gives the same
answer on every run: ``as_of`` is the newest load, ``since`` the day before
it, and ``day`` the last full day of broker messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway import config, schemas
from headway.operators import audit, quality
from headway.operators import staging as stg
from headway.operators.arrivals import silver_arrivals
from headway.operators.ingest import parse_messages, split_quarantine
from headway.session import prepare, run_dir, tables_dir
from headway.sources.messages import read_message_batch
from headway.sources.sinks import materialize, overwrite_table
from headway.sources.tables import read_named, spread_for_parsing, table_path
from headway.streaming.raw_load import load_raw
from headway.streaming.triggers import run_to_end


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(prepare(spark), data_dir, "raw_loads")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_arrivals(spread_for_parsing(_raw(spark, data_dir)))


def newest_load(raw: DataFrame) -> Column:
    return raw.select(F.max("loaded_at")).scalar()


def last_full_day(messages: DataFrame) -> Column:
    return messages.select(F.date_sub(F.to_date(F.max("timestamp")), 1)).scalar()


def raw_load(spark: SparkSession, data_dir: str, as_of=None, dest_root: str | None = None) -> DataFrame:
    """Load each bronze file once into the raw table; return the table.

    ``as_of`` is the load run's clock (the micro-batch time when omitted).
    Passing the ``dest_root`` of an earlier run loads only files that run
    has not seen.
    """
    prepare(spark)
    root = dest_root or run_dir(spark, "raw_load")
    clock = None if as_of is None else F.lit(as_of).cast("timestamp")
    run_to_end(load_raw(spark, table_path(data_dir, "bronze_arrivals"), f"{root}/raw",
                        f"{root}/checkpoint", loaded_at=clock))
    return spark.read.parquet(f"{root}/raw").select("raw", "loaded_at", "source_file")


def stage_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw landing table typed, published as the ``staged_arrivals`` view."""
    return materialize(_staged(spark, data_dir), "staged_arrivals", "view")


def earliest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct predictions from staging, materialised as a table replaced on each run."""
    preds = stg.earliest_predictions(_staged(spark, data_dir))
    return materialize(preds, "distinct_predictions", "table", tables_dir(spark, data_dir))


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line list for lookups."""
    return stg.stage_lines(read_named(prepare(spark), data_dir, "line_catalog"))


def sample_raw(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few fields read out of the raw table, proving they can be extracted."""
    return stg.sample_raw(_raw(spark, data_dir), n)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of eight staging columns and of the prediction key."""
    staged = _staged(spark, data_dir)
    return (quality.null_counts(staged, "staging", quality.STAGING_NOT_NULL)
            .unionByName(quality.null_counts(stg.prediction_keys(staged), "predictions",
                                             ["prediction_key"])))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated row fingerprints in staging and repeated prediction keys."""
    staged = _staged(spark, data_dir)
    return (quality.repeated_values(staged, "staging", "row_fingerprint")
            .unionByName(quality.repeated_values(stg.prediction_keys(staged), "predictions",
                                                 "prediction_key")))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged event types other than 'arrival'."""
    return quality.unaccepted_values(_staged(spark, data_dir), "event_type", ["arrival"])


def check_expected_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose forecast disagrees with event time plus countdown by over a second."""
    return quality.expected_arrival_mismatches(_staged(spark, data_dir))


def check_line_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged line ids missing from the line list."""
    lines = read_named(spark, data_dir, "line_catalog")
    return quality.missing_parents(_staged(spark, data_dir), "line_id", lines, "line_id")


def check_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Age of the newest load graded pass, warn or error, as of ``as_of``."""
    raw = _raw(spark, data_dir)
    at = newest_load(raw) if as_of is None else F.lit(as_of).cast("timestamp")
    return quality.freshness(raw, at)


def quality_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Pass, warn or error for every data test, with failure counts.

    Staging is written once and every test reads that copy, so the raw
    JSON is parsed a single time for all of them.
    """
    prepare(spark)
    staged = overwrite_table(_staged(spark, data_dir), run_dir(spark, "staging_snapshot"))
    preds = stg.prediction_keys(staged)
    lines = read_named(spark, data_dir, "line_catalog")
    rows = []
    nulls = (quality.null_counts(staged, "staging", quality.STAGING_NOT_NULL)
             .unionByName(quality.null_counts(preds, "predictions", ["prediction_key"])))
    rows.append(nulls.select(
        F.concat(F.lit("not_null:"), "model", F.lit("."), "column_name").alias("check_name"),
        F.col("n_failures").cast("long").alias("n_failures"),
        F.when(F.col("n_failures") == 0, "pass").otherwise("error").alias("status")))
    fp = quality.repeated_values(staged, "staging", "row_fingerprint").agg(F.count(F.lit(1)).alias("n"))
    rows.append(fp.select(*quality.grade("unique:staging.row_fingerprint", F.col("n"),
                                         warn_only_up_to=config.FINGERPRINT_ERROR_ABOVE)))
    pk = quality.repeated_values(preds, "predictions", "prediction_key").agg(F.count(F.lit(1)).alias("n"))
    rows.append(pk.select(*quality.grade("unique:predictions.prediction_key", F.col("n"))))
    av = quality.unaccepted_values(staged, "event_type", ["arrival"]).agg(F.count(F.lit(1)).alias("n"))
    rows.append(av.select(*quality.grade("accepted_values:staging.event_type", F.col("n"))))
    rel = quality.missing_parents(staged, "line_id", lines, "line_id").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"))
    rows.append(rel.select(*quality.grade("relationships:staging.line_id", F.col("n"))))
    ea = quality.expected_arrival_mismatches(staged).agg(F.count(F.lit(1)).alias("n"))
    rows.append(ea.select(*quality.grade("expected_arrival_matches", F.col("n"))))
    fresh = check_freshness(spark, data_dir, as_of)
    rows.append(fresh.select(F.lit("freshness:raw_loads").alias("check_name"),
                             F.lit(0).cast("long").alias("n_failures"), "status"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _arrival_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_batch(prepare(spark), config.ARRIVALS_TOPIC, format="parquet",
                              path=table_path(data_dir, "feed_messages"))


def source_counts_by_hour(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Arrival-topic messages per UTC hour of ``day`` from the broker side; 24 rows."""
    messages = _arrival_messages(spark, data_dir)
    d = last_full_day(messages) if day is None else F.lit(day).cast("date")
    return audit.source_counts_by_hour(messages, d)


def landed_counts_by_hour(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Raw rows per ingest hour of ``day``."""
    d = last_full_day(_arrival_messages(spark, data_dir)) if day is None else F.lit(day).cast("date")
    return audit.landed_counts_by_hour(_raw(spark, data_dir), d)


def reconcile_counts(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One day of source messages against landed rows, per hour and in total."""
    messages = _arrival_messages(spark, data_dir)
    d = last_full_day(messages) if day is None else F.lit(day).cast("date")
    return audit.reconcile_counts(audit.source_counts_by_hour(messages, d),
                                  audit.landed_counts_by_hour(_raw(spark, data_dir), d))


def load_latency_by_hour(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Ingest-to-load latency per ingest hour over loads since ``since``."""
    raw = _raw(spark, data_dir)
    start = (newest_load(raw) - F.make_dt_interval(days=F.lit(1))) if since is None \
        else F.lit(since).cast("timestamp")
    return audit.load_latency_by_hour(raw, start)


def load_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per file load in the hour up to ``as_of``: rows loaded, parsed and a status."""
    raw = _raw(spark, data_dir)
    at = newest_load(raw) if as_of is None else F.lit(as_of).cast("timestamp")
    return audit.load_history(raw, at)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every layer: bronze, quarantine, raw, silver and completed silver."""
    prepare(spark)
    bronze = read_named(spark, data_dir, "bronze_arrivals")
    _, bad = split_quarantine(parse_messages(_arrival_messages(spark, data_dir),
                                             schemas.ARRIVAL_MESSAGE), schemas.ARRIVAL_MESSAGE)
    # Both silver counts come from one aggregation, so the arrivals are built once.
    silver = silver_arrivals(bronze).agg(
        F.count(F.lit(1)).alias("silver"), F.count_if(F.col("completed")).alias("silver_completed"))
    silver_rows = silver.select(F.inline(F.array(
        F.struct(F.lit("silver").alias("layer"), F.col("silver").cast("long").alias("n_rows")),
        F.struct(F.lit("silver_completed").alias("layer"),
                 F.col("silver_completed").cast("long").alias("n_rows")))))
    return (audit.layer_count(bronze, "bronze")
            .unionByName(audit.layer_count(bad, "quarantine"))
            .unionByName(audit.layer_count(_raw(spark, data_dir), "raw"))
            .unionByName(silver_rows))

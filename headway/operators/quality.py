"""Data tests on staging and predictions; each returns its failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from headway import config
from headway.sources.tables import broadcast_if_small

STAGING_NOT_NULL = ("row_fingerprint", "line_id", "vehicle_id", "naptan_id", "event_ts",
                    "ingested_at", "expected_arrival", "time_to_station")


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per tested column with the rows where it is null (one scan for all)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_failures"))
                      for c in columns])
    return counts.select(F.inline(pairs)).select(
        F.lit(model).alias("model"), "column_name", F.col("n_failures").cast("long"))


def repeated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their row counts."""
    return (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > 1)
              .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                      F.col(column).cast("string").alias("value"), "n_rows"))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact match), with their rows."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
              .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def expected_arrival_mismatches(df: DataFrame, tolerance_s: int = 1) -> DataFrame:
    """Rows whose forecast is more than ``tolerance_s`` whole seconds from event time plus countdown."""
    diff = F.unix_seconds("expected_arrival") - (F.unix_seconds("event_ts") + F.col("time_to_station"))
    present = (F.col("expected_arrival").isNotNull() & F.col("event_ts").isNotNull()
               & F.col("time_to_station").isNotNull())
    return df.filter(present & (F.abs(diff) > F.lit(tolerance_s)))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null ``column`` values absent from the parent, with their failing rows.

    The parent is a dimension; it is broadcast only after its size is checked.
    """
    keys = broadcast_if_small(parent.select(F.col(parent_column).alias("_parent")).distinct())
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent"), "left_anti")
    return orphans.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def freshness(raw_loads: DataFrame, as_of: Column,
              warn_after_s: int = config.FRESHNESS_WARN_S,
              error_after_s: int = config.FRESHNESS_ERROR_S) -> DataFrame:
    """Grade the age of the newest load: pass, warn, or error (also when empty)."""
    newest = raw_loads.agg(F.max("loaded_at").alias("max_loaded_at"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000.0)
    return newest.select(
        as_of.alias("as_of"), "max_loaded_at", age.alias("age_s"),
        F.when(F.col("max_loaded_at").isNull(), "error")
         .when(age <= warn_after_s, "pass")
         .when(age <= error_after_s, "warn")
         .otherwise("error").alias("status"),
    )


def grade(check_name: str, n_failures: Column, warn_only_up_to: int | None = None) -> list[Column]:
    """Columns of one report row: name, failures and status.

    Failures pass at 0 and are errors otherwise, unless ``warn_only_up_to``
    is set, in which case counts up to it only warn.
    """
    status = F.when(n_failures == 0, "pass")
    if warn_only_up_to is not None:
        status = status.when(n_failures <= warn_only_up_to, "warn")
    return [F.lit(check_name).alias("check_name"), n_failures.cast("long").alias("n_failures"),
            status.otherwise("error").alias("status")]

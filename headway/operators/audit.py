"""Audits across layers: hourly counts, reconciliation, load latency and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.functions.times import iso_to_ts

from headway.functions.times import seconds_between


def day_bounds(day: Column) -> tuple[Column, Column]:
    start = F.to_timestamp(F.to_date(day))
    return start, start + F.make_dt_interval(days=F.lit(1))


def hours_of_day(spark: SparkSession, day: Column) -> DataFrame:
    """The 24 UTC hour starts of ``day``."""
    start, _ = day_bounds(day)
    return spark.range(24).select(
        (start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour"))


def source_counts_by_hour(messages: DataFrame, day: Column) -> DataFrame:
    """Messages per UTC hour of ``day`` by broker time; always 24 rows, empty hours 0.

    Every message counts, readable or not. Counting is a partial aggregation
    on the hour; the 24-row hour list is then joined without a shuffle.
    """
    start, end = day_bounds(day)
    ts = F.col("timestamp")
    counts = (messages.filter((ts >= start) & (ts < end))
              .groupBy(F.date_trunc("hour", ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_source")))
    hours = hours_of_day(messages.sparkSession, day)
    return (F.broadcast(hours).join(counts, "hour", "left")
            .select("hour", F.coalesce("n_source", F.lit(0)).cast("long").alias("n_source")))


def raw_ingested_at(raw_loads: DataFrame) -> Column:
    return iso_to_ts(F.try_variant_get(F.try_parse_json(F.col("raw")), "$.ingested_at", "string"))


def landed_counts_by_hour(raw_loads: DataFrame, day: Column) -> DataFrame:
    """Raw rows per UTC ingest hour of ``day``; files loaded twice count twice."""
    start, end = day_bounds(day)
    ing = raw_ingested_at(raw_loads)
    return (raw_loads.select(ing.alias("ingested_at"))
            .filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
            .groupBy(F.date_trunc("hour", "ingested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_landed")))


def reconcile_counts(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Per hour: both counts (missing as 0), difference and a match flag.

    Hours where both are 0 are left out. A total row with a null hour
    carries the day's sums and the day's verdict; opposite hourly errors
    cancel in it, which is why every hour keeps its own flag.
    """
    both = (source.join(landed, "hour", "full")
            .select("hour",
                    F.coalesce("n_source", F.lit(0)).cast("long").alias("n_source"),
                    F.coalesce("n_landed", F.lit(0)).cast("long").alias("n_landed"))
            .filter((F.col("n_source") != 0) | (F.col("n_landed") != 0)))
    hourly = both.select("hour", "n_source", "n_landed",
                         (F.col("n_source") - F.col("n_landed")).alias("diff"))
    total = hourly.agg(
        F.lit(None).cast("timestamp").alias("hour"),
        F.coalesce(F.sum("n_source"), F.lit(0)).cast("long").alias("n_source"),
        F.coalesce(F.sum("n_landed"), F.lit(0)).cast("long").alias("n_landed"),
        F.coalesce(F.sum("diff"), F.lit(0)).cast("long").alias("diff"))
    return (hourly.unionByName(total)
            .withColumn("matches", F.col("diff") == 0)
            .orderBy(F.col("hour").asc_nulls_last()))


def load_latency_by_hour(raw_loads: DataFrame, since: Column) -> DataFrame:
    """Whole seconds from ingest to load per ingest hour, for loads since ``since``.

    Rows with an unknown ingest time form one group with a null hour.
    Percentiles interpolate linearly and are rounded half away from zero.
    """
    rows = (raw_loads.filter(F.col("loaded_at") >= since)
            .select(raw_ingested_at(raw_loads).alias("ingested_at"), "loaded_at"))
    latency = F.unix_seconds("loaded_at") - F.unix_seconds("ingested_at")
    pct = F.percentile(latency, F.array(F.lit(0.5), F.lit(0.95)))
    return (rows.groupBy(F.date_trunc("hour", "ingested_at").alias("ingest_hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), pct.alias("_pct"),
                 F.min(latency).alias("min_s"), F.max(latency).alias("max_s"))
            .select("ingest_hour", "n_rows",
                    F.round(F.get("_pct", 0)).cast("long").alias("p50_s"),
                    F.round(F.get("_pct", 1)).cast("long").alias("p95_s"),
                    F.col("min_s").cast("long"), F.col("max_s").cast("long"))
            .orderBy(F.col("ingest_hour").asc_nulls_first()))


def load_history(raw_loads: DataFrame, as_of: Column) -> DataFrame:
    """Per file load in the hour up to ``as_of``: rows loaded, rows parsed and a status."""
    in_window = ((F.col("loaded_at") > as_of - F.make_dt_interval(hours=F.lit(1)))
                 & (F.col("loaded_at") <= as_of))
    parsed = F.coalesce(
        F.schema_of_variant(F.try_parse_json(F.col("raw"))).startswith("OBJECT"), F.lit(False))
    return (raw_loads.filter(in_window)
            .groupBy("source_file", "loaded_at")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(parsed).alias("row_parsed"))
            .select("source_file", "loaded_at",
                    F.when(F.col("row_count") == F.col("row_parsed"), "loaded")
                     .otherwise("partially_loaded").alias("status"),
                    "row_count", "row_parsed"))


def layer_count(df: DataFrame, layer: str, condition: Column | None = None) -> DataFrame:
    counted = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(F.lit(layer).alias("layer"), counted.cast("long").alias("n_rows"))


def high_water_marks(kept_bronze: DataFrame, streamed_arrivals: DataFrame) -> DataFrame:
    """Newest kept event time in bronze against the newest arrival the stream emitted."""
    ts = "timestamp"
    b = kept_bronze.select(F.col("event_ts").alias("b"), F.lit(None).cast(ts).alias("s"))
    s = streamed_arrivals.select(F.lit(None).cast(ts).alias("b"), F.col("last_event_seen").alias("s"))
    marks = b.unionByName(s).agg(F.max("b").alias("bronze_max_event_ts"),
                                 F.max("s").alias("silver_max_last_seen"))
    return marks.select(
        "bronze_max_event_ts", "silver_max_last_seen",
        seconds_between("silver_max_last_seen", "bronze_max_event_ts").alias("lag_s"))

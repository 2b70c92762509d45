"""The warehouse branch: raw objects to typed staging rows and distinct predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from headway import config
from headway.functions.times import iso_to_ts
from headway.functions.hashing import prediction_key, row_fingerprint
from headway.operators.dedupe import keep_first

# (staging column, raw key, type) in staging column order.
STAGED_FIELDS = [
    ("schema_version", "schema_version", "int"),
    ("event_type", "event_type", "string"),
    ("event_ts", "event_ts", "timestamp"),
    ("ingested_at", "ingested_at", "timestamp"),
    ("line_id", "line_id", "string"),
    ("time_to_station", "time_to_station", "int"),
    ("prediction_id", "id", "string"),
    ("vehicle_id", "vehicle_id", "string"),
    ("naptan_id", "naptan_id", "string"),
    ("station_name", "station_name", "string"),
    ("line_name", "line_name", "string"),
    ("platform_name", "platform_name", "string"),
    ("current_location", "current_location", "string"),
    ("towards", "towards", "string"),
    ("expected_arrival", "expected_arrival", "timestamp"),
    ("time_to_live", "time_to_live", "timestamp"),
    ("mode_name", "mode_name", "string"),
    ("direction", "direction", "string"),
    ("destination_name", "destination_name", "string"),
    ("destination_naptan_id", "destination_naptan_id", "string"),
]
STAGED_COLUMNS = [name for name, _, _ in STAGED_FIELDS] + ["loaded_at", "row_fingerprint"]


def field(variant: Column, key: str, typ: str) -> Column:
    """A typed field read by key; absent or unconvertible gives null, never an error."""
    if typ == "timestamp":
        return iso_to_ts(F.try_variant_get(variant, f"$.{key}", "string"))
    return F.try_variant_get(variant, f"$.{key}", typ)


def stage_arrivals(raw_loads: DataFrame, raw_is_variant: bool = False) -> DataFrame:
    """Type the raw landing table: 20 fields by key, ``id`` renamed, every row kept.

    Extra keys are ignored, so schema drift cannot break the stage. Times
    are ISO text cut to microseconds. ``row_fingerprint`` is the MD5 of the
    object in canonical form: key order and spacing do not matter, values
    and case do, so a file loaded twice shows up as repeated fingerprints.
    """
    v = F.col("raw") if raw_is_variant else F.try_parse_json(F.col("raw"))
    fingerprint = row_fingerprint(v)
    if not raw_is_variant:
        # Text that is not JSON keeps a fingerprint of its own bytes.
        fingerprint = F.coalesce(fingerprint, F.md5(F.col("raw")))
    return (raw_loads.withColumn("_v", v)
            .select(*[field(F.col("_v"), key, typ).alias(name) for name, key, typ in STAGED_FIELDS],
                    "loaded_at", fingerprint.alias("row_fingerprint")))


def stage_lines(seed: DataFrame) -> DataFrame:
    """The line list projected for lookups."""
    return seed.select("line_id", "line_name", "mode")


def earliest_predictions(staged: DataFrame, placeholder: str = config.PLACEHOLDER_VEHICLE) -> DataFrame:
    """One row per prediction from staging, with a stable ``prediction_key``.

    Rows whose vehicle is null or the placeholder are dropped; event type is
    not filtered. The survivor is the earliest ingested copy, then lowest
    countdown, then lowest source id (nulls last).
    """
    v = F.col("vehicle_id")
    kept = staged.filter(v.isNotNull() & (v != placeholder))
    first = keep_first(kept, list(config.PREDICTION_KEY), ["ingested_at", "time_to_station", "prediction_id"])
    key = prediction_key(F.col("line_id"), F.col("vehicle_id"), F.col("naptan_id"), F.col("event_ts"))
    return first.select(key.alias("prediction_key"), *staged.columns)


def prediction_keys(staged: DataFrame, placeholder: str = config.PLACEHOLDER_VEHICLE) -> DataFrame:
    """The ``prediction_key`` of every distinct prediction, without choosing survivors.

    For tests that only look at the key this is a hash aggregation on the
    four key columns; no row needs to be sorted or carried whole.
    """
    v = F.col("vehicle_id")
    keys = (staged.filter(v.isNotNull() & (v != placeholder))
            .select(*config.PREDICTION_KEY).distinct())
    return keys.select(prediction_key(F.col("line_id"), F.col("vehicle_id"), F.col("naptan_id"),
                                      F.col("event_ts")).alias("prediction_key"))


def sample_raw(raw_loads: DataFrame, n: int = 5) -> DataFrame:
    """A few typed fields read from the raw table; which rows is not specified."""
    v = F.try_parse_json(F.col("raw"))
    return raw_loads.limit(n).select(
        field(v, "line_id", "string").alias("line_id"),
        field(v, "event_ts", "timestamp").alias("event_ts"),
        field(v, "time_to_station", "int").alias("time_to_station"),
        "loaded_at",
    )

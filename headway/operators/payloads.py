"""Saved API responses to feed messages: normalise, reject, and suppress repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from headway.functions.times import iso_to_ts
from headway import config
from headway.functions.hashing import to_message_json
from headway.sources.payloads import has_all_keys, json_text, text_field
from headway.sources.tables import broadcast_if_small

ARRIVAL_FIELDS = [
    # (bronze field, API key)
    ("line_id", "lineId"), ("id", "id"), ("vehicle_id", "vehicleId"),
    ("naptan_id", "naptanId"), ("station_name", "stationName"), ("line_name", "lineName"),
    ("platform_name", "platformName"), ("current_location", "currentLocation"),
    ("towards", "towards"), ("expected_arrival", "expectedArrival"),
    ("time_to_live", "timeToLive"), ("mode_name", "modeName"), ("direction", "direction"),
    ("destination_name", "destinationName"), ("destination_naptan_id", "destinationNaptanId"),
]


def _envelope(event_type: str, event_ts: Column, ingested_at: Column) -> list[Column]:
    return [
        F.lit(1).cast("int").alias("schema_version"),
        F.lit(event_type).alias("event_type"),
        event_ts.alias("event_ts"),
        ingested_at.alias("ingested_at"),
    ]


def _reject(df: DataFrame, reason: Column | str, record: Column) -> DataFrame:
    r = F.lit(reason) if isinstance(reason, str) else reason
    text = F.to_json(record)
    if "text" in df.columns:
        text = F.coalesce(text, F.col("text"))  # an element that can't be read is kept as it was sent
    return df.select("response_id", "feed", r.alias("reason"), text.alias("record"))


def enforce_contract(records: DataFrame, required, record: str = "record") -> tuple[DataFrame, DataFrame]:
    """(ok, rejected): records that carry every ``required`` key, and the rest.

    A key counts as present even when its value is null; only an absent key
    rejects the record, and only that record.
    """
    complete = has_all_keys(F.col(record), required)
    return records.filter(complete), records.filter(~complete)


def filter_known(df: DataFrame, column: Column, allowed: DataFrame, allowed_column: str
                 ) -> tuple[DataFrame, DataFrame]:
    """(ok, rejected): rows whose ``column`` is among the allowed values (exact match).

    The allowed list is a dimension; it is broadcast after a size check, so
    the rows are never shuffled for this lookup when it is small.
    """
    values = broadcast_if_small(allowed.select(F.col(allowed_column).alias("_allowed")).distinct())
    flagged = df.join(values, column == F.col("_allowed"), "left")
    known = F.col("_allowed").isNotNull()
    return flagged.filter(known).drop("_allowed"), flagged.filter(~known).drop("_allowed")


def normalize_arrivals(elements: DataFrame, line_catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Arrival records to flat arrival messages, and the records rejected.

    A record needs all required keys (an explicit null counts as present)
    and a line id of a polled line (compared exactly). camelCase keys become
    the bronze fields; optional keys absent give nulls; other keys drop.
    The event time is the record's timestamp, the ingest time the fetch time.
    Output keeps ``response_id`` for accounting.
    """
    rec = F.col("record")
    complete, incomplete = enforce_contract(elements, config.ARRIVAL_REQUIRED_KEYS)
    polled = line_catalog.filter(F.col("mode") == config.POLLED_MODE)
    ok, unknown = filter_known(complete, text_field(rec, "lineId"), polled, "line_id")
    fields = {name: text_field(rec, key).alias(name) for name, key in ARRIVAL_FIELDS}
    arrivals = ok.select(
        "response_id",
        *_envelope("arrival", iso_to_ts(text_field(rec, "timestamp")), F.col("fetched_at")),
        fields["line_id"],
        F.try_variant_get(rec, "$.timeToStation", "int").alias("time_to_station"),
        *[fields[n] for n, _ in ARRIVAL_FIELDS if n != "line_id"],
    )
    rejected = _reject(incomplete, "missing_key", rec).unionByName(_reject(unknown, "unknown_line", rec))
    return arrivals, rejected


def explode_line_status(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Line elements to one ``line_status`` row per status entry, and the rejects.

    An element needs keys ``id`` and ``lineStatuses``; an entry needs key
    ``statusSeverity`` and is rejected alone otherwise. Only the first
    validity period is kept; both bounds are null when there is none. The
    event time is the fetch time.
    """
    rec = F.col("record")
    lines, incomplete = enforce_contract(elements, config.LINE_STATUS_REQUIRED_KEYS)
    bad_elements = _reject(incomplete, "missing_key", rec)
    entries = (lines
               .select("response_id", "feed", "fetched_at",
                       text_field(rec, "id").alias("_line"),
                       F.explode(F.try_variant_get(rec, "$.lineStatuses", "array<variant>")).alias("entry")))
    entry = F.col("entry")
    good_entries, incomplete_entries = enforce_contract(entries, config.STATUS_ENTRY_REQUIRED_KEYS, "entry")
    bad_entries = _reject(incomplete_entries, "missing_key", entry)
    statuses = good_entries.select(
        "response_id",
        *_envelope("line_status", F.col("fetched_at"), F.col("fetched_at")),
        F.col("_line").alias("line_id"),
        F.try_variant_get(entry, "$.statusSeverity", "int").alias("status_severity"),
        text_field(entry, "statusSeverityDescription").alias("status_severity_description"),
        F.try_variant_get(entry, "$.validityPeriods[0].validFrom", "string").alias("valid_from"),
        F.try_variant_get(entry, "$.validityPeriods[0].validTo", "string").alias("valid_to"),
        text_field(entry, "reason").alias("reason"),
    )
    return statuses, bad_elements.unionByName(bad_entries)


def normalize_disruptions(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disruption records to ``disruption`` rows, and the records rejected.

    The line comes from the request, since the record does not carry it.
    The event time is the record's last update, or the fetch time when that
    is absent, null, empty or unreadable. Routes and stops stay JSON text.
    """
    rec = F.col("record")
    complete, incomplete = enforce_contract(elements, config.DISRUPTION_REQUIRED_KEYS)
    last_update = iso_to_ts(text_field(rec, "lastUpdate"))
    rows = complete.select(
        "response_id",
        *_envelope("disruption", F.coalesce(last_update, F.col("fetched_at")), F.col("fetched_at")),
        F.col("request_line_id").alias("line_id"),
        text_field(rec, "category").alias("category"),
        text_field(rec, "categoryDescription").alias("category_description"),
        text_field(rec, "description").alias("description"),
        json_text(rec, "affectedRoutes").alias("affected_routes"),
        json_text(rec, "affectedStops").alias("affected_stops"),
        text_field(rec, "closureText").alias("closure_text"),
    )
    return rows, _reject(incomplete, "missing_key", rec)


VOLATILE = ("ingested_at", "event_ts")


def first_seen(rows: DataFrame, volatile=VOLATILE, carry=("response_id",)) -> DataFrame:
    """Keep the first row of each distinct content, by ingest time then event time.

    Content is every column except the volatile times (and carried
    bookkeeping columns), nulls equal, text compared exactly. A content seen
    once is never emitted again, so Good, Minor, Good keeps two rows. This
    is a hash aggregation on the content: a status repeated in every poll is
    folded map-side before any shuffle.
    """
    skip = set(volatile) | set(carry)
    content = [c for c in rows.columns if c not in skip]
    first = F.min(F.struct(*[F.col(c) for c in list(volatile) + list(carry)]))
    kept = rows.groupBy(*content).agg(first.alias("_first"))
    return kept.select(*[F.col(f"_first.{c}").alias(c) if c in skip else F.col(c) for c in rows.columns])


def to_messages(rows: DataFrame, topic: str) -> DataFrame:
    """Rows of one feed to keyed messages: key = line id bytes, value = JSON bytes."""
    body = rows.drop("response_id") if "response_id" in rows.columns else rows
    return rows.select(
        F.encode(F.col("line_id"), "UTF-8").alias("key"),
        F.encode(to_message_json(body), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        *([F.col("response_id")] if "response_id" in rows.columns else []),
    )

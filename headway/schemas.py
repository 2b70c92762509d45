"""Declared schemas of every layer, so a stream can start on an empty folder."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _fields(spec: str) -> list[StructField]:
    types = {
        "int": IntegerType(), "long": LongType(), "string": StringType(),
        "timestamp": TimestampType(), "date": DateType(), "double": DoubleType(),
        "boolean": BooleanType(), "binary": BinaryType(),
    }
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ], True))
    return out


# Fields every message carries.
ENVELOPE = _fields(
    "schema_version int, event_type string, event_ts timestamp, ingested_at timestamp"
)

ARRIVAL_PAYLOAD = _fields(
    "line_id string, time_to_station int, id string, vehicle_id string, naptan_id string,"
    " station_name string, line_name string, platform_name string, current_location string,"
    " towards string, expected_arrival string, time_to_live string, mode_name string,"
    " direction string, destination_name string, destination_naptan_id string"
)
LINE_STATUS_PAYLOAD = _fields(
    "line_id string, status_severity int, status_severity_description string,"
    " valid_from string, valid_to string, reason string"
)
# affected_routes and affected_stops are declared as text: from_json keeps the
# JSON text of the arrays, whatever their element type turns out to be.
DISRUPTION_PAYLOAD = _fields(
    "line_id string, category string, category_description string, description string,"
    " affected_routes string, affected_stops string, closure_text string"
)

ARRIVAL_MESSAGE = StructType(ENVELOPE + ARRIVAL_PAYLOAD)
LINE_STATUS_MESSAGE = StructType(ENVELOPE + LINE_STATUS_PAYLOAD)
DISRUPTION_MESSAGE = StructType(ENVELOPE + DISRUPTION_PAYLOAD)
# The three fields the skew and event-type profiles need.
TIMING_MESSAGE = StructType(_fields("event_type string, event_ts timestamp, ingested_at timestamp"))

MESSAGE_SCHEMA_BY_EVENT_TYPE = {
    "arrival": ARRIVAL_MESSAGE,
    "line_status": LINE_STATUS_MESSAGE,
    "disruption": DISRUPTION_MESSAGE,
}

INGEST_PARTITIONS = _fields("date date, hour int")

BRONZE_ARRIVALS = StructType(ENVELOPE + ARRIVAL_PAYLOAD + INGEST_PARTITIONS)
BRONZE_LINE_STATUS = StructType(ENVELOPE + LINE_STATUS_PAYLOAD + INGEST_PARTITIONS)
BRONZE_DISRUPTIONS = StructType(ENVELOPE + DISRUPTION_PAYLOAD + INGEST_PARTITIONS)

# The transport row of a message bus record.
MESSAGE_RECORD = StructType(_fields(
    "key binary, value binary, topic string, partition int, offset long,"
    " timestamp timestamp, timestampType int"
))

# One row per train arrival at a station.
ARRIVALS = StructType(_fields(
    "session_start timestamp, session_end timestamp, line_id string, vehicle_id string,"
    " naptan_id string, first_expected timestamp, last_expected timestamp, lowest_tts int,"
    " last_event_seen timestamp, n_predictions long, completed boolean, delay_s long"
))

RAW_LOADS = StructType(_fields("raw string, loaded_at timestamp, source_file string"))

LINE_CATALOG = StructType(_fields("line_id string, line_name string, mode string"))

MESSAGE_COLUMNS = [f.name for f in ENVELOPE + ARRIVAL_PAYLOAD]
BRONZE_COLUMNS = [f.name for f in BRONZE_ARRIVALS.fields]
ARRIVAL_COLUMNS = [f.name for f in ARRIVALS.fields]

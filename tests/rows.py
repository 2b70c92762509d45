"""Builders for small hand-made inputs in the stored tables' shapes."""

from __future__ import annotations

import datetime as dt

from headway import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def iso(value: dt.datetime) -> str:
    return value.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def bronze_row(**fields) -> dict:
    row = {f.name: None for f in schemas.BRONZE_ARRIVALS.fields}
    row.update(schema_version=1, event_type="arrival", line_id="amber", naptan_id="NPX40001",
               vehicle_id="123", id="-1", time_to_station=120)
    row.update(fields)
    if row["ingested_at"] is None and row["event_ts"] is not None:
        row["ingested_at"] = row["event_ts"] + dt.timedelta(seconds=1)
    if row["expected_arrival"] is None and row["event_ts"] is not None and row["time_to_station"] is not None:
        row["expected_arrival"] = iso(row["event_ts"] + dt.timedelta(seconds=row["time_to_station"]))
    return row


def bronze_df(spark, rows: list[dict]):
    names = [f.name for f in schemas.BRONZE_ARRIVALS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.BRONZE_ARRIVALS)


def naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value

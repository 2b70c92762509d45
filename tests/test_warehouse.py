"""Warehouse branch: raw load, staging, predictions, data tests and audits on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from headway import schemas
from headway.operators import audit, quality
from headway.operators import staging as stg
from tests.rows import UTC, naive, ts

LOADED = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)


def raw_df(spark, objects, loaded_at=LOADED, source="f1"):
    return spark.createDataFrame([(o if isinstance(o, str) else json.dumps(o), loaded_at, source)
                                  for o in objects], schemas.RAW_LOADS)


def test_staging_types_fields_and_fingerprints_ignore_key_order(spark):
    a = '{"line_id":"amber","event_ts":"2026-03-02T10:00:00.1234567Z","time_to_station":5,"id":"-1"}'
    b = '{"id": "-1", "time_to_station": 5, "event_ts": "2026-03-02T10:00:00.1234567Z", "line_id": "amber"}'
    c = '{"id": "-1", "time_to_station": 5, "event_ts": "2026-03-02T10:00:00.1234567Z", "line_id": "Amber"}'
    d = '{"id": "-1", "time_to_station": "abc", "crowding": 3}'
    rows = stg.stage_arrivals(raw_df(spark, [a, b, c, d])).collect()
    assert len(rows) == 4
    assert rows[0].row_fingerprint == rows[1].row_fingerprint != rows[2].row_fingerprint
    assert naive(rows[0].event_ts) == dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    assert rows[0].prediction_id == "-1" and rows[3].time_to_station is None


def test_prediction_key_is_null_when_a_part_is_null_and_keeps_microseconds(spark):
    t = "2026-03-02T10:00:00.000001Z"
    objs = [{"line_id": "amber", "vehicle_id": "1", "naptan_id": "N", "event_ts": t, "ingested_at": t},
            {"line_id": "amber", "vehicle_id": "1", "naptan_id": "N", "event_ts": "2026-03-02T10:00:00.000002Z"},
            {"line_id": None, "vehicle_id": "1", "naptan_id": "N", "event_ts": t},
            {"line_id": "amber", "vehicle_id": "000", "naptan_id": "N", "event_ts": t}]
    preds = stg.earliest_predictions(stg.stage_arrivals(raw_df(spark, objs))).collect()
    keys = [r.prediction_key for r in preds]
    assert len(preds) == 3 and keys.count(None) == 1 and len(set(keys)) == 3


def test_earliest_ingested_copy_survives(spark):
    base = {"line_id": "amber", "vehicle_id": "1", "naptan_id": "N", "event_ts": "2026-03-02T10:00:00Z"}
    objs = [dict(base, ingested_at="2026-03-02T10:00:30Z", time_to_station=10),
            dict(base, ingested_at="2026-03-02T10:00:05Z", time_to_station=20),
            dict(base, ingested_at=None, time_to_station=1)]
    r = stg.earliest_predictions(stg.stage_arrivals(raw_df(spark, objs))).collect()
    assert [x.time_to_station for x in r] == [20]


def test_quality_checks_catch_planted_faults(spark):
    t = "2026-03-02T10:00:00Z"
    good = {"event_type": "arrival", "line_id": "amber", "event_ts": t, "time_to_station": 60,
            "expected_arrival": "2026-03-02T10:01:00Z"}
    off_by_one = dict(good, expected_arrival="2026-03-02T10:01:01Z")
    off_by_two = dict(good, expected_arrival="2026-03-02T10:01:02Z")
    staged = stg.stage_arrivals(raw_df(spark, [good, off_by_one, off_by_two,
                                               dict(good, event_type="smoke_test", line_id="nowhere"),
                                               dict(good, event_type=None, line_id=None)]))
    assert quality.expected_arrival_mismatches(staged).count() == 1
    assert [tuple(r) for r in quality.unaccepted_values(staged, "event_type", ["arrival"]).collect()] == [
        ("smoke_test", 1)]
    parents = spark.createDataFrame([("amber", "Amber", "metro")], schemas.LINE_CATALOG)
    assert [tuple(r) for r in quality.missing_parents(staged, "line_id", parents, "line_id").collect()] == [
        ("nowhere", 1)]
    nulls = {r.column_name: r.n_failures for r in quality.null_counts(staged, "staging", ["line_id"]).collect()}
    assert nulls == {"line_id": 1}


def test_grading_thresholds(spark):
    df = spark.createDataFrame([(0,), (1,), (100,), (101,)], "n long")
    got = [r.status for r in df.select(*quality.grade("x", F.col("n"), warn_only_up_to=100)).collect()]
    assert got == ["pass", "warn", "warn", "error"]
    assert [r.status for r in df.select(*quality.grade("x", F.col("n"))).collect()] == [
        "pass", "error", "error", "error"]


def test_freshness_grades_by_age(spark):
    raw = raw_df(spark, [{}])
    def status(minutes):
        at = F.lit(LOADED + dt.timedelta(minutes=minutes)).cast("timestamp")
        return quality.freshness(raw, at).first().status
    assert [status(m) for m in (0, 30, 31, 120, 121)] == ["pass", "pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([], schemas.RAW_LOADS)
    assert quality.freshness(empty, F.lit(LOADED).cast("timestamp")).first().status == "error"


def test_reconcile_flags_both_hours_when_errors_cancel(spark):
    day = F.lit("2026-03-02").cast("date")
    msgs = spark.createDataFrame(
        [(None, b"{}", "transit.arrivals", 0, i, ts(f"2026-03-02 0{h}:10:00"), 0)
         for i, h in enumerate([1, 1, 2])], schemas.MESSAGE_RECORD)
    raw = raw_df(spark, [{"ingested_at": "2026-03-02T01:00:00Z"}, {"ingested_at": "2026-03-02T02:00:00Z"},
                         {"ingested_at": "2026-03-02T02:30:00Z"}, {"ingested_at": "2026-03-03T02:30:00Z"}])
    source = audit.source_counts_by_hour(msgs, day)
    assert source.count() == 24 and source.agg(F.sum("n_source")).first()[0] == 3
    out = audit.reconcile_counts(source, audit.landed_counts_by_hour(raw, day)).collect()
    hourly = [r for r in out if r.hour is not None]
    total = [r for r in out if r.hour is None][0]
    assert [(r.diff, r.matches) for r in hourly] == [(1, False), (-1, False)]
    assert (total.n_source, total.n_landed, total.diff, total.matches) == (3, 3, 0, True)


def test_load_history_marks_partial_loads(spark):
    raw = raw_df(spark, [{"a": 1}, "not json", {"b": 2}], source="f1").unionByName(raw_df(spark, [{"a": 1}], source="f2"))
    out = {r.source_file: (r.status, r.row_count, r.row_parsed)
           for r in audit.load_history(raw, F.lit(LOADED).cast("timestamp")).collect()}
    assert out == {"f1": ("partially_loaded", 3, 2), "f2": ("loaded", 1, 1)}

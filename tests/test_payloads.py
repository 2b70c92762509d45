"""Saved-response normalisers, rejects, first-seen suppression and publishing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from headway import schemas
from headway.operators import payloads as ops
from headway.sources.payloads import read_payloads
from tests.rows import UTC, naive

FETCHED = dt.datetime(2026, 3, 2, 10, 0, 0, 123456, tzinfo=UTC)
RESPONSES = "response_id long, feed string, request_path string, line_id string, fetched_at timestamp, body string"


def responses(spark, items):
    """items: (response_id, feed, line_id, fetched_at, body as Python list)."""
    rows = [(rid, feed, f"/{feed}", line, at, json.dumps(body)) for rid, feed, line, at, body in items]
    return spark.createDataFrame(rows, RESPONSES)


def lines(spark):
    return spark.createDataFrame([("amber", "Amber", "metro"), ("lumen", "Lumen", "express-rail")],
                                 schemas.LINE_CATALOG)


def arrival(**over):
    # A made-up API prediction record.
    rec = {"timestamp": "2026-03-02T10:00:00.9999999Z", "lineId": "amber", "timeToStation": 90,
           "id": "-5", "vehicleId": "042", "naptanId": "NPX40001", "stationName": "Grand",
           "lineName": "Amber", "platformName": "1", "currentLocation": "", "expectedArrival":
           "2026-03-02T10:01:30Z", "timeToLive": "2026-03-02T10:02:00Z", "modeName": "metro",
           "extra": {"nested": 1}}
    rec.update(over)
    return rec


def test_required_keys_present_even_null_pass_and_absent_reject(spark):
    missing = arrival()
    del missing["vehicleId"]
    body = [arrival(), arrival(vehicleId=None), missing, arrival(lineId="lumen"), arrival(lineId="Amber"),
            dict(missing, lineId="nowhere")]
    els = read_payloads(responses(spark, [(1, "arrivals", "amber", FETCHED, body)]), "arrivals")
    ok, bad = ops.normalize_arrivals(els, lines(spark))
    got = ok.collect()
    assert len(got) == 2 and {r.vehicle_id for r in got} == {"042", None}
    r = [x for x in got if x.vehicle_id == "042"][0]
    assert naive(r.event_ts) == dt.datetime(2026, 3, 2, 10, 0, 0, 999999)
    assert naive(r.ingested_at) == naive(FETCHED) and r.schema_version == 1 and r.event_type == "arrival"
    assert r.towards is None and r.time_to_station == 90
    reasons = sorted(x.reason for x in bad.collect())
    assert reasons == ["missing_key", "missing_key", "unknown_line", "unknown_line"]


def test_one_unreadable_element_leaves_the_others_alone(spark):
    # Deliberately broken elements, made up for the test: one has a key twice, others are no objects.
    body = '[{"category": "a", "category": "b"}, {"category": "c\\u00e9 \\"d\\"", "affectedStops": [1.50, {"x": []}]}, null, 7]'
    rows = spark.createDataFrame([(1, "disruptions", "/d", "amber", FETCHED, body), (2, "disruptions", "/d", "amber", FETCHED, "[{"),
                                  (3, "disruptions", "/d", "amber", FETCHED, "[]")], RESPONSES)
    ok, bad = ops.normalize_disruptions(read_payloads(rows))
    assert [(r.response_id, r.category) for r in ok.collect()] == [(1, 'cé "d"')]
    rejects = bad.collect()
    assert {(r.response_id, r.reason) for r in rejects} == {(1, "missing_key")} and len(rejects) == 3
    assert sum("category" in r.record and '"b"' in r.record for r in rejects) == 1


def test_line_status_entries_periods_and_rejects(spark):
    body = [
        {"id": "amber", "lineStatuses": [
            {"statusSeverity": 10, "statusSeverityDescription": "Good Service", "validityPeriods": []},
            {"statusSeverity": 9, "statusSeverityDescription": "Minor Delays", "validityPeriods": [
                {"validFrom": "2026-03-02T00:00:00Z", "validTo": "2026-03-02T23:59:59Z"},
                {"validFrom": "2026-03-03T00:00:00Z", "validTo": "2026-03-03T23:59:59Z"}]},
            {"statusSeverityDescription": "no severity"}]},
        {"id": "birch", "lineStatuses": []},
        {"id": "cobalt", "lineStatuses": [{"statusSeverity": None, "validityPeriods": None}]},
        {"id": "ember"},
    ]
    els = read_payloads(responses(spark, [(2, "line_status", None, FETCHED, body)]), "line_status")
    ok, bad = ops.explode_line_status(els)
    got = sorted(ok.collect(), key=lambda r: (r.line_id, r.status_severity or 0))
    assert [(r.line_id, r.status_severity, r.valid_from) for r in got] == [
        ("amber", 9, "2026-03-02T00:00:00Z"), ("amber", 10, None), ("cobalt", None, None)]
    assert all(naive(r.event_ts) == naive(FETCHED) == naive(r.ingested_at) for r in got)
    assert bad.count() == 2  # the entry without severity, and the element without lineStatuses


def test_disruption_event_time_falls_back_to_fetch_time(spark):
    body = [{"category": "RealTime", "lastUpdate": "2026-03-02T09:00:00Z", "affectedStops": ["NPX1"],
             "affectedRoutes": []},
            {"category": "PlannedWork", "lastUpdate": ""},
            {"category": "Info"},
            {"description": "no category"}]
    els = read_payloads(responses(spark, [(3, "disruptions", "amber", FETCHED, body)]), "disruptions")
    ok, bad = ops.normalize_disruptions(els)
    got = {r.category: r for r in ok.collect()}
    assert naive(got["RealTime"].event_ts) == dt.datetime(2026, 3, 2, 9, 0)
    assert naive(got["PlannedWork"].event_ts) == naive(FETCHED) == naive(got["Info"].event_ts)
    assert got["RealTime"].affected_stops == '["NPX1"]' and got["RealTime"].affected_routes == "[]"
    assert got["Info"].affected_routes is None and got["RealTime"].line_id == "amber"
    assert bad.count() == 1


def test_every_record_is_accepted_or_rejected_once(spark):
    body = [arrival(), arrival(lineId="lumen"), {"lineId": "amber"}]
    df = responses(spark, [(1, "arrivals", "amber", FETCHED, body), (2, "arrivals", "amber", FETCHED, [])])
    els = read_payloads(df, "arrivals")
    ok, bad = ops.normalize_arrivals(els, lines(spark))
    assert ok.count() + bad.count() == els.count() == 3


def test_first_seen_keeps_good_minor_good_as_two_rows(spark):
    def status(i, sev, desc):
        at = FETCHED + dt.timedelta(minutes=i)
        return (i, "line_status", None, at, [{"id": "amber", "lineStatuses": [
            {"statusSeverity": sev, "statusSeverityDescription": desc}]}])
    df = responses(spark, [status(1, 10, "Good Service"), status(2, 9, "Minor Delays"),
                           status(3, 10, "Good Service")])
    ok, _ = ops.explode_line_status(read_payloads(df, "line_status"))
    kept = ops.first_seen(ok).collect()
    assert sorted((r.status_severity, r.response_id) for r in kept) == [(9, 2), (10, 1)]


def test_published_value_parses_back_to_the_row(spark):
    body = [{"category": "RealTime", "lastUpdate": "2026-03-02T09:00:00.1234567Z", "closureText": None}]
    els = read_payloads(responses(spark, [(3, "disruptions", "amber", FETCHED, body)]), "disruptions")
    rows, _ = ops.normalize_disruptions(els)
    rows = rows.drop("response_id")
    msgs = ops.to_messages(rows, "transit.disruptions")
    back = msgs.select(F.from_json(F.decode("value", "UTF-8"), schemas.DISRUPTION_MESSAGE).alias("m")).select("m.*")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in rows.collect()]
    m = msgs.first()
    assert bytes(m.key) == b"amber" and m.topic == "transit.disruptions"
    assert '"closure_text":null' in bytes(m.value).decode()


def test_saved_response_files_read_as_responses(spark, scratch_dir):
    import os

    from headway.sources.payloads import read_saved_responses

    # Made-up saved responses, laid out by feed and polled line.
    for feed, line, body in (("arrivals", "amber", [arrival()]), ("disruptions", "amber", []),
                             ("arrivals", "birch", [arrival(lineId="birch"), arrival()])):
        folder = os.path.join(scratch_dir, f"feed={feed}", f"line_id={line}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "poll-1.json"), "w", encoding="utf-8") as f:
            json.dump(body, f, indent=2)
    df = read_saved_responses(spark, scratch_dir)
    rows = {(r.feed, r.line_id): r for r in df.collect()}
    assert set(rows) == {("arrivals", "amber"), ("disruptions", "amber"), ("arrivals", "birch")}
    assert df.select("response_id").distinct().count() == 3
    els = read_payloads(df, "arrivals")
    ok, bad = ops.normalize_arrivals(els, lines(spark))
    assert ok.count() == 2 and bad.count() == 1

"""Line status over time: periods, and the status in effect for each arrival."""

from __future__ import annotations

import datetime as dt

from headway.operators import status
from tests.rows import naive, ts

STATUS = "line_id string, ingested_at timestamp, status_severity int, status_severity_description string"
ARRIVALS = ("line_id string, vehicle_id string, naptan_id string, session_start timestamp, "
            "last_event_seen timestamp, completed boolean, delay_s long")


def test_good_minor_good_gives_three_periods(spark):
    at = [ts("2026-03-02 10:00:00") + dt.timedelta(minutes=m) for m in range(6)]
    rows = [("amber", at[0], 10, "Good"), ("amber", at[1], 10, "Good"),
            ("amber", at[2], 9, "Minor"), ("amber", at[2], 10, "Good"),  # one poll, two entries
            ("amber", at[3], 10, "Good"), ("amber", at[4], None, None), ("birch", at[0], 6, "Severe")]
    got = sorted((r.line_id, r.status_severity, naive(r.period_start), naive(r.period_end), r.n_polls)
                 for r in status.line_status_periods(spark.createDataFrame(rows, STATUS)).collect())
    # The mixed poll counts with its highest severity (10), so amber never left Good Service;
    # the poll without a severity is not a poll of any period.
    assert got == [("amber", 10, naive(at[0]), None, 4), ("birch", 6, naive(at[0]), None, 1)]
    rows[2] = ("amber", at[2], 9, "Minor")
    rows[3] = ("amber", at[2], 9, "Minor")
    got = sorted([(r.status_severity, naive(r.period_start), naive(r.period_end), r.n_polls)
                  for r in status.line_status_periods(spark.createDataFrame(rows, STATUS)).collect()
                  if r.line_id == "amber"], key=lambda g: g[1])
    assert got == [(10, naive(at[0]), naive(at[2]), 2), (9, naive(at[2]), naive(at[3]), 1),
                   (10, naive(at[3]), None, 1)]


def test_arrival_takes_the_latest_status_at_or_before_its_last_event(spark):
    t0 = ts("2026-03-02 10:00:00")
    statuses = spark.createDataFrame(
        [("amber", t0, 10, "Good"), ("amber", t0 + dt.timedelta(hours=2), 9, "Minor"),
         ("amber", t0 + dt.timedelta(hours=2), 6, "Severe"), ("amber", t0 + dt.timedelta(days=1), 10, "Good")],
        STATUS)
    arrivals = spark.createDataFrame(
        [("amber", "1", "N", t0, t0 - dt.timedelta(minutes=1), True, 0),
         ("amber", "2", "N", t0, t0, True, 0),
         ("amber", "3", "N", t0, t0 + dt.timedelta(hours=1, minutes=59), True, 0),
         ("amber", "4", "N", t0, t0 + dt.timedelta(hours=2), False, 30),
         ("amber", "5", "N", t0, t0 + dt.timedelta(days=3), False, 30),
         ("birch", "6", "N", t0, t0, True, 0)], ARRIVALS)
    got = {r.vehicle_id: (r.status_severity, naive(r.status_ts) if r.status_ts else None)
           for r in status.arrivals_with_line_status(arrivals, statuses).collect()}
    assert got == {"1": (None, None), "2": (10, naive(t0)), "3": (10, naive(t0)),
                   "4": (9, naive(t0 + dt.timedelta(hours=2))), "5": (10, naive(t0 + dt.timedelta(days=1))),
                   "6": (None, None)}


def test_lead_time_reaches_any_distance_and_keeps_equal_disruptions(spark):
    from headway.operators import status

    at = lambda day, clock: ts(f"2026-03-{day:02d} {clock}")
    disruptions = spark.createDataFrame(
        [("amber", "works", at(2, "08:00:00")), ("amber", "works", at(2, "08:00:00")), ("amber", "fault", at(7, "09:01:00")),
         ("amber", "fault", at(7, "10:00:00")), (None, "works", at(2, "08:00:00")), ("amber", None, None)],
        "line_id string, category string, event_ts timestamp")
    windows = spark.createDataFrame(
        [("amber", at(2, "07:00:00"), 4, 0), ("amber", at(2, "09:00:00"), 4, 2), ("amber", at(7, "09:00:00"), 4, 1),
         ("amber", at(7, "09:05:00"), 1, 0)],
        "line_id string, window_start timestamp, n_total long, n_completed long")
    got = sorted((str(r.line_id), str(r.category), str(r.lead_time_s))
                 for r in status.disruption_lead_time(disruptions, windows).collect())
    five_days = str(5 * 86400 + 3600.0)
    assert got == sorted([("amber", "works", five_days), ("amber", "works", five_days), ("amber", "fault", "240.0"),
                          ("amber", "fault", "None"), ("None", "works", "None"), ("amber", "None", "None")])

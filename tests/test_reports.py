"""Reports on arrivals, each on a few rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from headway import schemas
from headway.operators import platforms, runs
from headway.operators.agreement import compare_arrivals
from headway.operators.alarms import early_warnings
from headway.operators.arrivals import arrivals_from_predictions, kept_predictions, silver_arrivals, split_unattributable
from headway.operators.live import live_line_scores
from headway.operators.reliability import window_reliability
from headway.sources.tables import read_seed
from tests.rows import bronze_df, bronze_row, naive, ts
from pyspark.sql import functions as F

PERIODS = "line_id string, status_severity int, period_start timestamp"


def at(clock: str) -> dt.datetime:
    return ts(f"2026-03-04 {clock}:00" if clock.count(":") == 1 else f"2026-03-04 {clock}")


def clock(moment) -> str:
    return f"{naive(moment):%H:%M:%S}"


def train(vehicle: str, when: str, countdown: int, **more) -> dict:
    return bronze_row(vehicle_id=vehicle, event_ts=at(when), time_to_station=countdown, **more)


def test_arrivals_of_two_branches_pair_up(spark):
    stream = [train("1", "08:00", 30), train("2", "08:00", 30, line_id=None), train("3", "08:00", 90), train("4", "08:00", 50)]
    warehouse = [train("1", "08:00", 30), train("2", "08:00", 30, line_id=None), train("3", "08:00", 20), train("5", "08:00", 90)]
    got = compare_arrivals(*[silver_arrivals(bronze_df(spark, rows)) for rows in (stream, warehouse)]).collect()
    assert {(r.vehicle_id, r.outcome, r.stream_completed, r.warehouse_completed, r.stream_delay_s) for r in got} == {
        ("1", "equal", True, True, 0), ("2", "equal", True, True, 0), ("3", "differs", False, True, 0),
        ("4", "stream_only", True, None, 0), ("5", "warehouse_only", None, False, None)}
    assert {r.line_id for r in got if r.vehicle_id == "2"} == {None} and len(got) == 5


def test_alarms_before_declared_disruptions(spark):
    """Trains that never arrive make drops in the windows of 08:00, 08:05 and 09:00.

    The first two are one alarm, raised at 08:17; the other comes at 09:17.
    """
    lost = [train(str(i), when, 300) for i, when in enumerate(["08:01", "08:06", "09:00"])]
    fine = [train("9", "08:31", 20), train("8", "08:01", 300, line_id="birch")]
    windows = window_reliability(silver_arrivals(bronze_df(spark, lost + fine)))
    periods = spark.createDataFrame([
        ("amber", 10, at("07:00")), ("amber", 9, at("08:17")), ("amber", 10, at("08:30")), ("amber", 6, at("09:17")),
        ("amber", 9, at("09:20")), ("cobalt", 10, at("07:00")), ("cobalt", 5, at("08:30"))], PERIODS)
    got = {r.line_id: tuple(r)[1:] for r in early_warnings(windows, periods).collect()}
    # 08:17 is no warning of itself. 09:17 is exactly an hour after the first alarm; 09:20 doesn't follow good service.
    assert got == {"amber": (2, 1, 3600.0, 2, 1), "birch": (0, 0, None, 1, 1), "cobalt": (1, 0, None, 0, 0)}


def test_waits_grow_with_uneven_headways(spark):
    rows = [train("1", "08:00", 30, platform_name="East 1 "), train("2", "08:04", 30, platform_name="East 1"),
            train("3", "08:16", 30, platform_name="East 1"), train("4", "08:10", 90, platform_name="East 1"),
            # Announced for another platform first; two trains at the same time on a platform without a name.
            train("5", "08:01", 90, platform_name="East 1"), train("5", "08:02", 30, platform_name="West 2"),
            train("6", "08:20", 30), train("7", "08:20", 30),
            # The poller was off in between, so this is no headway.
            train("8", "11:00", 30, platform_name="East 1")]
    bronze = bronze_df(spark, rows)
    predictions = kept_predictions(bronze, "platform_name")
    got = platforms.headway_regularity(predictions, arrivals_from_predictions(predictions), runs.collection_runs(bronze))
    found = {r.platform: tuple(r)[3:] for r in got.collect()}
    # 240 and 720 s: (240^2 + 720^2) / (2 * 960) = 300 s instead of 240 s.
    assert found == {"East 1": (2, 480.0, 720.0, 300.0, 1.25), None: (1, 0.0, 0.0, None, None)}


def test_forecast_errors_by_minutes_ahead(spark):
    due = lambda when: {"expected_arrival": f"2026-03-04T{when}Z"}
    rows = [train("1", "08:00", 599, **due("08:09:00")), train("1", "08:05", 299, **due("08:10:30")),
            train("1", "08:08", 100, **due("nonsense")), train("1", "08:09", 40, **due("08:10:00")),
            train("1", "08:05", 299, ingested_at=at("08:30"), **due("08:20:00")),  # a later copy doesn't count
            train("2", "08:00", 500, **due("08:09:00")), train("2", "08:05", 200, **due("08:10:00"))]  # never arrived
    predictions = kept_predictions(bronze_df(spark, rows))
    got = platforms.forecast_accuracy(predictions, arrivals_from_predictions(predictions)).collect()
    assert {tuple(r) for r in got} == {("amber", 5, 1, 60.0, 60.0, 60.0, 100.0), ("amber", 0, 1, -30.0, 30.0, 30.0, 100.0)}


@pytest.mark.parametrize("min_gap,want", [
    (600, {("amber", "08:00:00", "08:11:00"), ("amber", "12:00:00", "12:10:01"),
           ("birch", "08:09:00", "08:20:00"), ("birch", "12:00:00", "12:10:01")}),
    (610, {("amber", "08:00:00", "08:11:00"), ("birch", "08:09:00", "08:20:00")})])
def test_silent_lines_within_runs(spark, scratch_dir, min_gap, want):
    """The poller runs from 08:00 to 08:20 and from 12:00 to 12:10:01; the line list is a CSV file."""
    path = f"{scratch_dir}/lines.csv"
    with open(path, "w") as file:
        file.write("line_id,line_name,mode\namber,Amber,metro\nbirch,Birch,metro\nlumen,Lumen,express-rail\n")
    polled = [("cobalt", "08:00:00"), ("cobalt", "08:10:00"), ("cobalt", "08:20:00"), ("cobalt", "12:00:00"), ("cobalt", "12:05:00"),
              ("cobalt", "12:10:01"), ("amber", "08:11:00"), ("amber", "08:11:00"), ("birch", "08:01:00"), ("birch", "08:09:00"),
              ("Amber", "08:05:00")]
    rows = [train("000", when, 30, line_id=line, ingested_at=at(when)) for line, when in polled]
    got = runs.line_feed_gaps(bronze_df(spark, rows), read_seed(spark, path), min_gap).collect()
    assert {(r.line_id, clock(r.gap_start), clock(r.gap_end)) for r in got} == want and len(got) == len(want)
    assert all(r.gap_s == (r.gap_end - r.gap_start).total_seconds() for r in got)


def test_live_scores_cover_lines_without_data(spark):
    """The newest event is at 09:12, so the scores cover 08:00 to 09:00, its start left out."""
    rows = [train("1", "08:00", 30), train("2", "08:00:01", 30), train("3", "09:00", 300), train("4", "09:00:01", 30),
            train("000", "08:30", 30), train("9", "09:12", 30, line_id="birch")]
    bronze = bronze_df(spark, rows)
    kept, aside = split_unattributable(bronze)
    statuses = spark.createDataFrame([("amber", 10, "Good", at("09:00")), ("amber", 9, "Minor", at("09:12")),
                                      ("amber", 5, "Part", at("09:13"))],
                                     "line_id string, status_severity int, status_severity_description string, ingested_at timestamp")
    lines = spark.createDataFrame([("amber", "Amber", "metro"), ("birch", "Birch", "metro"), ("lumen", "Lumen", "rail")],
                                  schemas.LINE_CATALOG)
    got = live_line_scores(silver_arrivals(bronze), aside, statuses, lines, kept.agg(F.max("event_ts")).scalar()).collect()
    assert {(r.line_id, clock(r.as_of), *tuple(r)[3:10]) for r in got} == {
        ("amber", "09:00:00", 2, 1, 50.0, 0.0, 1, 9, "Minor"), ("birch", "09:00:00", 0, 0, None, None, 0, None, None)}

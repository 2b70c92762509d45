"""The arrival job on hand-made rows: the filter, dedupe, sessions, drift and completion."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from headway.operators import arrivals as arr
from headway.operators import reliability as rel
from tests.rows import bronze_df, bronze_row, iso, naive, ts


def test_a_morning_at_one_platform(spark):
    """Four approaches by three trains, with the answers worked out by hand.

    Train 0042 is announced twice, once on two platforms and once again in a
    later poll, and its forecast improves by 15 s. It falls silent for 11
    minutes, so what follows is another trip. Train 0310 gets within a minute
    and slips by 10 s; train 0777 stays a second above it.
    """
    at = lambda clock: ts(f"2026-03-04 07:{clock}")
    row = lambda train, clock, countdown, **more: bronze_row(
        vehicle_id=train, event_ts=at(clock), time_to_station=countdown, **more)
    rows = [
        row("0042", "10:00", 240, platform_name="Eastbound 3"),
        row("0042", "10:00", 240, platform_name="Eastbound 4"),
        row("0042", "10:00", 240, platform_name="Eastbound 3", ingested_at=at("31:00")),
        row("0042", "12:30", 75), row("0042", "23:31", 200),
        row("0310", "20:00", 90), row("0310", "20:40", 60),
        row("0777", "11:00", 61),
        row("000", "11:10", 20), row("0999", "11:20", 20, event_type="smoke_test"),
    ]
    bronze = bronze_df(spark, rows)
    got = {(r.vehicle_id, naive(r.session_start).strftime("%M:%S")): (r.n_predictions, r.lowest_tts, r.delay_s, r.completed)
           for r in arr.silver_arrivals(bronze).collect()}
    assert got == {
        ("0042", "10:00"): (2, 75, -15, False),
        ("0042", "23:31"): (1, 200, 0, False),
        ("0310", "20:00"): (2, 60, 10, True),
        ("0777", "11:00"): (1, 61, 0, False),
    }
    _, aside = arr.split_unattributable(bronze)
    assert [r.time_to_station for r in aside.collect()] == [20]


def test_split_is_not_exhaustive(spark):
    t = ts("2026-03-05 19:40:00")
    df = bronze_df(spark, [bronze_row(vehicle_id=None, event_ts=t),
                           bronze_row(vehicle_id="000", event_type="smoke_test", event_ts=t)])
    kept, side = arr.split_unattributable(df)
    assert kept.count() == 0
    assert side.count() == 1  # the placeholder row, whatever its type


def test_sibling_survivor_does_not_depend_on_input_order(spark):
    t = ts("2026-03-05 19:40:00")
    a = bronze_row(event_ts=t, time_to_station=60, ingested_at=t, platform_name="1")
    b = bronze_row(event_ts=t, time_to_station=61, ingested_at=t, platform_name="2")
    for order in ([a, b], [b, a]):
        out = arr.dedupe_predictions(bronze_df(spark, order)).collect()
        assert [(r.time_to_station, r.platform_name) for r in out] == [(60, "1")]


def _sessions(spark, times, tts=30):
    rows = [bronze_row(event_ts=t, time_to_station=tts) for t in times]
    return arr.silver_arrivals(bronze_df(spark, rows))


def test_events_exactly_one_gap_apart_merge(spark):
    t = ts("2026-03-05 16:00:00")
    assert _sessions(spark, [t, t + dt.timedelta(seconds=600)]).count() == 1
    assert _sessions(spark, [t, t + dt.timedelta(seconds=600, microseconds=1)]).count() == 2


def test_delay_counts_second_boundaries(spark):
    rows = [bronze_row(event_ts=ts("2026-03-05 16:05:00"), expected_arrival="2026-03-05T16:30:00.900000Z"),
            bronze_row(event_ts=ts("2026-03-05 16:06:00"), expected_arrival="2026-03-05T16:30:01.100000Z")]
    assert arr.silver_arrivals(bronze_df(spark, rows)).first().delay_s == 1


def test_unreadable_forecast_gives_null_delay_and_job_continues(spark):
    rows = [bronze_row(event_ts=ts("2026-03-05 16:05:00"), expected_arrival="not a time"),
            bronze_row(event_ts=ts("2026-03-05 16:06:00"))]
    out = arr.silver_arrivals(bronze_df(spark, rows)).first()
    assert out.first_expected is None and out.delay_s is None


def test_windows_without_completed_arrivals_keep_null_statistics(spark):
    t = ts("2026-03-05 16:05:00")
    rows = [bronze_row(vehicle_id="111", event_ts=t, time_to_station=300),
            bronze_row(vehicle_id="222", event_ts=t, time_to_station=None)]
    w = rel.window_reliability(arr.silver_arrivals(bronze_df(spark, rows))).collect()
    assert len(w) == 1
    r = w[0]
    assert (r.n_total, r.n_completed, r.n_incomplete) == (2, 0, 1)
    assert r.avg_delay_s is None and r.p50_delay_s is None and r.min_delay_s is None


def _brute_sessions(events, gap=600):
    """Reference sessionisation in plain Python, one key at a time."""
    out = {}
    for key, items in events.items():
        items = sorted(items)
        sessions, cur = [], [items[0]]
        for prev, nxt in zip(items, items[1:]):
            if (nxt[0] - prev[0]).total_seconds() > gap:
                sessions.append(cur)
                cur = []
            cur.append(nxt)
        sessions.append(cur)
        for s in sessions:
            out[(key, s[0][0])] = (len(s), s[-1][0], min(x[1] for x in s))
    return out


def test_bucketed_sessions_match_a_brute_force_build(spark):
    rng = random.Random(7)
    base = ts("2026-03-02 06:00:00")
    rows, events = [], {}
    for vehicle in ["001", "002", "003"]:
        t = base
        for _ in range(120):
            t = t + dt.timedelta(seconds=rng.choice([30, 30, 45, 599, 600, 601, 900, 3000]),
                                 microseconds=rng.choice([0, 0, 1, 999_999]))
            tts = rng.randint(0, 900)
            rows.append(bronze_row(vehicle_id=vehicle, event_ts=t, time_to_station=tts))
            events.setdefault(vehicle, []).append((naive(t), tts))
    got = {(r.vehicle_id, naive(r.session_start)): (r.n_predictions, naive(r.last_event_seen), r.lowest_tts)
           for r in arr.silver_arrivals(bronze_df(spark, rows)).collect()}
    assert got == _brute_sessions(events)


def test_prediction_scan_is_pruned_to_the_columns_it_needs(spark, tmp_path):
    path = str(tmp_path / "bronze")
    bronze_df(spark, [bronze_row(event_ts=ts("2026-03-05 16:05:00"))]).write.parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = arr.kept_predictions(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "current_location" not in plan and "station_name" not in plan
    assert "PushedFilters" in plan and "EqualTo(event_type,arrival)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_expected_ts_cuts_nothing_from_whole_seconds(spark):
    row = bronze_row(event_ts=ts("2026-03-05 16:05:00"), expected_arrival=iso(ts("2026-03-05 16:06:00")))
    out = arr.add_expected_ts(bronze_df(spark, [row])).select(F.col("expected_arrival_ts")).first()[0]
    assert naive(out) == naive(ts("2026-03-05 16:06:00"))


def test_filtering_on_session_end_drops_whole_sessions_without_truncating_them(spark):
    t = ts("2026-03-05 16:00:00")
    rows = [bronze_row(vehicle_id="111", event_ts=t + dt.timedelta(minutes=m)) for m in (0, 5, 10, 15)]
    rows += [bronze_row(vehicle_id="222", event_ts=t)]
    cutoff = t + dt.timedelta(minutes=20)  # inside the first train's session, after the second's end
    out = (arr.silver_arrivals(bronze_df(spark, rows))
           .filter(F.col("session_end") <= F.lit(cutoff)).collect())
    assert [(r.vehicle_id, r.n_predictions) for r in out] == [("222", 1)]

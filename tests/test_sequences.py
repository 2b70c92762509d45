"""Parallel ordered operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from headway.functions.ranking import global_row_number
from headway.operators.runs import edge_truncated_windows
from headway.operators.sequences import consecutive_gaps, gap_runs
from tests.rows import naive, ts

BASE = ts("2026-03-02 00:00:00")


def _times(seed, n):
    rng = random.Random(seed)
    t, out = BASE, []
    for _ in range(n):
        t = t + dt.timedelta(seconds=rng.choice([1, 30, 300, 599, 600, 601, 3600, 86_000]),
                             microseconds=rng.choice([0, 1, 500_000]))
        out.append(t)
    rng.shuffle(out)
    return out


def test_gap_runs_match_a_sequential_scan(spark):
    times = _times(1, 300) + [None]
    df = spark.createDataFrame([(t,) for t in times], "ingested_at timestamp")
    got = sorted((naive(r.run_start), naive(r.run_end), r.n_rows)
                 for r in gap_runs(df, [], "ingested_at", 600).collect())
    ordered = sorted(naive(t) for t in times if t is not None)
    want, start, prev, n = [], ordered[0], ordered[0], 1
    for t in ordered[1:]:
        if (t - prev).total_seconds() > 600:
            want.append((start, prev, n))
            start, n = t, 0
        prev, n = t, n + 1
    want.append((start, prev, n))
    assert got == want


def test_consecutive_gaps_cross_day_buckets(spark):
    rows = [(k, t) for k in ("a", "b") for t in _times(hash(k) % 100, 80)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sorted((r.k, round(r.gap_s, 6)) for r in consecutive_gaps(df, ["k"], "ts").collect())
    want = []
    for k in ("a", "b"):
        s = sorted(naive(t) for kk, t in rows if kk == k)
        want += [(k, round((b - a).total_seconds(), 6)) for a, b in zip(s, s[1:])]
    assert got == sorted(want)


def test_global_row_number_is_consecutive_and_ordered(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, amount double").repartition(7)
    out = global_row_number(df, [F.col("amount").desc(), F.col("k").asc()], scratch_dir + "/rank").collect()
    got = sorted((r.rn, r.k) for r in out)
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))]
    assert got == want


def test_windows_near_run_edges_are_flagged(spark):
    runs = spark.createDataFrame([(ts("2026-03-02 06:00:00"), ts("2026-03-02 08:00:00"), 10)],
                                 "run_start timestamp, run_end timestamp, n_rows long")
    starts = ["05:50:00", "06:05:00", "06:10:00", "07:45:00", "07:50:00", "07:55:00", "09:00:00"]
    windows = spark.createDataFrame(
        [(ts(f"2026-03-02 {s}"), ts(f"2026-03-02 {s}") + dt.timedelta(minutes=5), "amber", "N") for s in starts],
        "window_start timestamp, window_end timestamp, line_id string, naptan_id string")
    got = {naive(r.window_start).strftime("%H:%M"): r.truncated
           for r in edge_truncated_windows(windows, runs).collect()}
    assert got == {"05:50": True, "06:05": True, "06:10": False, "07:45": False, "07:50": True,
                   "07:55": True, "09:00": True}


def test_neighbours_and_carry_forward_match_a_sequential_scan(spark):
    from headway.operators.sequences import carry_forward, next_in_order, previous_in_order

    rng = random.Random(5)
    rows = []
    for k in ("a", "b", None):
        for t in sorted(set(_times(len(str(k)), 60))):
            rows.append((k, t, rng.choice([None, 1, 2])))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    out = carry_forward(next_in_order(previous_in_order(df, ["k"], "ts", ["v", "ts"]), ["k"], "ts", ["v"]),
                        ["k"], "ts", "v", "last_v").collect()
    got = {(r.k, naive(r.ts)): (r.prev_v, naive(r.prev_ts) if r.prev_ts else None, r.next_v, r.last_v)
           for r in out}
    want = {}
    for k in ("a", "b", None):
        seq = sorted((naive(t), v) for kk, t, v in rows if kk == k)
        last = None
        for i, (t, v) in enumerate(seq):
            last = v if v is not None else last
            prev = seq[i - 1] if i else (None, None)
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            want[(k, t)] = (prev[1], prev[0], nxt, last)
    assert got == want

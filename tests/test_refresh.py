"""Stored tables: replaced at a fixed place, and arrivals kept up to date by daily runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from headway.operators.arrivals import silver_arrivals
from headway.operators.refresh import STORED_ARRIVALS, refresh_arrivals
from headway.operators.reliability import window_reliability
from headway.plans.profiles import enrich_and_rank
from headway.schemas import ARRIVALS
from headway.sources.store import Store, replace_table
from tests.rows import bronze_df, bronze_row, naive, ts

DAYS = [dt.date(2026, 3, d) for d in (3, 4, 5)]


def prediction(when: str, countdown: int = 120, **more) -> dict:
    return bronze_row(event_ts=ts(f"2026-03-{when}"), time_to_station=countdown, **more)


def stored(spark, root) -> dict:
    rows = Store(spark, root).read("arrivals", STORED_ARRIVALS).collect()
    return {(r.vehicle_id, f"{naive(r.session_start):%d %H:%M}"): (r.n_predictions, r.lowest_tts, r.changed_on.day) for r in rows}


def same(left, right) -> bool:
    return not left.exceptAll(right).count() and not right.exceptAll(left).count()


def test_late_rows_extend_merge_and_leave_alone(spark, scratch_dir):
    first = [prediction("03 12:00:00"), prediction("03 23:55:00", 300), prediction("03 12:00:00", vehicle_id=None),
             prediction("03 08:00:00", vehicle_id="7"), prediction("03 08:20:00", vehicle_id="7")]
    refresh_arrivals(scratch_dir, bronze_df(spark, first), DAYS[0])
    assert stored(spark, scratch_dir) == {
        ("123", "03 12:00"): (1, 120, 3), ("123", "03 23:55"): (1, 300, 3),
        ("7", "03 08:00"): (1, 120, 3), ("7", "03 08:20"): (1, 120, 3)}

    # The trip goes on after midnight, exactly one gap later; an early prediction comes in late for noon.
    second = [prediction("04 00:05:00", 30), prediction("03 11:55:00", 400), prediction("04 09:00:00")]
    refresh_arrivals(scratch_dir, bronze_df(spark, second), DAYS[1])
    # A late row joins two trips of train 7 into one; a copy of an old row changes nothing.
    third = [prediction("03 08:10:00", 90, vehicle_id="7"), prediction("04 09:00:00", ingested_at=ts("2026-03-05 01:00:00"))]
    refresh_arrivals(scratch_dir, bronze_df(spark, third), DAYS[2])
    want = {("123", "03 11:55"): (2, 120, 4), ("123", "03 23:55"): (2, 30, 4), ("123", "04 09:00"): (1, 120, 4),
            ("7", "03 08:00"): (3, 90, 5)}
    assert stored(spark, scratch_dir) == want

    for rows, day in zip((first, second, third), DAYS):
        refresh_arrivals(scratch_dir, bronze_df(spark, rows), day)
    assert stored(spark, scratch_dir) == want


def test_every_run_equals_a_full_rebuild(spark, scratch_dir):
    """Trains at random times, many of them late by a day or repeated, over three runs."""
    draw = random.Random(11)
    rows = [[], [], []]
    for _ in range(260):
        minute = draw.randrange(3 * 24 * 30) * 2
        at = ts("2026-03-03 00:00:00") + dt.timedelta(minutes=minute)
        row = bronze_row(event_ts=at, vehicle_id=draw.choice(["000", None, "1", "1", "2"]), line_id=draw.choice(["amber", None]),
                         time_to_station=draw.choice([None, 20, 200]), ingested_at=draw.choice([None, at, ts("2026-03-06 00:00:00")]))
        taken = min(2, minute // 1440 + draw.choice([0, 0, 1]))
        rows[taken].append(row)
        rows[draw.randrange(taken, 3)].append(row)
    for i, day in enumerate(DAYS):
        refresh_arrivals(scratch_dir, bronze_df(spark, rows[i]), day)
        full = silver_arrivals(bronze_df(spark, sum(rows[:i + 1], [])))
        store = Store(spark, scratch_dir)
        assert same(store.read("arrivals", ARRIVALS), full)
        windows = window_reliability(full)
        assert same(store.read("windows", windows.schema), windows)


def test_a_failed_write_leaves_the_table_readable(spark, scratch_dir):
    numbers = lambda *values: spark.createDataFrame([(v,) for v in values], "n int")
    read = lambda: sorted(r.n for r in Store(spark, scratch_dir).read("numbers", numbers().schema).collect())
    assert read() == []
    before = replace_table(spark, scratch_dir, "numbers", numbers(1, 2))
    with pytest.raises(Exception, match="broken"):
        replace_table(spark, scratch_dir, "numbers", numbers(3).select(F.raise_error(F.lit("broken")).cast("int").alias("n")))
    assert read() == [1, 2]
    replace_table(spark, scratch_dir, "numbers", numbers(3))
    assert read() == [3] and before.count() == 2
    replace_table(spark, scratch_dir, "numbers", numbers())
    assert read() == []


def test_ranks_cover_orders_below_the_threshold(spark, scratch_dir):
    orders = [(1, 10, 250_000.0), (2, 10, 400_000.0), (3, None, 300_000.0), (4, 99, 300_000.0), (5, 10, None)]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_totalprice double").write.parquet(
        f"{scratch_dir}/orders.parquet")
    spark.createDataFrame([(10, "BUILDING")], "c_custkey long, c_mktsegment string").write.parquet(
        f"{scratch_dir}/customer.parquet")
    row = lambda r: (r.o_orderkey, r.desk, r.amount, r.rn)
    top = [(2, "BUILDING", 400_000.0, 1), (3, None, 300_000.0, 2), (4, None, 300_000.0, 3)]
    assert sorted(map(row, enrich_and_rank(spark, scratch_dir).collect()), key=lambda r: r[3]) == top
    every = enrich_and_rank(spark, scratch_dir, threshold=0.0).collect()
    assert sorted(map(row, every), key=lambda r: r[3]) == [*top, (1, "BUILDING", 250_000.0, 4)]

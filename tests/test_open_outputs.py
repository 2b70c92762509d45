"""Jobs whose output has no single right answer, checked by bounds, round trips and brute force."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.operators import status
from headway.plans import ingest, payloads, warehouse
from tests.conftest import data_root
from tests.rows import naive, ts


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.01")


def test_approximate_skew_percentiles_are_within_the_rank_bound(spark, small):
    approx = ingest.skew_summary_approx(spark, small).first()
    exact = ingest.skew_summary(spark, small).first()
    assert (approx.n, approx.min_s, approx.max_s) == (exact.n, exact.min_s, exact.max_s)
    assert approx.avg_s == pytest.approx(exact.avg_s)
    values = sorted(r[0] for r in ingest._timing_rows(spark, small)
                    .filter((F.col("event_type") == "arrival") & F.col("event_ts").isNotNull()
                            & F.col("ingested_at").isNotNull())
                    .select(((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / 1e6)).collect())
    n = len(values)
    for p, got in ((0.5, approx.p50_s), (0.99, approx.p99_s)):
        target = p * (n - 1)
        ranks = [i for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_published_messages_parse_back_to_their_rows(spark, small):
    msgs = payloads.publish_feed_messages(spark, small)
    arrivals = payloads.normalize_arrival_payloads(spark, small)
    statuses = payloads.first_seen_line_status(spark, small)
    disruptions = payloads.first_seen_disruptions(spark, small)
    for topic, rows, schema in (("transit.arrivals", arrivals, schemas.ARRIVAL_MESSAGE),
                                ("transit.line-status", statuses, schemas.LINE_STATUS_MESSAGE),
                                ("transit.disruptions", disruptions, schemas.DISRUPTION_MESSAGE)):
        back = (msgs.filter(F.col("topic") == topic)
                .select(F.from_json(F.decode("value", "UTF-8"), schema).alias("m")).select("m.*"))
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
        keys = msgs.filter(F.col("topic") == topic).select(F.decode("key", "UTF-8").alias("k"))
        assert keys.exceptAll(rows.select(F.col("line_id").alias("k"))).count() == 0


def test_rejects_and_accepted_rows_cover_every_record(spark, small):
    import json
    from collections import Counter

    responses = spark.read.parquet(os.path.join(small, "api_responses.parquet")).collect()
    rejects = Counter(r.response_id for r in payloads.payload_rejects(spark, small).collect())
    accepted = Counter()
    for job in (payloads._arrivals, payloads._statuses, payloads._disruptions):
        ok, _ = job(spark, small)
        accepted.update(r.response_id for r in ok.select("response_id").collect())
    for r in responses:
        body = json.loads(r.body)
        if r.feed == "line_status":
            # Records are line elements, and the status entries of complete elements.
            expected = sum(1 for e in body if not ("id" in e and "lineStatuses" in e))
            expected += sum(len(e["lineStatuses"] or []) for e in body if "id" in e and "lineStatuses" in e)
        else:
            expected = len(body)
        assert accepted[r.response_id] + rejects[r.response_id] == expected, r.response_id


def test_raw_load_holds_every_bronze_row_as_an_object(spark, small):
    raw = warehouse.raw_load(spark, small)
    bronze = spark.read.parquet(os.path.join(small, "bronze_arrivals.parquet"))
    assert raw.count() == bronze.count()
    typed = raw.select(*[F.try_variant_get("raw", f"$.{c}", dt_.simpleString()).alias(c)
                         for c, dt_ in ((f.name, f.dataType) for f in schemas.ARRIVAL_MESSAGE.fields)])
    assert typed.exceptAll(bronze.select(*schemas.MESSAGE_COLUMNS)).count() == 0
    assert raw.select("source_file").distinct().count() == 1


def test_sampled_raw_rows_are_extractions_of_real_rows(spark, small):
    sample = warehouse.sample_raw(spark, small, n=7)
    assert sample.count() == 7
    staged = warehouse.stage_arrivals(spark, small).select("line_id", "event_ts", "time_to_station", "loaded_at")
    assert sample.exceptAll(staged).count() == 0


def test_disruption_lead_time_matches_a_brute_force_search(spark):
    day = "2026-03-02"
    windows = spark.createDataFrame(
        [(ts(f"{day} {h}"), "amber", "N", n, c) for h, n, c in
         [("10:00:00", 4, 4), ("10:05:00", 4, 1), ("11:00:00", 2, 2), ("23:55:00", 2, 0)]]
        + [(ts("2026-03-03 00:10:00"), "amber", "N", 2, 0), (ts(f"{day} 10:05:00"), "birch", "N", 1, 0)],
        "window_start timestamp, line_id string, naptan_id string, n_total long, n_completed long")
    disruptions = spark.createDataFrame(
        [("amber", "RealTime", ts(f"{day} 09:58:00"), ts(f"{day} 10:00:00")),
         ("amber", "RealTime", ts(f"{day} 23:50:00"), ts(f"{day} 23:50:00")),
         ("amber", "Info", ts(f"{day} 10:06:00"), ts(f"{day} 10:06:00")),
         ("cobalt", "Info", ts(f"{day} 10:00:00"), ts(f"{day} 10:00:00"))],
        "line_id string, category string, event_ts timestamp, ingested_at timestamp")
    got = {(r.line_id, naive(r.announced_at)): r.lead_time_s
           for r in status.disruption_lead_time(disruptions, windows).collect()}
    drops = [(r.line_id, naive(r.window_start)) for r in windows.collect() if 100 * r.n_completed / r.n_total < 50]
    want = {}
    for r in disruptions.collect():
        later = [t for line, t in drops if line == r.line_id and t >= naive(r.event_ts)]
        want[(r.line_id, naive(r.event_ts))] = (min(later) - naive(r.event_ts)).total_seconds() if later else None
    assert got == want

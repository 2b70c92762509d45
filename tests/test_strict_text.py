"""Times need a date and a time, and rejected messages come back unchanged."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from headway import schemas
from headway.functions.times import floor_bucket, iso_to_ts
from headway.operators import ingest
from headway.sources.tables import read_quarantine


def test_only_full_iso_times_are_instants(spark):
    good = {"2026-03-02T10:00:00Z": 0, "2026-03-02T10:00:00.1234567Z": 123456, "2026-03-02 10:00": 0,
            "2026-03-02T12:00:00+02:00": 0}
    bad = ["10:00", "1772445600", "2026-03-02", "2026", "", "soon", None, "2026-13-02T10:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", iso_to_ts("t").cast("string").alias("at"))
    got = {r.t: r["at"] for r in rows.collect()}
    assert all(got[t].startswith("2026-03-02 10:00:00") for t in good) and got["2026-03-02T10:00:00.1234567Z"].endswith(".123456")
    assert all(got[t] is None for t in bad)


def test_rejected_messages_round_trip(spark, scratch_dir):
    # Made-up broken messages.
    texts = [None, "", "two\nlines", "\r\n", "back\\slash \\n not a break \\\\n", "\\N", '{"event_type": "arrival", "event_ts": 1772445600}',
             '{"event_type": "arrival", "event_ts": "10:00"}']
    messages = spark.createDataFrame([(t,) for t in texts], "value string").select(F.col("value").cast("binary"))
    good, bad = ingest.to_bronze(messages, schemas.ARRIVAL_MESSAGE)
    assert good.count() == 0
    path = os.path.join(scratch_dir, "quarantine")
    ingest.quarantine_text(bad).write.text(path)
    got = [r.value_str for r in read_quarantine(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(texts, key=repr)


def test_buckets_before_and_after_the_epoch_are_equally_wide(spark):
    moments = [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m) for m in (-11, -9, 9, 11)]
    rows = spark.createDataFrame([(m,) for m in moments], "t timestamp").select(floor_bucket("t", 600).alias("b"))
    assert [r.b for r in rows.collect()] == [-2, -1, 0, 1]

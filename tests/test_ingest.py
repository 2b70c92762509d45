"""Landing: message parsing, the quarantine split, streamed and batch bronze, compaction."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from headway import schemas
from headway.operators.compaction import compact
from headway.operators.ingest import parse_messages, split_quarantine, to_bronze
from headway.plans.ingest import compact_table
from tests.rows import UTC, naive


def message(value: str | None, offset: int, topic: str = "transit.arrivals"):
    return (b"amber", None if value is None else value.encode("utf-8"), topic, 0, offset,
            dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC), 0)


def good_arrival(**over) -> str:
    body = {"schema_version": 1, "event_type": "arrival", "ingested_at": "2026-03-02T06:00:01.1234567Z",
            "event_ts": "2026-03-02T05:59:59.9495169Z", "line_id": "amber", "time_to_station": 99,
            "id": "-1", "vehicle_id": "007", "naptan_id": "NPX40001"}
    body.update(over)
    return json.dumps(body)


def test_parse_rules(spark):
    # Made-up messages covering each parse outcome.
    values = [good_arrival(), "", "{not json", json.dumps({"msg": "connectivity check"}),
              good_arrival(event_ts="yesterday"), good_arrival(time_to_station="ninety"),
              good_arrival(unknown_key=[1, 2]), good_arrival(ingested_at=None), None]
    df = spark.createDataFrame([message(v, i) for i, v in enumerate(values)], schemas.MESSAGE_RECORD)
    good, bad = to_bronze(df, schemas.ARRIVAL_MESSAGE)
    rows = good.orderBy("time_to_station").collect()
    assert len(rows) == 4 and bad.count() == 5
    assert good.count() + bad.count() == len(values)
    first = [r for r in rows if r.time_to_station == 99][0]
    assert naive(first.event_ts) == dt.datetime(2026, 3, 2, 5, 59, 59, 949516)  # cut, not rounded
    assert first.vehicle_id == "007" and first.hour == 6 and str(first.date) == "2026-03-02"
    assert any(r.time_to_station is None for r in rows)  # a mistyped countdown is accepted as null
    assert any(r.ingested_at is None and r.date is None and r.hour is None for r in rows)
    assert sorted(r.value_str or "" for r in bad.collect()) == sorted(
        ["", "", "{not json", json.dumps({"msg": "connectivity check"}), good_arrival(event_ts="yesterday")])


def test_text_is_kept_as_given(spark):
    v = good_arrival(platform_name="Northbound - Platform 1 ", station_name="  São Mews ")
    df = spark.createDataFrame([message(v, 0)], schemas.MESSAGE_RECORD)
    good, _ = split_quarantine(parse_messages(df, schemas.ARRIVAL_MESSAGE), schemas.ARRIVAL_MESSAGE)
    r = good.first()
    assert r.platform_name == "Northbound - Platform 1 " and r.station_name == "  São Mews "


def _write_messages(spark, folder, values, start=0):
    df = spark.createDataFrame([message(v, start + i) for i, v in enumerate(values)], schemas.MESSAGE_RECORD)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_compaction_keeps_rows_and_writes_fewer_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "bronze")
    df = spark.range(400).select(
        F.lit(1).alias("schema_version"), F.lit("arrival").alias("event_type"),
        F.timestamp_seconds(F.lit(1772431200) + F.col("id") * 30).alias("event_ts"),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(
            F.timestamp_seconds(F.lit(1772431201) + F.col("id") * 30)).alias("ingested_at"))
    for f in schemas.ARRIVAL_PAYLOAD:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df = df.withColumn("date", F.to_date("ingested_at")).withColumn("hour", F.hour("ingested_at"))
    df = df.select(*schemas.BRONZE_COLUMNS)
    df.unionByName(df.limit(3)).repartition(20).write.partitionBy("date", "hour").parquet(src)
    source = spark.read.schema(schemas.BRONZE_ARRIVALS).parquet(src)
    dest = os.path.join(scratch_dir, "compacted")
    out = compact_table(source, dest, rows_per_file=60)
    assert out.count() == 403
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
    for part in glob.glob(os.path.join(src, "date=*", "hour=*")):
        rel = os.path.relpath(part, src)
        before = len(glob.glob(os.path.join(part, "*.parquet")))
        after = len(glob.glob(os.path.join(dest, rel, "*.parquet")))
        assert 0 < after < before or after == before == 1
    assert os.path.isdir(os.path.join(dest, "date=__HIVE_DEFAULT_PARTITION__"))


def test_compaction_spreads_a_large_partition_over_several_files(spark, scratch_dir):
    df = spark.range(1000).select(F.lit("2026-03-02").cast("date").alias("date"),
                                  F.lit(6).alias("hour"), F.col("id"))
    dest = os.path.join(scratch_dir, "big")
    compact(df, dest, ("date", "hour"), rows_per_file=100)
    files = glob.glob(os.path.join(dest, "date=2026-03-02", "hour=6", "*.parquet"))
    assert 5 <= len(files) <= 10
    assert spark.read.parquet(dest).count() == 1000

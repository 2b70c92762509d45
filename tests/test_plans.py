"""Physical plans: no Python in the hot path, pushed filters, bounded shuffles."""

from __future__ import annotations

import os

import pytest

from headway.operators.arrivals import silver_arrivals
from headway.plans import arrivals, ingest, payloads, profiles, warehouse
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [
    arrivals.window_reliability, arrivals.gap_sensitivity, arrivals.line_reliability_ranking,
    ingest.skew_summary, ingest.event_type_counts, payloads.publish_counts, payloads.payload_rejects,
    warehouse.quality_report, warehouse.reconcile_counts, warehouse.load_latency_by_hour,
    profiles.collection_runs, profiles.arrivals_with_line_status, profiles.prediction_gap_distribution,
    profiles.line_status_periods, profiles.enrich_and_rank,
])
def test_jobs_run_without_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_silver_plan_shuffles_three_times_and_prunes_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    bronze = spark.read.parquet(os.path.join(small, "bronze_arrivals.parquet"))
    plan = _plan(silver_arrivals(bronze))
    # Dedupe on the prediction key, the partial fold into gap buckets, the ordering of buckets per train.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(vehicle_id), IsNotNull(event_type), Not(EqualTo(vehicle_id,000))" in plan
    assert "current_location" not in plan

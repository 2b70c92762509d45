"""Property checks of the bucketed session builder against a plain sequential version."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from headway.operators.arrivals import build_arrivals
from tests.rows import naive, ts

BASE = ts("2026-03-02 00:00:00")
# Gaps in microseconds, crowded around the 10-minute session gap.
GAPS = st.one_of(
    st.sampled_from([0, 1, 599_999_999, 600_000_000, 600_000_001, 1_200_000_000]),
    st.integers(min_value=1, max_value=3_600_000_000),
)


def _sequential(times):
    out, start, last, n = [], times[0], times[0], 1
    for t in times[1:]:
        if (t - last) > dt.timedelta(seconds=600):
            out.append((start, last, n))
            start, n = t, 0
        last, n = t, n + 1
    out.append((start, last, n))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gaps=st.lists(GAPS, min_size=1, max_size=40), offset=st.integers(0, 599_999_999))
def test_bucketed_sessions_equal_sequential_sessions(spark, gaps, offset):
    times, t = [], BASE + dt.timedelta(microseconds=offset)
    for g in gaps:
        t = t + dt.timedelta(microseconds=g)
        times.append(t)
    times = sorted(set(times))
    rows = [("amber", "007", "N", t, None, 60) for t in times]
    df = spark.createDataFrame(rows, "line_id string, vehicle_id string, naptan_id string, event_ts timestamp, "
                                     "expected_arrival_ts timestamp, time_to_station int")
    got = sorted((naive(r.session_start), naive(r.last_event_seen), r.n_predictions)
                 for r in build_arrivals(df).collect())
    assert got == _sequential([naive(t) for t in times])

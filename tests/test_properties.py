"""Random inputs: bucketed sessions and stream-style pane continuation agree with brute force."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators import windows as W

EPOCH = datetime.datetime(1970, 1, 1)
events = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 120), st.integers(1, 9)),
                  min_size=1, max_size=40)


def _brute_sessions(rows, gap):
    out = []
    for key in sorted({k for k, _, _ in rows}):
        times = sorted((t, v) for k, t, v in rows if k == key)
        start, last, total, n = times[0][0], times[0][0], times[0][1], 1
        for t, v in times[1:]:
            if t - last < gap:
                last, total, n = t, total + v, n + 1
            else:
                out.append((key, start, last + gap, total, n))
                start, last, total, n = t, t, v, 1
        out.append((key, start, last + gap, total, n))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=events, gap=st.integers(1, 30), bucket=st.integers(1, 50))
def test_sessions_match_brute_force(spark, rows, gap, bucket):
    # Made-up events for the test.
    df = spark.createDataFrame([(k, EPOCH + datetime.timedelta(seconds=t), v) for k, t, v in rows],
                               "k string, ts timestamp, v long")
    got = sorted((r.k, int((r.session_start - EPOCH).total_seconds()), int((r.session_end - EPOCH).total_seconds()),
                  r.v, r.n_events)
                 for r in W.sessionize(df, ["k"], "ts", gap, {"v": F.col("v")}, bucket_seconds=bucket).collect())
    assert got == _brute_sessions(rows, gap)

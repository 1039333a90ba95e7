"""Windows, sessions and count panes: worked examples and brute-force agreement at any bucket width."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from eventflow.operators import windows as W

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def _ts(seconds):
    return EPOCH + datetime.timedelta(seconds=seconds)


def _secs(ts):
    return (ts - EPOCH.replace(tzinfo=None)).total_seconds() if ts.tzinfo is None else (ts - EPOCH).total_seconds()


def test_tumbling_boundaries(spark):
    df = spark.createDataFrame([("S", _ts(19), 1), ("S", _ts(20), 2)], "k string, ts timestamp, v long")
    got = sorted((_secs(r.window_start), r.v) for r in W.tumbling_window_sum(df, ["k"], "ts", 20,
                                                                              {"v": F.col("v")}).collect())
    assert got == [(0, 1), (20, 2)]


def test_sliding_three_windows(spark):
    df = spark.createDataFrame([("S", _ts(1553578221), 5)], "k string, ts timestamp, v long")
    got = sorted(_secs(r.window_start) for r in W.sliding_window_sum(df, ["k"], "ts", 30, 10,
                                                                      {"v": F.col("v")}).collect())
    assert got == [1553578200, 1553578210, 1553578220]


@pytest.mark.parametrize("bucket", [1, 7, 300])
def test_session_example(spark, bucket):
    df = spark.createDataFrame([("c", _ts(s), 1) for s in (0, 24, 49, 80)], "k string, ts timestamp, v long")
    got = sorted((_secs(r.session_start), _secs(r.session_end), r.n_events)
                 for r in W.sessionize(df, ["k"], "ts", 25, {"v": F.col("v")}, bucket_seconds=bucket).collect())
    assert got == [(0, 49, 2), (49, 74, 1), (80, 105, 1)]


def _brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        start, last, total, n = items[0][0], items[0][0], items[0][1], 1
        for t, v in items[1:]:
            if t - last < gap:
                last, total, n = t, total + v, n + 1
            else:
                out.append((k, start, last + gap, total, n))
                start, last, total, n = t, t, v, 1
        out.append((k, start, last + gap, total, n))
    return sorted(out)


@pytest.mark.parametrize("bucket", [1, 3, 10, 1000])
def test_sessions_equal_brute_force(spark, bucket):
    rng = random.Random(bucket)
    # Made-up events: a hot key with dense activity, sparse keys, exact-gap and repeated times.
    rows = [("hot", rng.randint(0, 400), rng.randint(1, 9)) for _ in range(600)]
    rows += [(f"k{i}", rng.choice([0, 5, 10, 15, 40, 41, 90]), 1) for i in range(5) for _ in range(6)]
    df = spark.createDataFrame([(k, _ts(t), v) for k, t, v in rows], "k string, ts timestamp, v long")
    got = sorted((r.k, _secs(r.session_start), _secs(r.session_end), r.v, r.n_events)
                 for r in W.sessionize(df, ["k"], "ts", 5, {"v": F.col("v")}, bucket_seconds=bucket).collect())
    assert got == _brute_sessions(rows, 5)


def _brute_numbering(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    pos, out, last_key = 0, {}, None
    for k, t, i, v in ordered:
        pos = pos + 1 if k == last_key else 1
        last_key = k
        out[i] = pos
    return out


@pytest.mark.parametrize("bucket", [1, 13, 10_000])
def test_numbering_equals_row_number(spark, bucket):
    rng = random.Random(bucket)
    # Made-up rows: repeated timestamps broken by the id, one key much larger than the others.
    rows = [(rng.choice(["a", "a", "a", "b", "c"]), rng.randint(0, 100), i, rng.randint(1, 10)) for i in range(500)]
    df = spark.createDataFrame([(k, _ts(t), i, v) for k, t, i, v in rows], "k string, ts timestamp, id long, v long")
    got = {r.id: (r.pos, r.total) for r in W.number_in_order(df, ["k"], "ts", "id", {"total": F.col("v")},
                                                             bucket_seconds=bucket).collect()}
    want = _brute_numbering(rows)
    assert {i: p for i, (p, _) in got.items()} == want
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    running, last_key = 0, None
    for k, t, i, v in ordered:
        running = running + v if k == last_key else v
        last_key = k
        assert got[i][1] == running


def test_discarding_and_accumulating_panes(spark):
    df = spark.createDataFrame([("c", _ts(i), i, i) for i in range(1, 13)], "k string, ts timestamp, id long, v long")
    got = [(r.pane_index, r.v) for r in W.count_panes_discarding(df, ["k"], "ts", "id", 5, {"v": F.col("v")},
                                                                 bucket_seconds=2).orderBy("pane_index").collect()]
    assert got == [(1, 15), (2, 40)]
    events = spark.createDataFrame([("p", _ts(i), i) for i in range(25)], "k string, ts timestamp, id long")
    got = [(r.pane_index, r.score, _secs(r.closed_at)) for r in W.count_panes_accumulating(
        events, ["k"], "ts", "id", 10, {"score": F.lit(1).cast("long")}, bucket_seconds=3).orderBy("pane_index").collect()]
    assert got == [(1, 10, 9), (2, 20, 19)]

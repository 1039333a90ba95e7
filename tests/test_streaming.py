"""Streaming jobs equal their table forms, survive a restart, and count panes carry across batches."""

from __future__ import annotations

import datetime
import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same
from eventflow.plans import games
from eventflow.plans import retail as R
from eventflow.sources.tables import MESSAGES
from eventflow.streaming import ingest, panes, relay, sessions, triggers, windows
from eventflow.streaming.common import run_to_end

T0 = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)


def test_panes_continue_from_state():
    # Values 1..12 of one key, made up for the test, split over two batches at an awkward point.
    values = np.arange(1, 13)
    closing, totals, state = panes.advance_count_panes((0, 0, 0), values[:7], 5, accumulate=False)
    assert (closing.tolist(), totals.tolist(), state) == ([4], [15], (1, 2, 13))
    closing, totals, state = panes.advance_count_panes(state, values[7:], 5, accumulate=False)
    assert (closing.tolist(), totals.tolist(), state) == ([2], [40], (2, 2, 23))
    closing, totals, state = panes.advance_count_panes((0, 0, 0), np.ones(12, int), 10, accumulate=True)
    assert (closing.tolist(), totals.tolist(), state) == ([9], [10], (1, 2, 12))


@given(st.lists(st.lists(st.integers(-50, 50), max_size=9), max_size=6), st.integers(1, 6), st.booleans())
def test_panes_are_the_same_however_rows_are_cut(batches, n, accumulate):
    values = [v for batch in batches for v in batch]
    ends = range(n, len(values) + 1, n)
    want = [sum(values[0 if accumulate else end - n:end]) for end in ends]
    got, state = [], (0, 0, 0)
    for batch in batches:
        _, totals, state = panes.advance_count_panes(state, np.array(batch, np.int64), n, accumulate)
        got += totals.tolist()
    assert got == want and state[:2] == (len(want), len(values) % n)


def _sales_files(spark, folder, batches):
    # Made-up sale messages for the test, one file per batch, in arrival order; id 3 is delivered twice.
    for batch in batches:
        rows = []
        for mid, second, payload in batch:
            rows.append((mid, T0 + datetime.timedelta(seconds=second), payload))
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _sale(cat, pieces, second, city="Mumbai"):
    return f"STR_1,{city},PR_1,{cat},{pieces},10,20,{1740787200 + second}\r\n".encode()


BATCHES = [
    [(1, 0, _sale("Toys", 1, 0)), (2, 1, _sale("Toys", 2, 1)), (3, 2, _sale("Toys", 3, 2)),
     (4, 3, b"broken")],
    [(3, 2, _sale("Toys", 3, 2)), (5, 4, _sale("Toys", 4, 4)), (6, 40, _sale("Toys", 5, 40)),
     (7, 41, _sale("Toys", 6, 41, "Pune"))],
    [(8, 70, _sale("Toys", 7, 70)), (9, 71, _sale("Toys", 8, 71)), (10, 72, _sale("Games", 9, 72))],
]


def _run_in_two_parts(spark, tmp_path, start):
    source = str(tmp_path / "source")
    checkpoint = str(tmp_path / "checkpoint")
    for part in (BATCHES[:2], BATCHES[2:]):
        _sales_files(spark, source, part)
        started = start(source, checkpoint)
        for query in started if isinstance(started, list) else [started]:
            run_to_end(query)
    return source, checkpoint


def _batch(spark, source):
    return spark.read.schema(MESSAGES).parquet(source)


def test_ingest_stream_equals_table(spark, tmp_path):
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    source, _ = _run_in_two_parts(spark, tmp_path,
                                  lambda s, c: ingest.start_sales_ingest(spark, s, table, quarantine, c))
    got = sorted(tuple(r) for r in ingest.ingested_sales(spark, table, quarantine).collect())
    want = sorted(tuple(r) for r in R.sales_parse_validate(_batch(spark, source)).collect())
    assert got == want and len(got) == 10


def test_repeated_ingest_batch_leaves_no_doubled_rows(spark, tmp_path):
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    source, checkpoint = _run_in_two_parts(spark, tmp_path,
                                           lambda s, c: ingest.start_sales_ingest(spark, s, table, quarantine, c))
    for side in "valid", "invalid":  # as if the job had died after writing its last batch, before noting that down
        commits = tmp_path / "checkpoint" / side / "commits"
        last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        last.unlink()
        (commits / f".{last.name}.crc").unlink(missing_ok=True)
    for query in ingest.start_sales_ingest(spark, source, table, quarantine, checkpoint):
        run_to_end(query)
    assert spark.read.parquet(table).count() == 9 and spark.read.parquet(quarantine).count() == 1


def test_session_stream_drains_at_end(spark, tmp_path):
    sink = str(tmp_path / "sink")
    source, checkpoint = _run_in_two_parts(
        spark, tmp_path, lambda s, c: sessions.start_category_units_session(spark, s, sink, c))
    sessions.drain_category_units_session(spark, sink, checkpoint)
    got = sorted(tuple(r) for r in sessions.category_sessions(spark, sink).collect())
    want = sorted(tuple(r) for r in R.category_units_session(_batch(spark, source)).collect())
    assert got == want


def test_any_message_moves_the_session_clock(spark, tmp_path):
    # Made-up sales: the last one is of a city that is not reported, a full gap past the session's end at 26 s.
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    for batch, closed in (([(1, 0, _sale("Toys", 1, 0)), (2, 1, _sale("Toys", 2, 1))], []),
                          ([(3, 50, _sale("Toys", 3, 50, "Pune"))], []),
                          ([(4, 51, _sale("Toys", 3, 51, "Pune")), (5, 52, _sale("Games", 4, 52))], [3]),
                          ([(6, 200, _sale("Toys", 3, 200, "Pune"))], [3, 4])):
        _sales_files(spark, source, [batch])
        run_to_end(sessions.start_category_units_session(spark, source, sink, checkpoint))
        assert sorted(r.pieces for r in sessions.category_sessions(spark, sink).collect()) == closed
    sessions.drain_category_units_session(spark, sink, checkpoint)  # nothing is open: the written session stays
    assert sessions.category_sessions(spark, sink).count() == 2


def test_sliding_stream_drains_at_end(spark, tmp_path):
    sink = str(tmp_path / "sink")
    source, checkpoint = _run_in_two_parts(
        spark, tmp_path, lambda s, c: windows.start_store_profit_sliding(spark, s, sink, c))
    windows.drain_store_profit_sliding(spark, sink, checkpoint)
    got = sorted(tuple(r) for r in windows.store_profit_sliding_windows(spark, sink).collect())
    want = sorted(tuple(r) for r in R.store_profit_sliding(_batch(spark, source)).collect())
    assert got == want


def test_every_n_stream_carries_partial_runs(spark, tmp_path):
    sink = str(tmp_path / "sink")
    source, _ = _run_in_two_parts(spark, tmp_path,
                                  lambda s, c: panes.start_category_units_every_n(spark, s, sink, c, n=2))
    got = sorted(tuple(r) for r in panes.category_panes(spark, sink).collect())
    want = sorted(tuple(r) for r in R.category_units_every_n(_batch(spark, source), n=2).collect())
    assert got == want and len(got) == 3


def test_relay_forwards_bytes_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    source, _ = _run_in_two_parts(spark, tmp_path, lambda s, c: relay.start_relay(spark, s, sink, c))
    got = sorted((r.message_id, bytes(r.payload)) for r in relay.relayed(spark, sink).collect())
    assert len(got) == 10 and (4, b"broken") in got


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_tumbling_stream_on_table(spark, tmp_path, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    source = str(tmp_path / "source")
    spark.read.schema(MESSAGES).parquet(f"{base}/store_sale_messages.parquet").write.parquet(source)
    sink = str(tmp_path / "sink")
    run_to_end(windows.start_store_profit_tumbling(spark, source, sink, str(tmp_path / "ck"),
                                                   max_files_per_trigger=None))
    assert_same(windows.store_profit_windows(spark, sink), R.STORE_PROFIT_TUMBLING_SQL, base)


def test_tumbling_job_quarantines_invalid_messages(spark, tmp_path):
    sink, quarantine = str(tmp_path / "sink"), str(tmp_path / "quarantine")
    source, _ = _run_in_two_parts(
        spark, tmp_path, lambda s, c: windows.start_store_profit_tumbling_job(spark, s, sink, quarantine, c))
    got = sorted(tuple(r) for r in windows.store_profit_windows(spark, sink).collect())
    want = sorted(tuple(r) for r in R.store_profit_tumbling(_batch(spark, source)).collect())
    assert got == want
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.message_id, bytes(r.payload)) for r in bad] == [(4, b"broken")]


def test_replayed_batch_does_not_repeat_panes(spark, tmp_path):
    sink = str(tmp_path / "sink")
    start = lambda s, c: panes.start_category_units_every_n(spark, s, sink, c, n=2)
    source, checkpoint = _run_in_two_parts(spark, tmp_path, start)
    before = sorted(tuple(r) for r in panes.category_panes(spark, sink).collect())
    commits = tmp_path / "checkpoint" / "commits"  # as if the job had died before noting its last batch down
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    run_to_end(start(source, checkpoint))
    assert sorted(tuple(r) for r in panes.category_panes(spark, sink).collect()) == before and len(before) == 3


def test_game_scores_go_to_two_sinks(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source, players, teams, checkpoint = (str(tmp_path / name) for name in ("source", "players", "teams", "checkpoint"))
    messages = spark.read.schema(MESSAGES).parquet(f"{base}/battle_messages.parquet")
    middle = messages.agg(F.expr("percentile_approx(unix_micros(publish_ts), 0.5)")).first()[0]
    for half in "unix_micros(publish_ts) <= {}", "unix_micros(publish_ts) > {}":
        messages.where(half.format(middle)).write.mode("append").parquet(source)
        run_to_end(panes.start_game_scores(spark, source, players, teams, checkpoint))
    assert_same(panes.game_score_panes(spark, players, teams), games.GAME_SCORES_SQL, base)


def _pane_inputs(panes_of_rows):
    """Names of the columns that the step in Python receives."""
    plan = panes_of_rows._jdf.queryExecution().analyzed().toString()
    return [column.split("#")[0].strip() for column in re.search(r"WithState run\((.*?)\)", plan)[1].split(",")]


def test_counting_rows_passes_only_keys_and_arrivals_to_python(spark, tmp_path):
    rows = spark.readStream.schema(MESSAGES).parquet(str(tmp_path)).withColumn("k", F.lit("a"))
    assert _pane_inputs(panes.count_panes(rows, ["k"], 2)) == ["k", "arrived"]
    assert _pane_inputs(panes.count_panes(rows, ["k"], 2, value=F.length("payload"))) == ["k", "arrived", "message_id", "value"]


@pytest.mark.parametrize("summed", [False, True])
def test_panes_of_missing_keys_and_of_rows_that_arrive_together(spark, tmp_path, summed):
    # Made-up rows, a file and batch for each list: some have no key or an empty one, and most arrive in the same second.
    batches = [[("a", 0, 3, 1), ("a", 0, 1, 10), ("a", 0, 2, 100), (None, 5, 4, 7)], [(None, 6, 5, 8), ("", 6, 6, 9), ("a", 9, 7, 1000)]]
    schema, source = "k string, publish_ts timestamp, message_id long, v long", str(tmp_path / "source")
    for batch in batches:
        rows = [(k, T0 + datetime.timedelta(seconds=second), i, v) for k, second, i, v in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        found = panes.count_panes(stream, ["k"], 2, accumulate=not summed, value=F.col("v") if summed else None)
        run_to_end(found.writeStream.format("parquet").option("path", str(tmp_path / "sink"))
                   .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    got = {(r.k, r.pane_index): (r.total, int((r.closed_at.astimezone(datetime.timezone.utc) - T0).total_seconds()))
           for r in spark.read.parquet(str(tmp_path / "sink")).collect()}
    assert got == {("a", 1): (110 if summed else 2, 0), ("a", 2): (1001 if summed else 4, 9), (None, 1): (15 if summed else 2, 6)}


def test_sessions_continue_across_batches(spark, tmp_path):
    # Made-up sales, a file and batch for each list; sales exactly one gap (25 s) apart start a new session.
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    seconds = iter([[0, 10], [34, 59], [84, 200]])
    for batch, closed in zip(seconds, ([], [], [(0, 59, 3), (59, 84, 1), (84, 109, 1)])):
        _sales_files(spark, source, [[(s, s, _sale("Toys", 1, s)) for s in batch]])
        run_to_end(sessions.start_category_units_session(spark, source, sink, checkpoint))
        assert _spans(spark, sink) == closed
    sessions.drain_category_units_session(spark, sink, checkpoint)
    assert _spans(spark, sink) == [*closed, (200, 225, 1)]


def _spans(spark, sink):
    second = lambda t: int((t - T0.replace(tzinfo=None)).total_seconds())
    return sorted((second(r.session_start), second(r.session_end), r.n_sales)
                  for r in sessions.category_sessions(spark, sink).collect())


def test_early_on_time_and_late_panes(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))

    def step(*sales):
        """New panes of the first window after a run over made-up sales of (event second, arrival, pieces)."""
        before = set(found())
        _sales_files(spark, source, [[(arrived, arrived, _sale("Toys", pieces, second)) for second, arrived, pieces in sales]])
        run_to_end(triggers.start_store_profit_panes(spark, source, sink, checkpoint, late_rows=2))
        return sorted(set(found()) - before)

    def found():
        return [(r.pane_index, r.timing, r.profit) for r in triggers.profit_panes(spark, sink).collect()
                if r.window_start == T0.replace(tzinfo=None)]

    profit = lambda pieces: R.store_profit_tumbling(spark.createDataFrame(
        [(1, T0, _sale("Toys", pieces, 0))], MESSAGES)).first().profit
    assert step((1, 1, 10), (2, 2, 5)) == []
    assert step((8, 8, 1)) == [(1, "EARLY", profit(16))]  # 7 s after the first pending sale
    assert step((21, 21, 2)) == [(2, "ON_TIME", 0)]       # the watermark passes the window's end at 20 s
    assert step((9, 22, 3)) == []                         # one late sale of two
    assert step((10, 23, 4), (40, 40, 7)) == [(3, "LATE", profit(7))]
    assert step((11, 41, 6)) == []
    assert step((3620, 3620, 1)) == [(4, "LATE", profit(6))]  # the allowed lateness has passed
    assert step((12, 3621, 9)) == []                      # too late


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(-9, 9)), max_size=12), st.integers(0, 12), st.integers(1, 15))
def test_early_panes_against_one_sale_at_a_time(steps, cut, wait):
    arrived = np.cumsum([gap for gap, _ in steps], dtype=np.int64)
    profit = np.array([value for _, value in steps], np.int64)
    want, first, total = [], None, 0
    for at, value in zip(arrived.tolist(), profit.tolist()):
        first = at if first is None else first
        total += value
        if at >= first + wait:
            want.append(total)
            first, total = None, 0
    once, state = triggers.early_panes(triggers.Pending(), arrived[:cut], profit[:cut], wait)
    again, state = triggers.early_panes(state, arrived[cut:], profit[cut:], wait)
    assert once + again == want and state.profit == total and state.panes == len(want)


def test_profit_panes_add_up_to_window_totals(spark, tmp_path):
    sink = str(tmp_path / "panes")
    source, checkpoint = _run_in_two_parts(
        spark, tmp_path, lambda s, c: triggers.start_store_profit_panes(spark, s, sink, c))
    triggers.drain_profit_panes(spark, sink, checkpoint)
    got = (triggers.profit_panes(spark, sink).groupBy("store_id", "window_start")
           .agg(F.sum("profit").alias("profit")).collect())
    want = R.store_profit_tumbling(_batch(spark, source)).collect()
    assert sorted((r.store_id, r.window_start, r.profit) for r in got) == sorted(
        (r.store_id, r.window_start, r.profit) for r in want)
    timings = [r.timing for r in triggers.profit_panes(spark, sink).collect()]
    assert set(timings) <= {"EARLY", "ON_TIME", "LATE"}


def test_command_line_runs_and_drains(spark, tmp_path):
    from eventflow.streaming import cli, sessions
    source, checkpoint, sink = str(tmp_path / "source"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _sales_files(spark, source, BATCHES)
    cli.main(["category-sessions", "--source", source, "--checkpoint", checkpoint, "--sink", sink, "--once"])
    cli.main(["category-sessions", "--drain", "--checkpoint", checkpoint, "--sink", sink])
    got = sorted(tuple(r) for r in sessions.category_sessions(spark, sink).collect())
    want = sorted(tuple(r) for r in R.category_units_session(_batch(spark, source)).collect())
    assert got == want
    with pytest.raises(SystemExit):
        cli.main(["category-every-n", "--drain", "--checkpoint", checkpoint, "--sink", sink])

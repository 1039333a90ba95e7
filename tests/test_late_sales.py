"""Sales by their own event time and in delayed panes: same rows for one batch, many batches and a restart."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from eventflow.operators.arrival import with_latest_before
from eventflow.plans import tills
from eventflow.sources.tables import MESSAGES, TILL_MESSAGES
from eventflow.streaming import delayed, on_time
from eventflow.streaming.common import run_to_end

T0 = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return T0 + datetime.timedelta(seconds=seconds)


@pytest.mark.parametrize("bucket_seconds", [1, 7, 1000])
def test_latest_before(spark, bucket_seconds):
    rng = random.Random(1)
    rows = [(i, at(rng.randrange(60)), at(rng.randrange(1000))) for i in range(200)]
    df = spark.createDataFrame(rows, "message_id long, publish_ts timestamp, event_at timestamp").repartition(5)
    found = {r.message_id: r.clock for r in with_latest_before(df, "event_at", "clock", bucket_seconds).select(
        "message_id", F.unix_seconds("clock").alias("clock")).collect()}
    latest = None
    for i, _, event_at in sorted(rows, key=lambda r: (r[1], r[0])):
        assert found[i] == latest
        latest = max(latest or 0, int(event_at.timestamp()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_till_reports_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(tills.store_profit_on_time_query(spark, path), tills.STORE_PROFIT_ON_TIME_SQL, path)
    assert_same(tills.lateness_needed_query(spark, path), tills.LATENESS_NEEDED_SQL, path)


def test_lateness_needed_without_sales(spark):
    rows = tills.lateness_needed(spark.createDataFrame([], TILL_MESSAGES)).collect()
    assert [tuple(r) for r in rows] == [(90, 0, 0), (95, 0, 0), (99, 0, 0), (100, 0, 0)]


def till_message(i, arrived, event, city="Mumbai", pieces="1"):
    """A made-up sale of profit ``i``; ``event`` is the attribute in seconds, None for none."""
    payload = f"STR_1,{city},PR_1,Toys,{pieces},0,{i},0\r\n".encode()
    return i, at(arrived), payload, None if event is None else (str(int(at(event).timestamp() * 1000)), None)


# Made-up messages. With 100 s of lateness the clock at 125 closes the window that ends at 20.
TILL = [till_message(1, 1, 5), till_message(2, 2, 6), till_message(3, 3, 119), till_message(4, 4, 7),
        till_message(5, 5, 125, "Pune"), till_message(6, 6, 8), till_message(7, 7, 20), till_message(8, 8, None),
        till_message(9, 9, 900, pieces="x"), (10, at(10), b"STR_1,Mumbai,PR_1,Toys,1,0,10,0", ("soon", None)),
        till_message(11, 130, 21), till_message(12, 131, 300), till_message(13, 132, 30), till_message(2, 2, 6)]


@pytest.mark.parametrize("cuts", [[14], [4, 6, 14]])
def test_on_time_stream(spark, tmp_path, cuts):
    clocked, windows, late, bad, state = (str(tmp_path / name) for name in ("clocked", "windows", "late", "bad", "state"))
    begin = 0
    for cut in cuts:
        spark.createDataFrame(TILL[begin:cut], TILL_MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        begin = cut
        run_to_end(on_time.start_clock(spark, str(tmp_path / "in"), clocked, f"{state}/clock"))
        if cut == cuts[-1]:
            on_time.end_input(spark, clocked)
        for query in on_time.start_tables(spark, clocked, windows, late, bad, state, lateness_seconds=100):
            run_to_end(query)
    found = on_time.profit_windows(spark, windows).select(F.unix_seconds("window_start"), "profit", "n_sales").collect()
    start = int(T0.timestamp())
    assert sorted((s - start, p, n) for s, p, n in found) == [
        (0, 1 + 2 + 4, 3), (20, 7 + 11, 2), (100, 3, 1), (300, 12, 1)]
    assert sorted(r.message_id for r in on_time.late_sales(spark, late).collect()) == [6, 8, 13]
    assert sorted(r.message_id for r in spark.read.parquet(bad).collect()) == [9, 10]


def plain_panes(sales, delay):
    """Panes of each window by walking through its sales."""
    found = []
    for window in {w for _, w, _ in sales}:
        index, fires = 0, None
        for arrived, _, profit in (s for s in sales if s[1] == window):
            if fires is None or arrived >= fires:
                index, fires = index + 1, arrived + delay
                found.append([window, index, fires, 0, 0])
            found[-1][3] += profit
            found[-1][4] += 1
    return sorted(map(tuple, found))


def test_panes_do_not_depend_on_batches():
    rng = random.Random(2)
    for _ in range(50):
        sales = sorted((rng.randrange(100), rng.choice([0, 20]), rng.randrange(9)) for _ in range(30))
        windows, found, begin = {}, [], 0
        while begin < len(sales):
            end = begin + rng.randrange(1, 12)
            found += delayed.advance_panes(windows, sales[begin:end], sales[begin - 1][0] if begin else -1, 10)
            begin = end
        assert sorted(found + delayed.advance_panes(windows, [], 1000, 10)) == plain_panes(sales, 10)


def test_delayed_stream(spark, tmp_path):
    # Made-up sales of two windows; the second batch repeats a message and starts exactly at a firing time.
    def sale(i, arrived, event):
        return i, at(arrived), f"STR_1,Mumbai,PR_1,Toys,1,0,{i},{int(at(event).timestamp())}\r\n".encode()
    batches = [[sale(1, 0, 0), sale(2, 9.999, 1), sale(3, 9.999, 25)], [sale(3, 9.999, 25), sale(4, 10, 2), sale(5, 19, 3)],
               [sale(6, 500, 4)]]
    source, sink = str(tmp_path / "in"), str(tmp_path / "panes")
    for batch in batches:
        spark.createDataFrame(batch, MESSAGES).coalesce(1).write.mode("append").parquet(source)
        if batch is batches[-1]:
            delayed.end_input(spark, source)
        run_to_end(delayed.start_store_profit_delayed(spark, source, sink, str(tmp_path / "state")))
    rows = delayed.delayed_panes(spark, sink).select(F.unix_seconds("window_start") - int(T0.timestamp()), "pane_index",
                                                     F.unix_millis("fired_at") - int(T0.timestamp() * 1000), "profit", "n_sales")
    assert sorted(map(tuple, rows.collect())) == [
        (0, 1, 10_000, 3, 2), (0, 2, 20_000, 9, 2), (0, 3, 510_000, 6, 1), (20, 1, 19_999, 3, 1)]

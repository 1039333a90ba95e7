"""Early, on-time and late panes for event-time windows (discarding).

For every (store, window) the job emits deltas of the window's profit:

* EARLY: with the first sale that arrives ``early_seconds`` or more after the first
  one still pending, before the watermark reaches the window end;
* ON_TIME: once, when the watermark passes the window end, with everything
  pending (0 when nothing is);
* LATE: after the on-time pane, for every ``late_rows`` late sales, and a last
  time for fewer ones once the allowed lateness has passed.

The watermark is the latest event time less ``watermark_delay_seconds``. Spark itself is
given one that lags behind it by a window and the allowed lateness, because it drops
whatever is behind its own. Its timeouts end the windows and its state store keeps what
is pending. Sales of windows whose allowed lateness has passed are dropped. The panes of a window add up to its total over the other sales;
``drain_profit_panes`` writes what is still pending at the end of a bounded input.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.plans import retail
from eventflow.streaming.common import (batch_writer, drop_redeliveries, message_stream, open_state, read_batches,
                                        write_batch)
from eventflow.streaming.panes import advance_count_panes
from eventflow.streaming.windows import next_batch_id

EARLY, ON_TIME, LATE = "EARLY", "ON_TIME", "LATE"

PANES = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("pane_index", T.LongType()),
    T.StructField("timing", T.StringType()), T.StructField("profit", T.LongType()),
])
STATE = "panes long, closed boolean, pending long, profit long, first long"


class Pending(NamedTuple):
    """A window's panes so far, whether its on-time pane is out, and the sales since the last pane."""

    panes: int = 0
    closed: bool = False
    pending: int = 0
    profit: int = 0
    first: int = 0  # arrival of the first pending sale


def early_panes(before: Pending, arrived: np.ndarray, profit: np.ndarray, wait: int) -> tuple[list[int], Pending]:
    """Profits of the early panes that new sales, in order of arrival, complete; and what is pending after them."""
    panes, closed, pending, carried, first = before
    totals, begin = [], 0
    while begin < len(arrived):
        first = first if pending else int(arrived[begin])
        end = begin + int(np.searchsorted(arrived[begin:], first + wait)) + 1
        carried += int(profit[begin:end].sum())
        pending += min(end, len(arrived)) - begin
        if end <= len(arrived):
            totals.append(carried)
            pending = carried = 0
        begin = end
    return totals, Pending(panes + len(totals), closed, pending, carried, first)


def _panes(seconds: int, early: int, late_rows: int, lateness_ms: int):
    lag = lateness_ms + 1000 * seconds

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        end = 1000 * (int(key[1]) + seconds)
        clock = state.getCurrentWatermarkMs() and state.getCurrentWatermarkMs() + lag
        now = Pending(*state.get) if state.exists else Pending()
        written = []
        if clock >= end and not now.closed and state.exists:
            written.append((now.panes + 1, ON_TIME, now.profit))
            now = Pending(now.panes + 1, True)
        if not state.hasTimedOut and clock < end + lateness_ms:
            new = pd.concat([batch[["arrived", "profit"]] for batch in batches]).sort_values("arrived")
            arrived, profit = new["arrived"].to_numpy(), new["profit"].to_numpy()
            if clock < end:
                totals, after = early_panes(now, arrived, profit, early)
                timing = EARLY
            else:  # a window first heard of after its end has no on-time pane
                _, totals, (panes, pending, carried) = advance_count_panes((now.panes, now.pending, now.profit), profit,
                                                                           late_rows, accumulate=False)
                timing, after = LATE, Pending(panes, True, pending, carried)
            written += [(now.panes + i, timing, int(total)) for i, total in enumerate(totals, 1)]
            now = after
        if clock >= end + lateness_ms:
            if now.pending:
                written.append((now.panes + 1, LATE, now.profit))
            if state.exists:
                state.remove()
        else:
            state.update(tuple(now))
            # A timeout comes once the watermark is past its time, a window ends when it is reached.
            state.setTimeoutTimestamp((end + lateness_ms if now.closed else end) - lag - 1)
        if written:
            yield pd.DataFrame([(*key, *pane) for pane in written],
                               columns=["store_id", "starts", "pane_index", "timing", "profit"])
    return run


def _result(panes: DataFrame, seconds: int) -> DataFrame:
    return panes.select("store_id", F.timestamp_seconds("starts").alias("window_start"),
                        F.timestamp_seconds(F.col("starts") + seconds).alias("window_end"), "pane_index", "timing", "profit")


def start_store_profit_panes(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             seconds: int = retail.TUMBLING_SECONDS, early_seconds: float = 5,
                             late_rows: int = 5, watermark_delay_seconds: float = 0,
                             allowed_lateness_seconds: float = 3600, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Profit panes per store and tumbling window, fired early, on time and late (discarding)."""
    messages = drop_redeliveries(message_stream(spark, source, max_files_per_trigger))
    sales = retail.reported_sales(retail.parse_sales(messages).where(F.col("valid")))
    lag = round(1000 * (watermark_delay_seconds + allowed_lateness_seconds + seconds))
    rows = sales.withWatermark("event_ts", f"{lag} milliseconds").select(
        "event_ts", "store_id", (F.floor(F.unix_seconds("event_ts") / seconds) * seconds).cast("long").alias("starts"),
        F.unix_micros("publish_ts").alias("arrived"), F.col("profit").cast("long").alias("profit"))
    panes = rows.groupBy("store_id", "starts").applyInPandasWithState(
        _panes(seconds, round(1_000_000 * early_seconds), late_rows, round(1000 * allowed_lateness_seconds)),
        "store_id string, starts long, pane_index long, timing string, profit long", STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return (panes.writeStream.foreachBatch(batch_writer([(sink, lambda found: _result(found, seconds))]))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def drain_profit_panes(spark: SparkSession, sink: str, checkpoint: str,
                       seconds: int = retail.TUMBLING_SECONDS) -> None:
    """At the end of a bounded input, write what is still pending as one final pane per window."""
    held = open_state(spark, checkpoint, "applyInPandasWithState").select("key.*", "value.groupState.*")
    final = held.where("pending > 0").select(
        "store_id", "starts", (F.col("panes") + 1).alias("pane_index"),
        F.when(F.col("closed"), F.lit(LATE)).otherwise(F.lit(ON_TIME)).alias("timing"), "profit")
    write_batch(_result(final, seconds), sink, next_batch_id(spark, checkpoint))


def profit_panes(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, PANES)

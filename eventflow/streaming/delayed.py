"""Profit panes written a fixed time after the first sale that no pane has reported yet.

Spark's state store keeps the panes of each store and hour: how many were written for a
window, and the one that is open. A timeout on arrival time writes a pane when no
further sale can belong to it.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.plans import retail
from eventflow.sources.tables import MESSAGES
from eventflow.streaming.common import message_stream

DELAY_SECONDS = 10
STATE_HOURS = 3600
PANES = "store_id string, starts long, pane_index long, fired long, profit long, n_sales long"
RESULT = ("store_id string, window_start timestamp, window_end timestamp, pane_index long, fired_at timestamp, "
          "profit long, n_sales long")
#: Arrival time of the message that ends a bounded input.
END = datetime.datetime(2999, 1, 1, tzinfo=datetime.timezone.utc)


def advance_panes(windows: dict[str, list], rows: list[tuple], clock: int, delay: int) -> list[tuple]:
    """Add sales (arrival, window, profit) in arrival order; return the panes that are complete.

    ``windows`` holds for each window the number of panes written and the open pane's
    firing time, profit and number of sales; it is updated in place. All times are
    microseconds. Panes that fire at or before ``clock`` are complete as well.
    """
    written = []

    def write(window: str) -> None:
        index, fired, profit, sales = windows[window]
        written.append((int(window), index + 1, fired, profit, sales))
        windows[window] = [index + 1, None, 0, 0]

    for arrived, window, profit in rows:
        pane = windows.setdefault(str(window), [0, None, 0, 0])
        if pane[1] is not None and arrived >= pane[1]:
            write(str(window))
            pane = windows[str(window)]
        if pane[1] is None:
            pane[1] = arrived + delay
        pane[2] += profit
        pane[3] += 1
    for window in [w for w, pane in windows.items() if pane[1] is not None and pane[1] <= clock]:
        write(window)
    return written


def _panes(delay: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        windows = json.loads(state.get[0]) if state.exists else {}
        rows = [row for batch in batches for row in batch[["arrived", "message_id", "starts", "profit"]].itertuples(index=False)]
        rows = [(int(arrived), int(starts), int(profit)) for arrived, _, starts, profit in sorted(rows)]
        clock = state.getCurrentWatermarkMs()
        written = advance_panes(windows, rows, 1000 * clock, delay)
        state.update((json.dumps(windows),))
        waiting = [pane[1] for pane in windows.values() if pane[1] is not None]
        if waiting:
            state.setTimeoutTimestamp(max(-(-min(waiting) // 1000), clock + 1))
        if written:
            yield pd.DataFrame([(key[0], *pane) for pane in written],
                               columns=["store_id", "starts", "pane_index", "fired", "profit", "n_sales"])
    return run


def start_store_profit_delayed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               delay_seconds: int = DELAY_SECONDS, seconds: int = retail.TUMBLING_SECONDS,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write the sales of each store and window in panes that fire ``delay_seconds`` after their first sale.

    Messages must come in order of arrival. Panes are the same however the input is cut
    into batches, and the file sink commits each once. No sale is too late: the state
    remembers for good how many panes a window has had.
    """
    messages = message_stream(spark, source, max_files_per_trigger).withWatermark("publish_ts", f"{delay_seconds} seconds")
    sales = retail.reported_sales(retail.parse_sales(messages).where(F.col("valid")))
    starts = F.floor(F.unix_seconds("event_ts") / seconds) * seconds
    rows = (sales.dropDuplicates(["message_id", "publish_ts"])
            .select("store_id", F.floor(F.unix_seconds("event_ts") / STATE_HOURS).alias("hour"), "message_id",
                    starts.cast("long").alias("starts"), "profit", F.unix_micros("publish_ts").alias("arrived"), "publish_ts"))
    panes = rows.groupBy("store_id", "hour").applyInPandasWithState(
        _panes(1_000_000 * delay_seconds), PANES, "windows string", "append", GroupStateTimeout.EventTimeTimeout)
    result = panes.select("store_id", F.timestamp_seconds("starts").alias("window_start"),
                          F.timestamp_seconds(F.col("starts") + seconds).alias("window_end"), "pane_index",
                          F.timestamp_micros("fired").alias("fired_at"), "profit", "n_sales")
    return (result.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(sink))


def end_input(spark: SparkSession, source: str) -> None:
    """After the last message of a bounded input, let the next run write all panes that are still open."""
    spark.createDataFrame([(-1, END, b"")], MESSAGES).write.mode("append").parquet(source)


def delayed_panes(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(RESULT).parquet(sink)

"""Count-triggered panes on streams: emit a result every ``n`` rows of a key.

Spark's state store keeps three numbers for each key: panes emitted so far, rows
pending since the last pane, and the pending sum (or the running total). Rows pending
at a batch end or a stop belong to the next pane.

Panes depend on the order of a key's rows, so a task holds the new rows of one key,
24 bytes each, while it orders them. ``max_files_per_trigger`` bounds what a
micro-batch brings.

Python is called once for each key of a micro-batch. Most keys bring few rows, so the
call itself costs more than they do, and every column passed to it adds to that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.plans import games, retail
from eventflow.streaming.common import batch_writer, drop_redeliveries, message_stream, read_batches

DISCARDING_RESULT = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("pane_index", T.LongType()),
    T.StructField("pieces", T.LongType()), T.StructField("closed_at", T.TimestampType()),
])
SCORES_RESULT = T.StructType([
    T.StructField("scope", T.StringType()), T.StructField("key_id", T.StringType()),
    T.StructField("pane_index", T.LongType()), T.StructField("score", T.LongType()),
    T.StructField("closed_at", T.TimestampType()),
])
STATE = "panes long, pending long, carried long"


def advance_count_panes(before: tuple[int, int, int], values: np.ndarray, n: int,
                        accumulate: bool) -> tuple[np.ndarray, np.ndarray, tuple[int, int, int]]:
    """Continue a key's panes with new rows, in order.

    ``before`` holds the panes emitted so far, the rows pending and their sum, or with
    ``accumulate`` the total of all rows so far. Returns the positions of the rows that
    close a pane, the panes' totals and the state after the rows.
    """
    panes, pending, carried = before
    closing = np.arange(n - pending - 1, len(values), n)
    running = carried + np.cumsum(values, dtype=np.int64)
    totals = running[closing]
    carried = int(running[-1]) if len(values) else carried
    if not accumulate and len(closing):
        carried -= int(totals[-1])
        totals = np.diff(totals, prepend=0)
    return closing, totals, (panes + len(closing), (pending + len(values)) % n, carried)


def count_panes(rows: DataFrame, keys: Sequence[str], n: int, accumulate: bool = False,
                value: Column | None = None) -> DataFrame:
    """Panes of every ``n`` rows of a key on a stream of keys, ``publish_ts`` and ``message_id``.

    Returns the keys, pane_index, total and closed_at (arrival of the pane's last row).
    ``total`` sums ``value``, or counts rows without one. A count is the same however rows
    that arrive together are ordered, so it needs no message ids.
    """
    inputs = {"arrived": F.unix_micros("publish_ts")}
    if value is not None:
        inputs |= {"message_id": F.col("message_id"), "value": value.cast("long")}
    names = list(inputs)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = ([batch[name].to_numpy() for name in names] for batch in batches)
        arrived, *summed = map(np.concatenate, zip(*parts))
        order = np.lexsort((*summed[:1], arrived))
        values = summed[1][order] if summed else np.ones(len(order), np.int64)
        before = state.get if state.exists else (0, 0, 0)
        closing, totals, after = advance_count_panes(before, values, n, accumulate)
        state.update(after)
        if len(closing):
            yield pd.DataFrame({**dict(zip(keys, key)), "pane_index": np.arange(before[0], after[0]) + 1,
                                "total": totals, "closed": arrived[order[closing]]})

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    panes = (rows.select(*keys, *[column.alias(name) for name, column in inputs.items()])
             .groupBy(*keys).applyInPandasWithState(run, f"{fields}, pane_index long, total long, closed long", STATE,
                                                    "append", GroupStateTimeout.NoTimeout))
    return panes.withColumn("closed_at", F.timestamp_micros("closed")).drop("closed")


def start_category_units_every_n(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                 n: int = retail.UNITS_PER_PANE, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pieces of every complete run of ``n`` sales per category, emitted as soon as the run completes."""
    messages = drop_redeliveries(message_stream(spark, source, max_files_per_trigger))
    sales = retail.reported_sales(retail.parse_sales(messages).where(F.col("valid")))
    panes = count_panes(sales, ["category"], n, value=F.col("pieces"))
    writer = batch_writer([(sink, lambda rows: rows.select("category", "pane_index", F.col("total").alias("pieces"),
                                                           "closed_at"))])
    return (panes.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def category_panes(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, DISCARDING_RESULT)


def start_game_scores(spark: SparkSession, source: str, player_sink: str, team_sink: str, checkpoint: str,
                      n: int = games.EVENTS_PER_PANE, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running player and team event counts every ``n`` events, from one read of the stream.

    Each event counts for a player and for a team; panes go to the player sink or the
    team sink.
    """
    messages = drop_redeliveries(message_stream(spark, source, max_files_per_trigger))
    battles = games.parse_battles(messages).where(F.col("valid"))
    scoped = battles.select(
        F.explode(F.array(F.struct(F.lit("player").alias("scope"), F.col("player_id").alias("key_id")),
                          F.struct(F.lit("team").alias("scope"), F.col("team_id").alias("key_id")))).alias("k"),
        "publish_ts").select("k.*", "publish_ts")
    panes = count_panes(scoped, ["scope", "key_id"], n, accumulate=True)

    def of(scope: str):
        return lambda rows: rows.where(F.col("scope") == scope).select(
            "scope", "key_id", "pane_index", F.col("total").alias("score"), "closed_at")

    return (panes.writeStream.foreachBatch(batch_writer([(player_sink, of("player")), (team_sink, of("team"))]))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def game_score_panes(spark: SparkSession, player_sink: str, team_sink: str) -> DataFrame:
    return read_batches(spark, player_sink, SCORES_RESULT).unionByName(read_batches(spark, team_sink, SCORES_RESULT))

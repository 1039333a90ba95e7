"""Event-time window streams: store profit in tumbling and sliding windows.

Windows keep their state until the watermark (largest event time seen minus
the allowed lateness) passes their end, so no row within the lateness is
ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.plans import retail
from eventflow.streaming.common import (batch_writer, latest_per_key,
                                        message_stream, open_state, read_batches, read_batches_with_id,
                                        write_batch)

DEFAULT_LATENESS = "1 hour"

WINDOW_RESULT = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("profit", T.LongType()),
])
def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def _sales_by_event_time(spark: SparkSession, source: str, lateness: str, max_files: int | None) -> DataFrame:
    """Valid sales of the reported cities under an event-time watermark, first delivery only.

    A query may define one watermark, so redeliveries are dropped under the
    event-time watermark too: copies carry the same payload, hence the same
    event time, and a message id is remembered while its window can change.
    """
    sales = retail.parse_sales(message_stream(spark, source, max_files)).where(F.col("valid"))
    sales = sales.withWatermark("event_ts", lateness).dropDuplicates(["message_id", "event_ts"])
    return retail.reported_sales(sales)


def _interval_seconds(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def start_store_profit_tumbling(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                lateness: str = DEFAULT_LATENESS, seconds: int = retail.TUMBLING_SECONDS,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Profit per store and event-time window; every batch writes the windows it changed.

    The sink receives running totals (update mode); ``store_profit_windows``
    reads the latest total per window.
    """
    sales = _sales_by_event_time(spark, source, lateness, max_files_per_trigger)
    totals = (sales
              .groupBy("store_id", F.window("event_ts", _interval_seconds(seconds)).alias("w"))
              .agg(F.sum("profit").alias("profit"))
              .select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("profit").cast("long").alias("profit")))
    return (totals.writeStream.outputMode("update").foreachBatch(batch_writer([(sink, lambda b: b)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def start_store_profit_tumbling_job(spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str,
                                    **options) -> list[StreamingQuery]:
    """The tumbling-window job with its quarantine: window totals to ``sink``, invalid messages to ``quarantine``.

    Two queries read the topic, each with its own checkpoint under ``checkpoint``.
    """
    from eventflow.streaming.ingest import start_quarantine
    return [start_store_profit_tumbling(spark, source, sink, f"{checkpoint}/windows", **options),
            start_quarantine(spark, source, retail.parse_sales, quarantine, f"{checkpoint}/quarantine",
                             trigger=options.get("trigger"),
                             max_files_per_trigger=options.get("max_files_per_trigger"))]


def store_profit_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Latest total per (store, window) written by the tumbling job."""
    updates = read_batches_with_id(spark, sink, WINDOW_RESULT)
    return latest_per_key(updates, ["store_id", "window_start"]).select(*WINDOW_RESULT.names)


def start_store_profit_sliding(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               lateness: str = DEFAULT_LATENESS, seconds: int = retail.SLIDING_SECONDS,
                               every: int = retail.SLIDING_EVERY, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Profit per store in sliding windows, each written once after the watermark passes its end."""
    sales = _sales_by_event_time(spark, source, lateness, max_files_per_trigger)
    totals = (sales
              .groupBy("store_id", F.window("event_ts", _interval_seconds(seconds),
                                            _interval_seconds(every)).alias("w"))
              .agg(F.sum("profit").alias("profit"))
              .select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("profit").cast("long").alias("profit")))
    return (totals.writeStream.outputMode("append").foreachBatch(batch_writer([(sink, lambda b: b)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def next_batch_id(spark: SparkSession, checkpoint: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    return int(meta.agg(F.max("maxBatchId")).first()[0]) + 1


def _is_window(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StructType) and dtype.names == ["start", "end"]


def open_aggregates(spark: SparkSession, checkpoint: str, operator: str, keys: list[str],
                    measures: list[str]) -> DataFrame:
    """Open windows or sessions held in an aggregation's state.

    Returns the grouping ``keys``, ``_start`` and ``_end`` of the window and
    the aggregation buffers, in the order the aggregates were declared, named
    ``measures``. Fields are found by name and type, whatever the operator's
    layout of key and value.
    """
    state = open_state(spark, checkpoint, operator)
    key_t: T.StructType = state.schema["key"].dataType
    value_t: T.StructType = state.schema["value"].dataType
    window_src = next((f"value.{f.name}" for f in value_t.fields if _is_window(f.dataType)), None) or next(
        f"key.{f.name}" for f in key_t.fields if _is_window(f.dataType))
    key_cols = [F.col(f"value.{k}" if k in value_t.names else f"key.{k}").alias(k) for k in keys]
    buffers = [f.name for f in value_t.fields if f.name not in keys and not _is_window(f.dataType)]
    picked = state.select(*key_cols, F.col(f"{window_src}.start").alias("_start"),
                          F.col(f"{window_src}.end").alias("_end"),
                          *[F.col("value").getField(b).alias(f"_b{i}") for i, b in enumerate(buffers)])
    return picked.toDF(*keys, "_start", "_end", *measures, *[f"_rest{i}" for i in range(len(buffers) - len(measures))])


def drain_store_profit_sliding(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """At the end of a bounded input, write the windows still open in the state once."""
    rows = open_aggregates(spark, checkpoint, "stateStoreSave", ["store_id"], ["profit"])
    out = rows.select("store_id", F.col("_start").alias("window_start"), F.col("_end").alias("window_end"),
                      F.col("profit").cast("long").alias("profit"))
    write_batch(out, sink, next_batch_id(spark, checkpoint))


def store_profit_sliding_windows(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, WINDOW_RESULT)


__all__ = ["start_store_profit_tumbling", "start_store_profit_tumbling_job", "store_profit_windows",
           "start_store_profit_sliding", "drain_store_profit_sliding", "store_profit_sliding_windows",
           "next_batch_id", "open_aggregates"]

"""Profit windows by the messages' own event time, late sales set aside.

Whether a sale is late depends on every valid message that arrived before it, also on
those of the same micro-batch, so Spark's own watermark, which moves between batches,
cannot decide it. One query therefore gives each message the clock at its arrival and
writes it on; the clock continues from the rows written last. Three queries read these
clocked messages: on-time sales go through Spark's windowed aggregation, late sales and
invalid messages to tables of their own. Their file sinks commit every batch once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.arrival import with_latest_before
from eventflow.plans import retail, tills
from eventflow.sources.tables import TILL_MESSAGES
from eventflow.streaming.common import drop_redeliveries, message_stream, read_batch, write_batch
from eventflow.streaming.ingest import start_table

CLOCKED = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("publish_ts", T.TimestampType()),
    T.StructField("payload", T.BinaryType()), T.StructField("valid", T.BooleanType()),
    T.StructField("event_at", T.TimestampType()), T.StructField("store_id", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("profit", T.LongType()),
    T.StructField("clock", T.TimestampType()),
])
WINDOWS = "store_id string, window_start timestamp, window_end timestamp, profit long, n_sales long"
LATE = "message_id long, publish_ts timestamp, event_at timestamp, store_id string, location string, profit long, clock timestamp"
#: Event time of the row that ends a bounded input.
END = datetime.datetime(2999, 1, 1, tzinfo=datetime.timezone.utc)
END_BATCH = 1 << 40


def start_clock(spark: SparkSession, source: str, clocked: str, checkpoint: str, attribute: str = tills.EVENT_TIME,
                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write every message once to ``clocked``, with the latest event time that arrived before it.

    A batch that is repeated after a failure gives the same rows again; readers drop them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id:
            last = read_batch(spark, clocked, batch_id - 1, CLOCKED)
            before = last.agg(F.max(F.greatest("event_at", "clock"))).first()[0]
        rows = with_latest_before(tills.till_sales(batch, attribute), "event_at", "clock")
        rows = rows.withColumn("clock", F.greatest("clock", F.lit(before).cast("timestamp")))
        write_batch(rows.select(*CLOCKED.names), clocked, batch_id)

    messages = drop_redeliveries(message_stream(spark, source, max_files_per_trigger, TILL_MESSAGES))
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_tables(spark: SparkSession, clocked: str, windows: str, late: str, quarantine: str, checkpoint: str,
                 lateness_seconds: int = tills.LATENESS_SECONDS, seconds: int = retail.TUMBLING_SECONDS,
                 hold_seconds: int = 600, trigger: dict | None = None) -> list[StreamingQuery]:
    """Write closed windows, late sales and invalid messages, each once, to three tables.

    A window is written ``hold_seconds`` of event time after it has closed to late sales.
    The time must exceed what one batch of clocked messages spans, so that one read in
    parts loses nothing; totals do not depend on it.
    """
    messages = spark.readStream.schema(CLOCKED).option("recursiveFileLookup", "true").parquet(clocked)
    sales = tills.reported(messages)
    late_rule = tills.is_late(lateness_seconds, seconds)
    on_time = (sales.where(~late_rule).withWatermark("event_at", f"{lateness_seconds + max(hold_seconds, seconds)} seconds")
               .dropDuplicates(["message_id", "event_at"]).where(F.col("event_at") < F.lit(END)))
    totals = (on_time.groupBy("store_id", F.window("event_at", f"{seconds} seconds").alias("w"))
              .agg(F.sum("profit").alias("profit"), F.count("*").alias("n_sales"))
              .select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "profit", "n_sales"))
    once = ["message_id", "publish_ts"]
    late_sales = sales.where(late_rule).dropDuplicates(once).drop("payload", "valid")
    invalid = messages.where(~F.col("valid")).dropDuplicates(once).select(*once, "payload")
    return [start_table(totals, windows, f"{checkpoint}/windows", trigger),
            start_table(late_sales, late, f"{checkpoint}/late", trigger),
            start_table(invalid, quarantine, f"{checkpoint}/quarantine", trigger)]


def end_input(spark: SparkSession, clocked: str) -> None:
    """After the last message of a bounded input, let the next run write all windows that are still open."""
    marker = [(-1, END, None, True, END, None, retail.REPORTED_CITIES[0], 0, None)]
    write_batch(spark.createDataFrame(marker, CLOCKED), clocked, END_BATCH)


def profit_windows(spark: SparkSession, windows: str) -> DataFrame:
    return spark.read.schema(WINDOWS).parquet(windows)


def late_sales(spark: SparkSession, late: str) -> DataFrame:
    return spark.read.schema(LATE).parquet(late)

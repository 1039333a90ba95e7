"""Topic-to-topic relay: forward every message payload unchanged, once per message id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.streaming.common import drop_redeliveries, message_stream

RELAYED = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("payload", T.BinaryType())])


def start_relay(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy payloads byte for byte to ``sink``; redeliveries are forwarded once.

    The file sink commits each batch in its own log, so a restart from
    ``checkpoint`` neither loses nor repeats a message. Payloads are never
    decoded, so empty, non-UTF-8 and long payloads pass unchanged.
    """
    relayed = drop_redeliveries(message_stream(spark, source, max_files_per_trigger))
    return (relayed.select("message_id", "payload").writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start(sink))


def relayed(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the relay has forwarded (only committed batches are visible)."""
    return spark.read.schema(RELAYED).parquet(sink)

"""Message relay: opaque payloads forwarded unchanged, and lenient decoding into text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import payload_text_lenient
from eventflow.functions.messages import one_per_message
from eventflow.sources.tables import read_table


def relay_payloads(messages: DataFrame) -> DataFrame:
    """One row per message id with its payload, byte for byte."""
    return one_per_message(messages.select("message_id", "payload"))


def payload_lines(messages: DataFrame) -> DataFrame:
    """Decode payloads leniently and split them into lines at LF.

    Bytes outside valid UTF-8 sequences are dropped. A CR right before an LF
    belongs to the line terminator; a final terminator does not open another
    line, so an empty payload yields no row. Other white space is kept.
    """
    text = payload_text_lenient(F.col("payload"))
    parts = one_per_message(messages.select("message_id", "payload")).select(
        "message_id", F.split(text, "\n", -1).alias("_parts"))
    exploded = parts.select("message_id", F.size("_parts").alias("_n"),
                            F.posexplode("_parts").alias("_i", "_line"))
    terminated = F.col("_i") < F.col("_n") - 1
    line = F.when(terminated, F.regexp_replace("_line", r"\r\z", "")).otherwise(F.col("_line"))
    keep = terminated | (F.col("_line") != "")
    return exploded.where(keep).select("message_id", (F.col("_i") + 1).cast("int").alias("line_no"),
                                       line.alias("line"))


def payload_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_lines(read_table(spark, base_dir, "relay_messages"))


def relay_payloads_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return relay_payloads(read_table(spark, base_dir, "relay_messages"))


RELAY_PAYLOADS_SQL = """
SELECT DISTINCT ON (message_id) message_id, payload FROM relay_messages
"""

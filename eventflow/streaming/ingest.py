"""Streaming ingest: validate messages into a typed table and quarantine the rest, once per message."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.plans import games, retail
from eventflow.sources.tables import MESSAGES
from eventflow.streaming.common import drop_redeliveries, message_stream

QUARANTINE = MESSAGES


def start_table(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows of a stream to a Parquet table whose log commits every batch once.

    A batch that is repeated after a failure is recognised as committed, so any Spark
    reader of the table sees each row once.
    """
    return (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(table))


def start_ingest(spark: SparkSession, source: str, parse: Callable[[DataFrame], DataFrame],
                 typed_columns: Sequence[str], table: str, quarantine: str, checkpoint: str,
                 trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append valid messages to ``table`` and invalid ones, raw, to ``quarantine``.

    Each table has a query of its own, which remembers the ids of its messages only.
    Redelivered messages are dropped across batches, and a stop and restart from
    ``checkpoint`` neither loses nor repeats a message.
    """
    parsed = parse(message_stream(spark, source, max_files_per_trigger))
    valid = drop_redeliveries(parsed.where(F.col("valid")).select("message_id", "publish_ts", *typed_columns))
    return [start_table(valid, table, f"{checkpoint}/valid", trigger),
            start_quarantine(spark, source, parse, quarantine, f"{checkpoint}/invalid", trigger, max_files_per_trigger)]


def start_quarantine(spark: SparkSession, source: str, parse: Callable[[DataFrame], DataFrame], quarantine: str,
                     checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append invalid messages, raw and once per id, to ``quarantine``."""
    parsed = parse(message_stream(spark, source, max_files_per_trigger))
    bad = drop_redeliveries(parsed.where(~F.col("valid")).select("message_id", "publish_ts", "payload"))
    return start_table(bad, quarantine, checkpoint, trigger)


def ingested(spark: SparkSession, table: str, quarantine: str, typed_schema: T.StructType) -> DataFrame:
    """Valid and quarantined messages together, as one row per message with ``valid``."""
    valid = spark.read.schema(T.StructType([*MESSAGES.fields[:2], *typed_schema.fields])).parquet(table)
    bad = spark.read.schema(QUARANTINE).parquet(quarantine)
    typed = [f.name for f in typed_schema.fields]
    return valid.select("message_id", "publish_ts", F.lit(True).alias("valid"), *typed).unionByName(
        bad.select("message_id", "publish_ts", F.lit(False).alias("valid"),
                   *[F.lit(None).cast(f.dataType).alias(f.name) for f in typed_schema.fields]))


SALES_TYPED = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("pieces", T.LongType()), T.StructField("buy_rate", T.LongType()),
    T.StructField("sell_price", T.LongType()), T.StructField("event_ts", T.TimestampType()),
])

BATTLES_TYPED = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("player_id", T.StringType()),
    T.StructField("team_id", T.StringType()), T.StructField("weapon", T.StringType()),
    T.StructField("weapon_rank", T.LongType()), T.StructField("map_location", T.StringType()),
    T.StructField("opp_player_id", T.StringType()), T.StructField("opp_weapon_rank", T.LongType()),
    T.StructField("opp_map_location", T.StringType()), T.StructField("battle_time", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
])


def start_sales_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                       **options) -> list[StreamingQuery]:
    return start_ingest(spark, source, retail.parse_sales, SALES_TYPED.names, table, quarantine, checkpoint,
                        **options)


def start_battle_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                        **options) -> list[StreamingQuery]:
    return start_ingest(spark, source, games.parse_battles, BATTLES_TYPED.names, table, quarantine, checkpoint,
                        **options)


def ingested_sales(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    return ingested(spark, table, quarantine, SALES_TYPED)


def ingested_battles(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    return ingested(spark, table, quarantine, BATTLES_TYPED)

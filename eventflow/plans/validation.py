"""Batch validation of message tables: typed rows to a table, malformed messages to a quarantine."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.messages import one_per_message
from eventflow.plans import games, retail
from eventflow.sources.tables import read_table


def validate_messages(messages: DataFrame, parse: Callable[[DataFrame], DataFrame], typed_columns: Sequence[str],
                      table: str, quarantine: str) -> DataFrame:
    """Write valid messages as typed rows and invalid ones with their raw payload, once per message id.

    Returns one row with the numbers of valid, invalid and redelivered
    messages. The de-duplicated messages are kept (memory, then disk) while
    both outputs are written, so the input is read and parsed once.
    """
    parsed = parse(messages)
    unique = one_per_message(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unique.where(F.col("valid")).select("message_id", "publish_ts", *typed_columns) \
            .write.mode("errorifexists").parquet(table)
        unique.where(~F.col("valid")).select("message_id", "publish_ts", "payload") \
            .write.mode("errorifexists").parquet(quarantine)
        counts = unique.agg(F.count_if(F.col("valid")).alias("valid"),
                            F.count_if(~F.col("valid")).alias("invalid")).first()
    finally:
        unique.unpersist()
    total = messages.count()
    spark = messages.sparkSession
    return spark.createDataFrame([(counts["valid"], counts["invalid"], total - counts["valid"] - counts["invalid"])],
                                 "valid long, invalid long, redelivered long")


def message_counts(messages: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row: valid and invalid messages (one per id) and redelivered copies.

    Copies are counted per message id first (partial counts before the
    shuffle), then summed in a second, global aggregation.
    """
    per_id = (parse(messages).groupBy("message_id")
              .agg(F.count(F.lit(1)).alias("_copies"), F.max(F.col("valid").cast("int")).alias("_valid")))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return per_id.agg(total(F.col("_valid")).alias("valid"), total(1 - F.col("_valid")).alias("invalid"),
                      total(F.col("_copies") - 1).alias("redelivered"))


def sales_message_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_counts(read_table(spark, base_dir, "store_sale_messages"), retail.parse_sales)


def battle_message_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_counts(read_table(spark, base_dir, "battle_messages"), games.parse_battles)


def validate_sales(spark: SparkSession, base_dir: str, table: str, quarantine: str) -> DataFrame:
    """Validate the sale messages of a data folder into ``table`` and ``quarantine``."""
    return validate_messages(read_table(spark, base_dir, "store_sale_messages"), retail.parse_sales,
                             retail.SALE_COLUMNS, table, quarantine)


def validate_battles(spark: SparkSession, base_dir: str, table: str, quarantine: str) -> DataFrame:
    """Validate the battle messages of a data folder into ``table`` and ``quarantine``."""
    return validate_messages(read_table(spark, base_dir, "battle_messages"), games.parse_battles,
                             games.BATTLE_COLUMNS, table, quarantine)


def _counts_sql(parse_sql: str, table: str) -> str:
    return f"""
SELECT CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid,
       CAST((SELECT count(*) FROM {table}) - count(*) AS BIGINT) AS redelivered
FROM ({parse_sql})
"""


SALES_MESSAGE_COUNTS_SQL = _counts_sql(retail.SALES_PARSE_VALIDATE_SQL, "store_sale_messages")
BATTLE_MESSAGE_COUNTS_SQL = _counts_sql(games.BATTLE_PARSE_VALIDATE_SQL, "battle_messages")

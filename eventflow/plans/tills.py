"""Sales from tills whose messages carry their own event time, many of them very late.

The event time comes from a message attribute, never from the payload. Arriving
messages move a clock, the latest event time seen so far; a sale is late when it
arrives after the clock has passed the end of its window by the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.messages import event_time_from_attribute, one_per_message
from eventflow.operators.arrival import with_latest_before
from eventflow.plans import retail
from eventflow.sources.tables import read_table

EVENT_TIME = "event_time"
LATENESS_SECONDS = 3600
COVERED_PERCENTS = (90, 95, 99, 100)


def till_sales(messages: DataFrame, attribute: str = EVENT_TIME) -> DataFrame:
    """Every message with ``valid``, its raw payload, ``event_at`` and the fields of a sale.

    A message is valid if its payload is and its event-time attribute, if there is
    one, holds epoch milliseconds.
    """
    event_at = event_time_from_attribute(F.col("attributes"), attribute, F.col("publish_ts"))
    parsed = retail.parse_sales(messages.withColumn("event_at", event_at), kept=["event_at"])
    valid = F.col("valid") & F.col("event_at").isNotNull()
    return parsed.select("message_id", "publish_ts", "payload", valid.alias("valid"),
                         F.when(valid, F.col("event_at")).alias("event_at"), "store_id", "location",
                         retail.profit().alias("profit"))


def window_end(seconds: int = retail.TUMBLING_SECONDS) -> Column:
    """End of the epoch-aligned window that holds ``event_at``."""
    return F.timestamp_seconds((F.floor(F.unix_micros("event_at") / (1_000_000 * seconds)) + 1) * seconds)


def seconds_past_window(seconds: int = retail.TUMBLING_SECONDS) -> Column:
    """By how many seconds the clock had passed the end of a sale's window when it arrived; null before any clock."""
    return (F.unix_micros("clock") - F.unix_micros(window_end(seconds))) / 1_000_000


def is_late(lateness_seconds: int = LATENESS_SECONDS, seconds: int = retail.TUMBLING_SECONDS) -> Column:
    return F.coalesce(seconds_past_window(seconds) >= lateness_seconds, F.lit(False))


def reported(sales: DataFrame) -> DataFrame:
    """Valid sales of the reported cities."""
    return sales.where(F.col("valid") & F.col("location").isin(*retail.REPORTED_CITIES))


def clocked_sales(messages: DataFrame, attribute: str = EVENT_TIME) -> DataFrame:
    """Reported sales, one per message id, with the ``clock`` at their arrival."""
    valid = one_per_message(till_sales(messages, attribute).where("valid"))
    return reported(with_latest_before(valid, "event_at", "clock"))


def store_profit_on_time(messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
                         seconds: int = retail.TUMBLING_SECONDS) -> DataFrame:
    """Profit and number of sales per store and window, late sales left out."""
    end = window_end(seconds)
    on_time = clocked_sales(messages).where(~is_late(lateness_seconds, seconds))
    return (on_time.groupBy("store_id", end.alias("window_end"))
            .agg(F.sum("profit").alias("profit"), F.count("*").alias("n_sales"))
            .select("store_id", (F.col("window_end") - F.make_dt_interval(secs=F.lit(seconds))).alias("window_start"),
                    "window_end", "profit", "n_sales"))


def lateness_needed(messages: DataFrame, percents: tuple[int, ...] = COVERED_PERCENTS) -> DataFrame:
    """For each percentage, the shortest lateness in whole seconds under which that share of all sales counts.

    Returns percent, lateness_s and n_late, the number of sales that still are late.
    Sales are counted by the lateness they need, so only one small row per second of
    lateness is put in order.
    """
    needed = F.greatest(F.floor(F.coalesce(seconds_past_window(), F.lit(-1.0))) + 1, F.lit(0)).alias("lateness_s")
    steps = clocked_sales(messages).groupBy(needed).agg(F.count("*").alias("n"))
    steps = steps.select("lateness_s", F.sum("n").over(Window.orderBy("lateness_s")).alias("counted"),
                         F.sum("n").over(Window.partitionBy()).alias("total"))
    found = steps.agg(*[F.min(F.when(100 * F.col("counted") >= p * F.col("total"),
                                     F.struct("lateness_s", (F.col("total") - F.col("counted")).alias("n_late")))).alias(f"p{p}")
                        for p in percents])
    rows = [F.struct(F.lit(p).alias("percent"), F.coalesce(F.col(f"p{p}.lateness_s"), F.lit(0)).cast("long").alias("lateness_s"),
                     F.coalesce(F.col(f"p{p}.n_late"), F.lit(0)).cast("long").alias("n_late")) for p in percents]
    return found.select(F.inline(F.array(*rows)))


def store_profit_on_time_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_profit_on_time(read_table(spark, folder, "till_sale_messages"))


def lateness_needed_query(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_needed(read_table(spark, folder, "till_sale_messages"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the inputs.

_CLOCKED_SALES_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_ts, try(decode(payload)) AS txt,
                  attributes.event_time AS raw FROM till_sale_messages),
p AS (SELECT *, string_split(trim(txt, ' ' || chr(9) || chr(13) || chr(10)), ',') AS parts,
             CASE WHEN raw IS NULL THEN epoch_us(publish_ts)
                  WHEN regexp_full_match(raw, '[0-9]{1,13}') THEN 1000 * CAST(raw AS BIGINT) END AS event_us FROM m),
v AS (SELECT message_id, publish_ts, event_us, parts[1] AS store_id, parts[2] AS location,
             (CAST(trim(parts[7], ' ') AS BIGINT) - CAST(trim(parts[6], ' ') AS BIGINT)) * CAST(trim(parts[5], ' ') AS BIGINT) AS profit
      FROM p WHERE len(parts) = 8 AND event_us IS NOT NULL
               AND list_bool_and([regexp_full_match(trim(parts[i], ' '), '[+-]?[0-9]+') FOR i IN [5, 6, 7, 8]])),
c AS (SELECT *, max(event_us) OVER (ORDER BY publish_ts, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
             (event_us // 20000000 + 1) * 20 AS ends FROM v)
SELECT store_id, profit, ends, clock FROM c WHERE location IN ('Mumbai', 'Bangalore')
"""

STORE_PROFIT_ON_TIME_SQL = f"""
SELECT store_id, to_timestamp(ends - 20) AS window_start, to_timestamp(ends) AS window_end,
       CAST(sum(profit) AS BIGINT) AS profit, count(*) AS n_sales
FROM ({_CLOCKED_SALES_SQL}) WHERE clock IS NULL OR clock < 1000000 * (ends + 3600) GROUP BY ends, store_id
"""

LATENESS_NEEDED_SQL = f"""
WITH s AS (SELECT greatest(0, coalesce(CAST(floor((clock - 1000000 * ends) / 1000000.0) AS BIGINT) + 1, 0)) AS needed
           FROM ({_CLOCKED_SALES_SQL})),
p AS (SELECT unnest([90, 95, 99, 100]) AS percent),
l AS (SELECT percent, coalesce((SELECT min(needed) FROM s AS a WHERE
             100 * (SELECT count(*) FROM s AS b WHERE b.needed <= a.needed) >= percent * (SELECT count(*) FROM s)), 0) AS lateness_s
      FROM p)
SELECT percent, lateness_s, (SELECT count(*) FROM s WHERE needed > lateness_s) AS n_late FROM l
"""

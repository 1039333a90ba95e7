"""Store sales: message validation, profit, event-time windows, arrival sessions and count panes.

Sales arrive as comma-separated messages
``store_id,location,product_id,category,pieces,buy_rate,sell_price,unix_ts``.
``unix_ts`` is the event time; ``publish_ts`` is the arrival time. Only
stores in Mumbai and Bangalore (exact spelling) take part in the profit and
unit reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.messages import epoch_seconds_to_ts, one_per_message, parse_payloads
from eventflow.operators import windows as win
from eventflow.operators.aggregates import WeightedMean, aggregate_per_key
from eventflow.sources.tables import read_table

SALE_FIELDS = 8
SALE_STRINGS = {"store_id": 0, "location": 1, "product_id": 2, "category": 3}
SALE_INTEGERS = {"pieces": 4, "buy_rate": 5, "sell_price": 6, "unix_ts": 7}
# Cities whose stores are reported.
REPORTED_CITIES = ("Mumbai", "Bangalore")
TUMBLING_SECONDS = 20
SLIDING_SECONDS, SLIDING_EVERY = 30, 10
SESSION_GAP_SECONDS = 25
UNITS_PER_PANE = 5

SALE_COLUMNS = ["store_id", "location", "product_id", "category", "pieces", "buy_rate", "sell_price", "event_ts"]


def parse_sales(messages: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Every message with ``valid`` and its typed fields (NULL when invalid); raw payload and columns ``kept`` stay."""
    parsed = parse_payloads(messages, SALE_FIELDS, SALE_STRINGS, SALE_INTEGERS, kept=kept)
    return parsed.select("message_id", "publish_ts", "payload", *kept, "valid", *SALE_COLUMNS[:-1],
                         epoch_seconds_to_ts(F.col("unix_ts")).alias("event_ts"))


def sales_parse_validate(messages: DataFrame) -> DataFrame:
    """One row per message id: validity and typed sale fields."""
    return one_per_message(parse_sales(messages).select("message_id", "publish_ts", "valid", *SALE_COLUMNS))


def valid_sales(messages: DataFrame) -> DataFrame:
    """Typed sale rows of valid messages, one per message id."""
    return sales_parse_validate(messages).where("valid").drop("valid")


def sale_rows(messages: DataFrame) -> DataFrame:
    """Typed rows of valid messages, redelivered copies still present.

    For jobs whose own shuffle removes the copies (see ``unique_rows``).
    """
    return parse_sales(messages).where(F.col("valid")).select("message_id", "publish_ts", *SALE_COLUMNS)


def profit() -> Column:
    return (F.col("sell_price") - F.col("buy_rate")) * F.col("pieces")


def reported_sales(sales: DataFrame) -> DataFrame:
    """Sales of the reported cities with their profit (negative for a loss)."""
    return sales.where(F.col("location").isin(*REPORTED_CITIES)).withColumn("profit", profit())


def sales_profit(messages: DataFrame) -> DataFrame:
    return reported_sales(valid_sales(messages)).select("message_id", *SALE_COLUMNS, "profit")


def store_profit_tumbling(messages: DataFrame, seconds: int = TUMBLING_SECONDS) -> DataFrame:
    """Profit per store in epoch-aligned event-time windows; late arrival does not matter.

    Redelivered copies are dropped inside the (store, window) shuffle of the
    sums, so the messages are shuffled once.
    """
    sales = reported_sales(sale_rows(messages)).select("message_id", "store_id", "event_ts", "profit")
    return win.tumbling_window_sum(sales, ["store_id"], "event_ts", seconds, {"profit": F.col("profit")},
                                   unique_rows=True)


def store_profit_sliding(messages: DataFrame, seconds: int = SLIDING_SECONDS,
                         every: int = SLIDING_EVERY) -> DataFrame:
    """Profit per store over sliding event-time windows; each sale lies in ``seconds / every`` windows."""
    sales = reported_sales(sale_rows(messages)).select("message_id", "store_id", "event_ts", "profit")
    return win.sliding_window_sum(sales, ["store_id"], "event_ts", seconds, every, {"profit": F.col("profit")},
                                  unique_rows=True)


def category_units_session(messages: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS,
                           bucket_seconds: int = win.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pieces per category in arrival-time sessions separated by ``gap`` or more.

    ``bucket_seconds`` sets how finely a busy category is split across tasks;
    the result does not depend on it.
    """
    sales = reported_sales(sale_rows(messages))
    sessions = win.sessionize(sales, ["category"], "publish_ts", gap_seconds,
                              {"pieces": F.col("pieces")}, count_name="n_sales", bucket_seconds=bucket_seconds,
                              unique_by="message_id")
    return sessions.select("category", "session_start", "session_end",
                           F.col("pieces").cast("long").alias("pieces"), "n_sales")


def category_units_every_n(messages: DataFrame, n: int = UNITS_PER_PANE,
                           bucket_seconds: int = win.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pieces in each complete run of ``n`` sales of a category, in arrival order."""
    sales = reported_sales(sale_rows(messages))
    panes = win.count_panes_discarding(sales, ["category"], "publish_ts", "message_id", n,
                                       {"pieces": F.col("pieces")}, bucket_seconds=bucket_seconds,
                                       unique_rows=True)
    return panes.select("category", "pane_index", F.col("pieces").cast("long").alias("pieces"), "closed_at")


def product_mean_price(messages: DataFrame) -> DataFrame:
    """Mean selling price per piece of each product and its number of pieces; NaN without pieces."""
    sales = one_per_message(reported_sales(sale_rows(messages)).select("message_id", "product_id", "sell_price", "pieces"))
    return aggregate_per_key(sales, ["product_id"], ["sell_price", "pieces"],
                             WeightedMean("sell_price", "pieces", "mean_price", "pieces"))


REPORT_LEVELS = ["day", "location", "store_id", "category"]


def daily_sales_report(messages: DataFrame) -> DataFrame:
    """Sales, pieces, revenue and profit per day, city, store and category, with subtotals and a grand total.

    Sales are added up at the finest level before the subtotals are formed.
    """
    sales = one_per_message(reported_sales(sale_rows(messages)).select(
        "message_id", F.to_date("event_ts").alias("day"), *REPORT_LEVELS[1:], "pieces", "sell_price", "profit"))
    finest = sales.groupBy(*REPORT_LEVELS).agg(
        F.count("*").alias("n_sales"), F.sum("pieces").alias("pieces"),
        F.sum(F.col("sell_price") * F.col("pieces")).alias("revenue"), F.sum("profit").alias("profit"))
    level = F.element_at(F.array(*map(F.lit, ["category", "store", "location", "day", "all"])),
                         F.bit_count(F.grouping_id()) + 1)
    return finest.rollup(*REPORT_LEVELS).agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in ("n_sales", "pieces", "revenue", "profit")]).select(
        "level", *REPORT_LEVELS, "n_sales", "pieces", "revenue", "profit")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_sale_messages")


def sales_parse_validate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_parse_validate(_messages(spark, base_dir))


def sales_profit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_profit(_messages(spark, base_dir))


def product_mean_price_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_mean_price(_messages(spark, base_dir))


def daily_sales_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sales_report(_messages(spark, base_dir))


def store_profit_tumbling_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_profit_tumbling(_messages(spark, base_dir))


def store_profit_sliding_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_profit_sliding(_messages(spark, base_dir))


def category_units_session_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_units_session(_messages(spark, base_dir))


def category_units_every_n_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_units_every_n(_messages(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the inputs.

SALES_PARSE_VALIDATE_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_ts, payload FROM store_sale_messages),
t AS (SELECT message_id, publish_ts, try(decode(payload)) AS txt FROM m),
f AS (SELECT message_id, publish_ts, txt,
             string_split(trim(txt, ' ' || chr(9) || chr(13) || chr(10)), ',') AS parts FROM t),
p AS (SELECT message_id, publish_ts, parts,
             CASE WHEN regexp_full_match(trim(parts[5], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[5], ' ') AS BIGINT) END AS pieces,
             CASE WHEN regexp_full_match(trim(parts[6], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[6], ' ') AS BIGINT) END AS buy_rate,
             CASE WHEN regexp_full_match(trim(parts[7], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[7], ' ') AS BIGINT) END AS sell_price,
             CASE WHEN regexp_full_match(trim(parts[8], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[8], ' ') AS BIGINT) END AS unix_ts
      FROM f),
v AS (SELECT *, coalesce(len(parts) = 8 AND pieces IS NOT NULL AND buy_rate IS NOT NULL
                         AND sell_price IS NOT NULL AND unix_ts IS NOT NULL, false) AS valid FROM p)
SELECT message_id, publish_ts, valid,
       CASE WHEN valid THEN parts[1] END AS store_id,
       CASE WHEN valid THEN parts[2] END AS location,
       CASE WHEN valid THEN parts[3] END AS product_id,
       CASE WHEN valid THEN parts[4] END AS category,
       CASE WHEN valid THEN pieces END AS pieces,
       CASE WHEN valid THEN buy_rate END AS buy_rate,
       CASE WHEN valid THEN sell_price END AS sell_price,
       CASE WHEN valid THEN to_timestamp(unix_ts) END AS event_ts
FROM v
"""

_REPORTED_SALES_SQL = f"""
SELECT *, (sell_price - buy_rate) * pieces AS profit
FROM ({SALES_PARSE_VALIDATE_SQL}) WHERE valid AND location IN ('Mumbai', 'Bangalore')
"""

SALES_PROFIT_SQL = f"""
SELECT message_id, store_id, location, product_id, category, pieces, buy_rate, sell_price, event_ts, profit
FROM ({_REPORTED_SALES_SQL})
"""

STORE_PROFIT_TUMBLING_SQL = f"""
SELECT store_id, to_timestamp(20 * floor(epoch(event_ts) / 20)) AS window_start,
       to_timestamp(20 * floor(epoch(event_ts) / 20) + 20) AS window_end, CAST(sum(profit) AS BIGINT) AS profit
FROM ({_REPORTED_SALES_SQL}) GROUP BY 1, 2, 3
"""

STORE_PROFIT_SLIDING_SQL = f"""
SELECT store_id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end,
       CAST(sum(profit) AS BIGINT) AS profit
FROM (SELECT store_id, profit, 10 * floor(epoch(event_ts) / 10) - k * 10 AS s
      FROM ({_REPORTED_SALES_SQL}), (SELECT unnest([0, 1, 2]) AS k))
GROUP BY 1, 2, 3
"""

CATEGORY_UNITS_SESSION_SQL = f"""
WITH s AS (SELECT category, publish_ts, pieces FROM ({_REPORTED_SALES_SQL})),
g AS (SELECT *, CASE WHEN lag(publish_ts) OVER (PARTITION BY category ORDER BY publish_ts) IS NULL
                       OR publish_ts - lag(publish_ts) OVER (PARTITION BY category ORDER BY publish_ts)
                          >= INTERVAL 25 SECOND THEN 1 ELSE 0 END AS new_session FROM s),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY category ORDER BY publish_ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT category, min(publish_ts) AS session_start, max(publish_ts) + INTERVAL 25 SECOND AS session_end,
       CAST(sum(pieces) AS BIGINT) AS pieces, CAST(count(*) AS BIGINT) AS n_sales
FROM n GROUP BY category, sid
"""

CATEGORY_UNITS_EVERY_N_SQL = f"""
WITH s AS (SELECT category, publish_ts, message_id, pieces,
                  row_number() OVER (PARTITION BY category ORDER BY publish_ts, message_id) AS pos
           FROM ({_REPORTED_SALES_SQL}))
SELECT category, CAST((pos - 1) // 5 + 1 AS BIGINT) AS pane_index, CAST(sum(pieces) AS BIGINT) AS pieces,
       max(publish_ts) AS closed_at
FROM s GROUP BY 1, 2 HAVING count(*) = 5
"""

# Each pane starts at the first sale at or after the end of the one before.
STORE_PROFIT_DELAYED_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (
    SELECT store_id, 20 * floor(epoch(event_ts) / 20) AS starts, publish_ts, profit FROM (
        SELECT v.*, (sell_price - buy_rate) * pieces AS profit FROM ({SALES_PARSE_VALIDATE_SQL}) AS v
        WHERE valid AND location IN ('Mumbai', 'Bangalore'))),
p AS (
    SELECT store_id, starts, CAST(1 AS BIGINT) AS pane_index, min(publish_ts) AS opened FROM s GROUP BY ALL
    UNION ALL
    SELECT store_id, starts, pane_index + 1, next FROM (
        SELECT p.store_id, p.starts, p.pane_index, min(s.publish_ts) AS next FROM p JOIN s
        ON s.store_id = p.store_id AND s.starts = p.starts AND s.publish_ts >= p.opened + INTERVAL 10 SECOND GROUP BY ALL))
SELECT p.store_id, to_timestamp(p.starts) AS window_start, to_timestamp(p.starts + 20) AS window_end, pane_index,
       opened + INTERVAL 10 SECOND AS fired_at, CAST(sum(profit) AS BIGINT) AS profit, count(*) AS n_sales
FROM p JOIN s ON s.store_id = p.store_id AND s.starts = p.starts
             AND s.publish_ts >= opened AND s.publish_ts < opened + INTERVAL 10 SECOND
GROUP BY ALL
"""

PRODUCT_MEAN_PRICE_SQL = f"""
SELECT product_id, CASE WHEN sum(pieces) = 0 THEN CAST('NaN' AS DOUBLE)
                        ELSE CAST(sum(sell_price * pieces) AS DOUBLE) / CAST(sum(pieces) AS DOUBLE) END AS mean_price,
       CAST(sum(pieces) AS BIGINT) AS pieces
FROM ({_REPORTED_SALES_SQL}) GROUP BY product_id
"""

DAILY_SALES_REPORT_SQL = f"""
SELECT * FROM (
    SELECT ['category', 'store', 'location', 'day', 'all'][bit_count(GROUPING(day, location, store_id, category)) + 1] AS level,
           day, location, store_id, category, count(*) AS n_sales, CAST(sum(pieces) AS BIGINT) AS pieces,
           CAST(sum(sell_price * pieces) AS BIGINT) AS revenue, CAST(sum(profit) AS BIGINT) AS profit
    FROM (SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({_REPORTED_SALES_SQL}))
    GROUP BY ROLLUP (day, location, store_id, category))
WHERE n_sales > 0
"""

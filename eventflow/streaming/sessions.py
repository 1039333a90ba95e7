"""Arrival-time sessions on streams, each written once when it has closed.

Spark's session windows keep the open sessions in its state store. The watermark stays
a gap behind the latest arrival, so a session is written when a message arrives a full
gap past its end. Every message moves the watermark, also those that belong to no
session (invalid ones, sales of other cities). Each task merges its own rows of a
session before the shuffle, so a busy key sends one row per task and session. At the
end of a bounded input ``drain_*`` writes the sessions still open.

Messages must come in order of arrival: one that comes more than a gap behind the
latest is taken for a repeated delivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.plans import games, retail
from eventflow.streaming.common import batch_writer, drop_redeliveries, message_stream, read_batches
from eventflow.streaming.windows import next_batch_id, open_aggregates

CATEGORY_SESSION_RESULT = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("pieces", T.LongType()),
    T.StructField("n_sales", T.LongType()),
])
SKILL_SESSION_RESULT = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("player_id", T.StringType()),
    T.StructField("weapon", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("avg_points", T.DoubleType()),
    T.StructField("n_events", T.LongType()),
])


_TICK = 1e-6


def _arrivals(spark: SparkSession, source: str, gap_seconds: float, max_files: int | None) -> DataFrame:
    """Messages, each once, under a watermark a gap behind the latest arrival."""
    messages = message_stream(spark, source, max_files)
    return drop_redeliveries(messages.withWatermark("publish_ts", _interval(gap_seconds)))


def _interval(seconds: float) -> str:
    return f"{round(seconds * 1_000_000)} microseconds"


def _sessions(rows: DataFrame, keys: Sequence[str], gap_seconds: float, measures: Mapping[str, Column]) -> DataFrame:
    """Sessions with their keys, ``session_start``, ``session_end`` and measures.

    Spark joins rows exactly a gap apart, which belong to separate sessions here, so its gap is a
    microsecond shorter.
    """
    rows.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return (rows.groupBy(*keys, F.session_window("publish_ts", _interval(gap_seconds - _TICK)).alias("w"))
            .agg(*[value.alias(name) for name, value in measures.items()])
            .select(*keys, F.col("w.start").alias("session_start"), _session_end("w.end"), *measures))


def _session_end(window_end: str) -> Column:
    return (F.col(window_end) + F.expr("interval 1 microsecond")).alias("session_end")


def _open_sessions(spark: SparkSession, checkpoint: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    rows = open_aggregates(spark, checkpoint, "session", list(keys), list(measures))
    return rows.select(*keys, F.col("_start").alias("session_start"), _session_end("_end"), *measures)


def _category_out(sessions: DataFrame) -> DataFrame:
    return sessions.select("category", "session_start", "session_end", F.col("pieces").cast("long").alias("pieces"),
                           F.col("n_sales").cast("long").alias("n_sales"))


def start_category_units_session(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                 gap_seconds: float = retail.SESSION_GAP_SECONDS, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pieces per category in arrival-time sessions, each written once when it has closed."""
    sales = retail.parse_sales(_arrivals(spark, source, gap_seconds, max_files_per_trigger)).where("valid")
    sessions = _sessions(retail.reported_sales(sales), ["category"], gap_seconds,
                         {"pieces": F.sum("pieces"), "n_sales": F.count("*")})
    return (sessions.writeStream.foreachBatch(batch_writer([(sink, _category_out)]))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def drain_category_units_session(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """At the end of a bounded input, write the sessions still open, once."""
    still_open = _open_sessions(spark, checkpoint, ["category"], ["pieces", "n_sales"])
    batch_writer([(sink, _category_out)])(still_open, next_batch_id(spark, checkpoint))


def category_sessions(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, CATEGORY_SESSION_RESULT)


_SKILL_KEYS = ["game_id", "player_id", "weapon"]


def _skill_out(sessions: DataFrame) -> DataFrame:
    return sessions.select(*_SKILL_KEYS, "session_start", "session_end",
                           (F.col("points") / F.col("n_events")).alias("avg_points"),
                           F.col("n_events").cast("long").alias("n_events"))


def _skill_writer(sink: str, lines: str):
    return batch_writer([(sink, _skill_out),
                         (lines, lambda rows: _skill_out(rows).select(games.weapon_skill_lines().alias("line")))])


def start_weapon_skill(spark: SparkSession, source: str, sink: str, lines: str, checkpoint: str,
                       gap_seconds: float = games.SKILL_SESSION_GAP_SECONDS, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Mean battle points per (game, player, weapon) arrival-time session, written once when closed.

    Typed rows go to ``sink``; the formatted result lines to ``lines``.
    """
    battles = games.parse_battles(_arrivals(spark, source, gap_seconds, max_files_per_trigger)).where("valid")
    scored = battles.select(*_SKILL_KEYS, "publish_ts", games.battle_points_expr().cast("long").alias("points"))
    sessions = _sessions(scored, _SKILL_KEYS, gap_seconds, {"points": F.sum("points"), "n_events": F.count("*")})
    return (sessions.writeStream.foreachBatch(_skill_writer(sink, lines))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def drain_weapon_skill(spark: SparkSession, sink: str, lines: str, checkpoint: str) -> None:
    """At the end of a bounded input, write the sessions still open, once."""
    still_open = _open_sessions(spark, checkpoint, _SKILL_KEYS, ["points", "n_events"])
    _skill_writer(sink, lines)(still_open, next_batch_id(spark, checkpoint))


def weapon_skill_sessions(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, SKILL_SESSION_RESULT)

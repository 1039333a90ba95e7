"""Game battles: message validation, battle points, weapon skill sessions and running scores.

Battle messages carry 17 comma-separated fields: game, player (id, name,
team id, team name, weapon, weapon rank, map location), the same seven for
the opponent, the battle time in seconds and the event time in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.messages import epoch_seconds_to_ts, one_per_message, parse_payloads
from eventflow.functions.text import shortest_decimal
from eventflow.operators import relational as rel
from eventflow.operators import windows as win
from eventflow.sources import sinks
from eventflow.sources.tables import read_table

BATTLE_FIELDS = 17
BATTLE_STRINGS = {"game_id": 0, "player_id": 1, "team_id": 3, "weapon": 5, "opp_player_id": 8}
BATTLE_TRIMMED = {"map_location": 7, "opp_map_location": 14}
BATTLE_INTEGERS = {"weapon_rank": 6, "opp_weapon_rank": 13, "battle_time": 15, "unix_ts": 16}
BATTLE_COLUMNS = ["game_id", "player_id", "team_id", "weapon", "weapon_rank", "map_location", "opp_player_id",
                  "opp_weapon_rank", "opp_map_location", "battle_time", "event_ts"]
SKILL_SESSION_GAP_SECONDS = 5
EVENTS_PER_PANE = 10


def parse_battles(messages: DataFrame) -> DataFrame:
    """Every message with ``valid`` and its typed fields (NULL when invalid), raw payload kept."""
    parsed = parse_payloads(messages, BATTLE_FIELDS, BATTLE_STRINGS, BATTLE_INTEGERS, BATTLE_TRIMMED)
    return parsed.select("message_id", "publish_ts", "payload", "valid", *BATTLE_COLUMNS[:-1],
                         epoch_seconds_to_ts(F.col("unix_ts")).alias("event_ts"))


def battle_parse_validate(messages: DataFrame) -> DataFrame:
    """One row per message id: validity and typed battle fields."""
    return one_per_message(parse_battles(messages).select("message_id", "publish_ts", "valid", *BATTLE_COLUMNS))


def valid_battles(messages: DataFrame) -> DataFrame:
    return battle_parse_validate(messages).where("valid").drop("valid")


def battle_points_expr() -> Column:
    """Points of one battle: battle-time band + weapon-rank advantage band + 3 for a different location.

    Battle time under 10 s gives 0, 10-20 gives 4, 21-30 gives 3, 31-40
    gives 2 and over 40 gives 1. A rank advantage of 6 or more gives 3, of 3
    to 5 gives 2, anything else 1.
    """
    t = F.col("battle_time")
    by_time = (F.when(t < 10, 0).when(t <= 20, 4).when(t <= 30, 3).when(t <= 40, 2).otherwise(1))
    diff = F.col("weapon_rank") - F.col("opp_weapon_rank")
    by_rank = F.when(diff >= 6, 3).when(diff >= 3, 2).otherwise(1)
    by_place = F.when(F.col("map_location") != F.col("opp_map_location"), 3).otherwise(0)
    return (by_time + by_rank + by_place).cast("int")


def scored_battles(messages: DataFrame) -> DataFrame:
    return valid_battles(messages).withColumn("points", battle_points_expr())


def battle_rows(messages: DataFrame) -> DataFrame:
    """Typed rows of valid messages with their points, redelivered copies still present.

    For jobs whose own shuffle removes the copies.
    """
    return (parse_battles(messages).where(F.col("valid"))
            .select("message_id", "publish_ts", *BATTLE_COLUMNS)
            .withColumn("points", battle_points_expr()))


def battle_points(messages: DataFrame) -> DataFrame:
    return scored_battles(messages).select("message_id", "game_id", "player_id", "weapon", "points")


def weapon_skill_sessions(messages: DataFrame, gap_seconds: float = SKILL_SESSION_GAP_SECONDS,
                          bucket_seconds: int = win.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean points per (game, player, weapon) arrival-time session with a 5 s gap."""
    scored = battle_rows(messages)
    sessions = win.sessionize(scored, ["game_id", "player_id", "weapon"], "publish_ts", gap_seconds,
                              {"_points": F.col("points").cast("long")}, count_name="n_events",
                              bucket_seconds=bucket_seconds, unique_by="message_id")
    return sessions.select("game_id", "player_id", "weapon", "session_start", "session_end",
                           (F.col("_points") / F.col("n_events")).alias("avg_points"), "n_events")


def weapon_skill_lines() -> Column:
    """``GAME,PLAYER, WEAPON, AVG average battle points `` (with the trailing space).

    The key GAME:PLAYER:WEAPON is cut at every colon, also one inside a name: the first
    becomes a comma, the second a comma and a space, later ones a space.
    """
    parts = F.split(F.concat_ws(":", "game_id", "player_id", "weapon"), ":")
    return F.concat(parts[0], F.lit(","), parts[1], F.lit(", "), F.array_join(F.slice(parts, 3, F.size(parts)), " "),
                    F.lit(", "), shortest_decimal("avg_points"), F.lit(" average battle points "))


def weapon_skill_report_lines(messages: DataFrame) -> DataFrame:
    """The report line of every weapon-skill session."""
    return weapon_skill_sessions(messages).select("game_id", "player_id", "weapon", "session_start",
                                                  weapon_skill_lines().alias("line"))


LEADERS = 10


def game_leaderboard(messages: DataFrame, leaders: int = LEADERS) -> DataFrame:
    """The players with the most points in each game; equal totals go by player id."""
    battles = one_per_message(battle_rows(messages).select("message_id", "game_id", "player_id", "points"))
    totals = battles.groupBy("game_id", "player_id").agg(F.sum("points").alias("points"), F.count("*").alias("n_events"))
    top = rel.top_k_per_group(totals, ["game_id"], [F.desc("points"), F.asc("player_id")], leaders)
    return top.select("game_id", "rank", "player_id", "points", "n_events")


PRESENCE_SECONDS = 5
# Width of a time slot, in presences: one event in about twelve reaches into the next slot and is sent to both.
PRESENCES_PER_SLOT = 12


def players_in_two_games(messages: DataFrame, seconds: int = PRESENCE_SECONDS) -> DataFrame:
    """Players who are in several games at once, for how long, in how many, and when first.

    An event puts its player into the game for ``seconds``. Events have whole seconds, so
    games are counted per player and second; no player's events are put in order. Events
    are brought together per player and time slot, which spreads a busy player over tasks,
    and are turned into seconds only there, in slots with more than one game.
    """
    width = PRESENCES_PER_SLOT * seconds
    first = F.unix_seconds("event_ts")
    slots = F.sequence(F.floor(first / width), F.floor((first + seconds - 1) / width))
    events = (battle_rows(messages).where(F.col("event_ts").isNotNull())
              .select("player_id", "game_id", first.alias("first"), F.explode(slots).alias("slot"))
              .repartition("player_id", "slot"))
    in_slot = Window.partitionBy("player_id", "slot")
    shared = (events.withColumn("several", F.min("game_id").over(in_slot) != F.max("game_id").over(in_slot))
              .where("several"))
    begins = F.col("slot") * width
    moments = F.sequence(F.greatest("first", begins), F.least(F.col("first") + seconds - 1, begins + width - 1))
    present = shared.select("player_id", "slot", "game_id", F.explode(moments).alias("second")).distinct()
    crowded = present.groupBy("player_id", "slot", "second").agg(F.count("*").cast("int").alias("games")).where("games > 1")
    return crowded.groupBy("player_id").agg(F.count("*").alias("overlap_s"), F.max("games").alias("max_games"),
                                            F.timestamp_seconds(F.min("second")).alias("first_at"))


def weapon_skill_report(messages: DataFrame, output: str) -> DataFrame:
    """Write one ``GAME,PLAYER, WEAPON, AVG average battle points `` line per session; return the sessions."""
    sessions = weapon_skill_sessions(messages)
    sinks.write_lines(sessions, weapon_skill_lines(), output)
    return sessions


def player_weapon_mean_points(messages: DataFrame) -> DataFrame:
    """Mean points and event count per (game, player, weapon) over the whole input.

    Copies are dropped by message first, which spreads a busy player over all
    tasks; the means then need one partial sum per key and task.
    """
    keys = ["game_id", "player_id", "weapon"]
    scored = one_per_message(battle_rows(messages).select("message_id", *keys, "points"))
    return rel.mean_per_key(scored, keys, F.col("points"), "avg_points", "n_events")


def running_scores(battles: DataFrame, key: str, n: int = EVENTS_PER_PANE,
                   bucket_seconds: int = win.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """After every ``n``-th event of a key (in arrival order), the number of events so far."""
    panes = win.count_panes_accumulating(battles, [key], "publish_ts", "message_id", n,
                                         {"score": F.lit(1).cast("long")}, bucket_seconds=bucket_seconds,
                                         unique_rows=True)
    return panes.select(key, "pane_index", F.col("score").cast("long").alias("score"), "closed_at")


def player_scores(messages: DataFrame, n: int = EVENTS_PER_PANE) -> DataFrame:
    return running_scores(battle_rows(messages), "player_id", n)


def team_scores(messages: DataFrame, n: int = EVENTS_PER_PANE) -> DataFrame:
    """Running scores of the acting player's team; the opponent's team does not count."""
    return running_scores(battle_rows(messages), "team_id", n)


def game_scores(messages: DataFrame, n: int = EVENTS_PER_PANE) -> DataFrame:
    """Player and team running scores in one result, told apart by ``scope``.

    Each event is expanded into its (scope, key) pairs once, so both scores
    come from one read and one numbering pass.
    """
    battles = battle_rows(messages)
    scoped = battles.select(
        F.explode(F.array(F.struct(F.lit("player").alias("scope"), F.col("player_id").alias("key_id")),
                          F.struct(F.lit("team").alias("scope"), F.col("team_id").alias("key_id")))).alias("k"),
        "publish_ts", "message_id").select("k.scope", "k.key_id", "publish_ts", "message_id")
    panes = win.count_panes_accumulating(scoped, ["scope", "key_id"], "publish_ts", "message_id", n,
                                         {"score": F.lit(1).cast("long")}, unique_rows=True)
    return panes.select("scope", "key_id", "pane_index", F.col("score").cast("long").alias("score"), "closed_at")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "battle_messages")


def battle_parse_validate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return battle_parse_validate(_messages(spark, base_dir))


def battle_points_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return battle_points(_messages(spark, base_dir))


def weapon_skill_sessions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return weapon_skill_sessions(_messages(spark, base_dir))


def player_weapon_mean_points_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_weapon_mean_points(_messages(spark, base_dir))


def weapon_skill_report_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return weapon_skill_report_lines(_messages(spark, base_dir))


def game_leaderboard_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_leaderboard(_messages(spark, base_dir))


def players_in_two_games_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return players_in_two_games(_messages(spark, base_dir))


def player_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_scores(_messages(spark, base_dir))


def team_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_scores(_messages(spark, base_dir))


def game_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_scores(_messages(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the inputs.

def _int_sql(i: int) -> str:
    f = f"trim(parts[{i}], ' ')"
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"


_WS = "' ' || chr(9) || chr(13) || chr(10)"

BATTLE_PARSE_VALIDATE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (message_id) message_id, publish_ts, payload FROM battle_messages),
f AS (SELECT message_id, publish_ts, string_split(trim(try(decode(payload)), {_WS}), ',') AS parts FROM m),
p AS (SELECT message_id, publish_ts, parts, {_int_sql(7)} AS weapon_rank, {_int_sql(14)} AS opp_weapon_rank,
             {_int_sql(16)} AS battle_time, {_int_sql(17)} AS unix_ts FROM f),
v AS (SELECT *, coalesce(len(parts) = 17 AND weapon_rank IS NOT NULL AND opp_weapon_rank IS NOT NULL
                         AND battle_time IS NOT NULL AND unix_ts IS NOT NULL, false) AS valid FROM p)
SELECT message_id, publish_ts, valid,
       CASE WHEN valid THEN parts[1] END AS game_id,
       CASE WHEN valid THEN parts[2] END AS player_id,
       CASE WHEN valid THEN parts[4] END AS team_id,
       CASE WHEN valid THEN parts[6] END AS weapon,
       CASE WHEN valid THEN weapon_rank END AS weapon_rank,
       CASE WHEN valid THEN trim(parts[8], {_WS}) END AS map_location,
       CASE WHEN valid THEN parts[9] END AS opp_player_id,
       CASE WHEN valid THEN opp_weapon_rank END AS opp_weapon_rank,
       CASE WHEN valid THEN trim(parts[15], {_WS}) END AS opp_map_location,
       CASE WHEN valid THEN battle_time END AS battle_time,
       CASE WHEN valid THEN to_timestamp(unix_ts) END AS event_ts
FROM v
"""

_SCORED_SQL = f"""
SELECT *, CAST((CASE WHEN battle_time < 10 THEN 0 WHEN battle_time <= 20 THEN 4 WHEN battle_time <= 30 THEN 3
                     WHEN battle_time <= 40 THEN 2 ELSE 1 END)
             + (CASE WHEN weapon_rank - opp_weapon_rank >= 6 THEN 3
                     WHEN weapon_rank - opp_weapon_rank >= 3 THEN 2 ELSE 1 END)
             + (CASE WHEN map_location <> opp_map_location THEN 3 ELSE 0 END) AS INTEGER) AS points
FROM ({BATTLE_PARSE_VALIDATE_SQL}) WHERE valid
"""

BATTLE_POINTS_SQL = f"SELECT message_id, game_id, player_id, weapon, points FROM ({_SCORED_SQL})"

PLAYER_WEAPON_MEAN_POINTS_SQL = f"""
SELECT game_id, player_id, weapon, avg(CAST(points AS DOUBLE)) AS avg_points, CAST(count(*) AS BIGINT) AS n_events
FROM ({_SCORED_SQL}) GROUP BY 1, 2, 3
"""

WEAPON_SKILL_SESSIONS_SQL = f"""
WITH s AS (SELECT game_id, player_id, weapon, publish_ts, points FROM ({_SCORED_SQL})),
g AS (SELECT *, CASE WHEN lag(publish_ts) OVER w IS NULL OR publish_ts - lag(publish_ts) OVER w >= INTERVAL 5 SECOND
                     THEN 1 ELSE 0 END AS new_session
      FROM s WINDOW w AS (PARTITION BY game_id, player_id, weapon ORDER BY publish_ts)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY game_id, player_id, weapon ORDER BY publish_ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT game_id, player_id, weapon, min(publish_ts) AS session_start,
       max(publish_ts) + INTERVAL 5 SECOND AS session_end,
       sum(points) / count(*) AS avg_points, CAST(count(*) AS BIGINT) AS n_events
FROM n GROUP BY game_id, player_id, weapon, sid
"""


def running_scores_sql(key: str) -> str:
    return f"""
SELECT {key}, CAST(pos / 10 AS BIGINT) AS pane_index, CAST(pos AS BIGINT) AS score, publish_ts AS closed_at
FROM (SELECT {key}, publish_ts, row_number() OVER (PARTITION BY {key} ORDER BY publish_ts, message_id) AS pos
      FROM ({BATTLE_PARSE_VALIDATE_SQL}) WHERE valid)
WHERE pos % 10 = 0
"""


PLAYER_SCORES_SQL = running_scores_sql("player_id")
TEAM_SCORES_SQL = running_scores_sql("team_id")

GAME_SCORES_SQL = f"""
SELECT 'player' AS scope, player_id AS key_id, pane_index, score, closed_at FROM ({PLAYER_SCORES_SQL})
UNION ALL
SELECT 'team' AS scope, team_id AS key_id, pane_index, score, closed_at FROM ({TEAM_SCORES_SQL})
"""

GAME_LEADERBOARD_SQL = f"""
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY points DESC, player_id) AS INTEGER) AS rank,
       player_id, points, n_events
FROM (SELECT game_id, player_id, CAST(sum(points) AS BIGINT) AS points, count(*) AS n_events FROM ({_SCORED_SQL}) GROUP BY ALL)
QUALIFY rank <= 10
"""

WEAPON_SKILL_REPORT_LINES_SQL = f"""
SELECT game_id, player_id, weapon, session_start,
       parts[1] || ',' || parts[2] || ', ' || array_to_string(parts[3:], ' ') || ', ' || CAST(avg_points AS VARCHAR)
       || ' average battle points ' AS line
FROM (SELECT *, string_split(game_id || ':' || player_id || ':' || weapon, ':') AS parts FROM ({WEAPON_SKILL_SESSIONS_SQL}))
"""

# Merges the presences of a player in a game, then walks through their starts and ends.
PLAYERS_IN_TWO_GAMES_SQL = f"""
WITH e AS (SELECT DISTINCT player_id, game_id, CAST(epoch(event_ts) AS BIGINT) AS s FROM ({BATTLE_PARSE_VALIDATE_SQL})
           WHERE valid AND event_ts IS NOT NULL),
b AS (SELECT *, CASE WHEN s <= lag(s) OVER (PARTITION BY player_id, game_id ORDER BY s) + 5 THEN 0 ELSE 1 END AS new FROM e),
g AS (SELECT *, sum(new) OVER (PARTITION BY player_id, game_id ORDER BY s) AS stay FROM b),
stays AS (SELECT player_id, min(s) AS begins, max(s) + 5 AS ends FROM g GROUP BY player_id, game_id, stay),
moves AS (SELECT player_id, begins AS moment, 1 AS step FROM stays UNION ALL SELECT player_id, ends, -1 FROM stays),
steps AS (SELECT player_id, moment, sum(step) AS step FROM moves GROUP BY ALL),
held AS (SELECT player_id, moment, sum(step) OVER w AS games, lead(moment) OVER w - moment AS lasts
         FROM steps WINDOW w AS (PARTITION BY player_id ORDER BY moment))
SELECT player_id, CAST(sum(lasts) AS BIGINT) AS overlap_s, CAST(max(games) AS INTEGER) AS max_games,
       to_timestamp(min(moment)) AS first_at FROM held WHERE games > 1 GROUP BY player_id
"""

"""Message validation, retail and game jobs against SQL, and payload decoding against Python."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import duckdb
import pytest

from compare import assert_same
from eventflow.plans import games as G
from eventflow.plans import relay as RL
from eventflow.plans import retail as R
from eventflow.sources.tables import MESSAGES

CASES = [
    (R.sales_parse_validate_query, R.SALES_PARSE_VALIDATE_SQL),
    (R.sales_profit_query, R.SALES_PROFIT_SQL),
    (R.store_profit_tumbling_query, R.STORE_PROFIT_TUMBLING_SQL),
    (R.store_profit_sliding_query, R.STORE_PROFIT_SLIDING_SQL),
    (R.category_units_session_query, R.CATEGORY_UNITS_SESSION_SQL),
    (R.category_units_every_n_query, R.CATEGORY_UNITS_EVERY_N_SQL),
    (G.battle_parse_validate_query, G.BATTLE_PARSE_VALIDATE_SQL),
    (G.battle_points_query, G.BATTLE_POINTS_SQL),
    (G.weapon_skill_sessions_query, G.WEAPON_SKILL_SESSIONS_SQL),
    (G.player_scores_query, G.PLAYER_SCORES_SQL),
    (G.team_scores_query, G.TEAM_SCORES_SQL),
    (G.player_weapon_mean_points_query, G.PLAYER_WEAPON_MEAN_POINTS_SQL),
    (lambda spark, base: G.game_scores(G._messages(spark, base)), G.GAME_SCORES_SQL),
    (RL.relay_payloads_query, RL.RELAY_PAYLOADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"case{i}" for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, query, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, base), sql, base)


T0 = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)


def _messages(spark, payloads):
    # Made-up messages for the test; the second element repeats the first id to model a redelivery.
    rows = [(i, T0 + datetime.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES)


def test_sale_validation_cases(spark):
    payloads = [
        b"STR_1,Mumbai,PR_1,Toys,8,39,66,1740787200\r\n",
        b"STR_1,Mumbai,PR_1,Toys, 8 ,39,66,1740787200\n",
        b"STR_1,Mumbai,PR_1,Toys,8,39,66,1740787200",
        b"STR_1,Mumbai,PR_1,Toys,,39,66,1740787200\r\n",
        b"STR_1,Mumbai,PR_1,Toys,NA,39,66,1740787200\r\n",
        b"STR_1,Mumbai,PR_1,Toys,8,39,66\r\n",
        b"STR_1,Mumbai,PR_1,Toys,8,39,66,1740787200,promo\r\n",
        b"STR_1;Mumbai;PR_1;Toys;8;39;66;1740787200\r\n",
        b"STR_1,Mum\xff\xfebai,PR_1,Toys,8,39,66,1740787200\r\n",
        b" STR_1, Mumbai,PR_1,Toys,8,39,66,1740787200 \t\r\n",
        b"STR_1,Mumbai,PR_1,Toys,8,39,66,99999999999999999999\r\n",
    ]
    got = {r.message_id: r for r in R.sales_parse_validate(_messages(spark, payloads)).collect()}
    assert [got[i].valid for i in range(len(payloads))] == [True, True, True, False, False, False, False, False,
                                                            False, True, False]
    assert got[1].pieces == 8
    assert got[9].store_id == "STR_1" and got[9].location == " Mumbai"
    assert got[0].event_ts.replace(tzinfo=None) == datetime.datetime(2025, 3, 1)
    profit = R.sales_profit(_messages(spark, payloads)).collect()
    assert {r.message_id: r.profit for r in profit} == {0: 216, 1: 216, 2: 216}


def test_redelivered_copies_count_once(spark):
    row = (7, T0, b"STR_1,Mumbai,PR_1,Toys,8,39,66,1740787200\r\n")
    df = spark.createDataFrame([row, row, row], MESSAGES)
    assert R.sales_parse_validate(df).count() == 1
    from eventflow.plans.validation import message_counts
    counts = message_counts(df, R.parse_sales).first()
    assert (counts.valid, counts.invalid, counts.redelivered) == (1, 0, 2)


BATTLE_TABLE = [(20, 5, True, 9), (9, -4, False, 1), (10, 6, True, 10), (21, 3, False, 5), (30, 2, False, 4),
                (31, 0, False, 3), (40, 0, True, 6), (41, 0, False, 2)]


def test_battle_points_table(spark):
    payloads = []
    for time_s, diff, moved, _ in BATTLE_TABLE:
        own, opp = (diff + 1, 1) if diff >= 0 else (1, 1 - diff)
        place = "MP_2" if moved else "MP_1 "
        payloads.append(f"GM_1,PL_1,Ann,TM_1,Ann team,Bow,{own},MP_1,PL_2,Bo,TM_2,Bo team,Axe,{opp},{place},"
                        f" {time_s},1740787200\r\n".encode())
    got = {r.message_id: r.points for r in G.battle_points(_messages(spark, payloads)).collect()}
    assert [got[i] for i in range(len(BATTLE_TABLE))] == [t[3] for t in BATTLE_TABLE]


def _python_lines(base):
    rows = duckdb.sql(f"SELECT DISTINCT ON (message_id) message_id, payload "
                      f"FROM read_parquet('{base}/relay_messages.parquet')").fetchall()
    out = Counter()
    for mid, payload in rows:
        parts = bytes(payload).decode("utf-8", "ignore").split("\n")
        for i, line in enumerate(parts):
            terminated = i < len(parts) - 1
            if not terminated and line == "":
                continue
            if terminated and line.endswith("\r"):
                line = line[:-1]
            out[(mid, i + 1, line)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_lines_match_python_decoding(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = Counter(tuple(r) for r in RL.payload_lines_query(spark, base).collect())
    assert got == _python_lines(base)


def test_payload_lines_edge_cases(spark):
    payloads = [b"", b"a\r\n", b"a\r\nb", b"x\n\ny\r", b"\xffok\xfe\n", b"  \t "]
    got = sorted(tuple(r) for r in RL.payload_lines(_messages(spark, payloads)).collect())
    assert got == [(1, 1, "a"), (2, 1, "a"), (2, 2, "b"), (3, 1, "x"), (3, 2, ""), (3, 3, "y\r"), (4, 1, "ok"),
                   (5, 1, "  \t ")]


def test_batch_validation_writes_table_and_quarantine(spark, tiny, tmp_path):
    from eventflow.plans.validation import validate_sales
    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    counts = validate_sales(spark, tiny, table, quarantine).first()
    parsed = R.sales_parse_validate_query(spark, tiny)
    assert counts.valid == parsed.where("valid").count() == spark.read.parquet(table).count()
    assert counts.invalid == parsed.where("not valid").count() == spark.read.parquet(quarantine).count()
    raw = spark.read.parquet(f"{tiny}/store_sale_messages.parquet")
    assert counts.redelivered == raw.count() - raw.select("message_id").distinct().count()
    assert spark.read.parquet(quarantine).columns == ["message_id", "publish_ts", "payload"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_counts_match_sql(spark, folder):
    from eventflow.plans import validation as V
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(V.sales_message_counts_query(spark, base), V.SALES_MESSAGE_COUNTS_SQL, base)
    assert_same(V.battle_message_counts_query(spark, base), V.BATTLE_MESSAGE_COUNTS_SQL, base)


def test_weapon_skill_report_lines(spark, tiny, tmp_path):
    out = str(tmp_path / "skill")
    sessions = G.weapon_skill_report(G._messages(spark, tiny), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == sessions.count()
    assert all(line.endswith(" average battle points ") and line.count(", ") >= 2 for line in lines)
    first = sessions.orderBy("game_id", "player_id", "weapon", "session_start").first()
    assert f"{first.game_id},{first.player_id}, {first.weapon}, {first.avg_points} average battle points " in lines

"""Calendars, rankings, master records and caller-defined aggregates: against SQL and hand-made cases."""

from __future__ import annotations

import collections
import datetime
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from eventflow.functions.text import shortest_decimal
from eventflow.operators.aggregates import Mean, WeightedMean, aggregate_per_key
from eventflow.plans import games, payments, retail, staff
from eventflow.sources.tables import CARD_STATEMENTS, LOAN_PAYMENTS, MESSAGES

REPORTS = [
    (payments.loan_payment_calendar_query, payments.LOAN_PAYMENT_CALENDAR_SQL),
    (payments.loan_export_audit_query, payments.LOAN_EXPORT_AUDIT_SQL),
    (staff.employee_master_query, staff.EMPLOYEE_MASTER_SQL),
    (staff.even_salaries_typed_query, staff.EVEN_SALARIES_SQL),
    (games.game_leaderboard_query, games.GAME_LEADERBOARD_SQL),
    (games.players_in_two_games_query, games.PLAYERS_IN_TWO_GAMES_SQL),
    (games.weapon_skill_report_lines_query, games.WEAPON_SKILL_REPORT_LINES_SQL),
    (retail.product_mean_price_query, retail.PRODUCT_MEAN_PRICE_SQL),
    (retail.daily_sales_report_query, retail.DAILY_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_report_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path)


def test_decimal_salaries_are_refused(spark, tmp_path):
    spark.sql("SELECT 'Ann' AS name, 'E1' AS emp_id, 1.2 AS salary").write.parquet(f"{tmp_path}/payroll.parquet")
    with pytest.raises(TypeError, match="integer"):
        staff.even_salaries_typed_query(spark, str(tmp_path))


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_a_payment_in_the_next_month_makes_its_due_month_late(spark):
    # A made-up loan with one installment in each of two years.
    rows = [("C1", "Ann", "Lee", None, "L1", "Medical Loan", day(due), 5, day(paid))
            for due, paid in (("2025-02-28", "2025-03-03"), ("2024-12-31", "2024-12-31"))]
    calendar = payments.loan_payment_calendar(spark.createDataFrame(rows, LOAN_PAYMENTS)).collect()
    assert len(calendar) == 24
    assert {str(r.month): r.status for r in calendar if r.status != "missed"} == {"2025-02-01": "late", "2024-12-01": "on_time"}


def battle(i: int, second: int, game: str, weapon: str = "W", player: str = "P1") -> tuple:
    """A made-up battle message of one player."""
    line = f"{game},{player},n,T1,t,{weapon},5,X,P2,n,T2,t,W,5,X,15,{second}"
    return i, datetime.datetime.fromtimestamp(min(second, 10 ** 9), datetime.timezone.utc), line.encode()


def test_overlap_of_two_games(spark):
    rows = [battle(1, 0, "A"), battle(2, 4, "A"), battle(3, 7, "B"), battle(4, 100, "A"), battle(5, 105, "B")]
    found = games.players_in_two_games(spark.createDataFrame(rows, MESSAGES)).select(
        "player_id", "overlap_s", "max_games", F.unix_seconds("first_at")).collect()
    assert [tuple(r) for r in found] == [("P1", 2, 2, 7)]


@pytest.mark.parametrize("seconds", [1, 5])
def test_overlaps_match_a_count_of_every_second(spark, seconds):
    # Made-up battles of three players around the borders of time slots, also before 1970; every ninth comes twice.
    rng = random.Random(seconds)
    seen = [(f"P{rng.randrange(3)}", rng.choice(["A", "B", "C", ""]), 60 * rng.randrange(-3, 4) + rng.randrange(-6, 7)) for _ in range(90)]
    rows = [battle(i, second, game, player=player) for i, (player, game, second) in enumerate(seen)]
    rows += rows[::9] + [battle(100, 10 ** 13, "A"), battle(101, 10 ** 13, "B")]  # the last two have no event time
    games_at = collections.defaultdict(set)
    for player, game, second in seen:
        for moment in range(second, second + seconds):
            games_at[player, moment].add(game)
    want = collections.defaultdict(list)
    for (player, moment), playing in games_at.items():
        if len(playing) > 1:
            want[player].append((moment, len(playing)))
    found = games.players_in_two_games(spark.createDataFrame(rows, MESSAGES), seconds).select(
        "player_id", "overlap_s", "max_games", F.unix_seconds("first_at")).collect()
    assert len(want) == 3
    assert {tuple(r) for r in found} == {(p, len(at), max(n for _, n in at), min(at)[0]) for p, at in want.items()}


def test_presences_are_shuffled_once_and_not_second_by_second(spark):
    found = games.players_in_two_games(spark.createDataFrame([battle(1, 0, "A")], MESSAGES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt_by = [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    assert dealt_by == ["player_id", "player_id, slot"], plan


def test_report_line_cuts_at_every_colon(spark):
    lines = games.weapon_skill_report_lines(spark.createDataFrame([battle(1, 0, "G:1", "a:b")], MESSAGES))
    assert lines.first().line == "G,1, P1 a b, 5.0 average battle points "


def test_shortest_decimal_reads_back(spark):
    rng = random.Random(3)
    values = [rng.randrange(1, 10 ** 6) / rng.randrange(1, 3000) for _ in range(3000)] + [6.0, 0.1, -2.5, 2e-3, 1e7, 123456789.5]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal("v").alias("text")).collect()
    assert [r.text for r in rows] == [repr(r.v) for r in rows]
    assert spark.sql("SELECT 1e22D AS v").select(shortest_decimal("v")).first()[0] == "1" + "0" * 22 + ".0"


def product_aggregate():
    class Product:
        """Product of all values and a count of texts, to check states that are not sums."""
        state, result = "product double, texts long", "product double, texts long"

        def empty(self):
            return {"product": 1.0, "texts": 0}

        def add(self, states, rows):
            return {"product": states["product"] * rows["v"], "texts": states["texts"] + np.array([t is not None for t in rows["t"]])}

        def merge(self, states, others):
            return {"product": states["product"] * others["product"], "texts": states["texts"] + others["texts"]}

        def finish(self, states):
            return states

    return Product()


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_caller_defined_aggregate(spark, batch_rows):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None, ""]), rng.choice([1, None]), rng.choice([-1, 1, 2]), rng.choice(["x", None]))
            for _ in range(60)] + [("hot", 1, 1, "x")] * 100
    expected = {}
    for k, j, v, t in rows:
        product, texts = expected.get((k, j), (1.0, 0))
        expected[k, j] = product * v, texts + (t is not None)
    df = spark.createDataFrame(rows, "k string, j long, v long, t string").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = aggregate_per_key(df, ["k", "j"], ["v", "t"], product_aggregate()).collect()
        assert len(found) == len(expected) and {(r.k, r.j): (r["product"], r.texts) for r in found} == expected
        total = aggregate_per_key(df, [], ["v", "t"], product_aggregate()).collect()
        assert [r.texts for r in total] == [sum(t is not None for *_, t in rows)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_empty_states(spark):
    none = spark.createDataFrame([], "k string, v long, w long")
    mean = WeightedMean("v", "w", "m", "n")
    whole = aggregate_per_key(none, [], ["v", "w"], mean).select(F.isnan("m"), "n").collect()
    assert [tuple(r) for r in whole] == [(True, 0)]
    assert aggregate_per_key(none, ["k"], ["v", "w"], mean).count() == 0
    zero = spark.createDataFrame([("a", 5, 1), ("a", 7, -1)], none.schema)
    row = aggregate_per_key(zero, ["k"], ["v", "w"], mean).first()
    assert math.isnan(row.m) and row.n == 0
    assert math.isnan(aggregate_per_key(none, [], ["v"], Mean("v")).first()[0])


def test_forecast_ignores_outcomes_and_beats_own_share(spark):
    rng = random.Random(5)
    rows = []
    for c in range(1500):  # made-up customers who fall short with their own probability
        chance = rng.betavariate(2, 6)
        rows += [(f"C{c}", "a", "b", "r", "t", 500, 100, None, 0 if rng.random() < chance else 100, datetime.date(2025, month, 1))
                 for month in range(1, 8)]
    cards = spark.createDataFrame(rows, CARD_STATEMENTS)
    last = F.col("payment_date") == F.lit(datetime.date(2025, 7, 1))
    found = payments.short_payment_forecast(cards)
    risks = {r.customer_id: r.risk for r in found.collect()}
    assert len(risks) == 1500 and all(0 <= r <= 1 for r in risks.values())
    edited = cards.withColumn("spent", F.when(last, 0).otherwise(F.col("spent")))
    assert {r.customer_id: r.risk for r in payments.short_payment_forecast(edited).collect()} == risks
    own = cards.where(~last).groupBy("customer_id").agg(F.avg((F.col("payment_cleared") < 70).cast("int")).alias("own"))
    outcome = F.col("short").cast("int")
    errors = found.join(own, "customer_id").agg(F.avg((F.col("risk") - outcome) ** 2), F.avg((F.col("own") - outcome) ** 2)).first()
    assert errors[0] < errors[1]

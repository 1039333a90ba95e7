"""Invariants: sliding windows count every sale three times; results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from eventflow.plans import games as G
from eventflow.plans import retail as R
from eventflow.sources.tables import read_table


def test_sliding_profit_is_three_times_total(spark, sf001):
    messages = read_table(spark, sf001, "store_sale_messages")
    sliding = R.store_profit_sliding(messages).agg(F.sum("profit")).first()[0]
    total = R.sales_profit(messages).agg(F.sum("profit")).first()[0]
    assert sliding == 3 * total


def _bag(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    sales = read_table(spark, sf001, "store_sale_messages")
    battles = read_table(spark, sf001, "battle_messages")
    for job, table in ((R.category_units_every_n, sales), (R.category_units_session, sales),
                       (G.player_scores, battles), (G.weapon_skill_sessions, battles)):
        one = _bag(job(table.repartition(1)))
        many = _bag(job(table.repartition(7, "message_id")))
        assert one == many, job.__name__

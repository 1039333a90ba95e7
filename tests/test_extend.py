"""User-defined functions, table functions, combiners and composite steps equal their built-in forms."""

from __future__ import annotations

import datetime
import math

import pandas as pd
from pyspark.sql import functions as F

from compare import spark_rows
from eventflow.functions.messages import event_time_from_attribute
from eventflow.operators import extend as X
from eventflow.operators import relational as rel
from eventflow.operators.aggregates import Mean, aggregate_per_key
from eventflow.plans import attendance as A
from eventflow.sources.exports import parse_records
from eventflow.sources.tables import read_table


def _same(a, b):
    return sorted(spark_rows(a)[1], key=repr) == sorted(spark_rows(b)[1], key=repr)


def test_user_mean_per_key_equals_built_in(spark, sf001):
    payroll = read_table(spark, sf001, "payroll").repartition(4)
    mine = aggregate_per_key(payroll, ["emp_id"], ["salary"], Mean("salary"))
    built = rel.mean_per_key(payroll, ["emp_id"], "salary", "mean", "n").select("emp_id", "mean")
    assert _same(mine, built)


def test_user_global_mean_and_empty(spark, sf001):
    payroll = read_table(spark, sf001, "payroll")
    mine = aggregate_per_key(payroll, [], ["salary"], Mean("salary")).first()["mean"]
    built = rel.mean_global(payroll, "salary").first()["mean"]
    assert math.isclose(mine, built, rel_tol=1e-12)
    empty = aggregate_per_key(payroll.where("false"), [], ["salary"], Mean("salary")).collect()
    assert len(empty) == 1 and math.isnan(empty[0]["mean"])


def test_map_and_filter_equal_built_in(spark, sf001):
    att = read_table(spark, sf001, "attendance").select("name", "dept")
    mine = X.map_values(att, "name", lambda s: s.str.upper(), "string")
    assert _same(mine, att.withColumn("name", F.upper("name")))
    kept = X.filter_by(att, ["dept"], lambda d: d == "Accounts")
    assert _same(kept, att.where(F.col("dept") == "Accounts"))


def test_flat_map_equals_routing(spark, sf001):
    att = read_table(spark, sf001, "attendance")

    def route(batch: pd.DataFrame) -> pd.DataFrame:
        lengths = batch["name"].str.len()
        short = pd.DataFrame({"tag": "Short_Names", "name": batch["name"][lengths <= 4]})
        long = pd.DataFrame({"tag": "Long_Names", "name": batch["name"][lengths > 4]})
        marked = pd.DataFrame({"tag": "Names_A", "name": batch["name"][batch["name"].str.startswith("A")]})
        return pd.concat([short, long, marked])

    mine = X.flat_map(att.select("name"), route, "tag string, name string")
    assert _same(mine, A.names_by_length(att))


def test_composite_equals_regular_employees(spark, sf001):
    att = read_table(spark, sf001, "attendance").where(F.col("dept").isin("Accounts", "HR"))
    step = X.threshold_report(["dept", "name"], F.lit(1).cast("long"), "days", 30,
                              lambda d, n, days: F.concat_ws(", ", d, n, days.cast("string"), F.lit("Regular employee")))
    assert _same(att.transform(step), A.regular_employees(read_table(spark, sf001, "attendance")))


def test_parse_records_binds_by_position(spark):
    # Made-up export lines for the test.
    lines = spark.createDataFrame([("CT1,Ann,Lee, 12 ,x",), ("CT2,,Bo,3,",)], "value string")
    got = parse_records(lines, [("id", "string"), ("first", "string"), ("last", "string"), ("n", "bigint"),
                                ("rest", "string")]).collect()
    assert [tuple(r) for r in got] == [("CT1", "Ann", "Lee", 12, "x"), ("CT2", "", "Bo", 3, "")]


def test_event_time_from_attribute(spark):
    arrival = datetime.datetime(2025, 3, 1, 0, 0, 5)
    df = spark.createDataFrame([({"ts": "1740787200000"}, arrival), ({}, arrival), ({"ts": "2025-03-01 00:00:01"}, arrival),
                                ({"ts": ""}, arrival), ({"ts": "1" * 14}, arrival), (None, arrival)],
                               "attrs map<string,string>, arrival timestamp")
    got = [r[0] for r in df.select(event_time_from_attribute(F.col("attrs"), "ts", F.col("arrival"))).collect()]
    assert got == [datetime.datetime(2025, 3, 1), arrival, None, None, None, arrival]

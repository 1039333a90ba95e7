"""Relational building blocks on small hand-made tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventflow.operators import relational as rel


def test_values_and_mapping_tables_keep_repeats(spark):
    # Made-up literal rows for the test.
    values = rel.table_from_values(spark, [("a", 1), ("a", 1), ("b", 2)], "k string, v long")
    assert sorted(tuple(r) for r in values.collect()) == [("a", 1), ("a", 1), ("b", 2)]
    mapping = rel.table_from_mapping(spark, {"Accounts": [1, 2], "HR": [3]})
    assert sorted((r.key, list(r.value)) for r in mapping.collect()) == [("Accounts", [1, 2]), ("HR", [3])]


def test_keyed_aggregates_and_union(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), ("a", 2)], "k string, v long")
    assert {r.k: r.n for r in rel.count_per_key(df, ["k"]).collect()} == {"a": 3, "b": 1}
    assert {r.k: r.total for r in rel.sum_per_key(df, ["k"], "v", "total").collect()} == {"a": 5, "b": 5}
    grouped = {r.k: sorted(r.vs) for r in rel.group_values(df, ["k"], "v", "vs").collect()}
    assert grouped == {"a": [1, 2, 2], "b": [5]}
    ordered = {r.k: r.vs for r in rel.sorted_values_with_repeats(df, ["k"], "v", "vs").collect()}
    assert ordered == {"a": [1, 2, 2], "b": [5]}
    both = rel.union_all(df, df.where("k = 'b'"))
    assert both.count() == 5
    means = {r.k: r.mean for r in rel.mean_per_key(df, ["k"], "v").collect()}
    assert math.isclose(means["a"], 5 / 3)
    assert math.isnan(rel.mean_global(df.where(F.lit(False)), "v").first()["mean"])


def test_cogroup_sides_and_sizes(spark):
    # Made-up keyed rows: key 1 has three left and two right rows, key 2 only right rows.
    left = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x")], "id long, a string")
    right = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "id long, b long")
    got = {r.id: (sorted(x.a for x in r.left), sorted(x.b for x in r.right))
           for r in rel.cogroup({"left": (left, ["a"]), "right": (right, ["b"])}, "id").collect()}
    assert got == {1: (["x", "x", "y"], [10, 11]), 2: ([], [12])}


def test_exclusion_with_and_without_broadcast(spark):
    df = spark.createDataFrame([("E1",), ("E2",), ("E3",)], "emp_id string")
    listed = spark.createDataFrame([("E2",), ("E2",), (None,)], "emp_id string")
    for limit in (10, 0):
        kept = rel.exclude_listed(df, listed, "emp_id", max_broadcast_rows=limit)
        assert sorted(r.emp_id for r in kept.collect()) == ["E1", "E3"]

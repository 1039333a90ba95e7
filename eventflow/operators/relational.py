"""Keyed and relational operators on DataFrames.

Each operator is a plain ``DataFrame -> DataFrame`` function built from
built-in expressions, so Catalyst prunes columns, pushes filters into the
scan and plans partial (map-side) aggregation before every shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a side may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def table_from_values(spark: SparkSession, rows: Sequence, schema: T.StructType | str) -> DataFrame:
    """A table from literal rows; repeated rows are kept."""
    return spark.createDataFrame(list(rows), schema)


def table_from_mapping(spark: SparkSession, mapping: Mapping, key_type: str = "string",
                       value_type: str = "array<bigint>") -> DataFrame:
    """One row per entry of a literal mapping: columns ``key`` and ``value``."""
    df = spark.createDataFrame([(dict(mapping),)], f"m map<{key_type},{value_type}>")
    return mapping_entries(df, "m")


def mapping_entries(df: DataFrame, map_col: str, key: str = "key", value: str = "value") -> DataFrame:
    """Turn each entry of a map column into its own row."""
    return df.select(F.explode(F.col(map_col)).alias(key, value))


def count_per_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key; repeated rows count every time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_per_key(df: DataFrame, keys: Sequence[str], value: Column | str, name: str) -> DataFrame:
    """Integer sum per key (partial sums are combined before the shuffle)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(v).alias(name))


def group_values(df: DataFrame, keys: Sequence[str], value: Column | str, name: str) -> DataFrame:
    """All values of a key as a list, repeats kept (the list must fit one row)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.collect_list(v).alias(name))


def sorted_values_with_repeats(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Sorted list of a key's values with repeats, built from value counts.

    The values are counted per (key, value) first, so the shuffle carries one
    row per distinct value rather than one per input row, and a key's list is
    assembled from at most as many entries as it has distinct values.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    entries = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    return (counted.groupBy(*keys)
            .agg(entries.alias("_entries"))
            .select(*keys, F.flatten(F.transform("_entries", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
                    .alias(name)))


def mean_global(df: DataFrame, value: str, name: str = "mean", count_name: str = "n") -> DataFrame:
    """One row: the mean of a column (NaN, not NULL, for no rows) and the row count.

    Integer columns are summed exactly as 38-digit decimals, so the mean does
    not depend on the order in which partial sums meet and cannot overflow.
    """
    col = F.col(value)
    if isinstance(df.schema[value].dataType, T.IntegralType):
        total = F.sum(col.cast("decimal(38,0)")).cast("double")
    else:
        total = F.sum(col.cast("double"))
    n = F.count(col)
    return df.agg(
        F.when(n > 0, total / n).otherwise(F.lit(float("nan"))).alias(name),
        F.count(F.lit(1)).alias(count_name),
    )


def mean_per_key(df: DataFrame, keys: Sequence[str], value: Column | str, name: str = "mean",
                 count_name: str = "n") -> DataFrame:
    """Mean and count per key, from mergeable (sum, count) partials."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.avg(v.cast("double")).alias(name), F.count(F.lit(1)).alias(count_name))


def key_by_first_field(df: DataFrame, columns: Sequence[str], key: str | None = None,
                       rest: str = "rest") -> DataFrame:
    """Key each row by its first field and keep the others, in order, as a list."""
    first, others = columns[0], columns[1:]
    return df.select(F.col(first).alias(key or first),
                     F.array(*[F.col(c).cast("string") for c in others]).alias(rest))


def filter_length(df: DataFrame, column: str, lower: int, upper: int | None = None) -> DataFrame:
    """Keep rows whose text has between ``lower`` and ``upper`` characters, inclusive."""
    n = F.char_length(F.col(column))
    cond = n >= lower if upper is None else n.between(lower, upper)
    return df.where(cond)


def require_integer_column(df: DataFrame, column: str) -> None:
    """Refuse a column that does not hold integers; nothing is cast."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.IntegralType):
        raise TypeError(f"column {column!r} must have an integer type, found {dtype.simpleString()}")


def filter_even(df: DataFrame, column: str) -> DataFrame:
    """Rows whose integer column is even, after checking its type."""
    require_integer_column(df, column)
    return df.where(F.col(column) % 2 == 0)


def route_tagged(df: DataFrame, rules: Sequence[tuple[str, Column]], tag: str = "tag") -> DataFrame:
    """Send each row to every named output whose predicate it satisfies.

    The result has a ``tag`` column; a row matching two rules appears twice.
    It is a single narrow pass, so all outputs share one scan.
    """
    tags = F.array(*[F.when(pred, F.lit(name)) for name, pred in rules])
    return (df.withColumn(tag, F.explode(F.filter(tags, lambda t: t.isNotNull())))
            .select(tag, *[c for c in df.columns]))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Counting moves no rows. A larger side is left to a shuffled join, which adaptive execution may still turn into a broadcast
    once it has measured the real size.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def exclude_listed(df: DataFrame, listed: DataFrame, key: str, listed_key: str | None = None,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Anti join: drop rows whose key appears in a list (repeats in the list change nothing)."""
    lk = listed_key or key
    ids = listed.select(F.col(lk).alias("_listed")).where(F.col("_listed").isNotNull()).distinct()
    ids = broadcast_if_small(ids, max_broadcast_rows)
    return df.join(ids, df[key] == ids["_listed"], "left_anti")


def cogroup(inputs: Mapping[str, tuple[DataFrame, Sequence[str]]], key: str) -> DataFrame:
    """Co-group several keyed tables: one row per key found in any of them.

    ``inputs`` maps an output column name to (table, value columns). Each
    output column holds the list of that table's rows for the key, as
    structs, repeats kept, and an empty list where the table has none. No
    cross product is formed: the tables are stacked and grouped once.
    """
    names = list(inputs)
    types = {n: T.StructType([df.schema[v] for v in values]) for n, (df, values) in inputs.items()}
    stacked = None
    for name, (df, values) in inputs.items():
        part = df.select(F.col(key).alias("_key"),
                         *[(F.struct(*values) if n == name else F.lit(None).cast(types[n])).alias(n)
                           for n in names])
        stacked = part if stacked is None else stacked.unionByName(part)
    aggs = [F.collect_list(F.col(n)).alias(n) for n in names]
    return stacked.groupBy("_key").agg(*aggs).withColumnRenamed("_key", key)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered 1..k.

    Each partition keeps only its own first ``k`` rows before the merge, so
    the data is never fully sorted or shuffled.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in the given order, numbered 1..k.

    Spark cuts each group down to ``k`` rows in every task before the shuffle, so a
    group with very many rows sends few of them on.
    """
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, place.cast("int")).where(F.col(rank) <= k)

"""User-defined logic: scalar functions, table functions and composite steps (aggregates are in ``aggregates``).

Built-in column expressions are always preferred; these entry points are for
logic that cannot be written with them. All of them move data to Python in
Arrow batches (pandas), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_values(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               name: str | None = None) -> DataFrame:
    """Apply a vectorised Python function to one column (one output value per input value)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name or column, udf(F.col(column)))


def filter_by(df: DataFrame, columns: Sequence[str], predicate: Callable[..., pd.Series]) -> DataFrame:
    """Keep rows for which a vectorised Python predicate is truthy."""
    udf = F.pandas_udf(lambda *cols: predicate(*cols).astype(bool), "boolean")
    return df.where(udf(*[F.col(c) for c in columns]))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """A table function: each batch of input rows becomes zero or more output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def composite(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Chain reusable steps into one step, applied with ``DataFrame.transform``."""
    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df
    return run


def threshold_report(keys: Sequence[str], value: Column | str, name: str, minimum_exclusive: int,
                     label: Callable[..., Column]) -> Callable[[DataFrame], DataFrame]:
    """A composite step: sum per key, keep sums above a threshold, add a report line."""
    def sum_step(df: DataFrame) -> DataFrame:
        v = F.col(value) if isinstance(value, str) else value
        return df.groupBy(*keys).agg(F.sum(v).alias(name))

    def keep_step(df: DataFrame) -> DataFrame:
        return df.where(F.col(name) > minimum_exclusive)

    def label_step(df: DataFrame) -> DataFrame:
        return df.withColumn("label", label(*[F.col(c) for c in [*keys, name]]))

    return composite(sum_step, keep_step, label_step)

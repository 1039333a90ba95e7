"""Aggregates defined by the caller: an empty state, adding rows, merging states, a final value.

The caller's functions work on numpy arrays that hold one state or row for each position,
so one call serves many keys. Every row first becomes a state of its own; neighbours of
the same key are then merged pairwise until one is left. A batch with a million rows of
one key therefore takes twenty calls, and so does one with a million keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Arrays = dict[str, np.ndarray]

#: Partial states that a task holds before it passes them on.
HELD_STATES = 1_000_000


class Aggregate(Protocol):
    """A mergeable aggregate over any number of columns.

    ``state`` and ``result`` are DDL texts such as ``"total long, n long"`` and
    ``"mean double, n long"``. ``merge`` must not depend on order or grouping.
    """

    state: str
    result: str

    def empty(self) -> dict[str, Any]:
        """State of no rows."""

    def add(self, states: Arrays, rows: Arrays) -> Arrays:
        """Each state with the row at its position added."""

    def merge(self, states: Arrays, others: Arrays) -> Arrays:
        """Each state merged with the other one at its position."""

    def finish(self, states: Arrays) -> Arrays:
        """Result columns of each state."""


def _arrays(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> Arrays:
    found = {}
    for name in names:
        column = batch.column(name)
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        found[name] = np.array(column.to_numpy(zero_copy_only=False))
    return found


def _key_numbers(keys: pa.Table) -> np.ndarray:
    """One number for each row, the same for rows with equal keys; null equals null."""
    numbers = np.zeros(keys.num_rows, np.int64)
    for column in keys.columns:
        codes = column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        numbers = np.unique(numbers * (int(codes.max(initial=0)) + 1) + codes, return_inverse=True)[1]
    return numbers


def _merged(keys: pa.Table, states: Arrays, aggregate: Aggregate) -> tuple[pa.Table, Arrays]:
    """One state for each key; keys stay in the order of their first rows."""
    numbers = _key_numbers(keys)
    first = np.unique(numbers, return_index=True)[1]
    rank = first[numbers]  # position of the key's first row
    row = np.argsort(rank, kind="stable")
    rank, states = rank[row], {name: values[row] for name, values in states.items()}
    while True:
        begins = np.flatnonzero(np.diff(rank, prepend=-1))
        place = np.arange(len(rank)) - np.repeat(begins, np.diff(begins, append=len(rank)))
        left = np.flatnonzero((place[:-1] % 2 == 0) & (rank[:-1] == rank[1:]))
        if not len(left):
            return keys.take(pa.array(rank)), states
        both = aggregate.merge({n: v[left] for n, v in states.items()}, {n: v[left + 1] for n, v in states.items()})
        for name in states:
            states[name][left] = both[name]
        states = {name: values[place % 2 == 0] for name, values in states.items()}
        rank = rank[place % 2 == 0]


def aggregate_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str], aggregate: Aggregate) -> DataFrame:
    """Apply a caller's aggregate to ``columns`` per key, or to the whole table without keys.

    Each task merges its rows before anything is shuffled, so a busy key sends one state
    per task. Columns reach the caller as numpy arrays: integers with nulls as floats with
    NaN, texts as objects. Without keys the result is one row, also for an empty table.
    """
    keys, columns = list(keys), list(columns)
    key_fields = [df.schema[k] for k in keys]
    state_type = T.StructType.fromDDL(aggregate.state)
    partial_type = T.StructType([*key_fields, *(T.StructField(f"state_{f.name}", f.dataType) for f in state_type)])
    result_type = T.StructType([*key_fields, *T.StructType.fromDDL(aggregate.result)])
    partial_schema, result_schema = to_arrow_schema(partial_type), to_arrow_schema(result_type)

    def rows_of(schema: pa.Schema, of_keys: pa.Table, values: Arrays) -> Iterator[pa.RecordBatch]:
        types = list(schema)[len(keys):]
        made = [pa.array(column, field.type, from_pandas=False) for column, field in zip(values.values(), types)]
        yield from pa.Table.from_arrays([*of_keys.columns, *made], schema=schema).to_batches()

    def states_in(table: pa.Table) -> Arrays:
        return {f.name: values for f, values in zip(state_type, _arrays(table, partial_type.names[len(keys):]).values())}

    def joined(parts: list[tuple[pa.Table, Arrays]]) -> tuple[pa.Table, Arrays]:
        return _merged(pa.concat_tables([p[0] for p in parts]),
                       {f.name: np.concatenate([p[1][f.name] for p in parts]) for f in state_type}, aggregate)

    def key_table(batch: pa.RecordBatch) -> pa.Table:
        table = pa.Table.from_batches([batch])
        return table.select(keys) if keys else pa.table({"": pa.nulls(batch.num_rows)})

    def output_keys(table: pa.Table) -> pa.Table:
        return table if keys else table.select([])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Table, Arrays]] = []
        for batch in batches:
            if batch.num_rows:
                empty = {f.name: np.full(batch.num_rows, aggregate.empty()[f.name]) for f in state_type}
                held.append(_merged(key_table(batch), aggregate.add(empty, _arrays(batch, columns)), aggregate))
            if sum(len(part[0]) for part in held) > HELD_STATES:
                found = joined(held)
                yield from rows_of(partial_schema, output_keys(found[0]), found[1])
                held = []
        if held:
            found = joined(held)
            yield from rows_of(partial_schema, output_keys(found[0]), found[1])

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key: list[tuple[pa.Table, Arrays]] = []  # rows are sorted, so only the last key can go on
        for batch in batches:
            if batch.num_rows:
                of_keys, states = joined([*open_key, (key_table(batch), states_in(pa.Table.from_batches([batch])))])
                done = len(of_keys) - 1
                open_key = [(of_keys.slice(done), {n: v[done:] for n, v in states.items()})]
                if done:
                    yield from rows_of(result_schema, output_keys(of_keys.slice(0, done)),
                                       aggregate.finish({n: v[:done] for n, v in states.items()}))
        for of_keys, states in open_key:
            yield from rows_of(result_schema, output_keys(of_keys), aggregate.finish(states))

    partials = df.select(*keys, *columns).mapInArrow(partial, partial_type)
    if keys:
        return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(final, result_type)
    nothing = aggregate.empty()
    start = df.sparkSession.createDataFrame([tuple(nothing[f.name] for f in state_type)], partial_type)
    return partials.union(start).repartition(1).mapInArrow(final, result_type)


class Mean:
    """Mean of one numeric column, NaN without values."""

    state = "total double, n long"

    def __init__(self, column: str, name: str = "mean"):
        self.column = column
        self.result = f"{name} double"

    def empty(self) -> dict[str, Any]:
        return {"total": 0.0, "n": 0}

    def add(self, states: Arrays, rows: Arrays) -> Arrays:
        values = rows[self.column].astype(np.float64)
        present = ~np.isnan(values)
        return {"total": states["total"] + np.where(present, values, 0), "n": states["n"] + present}

    def merge(self, states: Arrays, others: Arrays) -> Arrays:
        return {name: states[name] + others[name] for name in states}

    def finish(self, states: Arrays) -> Arrays:
        return {"mean": ratio(states["total"], states["n"])}


def ratio(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """total / count, NaN where the count is 0."""
    return np.where(count == 0, np.nan, total / np.where(count == 0, 1, count))


class WeightedMean:
    """Mean of an integer column weighted by another, NaN where the weights add up to 0, and the weights' sum."""

    state = "total long, weight long"

    def __init__(self, value: str, weight: str, mean_name: str, weight_name: str):
        self.value, self.weight = value, weight
        self.result = f"{mean_name} double, {weight_name} long"

    def empty(self) -> dict[str, Any]:
        return {"total": 0, "weight": 0}

    def add(self, states: Arrays, rows: Arrays) -> Arrays:
        return {"total": states["total"] + rows[self.value] * rows[self.weight], "weight": states["weight"] + rows[self.weight]}

    def merge(self, states: Arrays, others: Arrays) -> Arrays:
        return {name: states[name] + others[name] for name in states}

    def finish(self, states: Arrays) -> Arrays:
        return {"mean": ratio(states["total"], states["weight"]), "weight": states["weight"]}

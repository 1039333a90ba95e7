"""Vector codes against a plain k-means over Python integers on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from eventflow.llm.vector_codes import nearest, roots, spread_pivots, squared, vector_codes

VECTOR = "vec_id long, embedding array<float>, label int, parts string, guides string"


def plain_codes(rows, rounds=6):
    """Codes, errors and codebooks by evaluating every entry for every part."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[0])
    width = len(kept[0][1]) // 8
    cut = [[v[p * width:(p + 1) * width] for p in range(8)] for _, v, _ in kept]
    books = [[list(v[p]) for v in cut[:16]] for p in range(8)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p in range(8):
            members = [[] for _ in books[p]]
            for v in cut:
                members[assign(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    found = [[assign(v[p], books[p]) for p in range(8)] for v in cut]
    return {(row[0], row[2], "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for row, f in zip(kept, found)}, books


@pytest.mark.parametrize("spread", [0.0005, 0.1, 3.0])
def test_same_codes_as_plain_means(spark, spread):
    rng = random.Random(4)
    rows = [(i, [float(np.float32(rng.gauss(rng.choice([0, 2 * spread]), spread))) for _ in range(16)],
             rng.choice([None, 1, 2])) for i in rng.sample(range(1000), 300)]
    rows += [(1001, rows[0][1], 1), (1002, None, 1), (-5, [None] * 16, 1), (-4, [math.nan] * 16, 1), (-3, [math.inf] * 16, 1)]
    codes, books = vector_codes(spark, spark.createDataFrame([(*r, "extra", "extra") for r in rows], VECTOR).repartition(5))
    expected, plain_books = plain_codes(rows)
    assert books.tolist() == plain_books
    assert {tuple(row) for row in codes.collect()} == expected


def test_bounds_never_rule_out_the_nearest():
    rng = np.random.default_rng(5)
    for _ in range(50):
        parts, entries = rng.integers(-30, 30, (200, 3)), rng.integers(-30, 30, (16, 3))
        pivots = spread_pivots(entries[::-1])
        found, distance = nearest(parts, roots(squared(parts[:, None] - pivots[None])), entries, pivots)
        every = squared(parts[:, None] - entries[None])
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_irregular_vectors(spark):
    make = lambda rows: spark.createDataFrame([(*r, None, None) for r in rows], VECTOR)
    assert vector_codes(spark, make([(1, None, 1)]))[0].count() == 0
    few = vector_codes(spark, make([(1, [1.0] * 8, 1), (1, [1.0] * 8, 1), (None, [], None), (3, [1e30, 2.0], None)]))[0].collect()
    assert len(few) == 4 and few[0].error == few[1].error == 0

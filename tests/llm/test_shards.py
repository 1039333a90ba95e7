"""Shards: every row placed once, nearly equal bytes, positions without gaps, small edits."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from eventflow.llm.shards import assign_shards, rebalanced


def test_all_rows_in_even_shards(spark, make_documents):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(0, 400)) for i in range(6000)] + [(None, None), (7, None), (7, None), (5999, "x" * 9000)]
    placed = assign_shards(spark, make_documents(rows), shards=5, slots=512).collect()
    assert len(placed) == len(rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in placed) == sorted(
        ((-1 if i is None else i) or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5
    assert assign_shards(spark, make_documents([])).count() == 0


def test_rebalancing_moves_few_slots():
    rng = random.Random(3)
    weights = [rng.randrange(900, 1100) for _ in range(1000)]
    before = [slot % 10 for slot in range(1000)]
    after = rebalanced(before, weights, 10)
    assert sum(a != b for a, b in zip(before, after)) < 100
    weights[17] = 50_000  # one slot grows: only others move away from it
    grown = rebalanced(after, weights, 10)
    loads = [sum(w for w, s in zip(weights, grown) if s == shard) for shard in range(10)]
    assert max(loads) - min(loads) < 1100

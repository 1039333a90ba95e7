"""Fingerprint groups against all pairs, on made-up texts and random fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from eventflow.llm import fingerprints
from eventflow.llm.fingerprints import fingerprint, fingerprint_groups, fingerprint_links, links_in_full, links_in_shard, part_mask


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], bits: int = 4) -> dict[int, int]:
    """Smallest position reachable from each position, by comparing all pairs."""
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if low[j] < low[i] and (a ^ b).bit_count() <= bits:
                    low[i], changed = low[j], True
    return dict(enumerate(low))


def near_values(rng, centres: int, each: int, flips: int) -> np.ndarray:
    """Distinct random fingerprints in clusters."""
    found = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            value = centre
            for _ in range(rng.randrange(flips + 1)):
                value ^= 1 << rng.randrange(64)
            found.add(value)
    return np.array(sorted(found, key=lambda v: v * 0x9E3779B97F4A7C15 % (1 << 64)), np.uint64)


def roots_of(values, links) -> list[int]:
    place = {int(v): i for i, v in enumerate(values)}
    groups = fingerprints.merged(np.arange(len(values)), *(np.array([place[int(v)] for v in side], np.int64)
                                                           for side in np.reshape(links, (-1, 2)).T))
    return groups.tolist()


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    rng = random.Random(6)
    texts = ["", " \n", "One", "one two THREE", "É é É é É"] + [
        "".join(rng.choice("abÄB \t\x0b\x1f ") for _ in range(rng.randrange(400))) for _ in range(30)]
    for block in (1 << 20, 16):
        monkeypatch.setattr(fingerprints, "BLOCK_BYTES", block)
        assert [fingerprint(t.encode()) & (1 << 64) - 1 for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("shape", [(300, 3, 5), (3, 300, 8), (1, 900, 12)])
def test_search_connects_what_all_pairs_connect(monkeypatch, shape):
    monkeypatch.setattr(fingerprints, "COMPARED", 16)
    values = near_values(random.Random(7), *shape)
    expected = list(plain_groups([int(v) for v in values]).values())
    assert roots_of(values, links_in_full(values, values[:0], 4)) == expected
    found = [links for tree in range(3) for links in links_in_shard(values, values[:0], part_mask(tree), 1, 4)]
    assert roots_of(values, np.concatenate(found)) == expected


@pytest.mark.parametrize("group_rows", [1_000_000, 40])
def test_sharded_search(spark, group_rows):
    values = near_values(random.Random(8), 150, 4, 5)
    nodes = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = fingerprint_links(spark, nodes, shard_rows=50, group_rows=group_rows).collect()
    assert roots_of(values, np.array([[a, b] for a, b in links], np.int64).view(np.uint64)) == list(
        plain_groups([int(v) for v in values]).values())


def test_document_groups(spark, make_documents):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choices(words, k=rng.randrange(200))) for _ in range(60)]
    texts = base + [t.replace("w1", "W1", 3) for t in base[:20]] + [t + " end" for t in base] + ["", None, " ", "x " * 100_000]
    rows = [(1000 - i, text) for i, text in enumerate(texts)] + [(1000, base[0]), (None, base[1]), (None, "only here")]
    found = fingerprint_groups(spark, make_documents(rows)).collect()
    prints = sorted({plain_fingerprint(t or "") for _, t in rows})
    root = {p: prints[r] for p, r in zip(prints, plain_groups(prints).values())}
    least = {}
    for i, text in rows:
        if i is not None:
            key = root[plain_fingerprint(text or "")]
            least[key] = min(i, least.get(key, i))
    expected = [(i, plain_fingerprint(t or ""), least.get(root[plain_fingerprint(t or "")])) for i, t in rows]
    assert sorted((r.doc_id or 0, r.fingerprint & (1 << 64) - 1, r.component_id or 0) for r in found) == sorted(
        (i or 0, p, c or 0) for i, p, c in expected)
    assert fingerprint_groups(spark, make_documents([])).count() == 0

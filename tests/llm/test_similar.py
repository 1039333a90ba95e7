"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventflow.llm.similar import outline, signatures, similar_documents, without_near_copies


COLUMNS = ["doc_id", "n_shingles", "component_id"]


def brute_force(rows, words, percent):
    """Component and set size per row, from all pairs."""
    sets = []
    for _, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def edited(rng, text, edits):
    tokens = text.split(" ")
    for _ in range(edits):
        tokens[rng.randrange(len(tokens))] = f"w{rng.randrange(50)}"
    return " ".join(tokens)


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_components_equal_all_pairs(make_documents, words, percent):
    rng = random.Random(words)
    rows = []
    for length in (1, 3, 6, 9, 14, 25, 60, 150, 400):
        for _ in range(3):
            base = " ".join(f"w{rng.randrange(900)}" for _ in range(length))
            rows.append(base)
            rows += [edited(rng, base, rng.randrange(1, 2 + length // 40)) for _ in range(6)]
            rows.append(base.upper())
    rows += [None, "", " \t\n", "a", "a a a a a a a a a a", "é x", "x" * 50_000, "so " * 9_000]
    numbered = list(enumerate(rows)) + [(3, rows[3]), (2000, rows[40])]
    docs = make_documents(numbered)
    got = sorted(map(tuple, similar_documents(
        docs.sparkSession, docs, words, percent).select(*COLUMNS).collect()))
    assert got == brute_force(numbered, words, percent)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [*range(6, 60), *range(60, 900, 37)]:
        for _ in range(12):
            base = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            other = np.unique(np.concatenate((base[rng.integers(0, max(2, size // 6)):],
                                              rng.integers(0, 1 << 63, rng.integers(0, 1 + size // 8), dtype=np.uint64))))
            base = np.unique(base)
            common = len(np.intersect1d(base, other))
            if len(other) and 100 * common >= 85 * (size + len(other) - common) and common < max(size, len(other)):
                assert len(np.intersect1d(signatures(base, 85), signatures(other, 85)))


def test_outlines_differ_no_more_than_sets():
    rng = np.random.default_rng(6)
    for size in (0, 1, 7, 150, 5000):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for changed in (0, 1, 20, 900):
            other = np.unique(np.concatenate((base[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64))))
            bits = sum(int(x).bit_count() for x in (outline(base) ^ outline(other)).view(np.uint64))
            assert bits <= len(np.setxor1d(base, other))


def test_empty_table_and_clashing_columns(make_documents):
    docs = make_documents([])
    assert similar_documents(docs.sparkSession, docs).count() == 0
    docs = make_documents([(1, "a b c d e f"), (2, "a b c d e f")]).selectExpr("*", "1 as node", "2 as size", "3 as id")
    assert {tuple(r) for r in similar_documents(docs.sparkSession, docs).select(*COLUMNS).collect()} == {(1, 2, 1), (2, 2, 1)}


def test_one_document_of_each_group_stays_with_its_own_columns(make_documents):
    rows = [(3, "a b c d e f g"), (1, "A b c d e f g"), (1, "A b c d e f g"), (2, ""), (4, None), (5, "x y z")]
    docs = make_documents(rows).selectExpr("*", "doc_id * 10 as row_key", "doc_id * 100 as _row_key", "'n' as node")
    kept = without_near_copies(docs.sparkSession, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.row_key, r._row_key) for r in kept.collect()) == [(i, 10 * i, 100 * i) for i in (1, 2, 4, 5)]

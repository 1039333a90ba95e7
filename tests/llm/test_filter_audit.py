"""Filter interactions against a plain replay of every order over small made-up documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from eventflow.llm.filter_audit import filter_interactions, packed, unpacked

DOCUMENT = "doc_id long, text string, source string, id string, part string"


def replayed(documents, labels):
    """Apply all 120 orders document by document."""
    good = {i for i, quality, _ in labels if quality == 1} - {None}
    toxic = {i for i, _, bad in labels if bad == 1} - {None}
    least = {}
    for i, text, _ in documents:
        rank = float("inf") if i is None else i
        least[text or ""] = min(rank, least.get(text or "", rank))
    counts, parts = Counter(), set()
    for i, text, source in documents:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": (float("inf") if i is None else i) > least[text]}
        parts.add(part)
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                at = (part, order, step)
                counts[at, "removed"] += fails[name] and not gone
                counts[at, "redundant"] += fails[name] and gone
                counts[at, "unique"] += [n for n in fails if fails[n]] == [name]
                counts[at, "good"] += fails[name] and not gone and i in good
                counts[at, "toxic"] += fails[name] and not gone and i in toxic
                counts[part, name] += fails[name] and not gone
                gone = gone or fails[name]
                counts[at, "kept"] += not gone
    return {(part, order, step): (*(counts[(part, order, step), n] for n in
                                    ("kept", "removed", "redundant", "unique", "good", "toxic")), counts[part, order[step - 1]])
            for part in parts for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def test_every_order_matches_a_replay(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose, prose + " $", "Short", "", None, "la " * 80, "LOUD " * 80, prose.upper(), "tab\x0bword " * 70 + "#",
             prose, "é" * 30, "\x1c".join("ab") + " x" * 60]
    documents = [(i, text, ["web", "books", None, ""][i % 4]) for i, text in enumerate(texts)]
    documents += [(3, "Short", "web"), (3, "Short", "books"), (None, prose, "web"), (None, "own text", "web"), (40, "Short", None)]
    labels = [(0, 1, 0), (1, 1, 1), (2, 0, 1), (2, 1, None), (3, 1, 1), (6, None, 1), (99, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*row, "extra", "extra") for row in documents], DOCUMENT)
    found = filter_interactions(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert rows == replayed(documents, labels)


def test_fields_do_not_run_over():
    import numpy as np
    ones = packed(np.ones(600))
    assert (unpacked(ones * ((1 << 63) - 1)) == (1 << 63) - 1).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], DOCUMENT)
    assert filter_interactions(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0

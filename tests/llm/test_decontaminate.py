"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

from eventflow.llm import decontaminate
from eventflow.llm.decontaminate import contamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    result = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            tokens = words_of(item)
            length = min(10, len(tokens))
            windows = {tuple(tokens[i:i + length]) for i in range(len(tokens) - length + 1)} if length else set()
            for i in range(len(words) - length + 1 if length else 0):
                if tuple(words[i:i + length]) in windows:
                    hit |= set(range(i, i + length))
                    ids.add(item_id)
        names = sorted(map(str, ids - {None}))
        result.append((doc_id, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                       bool(hit)))
    return sorted(result, key=str)


def made_up_case(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "Zug", "x9", "q"]) + str(rng.randrange(40))
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.randrange(10, 40))) for i in range(12)]
    items += [(20, "one two"), (21, text(7)), (22, None), (23, " ?! "), (3, items[3][1]), (None, text(12)), (100, "é")]
    docs = []
    for i in range(60):
        body = text(rng.randrange(0, 60))
        source = words_of(rng.choice([t for _, t in items if t]))
        cut = rng.randrange(0, max(1, len(source) - 9))
        docs.append((i, body + " " + " ".join(source[cut:cut + rng.randrange(5, 30)]).upper() + " " + text(9)))
    return docs + [(61, None), (62, ""), (5, docs[5][1]), (63, "one two " * 20_000)], items


def test_equals_search_of_all_windows(spark, make_documents, monkeypatch):
    docs, items = made_up_case(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items)
    assert sum(row[5] for row in expected) > 10
    assert sorted(map(tuple, contamination(spark, make_documents(docs), benchmark).collect()), key=str) == expected
    monkeypatch.setattr(decontaminate, "FILTER_BITS", 8)  # lets nearly every window through, as a huge benchmark would
    assert sorted(map(tuple, contamination(spark, make_documents(docs), benchmark).collect()), key=str) == expected


def test_spans_are_disjoint_and_whole(spark, make_documents):
    item = " ".join(f"made{i}" for i in range(30))  # made up for the test, like the texts around it
    text = f"x {item} y " + " ".join(item.split()[5:15] + item.split()[15:25]) + " z " + " ".join(item.split()[:9])
    benchmark = spark.createDataFrame([(7, item), (8, item)], "item_id long, text string")
    row = decontaminate.find_benchmark_passages(spark, make_documents([(1, text)]), benchmark).first()
    assert (row.spans, row.item_ids) == ([[1, 31], [32, 52]], [7, 8])


def test_empty_tables(spark, make_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(spark, make_documents([]), none).count() == 0
    row = contamination(spark, make_documents([(1, "a b")]), none).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)

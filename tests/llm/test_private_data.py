"""Personal data against plain regular expressions, and discovery by context.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from eventflow.llm.private_data import find_private_data, label_before, masked, span_list

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain(text):
    spans = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), number, m.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def card(rng):
    body = "".join(str(rng.randrange(10)) for _ in range(15))
    return next(body + str(d) for d in range(10) if luhn(body + str(d)))


def test_base_spans_equal_plain_expressions(spark, make_documents):
    rng = random.Random(8)
    bits = ["a", "é", "🙂", " ", " ", ".", "-", "@", "+", "(", ")", "1", "42", "255", "256", "x.y", "_", "%", "a@b.c", "\n",
            "1.2.3.4", "+1 (555) 555-0100", "007.1.1.1", "99999999999.1.1.1", "00000000255.1.1.1"]
    rows = [(i, "".join(rng.choice(bits + [card(rng)]) for _ in range(rng.randrange(1, 60)))) for i in range(1500)]
    rows += [(9000, None), (9001, ""), (9002, "a@b.c_d@e.f.g"), (9003, "1" * 40_000), (9004, "a." * 40_000),
             (9005, "+1" + " " * 30_000), (3, rows[3][1]), (None, "me@here.org")]
    got = find_private_data(spark, make_documents(rows)).select("doc_id", span_list("base")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, plain(t)) for i, t in rows), key=str)


def test_context_finds_more_and_masking_takes_effect(spark, make_documents):
    rng = random.Random(9)
    filler = "the cat saw the dog and the sun set on the day"
    rows = [(i, f"{filler} account: {card(rng)} {filler} the {card(rng)}") for i in range(20)]
    rows += [(100, f"é account: AB-{10**7 + 1} x"), (101, f"the serial{10**8} here"), (102, filler), (103, None)]
    docs = make_documents(rows).withColumns(
        {name: F.lit("own column") for name in ("spans", "masked_key", "masked_spans", "row_key")})
    texts = {r.doc_id: r.text for r in masked(spark, docs).collect()}
    assert masked(spark, docs).columns == docs.columns
    assert texts[0] == f"{filler} account: [CARD] {filler} the [CARD]"
    assert texts[100] == "é account: [ID] x"
    assert [texts[i] for i in (101, 102, 103)] == [rows[21][1], filler, None]
    assert find_private_data(spark, make_documents([])).count() == 0


def test_few_known_values_lead_to_many_unseen_ones(spark, make_documents):
    rng = random.Random(10)
    texts = [f"account: {card(rng)} is open" for _ in range(4)]
    texts += [f"account: AB-{10**7 + i} is open" for i in range(60)]
    texts += [f"member: AB-{10**7 + i} is here" for i in range(3)]  # known only from the accounts
    texts += [f"member: CD-{10**7 + i} is here" for i in range(30)]
    texts += [f"badge: CD-{10**7 + i} is lost" for i in range(3)]  # known only from the members
    texts += [f"badge: EF-{10**7 + i} is lost" for i in range(5)]
    others = [f"part AB-{10**7 + i} and part of it" for i in range(9)]  # half of what follows is no identifier
    others += [f"build: GH-{10**7 + i} is done" for i in range(30)]  # nothing known follows
    rows = list(enumerate(texts + others))
    found = {r.doc_id: r.spans for r in find_private_data(spark, make_documents(rows)).select(
        "doc_id", span_list("spans").alias("spans")).collect()}
    assert [text for i, text in enumerate(texts) if not found[i]] == []
    assert {found[i] for i in range(len(texts), len(rows))} == {""}


def test_labels_may_lie_far_before_a_match_and_be_long(spark):
    long_label = "x" * 90 + ":"
    gaps = ["Call my Phone: ", "phone:" + " " * 100, f"a {long_label} ", long_label, " " * 80, "", "one\ntwo"]
    found = [r[0] for r in spark.createDataFrame([(i, g) for i, g in enumerate(gaps)], "i int, gap string").orderBy("i")
             .select(label_before(F.col("gap"))).collect()]
    assert found == ["phone:", "phone:", long_label, long_label, "", "", "two"]

"""Rule measurements against plain Python, and policies read from the ledger."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventflow.llm.quality_rules import POLICIES, RULES, ablation, mask, measure, rejected, rule_ledger


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def test_measurements_equal_plain_python():
    rng = random.Random(3)
    texts = ["", " ", "\n\n", "a", "A a A a A a", "é|ü\n é|ü\né|ü", "x\n\nx\n x\nx"]
    texts += ["".join(rng.choice(["a", "b", "B", "é", "#", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(300)))
              for _ in range(200)]
    got = measure([text.encode() for text in texts])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*(got[name].tolist() for name in names))) == [plain(text) for text in texts]


def test_policies_and_ablation(make_documents):
    rng = random.Random(4)
    good = " ".join(f"word{rng.randrange(10**6)}" for _ in range(80))
    rows = [(1, good), (2, good.upper()), (3, "word " * 90), (4, None), (5, good.replace(" ", "### ")), (6, "few")]
    ledger = rule_ledger(make_documents(rows)).cache()
    kept = {r.doc_id for r in ledger.where(~rejected(2)).collect()}
    assert kept == {1}
    assert {r.doc_id for r in ledger.where(~rejected(1)).collect()} == {1, 2, 5}
    report = {r.rule: (r.failed, r.rejected_alone) for r in ablation(ledger, 2).collect()}
    for rule in RULES:
        bit = mask((rule,))
        hit = F.col("failed").bitwiseAND(F.lit(bit)) != 0
        assert report[rule] == (ledger.where(hit).count(), ledger.where(F.col("failed") == bit).count())
    assert set(report) == set(POLICIES[2])
    assert rule_ledger(make_documents([])).count() == 0


def test_texts_are_read_once_for_all_policies(spark, make_documents):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = make_documents([(i, "some words " * i) for i in range(40)]).select("doc_id", "text")
    ledger = rule_ledger(rows.mapInArrow(counted, rows.schema))
    assert [ledger.where(rejected(version)).count() for version in POLICIES] == [40, 40]
    assert ablation(ledger, 2).count() == len(RULES)
    assert reads.value == 40

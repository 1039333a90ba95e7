"""Held-out rows of the learned scores: which they are, and that nothing is learned from them."""

from __future__ import annotations

import random
import zlib

import pytest

from eventflow.llm.language import language_query
from eventflow.llm.quality_cnn import quality_query
from eventflow.llm.toxicity import toxicity_query


@pytest.mark.parametrize("query, divisor, remainder, limit", [
    (quality_query, 4, 2, 0.7), (toxicity_query, 5, 0, 0.5), (language_query, 4, 2, None)])
def test_held_out_rows_teach_nothing(spark, tmp_path, query, divisor, remainder, limit):
    rng = random.Random(8)
    held_out = lambda i: zlib.crc32(str(i).encode()) % divisor == remainder
    rows = []
    for i in range(160):  # texts and labels are made up for the test
        good = i % 2
        text = " ".join(f"{'ba' if good else 'zu'}{rng.randrange(99)}" for _ in range(rng.randrange(5, 40)))
        rows.append((i, text + (" fine" if good else " rotten scoundrel ###"), good))

    def run(name, label_of):
        folder = f"{tmp_path}/{name}"
        docs = [(i, text, "ab"[label_of(i, good)], "made up", len(text)) for i, text, good in rows]
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
            f"{folder}/documents.parquet")
        labels = [(i, label_of(i, good), 1 - label_of(i, good)) for i, _, good in rows]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return sorted(query(spark, folder).collect(), key=lambda row: row.doc_id)

    got = run("right", lambda i, good: good)
    assert [row.held_out for row in got] == [held_out(i) for i, _, _ in rows]
    assert all(0 <= row.score <= 1 for row in got)
    if limit:
        assert [row.predicted for row in got] == [int(row.score >= limit) for row in got]
    assert run("flipped", lambda i, good: 1 - good if held_out(i) else good) == got
    assert run("all flipped", lambda i, good: 1 - good) != got

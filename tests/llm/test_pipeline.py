"""The whole pipeline on a few rows; all texts and addresses are made up for the tests."""

from __future__ import annotations

import random

import sentencepiece

import corpus_pipeline
from eventflow.llm.pieces import default_model_file


def test_decisions_take_effect(spark, make_documents, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    copy, passage = text(60), text(30)
    rows = [(i, text(40) + " rotten fool" * 2) for i in range(30)]
    rows += [(100 + i, text(40)) for i in range(60)]
    rows += [(200, copy), (201, copy + " more"), (202, copy), (202, copy), (203, f"{text(9)} {passage} {text(9)}"),
             (204, "mail me@here.org now"), (205, None), (206, ""), (None, "no id"), (205, text(20))]
    docs = make_documents(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i < 30)) for i, _ in rows if i is not None and i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = sorted(r.doc_id if r.doc_id is not None else -1 for r in result)
    assert kept == [-1, *range(100, 160), 200, 204, 205, 205, 206]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    ids = {r.doc_id: r.ids for r in result}
    assert library.decode(ids[204]) == "mail [EMAIL] now" and ids[206] == [1, 2]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0

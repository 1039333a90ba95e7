"""Language identification: multinomial naive Bayes over hashed character trigrams.

Trigrams of all labelled documents are counted inside the tasks, one row per
language and bucket, and summed by Spark. The table of log probabilities has a
fixed number of buckets per language, so it is small enough to broadcast; scoring
looks up every trigram of a text with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.texts import text_slices
from eventflow.sources.tables import read_table

BUCKETS = 1 << 13
UNDETERMINED = "und"
#: Trigrams overlap, so a long text counts as this many independent ones in its score; the prediction uses all.
INDEPENDENT_TRIGRAMS = 60
_FOLD = np.arange(128, dtype=np.uint64)
_FOLD[65:91] += 32
_FOLD[[*range(33), *range(48, 58)]] = 32  # digits and control characters say nothing about a language


def trigram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character trigrams of the texts, and where each text begins.

    Two blanks before and after each text keep its trigrams free of its neighbours' characters.
    """
    decoded = [text.decode("utf-8", "replace") for text in texts]
    data = np.frombuffer(f"  {'  '.join(decoded)}  ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    ascii_only = data < 128
    data[ascii_only] = _FOLD[data[ascii_only]]
    code = data[:-2] << np.uint64(42) | data[1:-1] << np.uint64(21) | data[2:]
    code *= np.uint64(0x9E3779B97F4A7C15)
    starts = np.cumsum([0, *(len(text) + 2 for text in decoded)])
    return (code >> np.uint64(51)).astype(np.int64), starts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for part, texts in text_slices(batches):
        buckets, starts = trigram_buckets(texts)
        langs = part.column("lang").to_pylist()
        names = sorted(set(langs))
        numbers = np.array([names.index(lang) for lang in langs])
        counts = np.bincount(np.repeat(numbers, np.diff(starts)) * BUCKETS + buckets[:starts[-1]],
                             minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
        for name, row in zip(names, counts):
            totals[name] = totals[name] + row if name in totals else row
    for name, row in totals.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                          pa.array(row[used])], ["lang", "bucket", "n"])


def train_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities per bucket, from all rows with text and lang."""
    rows = (documents.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(_counted, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    langs = sorted({row.lang for row in rows})
    counts = np.full((len(langs), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(langs)}
    for row in rows:
        counts[place[row.lang], row.bucket] += row.n
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _identified(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = model.value
        for part, texts in text_slices(batches):
            buckets, starts = trigram_buckets(texts)
            sums = np.stack([np.add.reduceat(row[buckets], starts[:-1], dtype=np.float64) for row in table], axis=1) \
                if langs else np.zeros((len(texts), 1))
            mean = sums / np.diff(starts)[:, None]
            weight = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(np.diff(starts), INDEPENDENT_TRIGRAMS)[:, None])
            best = mean.argmax(axis=1)
            known = [bool(langs) and any(map(str.isalpha, text.decode("utf-8", "replace"))) for text in texts]
            score = np.where(known, 1 / weight.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([langs[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                pa.array(score)], ["doc_id", "lang_pred", "score"])
    return run


def identify_languages(spark: SparkSession, documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each text's language from labelled documents (text, lang).

    Returns doc_id, lang_pred and score, the posterior of the prediction. A null
    text, one without a letter, and any text when nothing is labelled get "und"
    with score 0.
    """
    model = spark.sparkContext.broadcast(train_languages(labelled))
    return documents.select("doc_id", "text").mapInArrow(
        _identified(model), "doc_id long, lang_pred string, score double")


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    rows = identify_languages(spark, documents, documents.where(~F.coalesce(held_out, F.lit(False))))
    return rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")

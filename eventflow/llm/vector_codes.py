"""Compression of vectors to eight small codes with exact integer codebooks.

Vectors become integers and are cut into eight parts. Each part position has a codebook
of up to 16 entries, refined in rounds as in k-means, and a part is coded by its nearest
entry. All distances are integers, so the result does not depend on how rows are divided.

Most entries are ruled out without computing their distance. Each codebook has a few
fixed pivots, and every part's distances to them are computed once and stored. In each
round only the distances from entries to pivots are new. By the triangle inequality the
difference between the two is a lower bound for the distance of part and entry: the
entry with the least bound is evaluated first, and then only those whose bound does not
exceed the distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import stored
from eventflow.sources.tables import read_table

PARTS = 8
ENTRIES = 16
PIVOTS = 4
ROUNDS = 6
SCALE = 4096


def roots(squares: np.ndarray) -> np.ndarray:
    """Whole part of the square roots of integers."""
    found = np.sqrt(squares).astype(np.int64)
    found -= found * found > squares
    return found + ((found + 1) * (found + 1) <= squares)


def squared(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def integer_parts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's vectors as integers: one row of ``width`` components for each of their parts.

    Shorter vectors end in zeros. Components beyond what 64-bit squares can hold are set
    to the largest that fits.
    """
    vectors = batch.column("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    limit = isqrt((1 << 62) // (PARTS * width)) // 2
    flat = np.clip(np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -limit, limit)
    found = np.zeros((len(vectors), PARTS * width), np.int64)
    found[np.arange(PARTS * width) < lengths[:, None]] = flat
    return found.reshape(len(vectors), PARTS, width)


def spread_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries of one codebook that lie far from each other, the first entry included."""
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(np.min([squared(entries - entries[i]) for i in chosen], axis=0).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, guides: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one of equals, and the squared distance.

    ``guides`` are the whole distances from the parts to the pivots.
    """
    of_entries = roots(squared(entries[:, None] - pivots[None]))
    bounds = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(len(pivots)):  # rounding both distances down may add up to one
        np.maximum(bounds, np.abs(guides[:, k, None] - of_entries[None, :, k]) - 1, out=bounds)
    first = bounds.argmin(axis=1)
    best = squared(parts - entries[first])
    bounds[np.arange(len(parts)), first] = np.iinfo(np.int32).max
    row, entry = np.nonzero(bounds * bounds <= best[:, None])
    rank = np.full((len(parts), len(entries)), np.iinfo(np.int64).max)
    rank[np.arange(len(parts)), first] = best
    rank[row, entry] = squared(parts[row] - entries[entry])
    found = rank.argmin(axis=1)
    return found, rank[np.arange(len(parts)), found]


def _prepared(width: int, pivots: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = integer_parts(batch, width)
            guides = np.concatenate([roots(squared(parts[:, i, None] - pivots[i][None])) for i in range(PARTS)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), *(_lists(rows) for rows in (parts, guides))],
                ["vec_id", "label", "parts", "guides"])
    return run


def _lists(rows: np.ndarray) -> pa.Array:
    """One list of 32-bit integers for each row."""
    values = rows.reshape(len(rows), -1)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32).ravel()))


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray,
              pivots: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its integer parts, their nearest entries and the squared distances."""
    width = books.shape[2]
    for batch in batches:
        parts = batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(-1, PARTS, width)
        guides = batch.column("guides").flatten().to_numpy().astype(np.int64).reshape(len(parts), PARTS, -1)
        found = [nearest(parts[:, i], guides[:, i], books[i], pivots[i]) for i in range(PARTS)]
        yield (batch, parts, *(np.stack(rows, axis=1) for rows in zip(*found)))


def _entry_sums(books: np.ndarray, pivots: list[np.ndarray]):
    """Component sums and counts of the parts nearest to each entry, once for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        for _, parts, entries, _ in _assigned(batches, books, pivots):
            for i in range(PARTS):
                np.add.at(totals[i], entries[:, i], np.pad(parts[:, i], ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])
    return run


def _coded(books: np.ndarray, pivots: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, entries, errors in _assigned(batches, books, pivots):
            codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(errors.sum(axis=1))],
                ["vec_id", "label", "code", "error"])
    return run


def refined(vectors: DataFrame, books: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    rows = vectors.mapInArrow(_entry_sums(books, pivots), "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).collect()  # as many rows as the codebooks have components, at most
    totals = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
    for place, total in rows:
        totals.flat[place] = total
    used = totals[:, :, -1:]
    return np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), books)


def vector_codes(spark: SparkSession, embeddings: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code every vector with codebooks learned from all of them.

    A component x counts as the integer floor(4096 * x). The codebooks start from the
    vectors with the 16 smallest vec_ids. Returns the rows vec_id, label, code (two hex
    digits for each part) and error (sum of squared distances), and the codebooks by
    part, entry and component.

    Vectors that are null or hold a null, NaN or infinite component are left out. Vectors
    shorter than the longest, or not divisible by eight, count as ending in zeros. A null
    vec_id comes last; repeated rows count each time. Without vectors there are no codes
    and the codebooks are empty.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    kept = embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", "label", F.col("embedding").alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "vec_id long, label int, code string, error long"), np.zeros((PARTS, 0, 1), np.int64)
    width = max(1, -(-longest // PARTS))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()
    books = np.concatenate([integer_parts(batch, width) for batch in first.to_batches()]).transpose(1, 0, 2)
    pivots = [spread_pivots(entries) for entries in books]
    vectors = stored(spark, kept.mapInArrow(
        _prepared(width, pivots), f"vec_id long, label {kept.schema['label'].dataType.simpleString()}, "
                                  "parts array<int>, guides array<int>"), "vectors")
    for _ in range(rounds):
        books = refined(vectors, books, pivots)
    codes = vectors.mapInArrow(_coded(books, pivots), f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, "
                                                      "code string, error long")
    return stored(spark, codes, "vector-codes"), books


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of each label, and a digest of the codebooks."""
    codes, books = vector_codes(spark, read_table(spark, folder, "embeddings"))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

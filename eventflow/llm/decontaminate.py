"""Find benchmark passages in documents by winnowing.

Every text keeps the smallest 5-word hash of each 6 consecutive ones as its
fingerprints. A shared span of 10 words holds 6 consecutive 5-word hashes, so both
sides keep the same smallest one: comparing fingerprints misses no shared span of
that length. Each hit is then extended to the 10-word windows around it, which are
joined with the benchmark's windows. Items of fewer words are one window of their own
length and are looked up at every position, as a span shorter than 10 words guarantees
no common fingerprint.

Tasks see the benchmark's fingerprints and windows as one bit filter of 16 MB, whatever
the benchmark's size, so documents are searched in one pass and only likely windows
leave it. The join decides, so a full filter costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.components import row_key, stored, with_plain_names
from eventflow.llm.texts import Words, text_slices
from eventflow.operators.relational import broadcast_if_small
from eventflow.sources.tables import read_table

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
FILTER_BITS = 27
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def winnowed(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the 5-word grams that are smallest in some window of 6."""
    hashes = np.where(found.room() >= GRAM, found.grams(GRAM), _NONE)
    if not len(hashes):
        return np.empty(0, np.int64), hashes
    padded = np.concatenate((hashes, np.full(WINDOW - 1, _NONE)))
    smallest = padded[:len(hashes)].copy()
    for k in range(1, WINDOW):
        np.minimum(smallest, padded[k:len(hashes) + k], out=smallest)
    highest = smallest.copy()  # of the smallest ones, over the windows that hold the gram
    for k in range(1, WINDOW):
        np.maximum(highest[k:], smallest[:-k], out=highest[k:])
    places = np.flatnonzero((highest == hashes) & (hashes != _NONE))
    return places, hashes[places]


def _benchmark_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, hash and item of every window; fingerprints have length 0 and no item."""
    for part, texts in text_slices(batches):
        found = Words(texts, "alnum")
        owner = np.repeat(np.arange(len(texts)), found.counts())
        lengths = np.minimum(found.counts(), SPAN)[owner]
        fingerprints = winnowed(found)[1]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.zeros(len(fingerprints), np.int32)), pa.array(fingerprints.view(np.int64)),
            pa.nulls(len(fingerprints), pa.int64())], ["length", "hash", "item_id"])
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero((found.room() >= length) & (lengths == length))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(places), length, np.int32)), pa.array(found.grams(length)[places].view(np.int64)),
                part.column("item_id").take(pa.array(owner[places]))], ["length", "hash", "item_id"])


def bit_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """2 ** ``bits`` bits, set where the first bits of some ``hash`` point, in 64-bit words."""
    place = F.shiftrightunsigned("hash", 64 - bits)
    words = (hashes.select(F.shiftright(place, 6).alias("word"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bit filter lets through: all that it was made from, and few others."""
    bits = len(table).bit_length() + 5
    places = hashes >> np.uint64(64 - bits)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _likely_windows(shared, lengths: list[int]):
    """Replace each text by its number of words and the windows that the filter lets through."""
    def starts_of(found: Words, length: int) -> np.ndarray:
        room = found.room()
        if length < SPAN:
            return np.flatnonzero(room >= length)
        places, grams = winnowed(found)
        near = places[may_hold(shared.value, grams)]
        starts = np.unique((near[:, None] - np.arange(WINDOW)).ravel())
        starts = starts[starts >= 0]
        return starts[room[starts] >= length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = Words(texts, "alnum")
            begins, sizes, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.uint64)]
            for length in lengths:
                starts = starts_of(found, length)
                values = found.grams(length)[starts]
                likely = may_hold(shared.value, values)
                begins.append(starts[likely])
                hashes.append(values[likely])
                sizes.append(np.full(len(begins[-1]), length, np.int32))
            begin = np.concatenate(begins)
            owner = np.searchsorted(found.bounds, begin, "right") - 1
            order = np.argsort(owner, kind="stable")
            windows = pa.StructArray.from_arrays(
                [pa.array((begin - found.bounds[owner])[order]), pa.array(np.concatenate(sizes)[order]),
                 pa.array(np.concatenate(hashes)[order].view(np.int64))], ["begin", "length", "hash"])
            edges = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(found.counts().astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(edges), windows)], ["id", "n_words", "windows"])
    return run


def _searched(spark: SparkSession, texts: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Search texts (id, text).

    Returns each text's id, row and n_words, and the hits: row, begin, end and the items
    that hold the window.
    """
    known = stored(spark, benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _benchmark_windows, "length int, hash long, item_id long").distinct(), "benchmark-windows")
    lengths = sorted(row.length for row in known.where("length > 0").select("length").distinct().collect())
    shared = spark.sparkContext.broadcast(bit_filter(known, FILTER_BITS))
    rows = stored(spark, texts.mapInArrow(
        _likely_windows(shared, lengths), "id long, n_words long, windows array<struct<begin:long,length:int,hash:long>>")
        .withColumn("row", F.monotonically_increasing_id()), "likely-windows")
    items = known.where("length > 0").groupBy("length", "hash").agg(F.collect_set("item_id").alias("items"))
    hits = (rows.where(F.size("windows") > 0).select("id", "row", F.inline("windows"))
            .join(broadcast_if_small(items), ["length", "hash"])
            .select("id", "row", "begin", (F.col("begin") + F.col("length")).alias("end"), "items"))
    return rows.drop("windows"), hits


def find_benchmark_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Word spans of documents that occur in benchmark items.

    Words are runs of letters and digits (every character beyond ASCII counts as a
    letter), compared in lower case for A-Z. Returns one row per document row:
    doc_id, n_words, spans (disjoint [begin, end) word positions inside a shared
    10-word window) and item_ids (sorted, distinct). Null and empty texts have no
    words and no hits; an item without an id marks words but is not listed.
    """
    rows, hits = _searched(spark, documents.select(F.col("doc_id").alias("id"), "text"), benchmark)
    before = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    spans = (hits.withColumn("apart", (F.col("begin") > F.max("end").over(before)).cast("int"))
             .withColumn("span", F.coalesce(F.sum("apart").over(upto), F.lit(0)))
             .groupBy("row", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                                         F.collect_set("items").alias("items")))
    found = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.array("begin", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("item_ids"))
    return rows.join(found, "row", "left").select(
        F.col("id").alias("doc_id"), "n_words",
        *(F.coalesce(name, F.array().cast(kind)).alias(name)
          for name, kind in (("spans", "array<array<bigint>>"), ("item_ids", "array<bigint>"))))


def without_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with."""
    hits = _searched(spark, documents.select(row_key().alias("id"), "text"), benchmark)[1]
    hit = broadcast_if_small(stored(spark, hits.select(F.col("id").alias("hit_key")).distinct(), "contaminated"))
    rows = with_plain_names(documents)
    return rows.join(hit, row_key() == F.col("hit_key"), "left_anti").toDF(*documents.columns)


def contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many words and items are hit, with a digest of the item ids."""
    found = find_benchmark_passages(spark, documents, benchmark)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

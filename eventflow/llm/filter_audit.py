"""How document filters interact: what each filter removes in every order of application.

A document fails some of five filters, which gives it one of 32 failure masks. What a
filter chain does to a document depends on its mask alone: for each of the 120 orders
and each of the 5 steps, the document is still kept, removed there, or was removed
before. All 600 outcomes of a mask are packed into one wide integer with a 64-bit
field for each step. Adding such integers counts all steps of all orders at once, and
no field can run over into the next below 2**64 documents.

Documents are counted by mask before anything is packed, so a part (a source, say) with
a third of all documents costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)

# Filter applied at each of the 600 steps, order by order.
STEP_FILTER = np.array([FILTERS.index(letter) for order in ORDERS for letter in order])


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that look at one text: few words, repeated words, capitals, symbols."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (F.when(F.size(words) < 50, 1).otherwise(0)
            + F.when(100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"), 2).otherwise(0)
            + F.when(100 * capitals.cast("long") > 5 * F.length(text).cast("long"), 4).otherwise(0)
            + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0))


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part, failure mask and label: part, mask, good, toxic, n.

    The last filter fails for a text that a smaller doc_id has too. Only the number of
    such documents matters, so copies are counted per text and never joined one by one.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
                            F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), "")).select(
        "id", "part", text_failures(F.col("text"), F.col("words")).alias("mask"),
        F.unhex(F.sha2("text", 256)).alias("content"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    cell = ["part", "mask", "good", "toxic"]
    rows = (rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
            .groupBy("id", "content", *cell).agg(F.count("*").alias("n")))
    groups = rows.groupBy("content", *cell).agg(F.min("id").alias("low"), F.min_by("n", "id").alias("n_low"),
                                                F.sum("n").alias("n"))
    least = groups.groupBy("content").agg(F.min("low").alias("least"))
    firsts = F.when(F.col("low") == F.col("least"), F.col("n_low")).otherwise(0)
    return (groups.join(least, "content").select("part", "good", "toxic", F.inline(F.array(
                F.struct("mask", firsts.alias("n")),
                F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - firsts).alias("n")))))
            .groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0"))


def packed(outcomes: np.ndarray) -> int:
    """One integer with a 64-bit field for each value."""
    return int.from_bytes(outcomes.astype("<u8").tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(8 * len(STEP_FILTER), "little"), "<i8")


def outcome_integers() -> dict[str, list[int]]:
    """For each kind of outcome, the packed integer of every mask."""
    found = {name: [] for name in ("kept", "removed", "redundant", "unique_fails")}
    for mask in range(1 << len(FILTERS)):
        fails = (mask >> STEP_FILTER & 1).reshape(len(ORDERS), len(FILTERS))
        failed = np.cumsum(fails, axis=1)
        found["kept"].append(packed(failed == 0))
        found["removed"].append(packed((fails == 1) & (failed == 1)))
        found["redundant"].append(packed((fails == 1) & (failed > 1)))
        found["unique_fails"].append(packed(mask == 1 << STEP_FILTER))
    return found


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    integers = outcome_integers()
    orders = pa.array([order for order in ORDERS for _ in FILTERS])
    steps = pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
            totals = dict.fromkeys(COUNTS[:-1], 0)
            for cell in cells:
                for name, of_mask in integers.items():
                    totals[name] += cell["n"] * of_mask[cell["mask"]]
                for name in ("good", "toxic"):
                    if cell[name]:
                        totals[f"{name}_lost"] += cell["n"] * integers["removed"][cell["mask"]]
            columns = {name: unpacked(total) for name, total in totals.items()}
            by_filter = np.zeros(len(FILTERS), np.int64)
            np.add.at(by_filter, STEP_FILTER, columns["removed"])
            columns["shapley"] = by_filter[STEP_FILTER]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(steps), pa.string()), orders, steps, *(pa.array(columns[name]) for name in COUNTS)],
                ["part", "filter_order", "step", *COUNTS])


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every filter order does, per source.

    The filters, by what fails: A fewer than 50 words; B distinct words under 65 % of
    the words; C over 5 % capitals A-Z; D any of ``#$%&*|``; E a text that a smaller
    doc_id has too. Returns 600 rows for each source: part, filter_order, step and
    counts of documents: kept after the step, removed by it, redundant (failing its
    filter, but removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed ones with that label) and shapley (removed by its filter over
    all orders).

    A null text is empty and a null source the part "". Rows that repeat a doc_id are
    no copies of each other; a null doc_id counts as larger than all others. A document
    is good or toxic if any of its label rows says so. An empty table gives no rows.
    """
    counts = mask_counts(documents, labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))
    return parts.mapInArrow(_steps, RESULT)


def filter_interactions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions of the five filters over all documents, per source."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

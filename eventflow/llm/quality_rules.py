"""A ledger of quality rules: one failure bit per rule and document.

Every rule is evaluated once. The ledger stores the measurements and a bit mask of
failed rules; policies are versioned masks, so changing a policy, or asking what
each rule contributes, reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import stored
from eventflow.llm.texts import BLANKS, Words, byte_codes, mixed, segment_hashes, text_slices
from eventflow.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower"]

#: Rules in bit order; a rule keeps its place for good, and new ones are added at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "mostly_upper_case": "n_upper > n_lower",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 25 * n_words",
}

#: Versions of the policy: the rules that reject a document.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}

_LINE_CODES = byte_codes(np.arange(256) != 10, False)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LOWER = np.isin(np.arange(256), range(97, 123))


def _distinct(owner: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    first = np.unique(mixed(values + owner.astype(np.uint64)), return_index=True)[1]
    return np.bincount(owner[first], minlength=texts)


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """All measurements of some texts."""
    found = Words(texts, "blank", fold_case=False)
    data, offsets, number = found.data, found.offsets, len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])

    starts = np.concatenate(([0], np.flatnonzero(data == 10)[:-1] + 1))
    owner = np.searchsorted(offsets, starts, "right") - 1
    worded = np.diff(np.searchsorted(found.starts, np.append(starts, len(data)))) > 0
    lines = segment_hashes(data, starts, _LINE_CODES)[worded]
    owner = owner[worded]
    n_lines = np.bincount(owner, minlength=number)

    grams = found.grams(3)
    places = np.flatnonzero(found.room() >= 3)
    text_of = np.repeat(np.arange(number), found.counts())
    _, inverse, many = np.unique(mixed(grams[places] + text_of[places].astype(np.uint64)),
                                 return_inverse=True, return_counts=True)
    again = places[many[inverse] > 1]
    repeated = np.zeros(len(grams), bool)
    for k in range(3):
        repeated[again + k] = True
    return {
        "n_words": found.counts(),
        "word_chars": per_text(~BLANKS[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOLS[data]),
        "n_dup_lines": n_lines - _distinct(owner, lines, number),
        "n_repeat_words": np.bincount(text_of[repeated], minlength=number),
        "n_lines": n_lines,
        "n_upper": per_text(_UPPER[data]),
        "n_lower": per_text(_LOWER[data]),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        values = measure(texts)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(values[name].astype(np.int64)) for name in MEASURES)],
            ["doc_id", *MEASURES])


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, the bit mask of failed rules.

    The ledger is written to the shared checkpoint folder, so all that is asked of it
    later reads this table.
    Words are cut at ASCII white space. A null or empty text has no words, so it
    fails the rule on few words and no other.
    """
    rows = documents.select("doc_id", "text").mapInArrow(
        _measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return stored(documents.sparkSession, rows.withColumn("failed", failed), "rule-ledger")


def rejected(version: int) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) != 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by bit mask, so at most one row per combination of
    failures is shuffled by each task.
    """
    masks = (ledger.select(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))).alias("bits"))
             .groupBy("bits").agg(F.count("*").alias("documents")))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit"))
                                for rule in POLICIES[version])))
    return (masks.withColumn("r", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0))
                 .alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0))
                 .alias("rejected_alone")))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and the current policy's verdict for all documents."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", *MEASURES[:5], rejected(1).alias("base_failed"), (~rejected(2)).alias("kept"),
                         F.col("failed").alias("failed_rules"))

"""Toxicity from a learned lexicon, misspellings included, and the context of each hit.

Terms are words that mark toxic documents among labelled ones. They form a trie,
which is intersected with Levenshtein automata for one edit: the product is compiled
into one transition table over bytes, and all words of a batch run through it at
once. A hit counts as quoted when quotation marks or reporting words stand near it;
quoted and direct hits, exact and misspelled, are weighed apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import schema_of, stored, with_plain_names
from eventflow.llm.texts import Words, text_slices
from eventflow.sources.tables import read_table

#: Labelled documents used at most for learning: those with the smallest hashes of their ids.
LABELLED_ROWS = 20_000
#: Characters of the shortest term whose misspellings are sought; shorter ones are close to too many other words.
SHORTEST_MISSPELLED = 5
CONTEXT_WORDS = 6

#: Words that introduce somebody else's words.
REPORTING = ("said says say wrote writes called calls quote quoted quotes reported reports word term phrase comment "
             "sagte schrieb nannte zitat wort dit écrit appelé citation mot dijo escribió llamó cita palabra").split()
QUOTES = '"“”„«»‹›'

#: Weights before any label is seen: constant, then logarithms of the summed term weights of
#: direct exact, direct misspelled, quoted exact and quoted misspelled hits, and hits per word.
PRIOR = np.array([-3.0, 1.5, 0.5, 0.5, 0.1, 1.0])

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_QUOTE_MARKS = [mark.encode() for mark in QUOTES]
_REPORTING = np.unique(Words([" ".join(REPORTING).encode()], "alnum").hashes)


def labelled_sample(spark: SparkSession, documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their ids.

    The sample is written once, so all steps of learning read it instead of the documents.
    An id that several documents share gives one row, with the last of their texts in
    alphabetical order.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return stored(spark, documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label")), "labelled-sample")


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words that occur in toxic documents far more often than chance, with their log odds.

    All of them are kept; the size of the sample bounds their number.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = sample.select("label", F.explode(F.array_distinct(F.split(lowered, _SEPARATORS))).alias("word"))
    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = float(totals.toxic or 0), float(totals["all"] - (totals.toxic or 0))
    if not toxic or not clean:
        return {}
    counts = (words.where("word <> ''").groupBy("word")
              .agg(F.sum("label").cast("double").alias("t"), F.count("*").cast("double").alias("n")))
    share = toxic / (toxic + clean)
    # Surprise of seeing the word in so many toxic documents; chance finds among all words stay below the limit.
    surprise = 2 * F.col("t") * F.log(F.col("t") / (F.col("n") * share))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    rows = (counts.where("t >= 3").select("word", surprise.alias("surprise"), odds.alias("odds"))
            .where((F.col("surprise") > 4 + 2 * math.log(toxic + clean)) & (F.col("odds") > 2))
            .orderBy(F.desc("surprise"), "word").collect())
    return {row.word: row.odds for row in rows}


class Lexicon:
    """Transition table over bytes that finds terms within one edit of a whole character.

    A state is a node of the trie, the edits made so far and how many more bytes of a
    replaced or added character are to be skipped.
    """

    def __init__(self, terms: dict[str, float]):
        self.weights = np.array([*terms.values(), 0.0])
        children: list[dict[int, int]] = [{}]
        next_character: dict[int, set[int]] = {}
        term_at: dict[int, int] = {}
        long_enough = set()
        for number, term in enumerate(terms):
            node = 0
            for character in term:
                before = node
                for byte in character.encode():
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                next_character.setdefault(before, set()).add(node)
            next_character.setdefault(node, set())
            term_at[node] = number
            if len(term) >= SHORTEST_MISSPELLED:
                long_enough.add(node)
        letters = sorted({byte for edges in children for byte in edges})
        # Bytes that no term has differ only in how many more bytes their character has.
        self.classes = _MORE_BYTES + 1
        self.classes[letters] = np.arange(5, len(letters) + 5)
        columns = [(None, more) for more in range(-1, 4)] + [(byte, int(_MORE_BYTES[byte])) for byte in letters]

        def closed(states: set[tuple[int, int, int]]) -> frozenset[tuple[int, int, int]]:
            """Add the states reached by leaving out a character of the term."""
            states = states | {(after, 1, 0) for node, edits, _ in states if not edits
                               for after in next_character.get(node, ())}
            return frozenset(s for s in states if not s[1] or s[2] or (s[0], 0, 0) not in states)

        first = closed({(0, 0, 0)})
        numbers = {frozenset(): 0, first: 1}
        queue, table, self.found = [first], [[0] * len(columns)], [(-1, 0)]
        while queue:
            following = []
            for states in queue:
                row = []
                reading = [(node, edits) for node, edits, skipped in states if not skipped]
                changed = {after for node, edits in reading if not edits and node in next_character
                           for after in (node, *next_character[node])}
                for byte, more in columns:
                    target = {(children[node][byte], edits, 0) for node, edits in reading if byte in children[node]}
                    if more < 0:
                        target |= {(node, 1, skipped - 1) for node, _, skipped in states if skipped}
                    else:
                        target |= {(node, 1, more) for node in changed}
                    target = closed(target)
                    if target not in numbers:
                        numbers[target] = len(numbers)
                        following.append(target)
                    row.append(numbers[target])
                table.append(row)
                ends = sorted((edits, term_at[node]) for node, edits in reading
                              if node in term_at and (not edits or node in long_enough))
                self.found.append((ends[0][1], ends[0][0]) if ends else (-1, 0))
            queue = following
        self.table = np.array(table, np.int32)
        self.found = np.array(self.found)
        self.longest = max((len(term.encode()) for term in terms), default=0) + 4

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of matching words, their terms and whether they are misspelled."""
        lengths = words.ends - words.starts
        places = np.flatnonzero(lengths <= self.longest)
        states = np.ones(len(places), np.int32)
        ended = []
        for k in range(self.longest):
            states = self.table[states, self.classes[_FOLD[words.data[words.starts[places] + k]]]]
            done = lengths[places] == k + 1
            ended.append((places[done], states[done]))
            alive = ~done & (states > 0)
            places, states = places[alive], states[alive]
        places = np.concatenate([p for p, _ in ended]) if ended else places
        found = self.found[np.concatenate([s for _, s in ended])] if ended else np.empty((0, 2), np.int64)
        matched = found[:, 0] >= 0
        return places[matched], found[matched, 0], found[matched, 1]


_FOLD = np.arange(256)
_FOLD[65:91] += 32
#: How many bytes follow each byte in its character; -1 for those that follow.
_MORE_BYTES = np.repeat([0, -1, 1, 2, 3], [128, 64, 32, 16, 16])


def features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """One row of evidence per text, in the order of PRIOR."""
    words = Words(texts, "alnum")
    places, terms, misspelled = lexicon.hits(words)
    owner = np.searchsorted(words.bounds, places, "right") - 1
    sums = np.zeros((len(texts), 4))
    if len(places):
        begin = np.maximum(places - CONTEXT_WORDS, words.bounds[owner])
        end = np.minimum(places + CONTEXT_WORDS + 1, words.bounds[owner + 1])
        reporting = np.concatenate(([0], np.cumsum(np.isin(words.hashes, _REPORTING))))
        quoted = reporting[end] > reporting[begin]
        left, right = words.starts[begin], words.ends[end - 1]
        for i in range(len(places)):
            if not quoted[i]:
                near = words.data[max(left[i] - 3, words.offsets[owner[i]]):right[i] + 3].tobytes()
                quoted[i] = any(mark in near for mark in _QUOTE_MARKS)
        np.add.at(sums, (owner, 2 * quoted + misspelled), lexicon.weights[terms])
    density = np.bincount(owner, minlength=len(texts)) * 100 / (words.counts() + 20)
    return np.column_stack((np.ones(len(texts)), np.log1p(sums), np.log1p(density)))


def fit_weights(rows: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression that stays near the prior weights where the labels say little."""
    def loss(weights: np.ndarray) -> float:
        logit = rows @ weights
        return (np.logaddexp(0, logit) - labels * logit).sum() + strength / 2 * ((weights - prior) ** 2).sum()

    weights, best = prior.copy(), loss(prior)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + strength * (weights - prior)
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + strength * np.eye(len(prior))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > best and np.abs(step).max() > 1e-9:
            step /= 2  # a full step can overshoot when most labels are already certain
        weights, before, best = weights - step, best, min(best, loss(weights - step))
        if before - best < 1e-6:
            break
    return weights


def _features_of_sample(lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label").cast(pa.float64()),
                                              pa.array(features(texts, lexicon.value).tolist())],
                                             ["doc_id", "label", "evidence"])
    return run


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = model.value
        for part, texts in text_slices(batches):
            score = 1 / (1 + np.exp(-np.clip(features(texts, lexicon) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "toxicity"])
    return run


def toxicity_model(spark: SparkSession, documents: DataFrame, labels: DataFrame):
    """Learn a lexicon and weights from labels (doc_id, toxic); returns a broadcast of bounded size."""
    sample = labelled_sample(spark, documents, labels, "toxic", LABELLED_ROWS)
    lexicon = Lexicon(learn_terms(sample))
    rows = sample.mapInArrow(_features_of_sample(spark.sparkContext.broadcast(lexicon)),
                             "doc_id long, label double, evidence array<double>").collect()  # a few numbers per sampled row
    rows.sort(key=lambda row: row.doc_id)  # the same sums in the same order, so learning is repeatable
    evidence = np.array([row.evidence for row in rows]).reshape(-1, len(PRIOR))
    weights = fit_weights(evidence, np.array([row.label for row in rows]), PRIOR)
    return spark.sparkContext.broadcast((lexicon, weights))


def score_toxicity(documents: DataFrame, model) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every text; null and empty texts get the lowest score."""
    return documents.select("doc_id", "text").mapInArrow(
        _scored(model), "doc_id long, text string, toxicity double").drop("text")


def without_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents whose toxicity stays below the limit, with the columns they came with.

    Null and empty texts show nothing toxic and stay; repeated rows share one fate. A long text is
    scored whole, in a slice of its own.
    """
    rows = with_plain_names(documents)
    scored = rows.mapInArrow(_scored(toxicity_model(spark, documents, labels)), schema_of(rows, "toxicity double"))
    return scored.where(F.col("toxicity") < limit).drop("toxicity").toDF(*documents.columns)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity_model(spark, documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

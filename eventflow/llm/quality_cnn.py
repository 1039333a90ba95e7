"""Quality score from a small convolutional network over bytes, in numpy.

A text is covered by overlapping chunks. Learned filters slide over each chunk's
bytes, the strongest response of every filter is kept, and a hidden layer turns them
into the chunk's own score. The chunks' mean, highest and lowest scores are combined
into one probability for the whole document.

Only learning uses a sample, of documented size; scoring reads every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.texts import text_slices
from eventflow.llm.toxicity import fit_weights, labelled_sample
from eventflow.sources.tables import read_table

#: Labelled documents used at most for learning, and equal parts of each that give one random chunk.
LABELLED_ROWS = 3_000
CHUNKS_OF_A_ROW = 6

CHUNK = 256
STEP = 224
WIDTH = 8  # bytes under a filter
STRIDE = 2
FILTERS = 40
HIDDEN = 24
STEPS = 1200
BATCH = 64
CHUNKS_AT_ONCE = 128

#: Each byte as its bits, -1 or 1; padding is all zeros.
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32) * 2 - 1
_BITS[0] = 0
_PLACES = (CHUNK - WIDTH) // STRIDE + 1


def chunks_of(text: bytes) -> np.ndarray:
    """All chunks of a text, one per row, the last one padded; an empty text has one empty chunk."""
    number = max(1, -(-(len(text) - CHUNK + STEP) // STEP))
    padded = np.zeros((number - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def patches(chunks: np.ndarray) -> np.ndarray:
    """The bits under the filters at every place: chunks x places x (WIDTH * 8)."""
    bits = _BITS[chunks].reshape(len(chunks), CHUNK * 8)
    return np.lib.stride_tricks.sliding_window_view(bits, WIDTH * 8, axis=1)[:, ::STRIDE * 8]


class Network:
    """Filters, hidden layer and output of the chunk score; trained with Adam."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scaled = lambda rows, columns: (rng.standard_normal((rows, columns)) * np.sqrt(2 / rows)).astype(np.float32)
        self.layers = [scaled(WIDTH * 8, FILTERS), np.zeros(FILTERS, np.float32), scaled(FILTERS, HIDDEN),
                       np.zeros(HIDDEN, np.float32), scaled(HIDDEN, 1), np.zeros(1, np.float32)]

    def forward(self, seen: np.ndarray):
        filters, bias, inner, inner_bias, outer, outer_bias = self.layers
        responses = (seen.reshape(-1, WIDTH * 8) @ filters).reshape(len(seen), -1, FILTERS)
        place = responses.argmax(axis=1) if self.learning else None
        pooled = np.maximum(responses.max(axis=1) + bias, 0)
        hidden = np.maximum(pooled @ inner + inner_bias, 0)
        return place, pooled, hidden, (hidden @ outer + outer_bias)[:, 0]

    learning = False

    def train(self, chunks: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        rng = np.random.default_rng(seed)
        moment = [np.zeros_like(x) for x in self.layers]
        spread = [np.zeros_like(x) for x in self.layers]
        share = labels.mean()
        importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        self.learning, order = True, np.empty(0, np.int64)
        for step in range(1, STEPS + 1):
            while len(order) < BATCH:
                order = np.concatenate((order, rng.permutation(len(chunks))))
            rows, order = order[:BATCH], order[BATCH:]
            seen = patches(chunks[rows])
            place, pooled, hidden, logit = self.forward(seen)
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) * importance[rows] / len(rows))
            error = error.astype(np.float32)[:, None]
            to_hidden = error @ self.layers[4].T * (hidden > 0)
            to_pooled = to_hidden @ self.layers[2].T * (pooled > 0)
            strongest = seen[np.arange(len(rows))[:, None], place]  # rows x filters x bits
            slopes = [np.einsum("rfb,rf->bf", strongest, to_pooled), to_pooled.sum(0), pooled.T @ to_hidden,
                      to_hidden.sum(0), hidden.T @ error, error.sum(0)]
            for x, m, s, slope in zip(self.layers, moment, spread, slopes):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                x -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
        self.learning = False

    def document_features(self, texts: list[bytes]) -> np.ndarray:
        """1, and the mean, highest and lowest chunk probability of each text, less one half."""
        parts = [chunks_of(text) for text in texts]
        chunks = np.concatenate(parts)
        logits = np.concatenate([self.forward(patches(chunks[i:i + CHUNKS_AT_ONCE]))[3]
                                 for i in range(0, len(chunks), CHUNKS_AT_ONCE)])
        chance = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))
        starts = np.cumsum([0, *(len(part) for part in parts)])
        mean = np.add.reduceat(chance, starts[:-1]) / np.diff(starts)
        return np.column_stack((np.ones(len(texts)), mean - 0.5, np.maximum.reduceat(chance, starts[:-1]) - 0.5,
                                np.minimum.reduceat(chance, starts[:-1]) - 0.5))


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks to learn from: all of a short text, and one at random from each equal part of a longer one."""
    for part, texts in text_slices(batches):
        rows = []
        for doc_id, label, text in zip(part.column("doc_id").to_pylist(), part.column("label").to_pylist(), texts):
            chunks = chunks_of(text)
            random = np.random.default_rng(doc_id % (1 << 64))
            parts = min(len(chunks), CHUNKS_OF_A_ROW)
            for i in np.unique(((np.arange(parts) + random.random(parts)) * len(chunks) / parts).astype(int)).tolist():
                rows.append((doc_id, i, float(label), chunks[i].tobytes()))
        yield pa.RecordBatch.from_pylist([dict(zip(_CHUNK.names, row)) for row in rows], _CHUNK)


_CHUNK = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("label", pa.float64()), ("chunk", pa.binary())])


def _sample_features(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("label").cast(pa.float64()),
                pa.array(network.value.document_features(texts).tolist())], ["doc_id", "label", "features"])
    return run


def train_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame):
    """Learn from labels (doc_id, quality); returns the network and the weights that combine its chunk scores.

    The sample is bounded, so its chunks fit the driver whatever the corpus size.
    Without labels of both kinds every text scores the same.
    """
    sample = labelled_sample(spark, documents, labels, "quality", LABELLED_ROWS)
    rows = sample.mapInArrow(_sample_chunks, "doc_id long, place long, label double, chunk binary").collect()
    rows.sort(key=lambda row: (row.doc_id, row.place))  # in the same order each time, so learning is repeatable
    prior = np.array([0.0, 4.0, 0.0, 0.0])
    network = Network()
    values = np.array([row.label for row in rows])
    if len(set(values.tolist())) == 2:
        network.train(np.stack([np.frombuffer(row.chunk, np.uint8) for row in rows]), values)
        rows = sample.mapInArrow(_sample_features(spark.sparkContext.broadcast(network)),
                                 "doc_id long, label double, features array<double>").collect()
        rows.sort(key=lambda row: row.doc_id)
        weights = fit_weights(np.array([row.features for row in rows]), np.array([row.label for row in rows]), prior)
    else:
        weights = np.zeros(len(prior))
    return spark.sparkContext.broadcast((network, weights))


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, weights = model.value
        for part, texts in text_slices(batches):
            logit = np.clip(network.document_features(texts) @ weights, -30, 30)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-logit)))],
                                             ["doc_id", "quality"])
    return run


def score_quality(documents: DataFrame, model) -> DataFrame:
    """doc_id and quality (0 to 1) of every whole text; a null text scores as an empty one."""
    return documents.select("doc_id", "text").mapInArrow(_scored(model), "doc_id long, quality double")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_quality(spark, documents, labels.where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))

"""Score texts for quality with random-indexing word vectors and a small neural network.

Every word has two terms: the word itself and its shape, such as "Aa$" for "Then$$$", or a
mark of its own if it repeats the word before. A term starts with a sparse random index
vector; its word vector adds up the index vectors of the terms that stand next to it. A
document is the mean of its words' vectors, and a network of two layers turns that into a
probability, with a temperature fitted so that scores read as frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm.words import column, slices, split_words, window_hashes

TERMS = 2048  # hashed words, and as many hashed shapes
REPEATED = 0  # the shape of a word that repeats the one before
DIMENSIONS = 128
HIDDEN = 24
SAMPLE = 4_000  # labelled documents that the model learns from; all documents are scored
SCORES = "doc_id long, score double"

_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 65, 97, 48, 97


def term_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and shapes of each text, counted by hashed term, with each word's terms and text."""
    words = split_words(column(rows, "text"))
    count = rows.num_rows
    if not len(words.hashes):
        return np.zeros((count, 2 * TERMS), np.float32), np.zeros((0, 2), np.int64), words.owners
    kinds = _CLASS[words.data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[words.starts] = True
    # The shape is the word's kinds of characters in order; where one kind goes on, it counts once.
    turns = np.concatenate([[0], np.cumsum(new)])
    sequence = np.append(kinds[new], np.zeros(3, np.uint64))
    first, size = turns[words.starts], np.minimum(turns[words.ends] - turns[words.starts], 3)
    shapes = np.zeros(len(first), np.uint64)
    for width in (1, 2, 3):  # longer shapes go by their first three kinds
        at = size == width
        shapes[at] = window_hashes(sequence, width)[first[at]] % np.uint64(TERMS)
    shapes[1:][words.hashes[1:] == words.hashes[:-1]] = REPEATED
    terms = np.stack([(words.hashes % np.uint64(TERMS)).astype(np.int64), shapes.astype(np.int64) + TERMS], axis=1)
    owner = words.owners
    flat = (owner[:, None] * (2 * TERMS) + terms).ravel()
    return np.bincount(flat, minlength=count * 2 * TERMS).reshape(count, -1).astype(np.float32), terms, owner


def index_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for each term."""
    return np.random.default_rng(23).choice([-1.0, 0.0, 1.0], (2 * TERMS, DIMENSIONS), p=[0.05, 0.9, 0.05])


def word_vectors(samples: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each term's own index vector plus those of its neighbours in the sample, at length 1."""
    index = index_vectors()
    vectors = np.zeros_like(index)
    for terms, owner in samples:
        same = owner[1:] == owner[:-1]
        left, right = terms[:-1][same], terms[1:][same]
        for a, b in ((left, right), (right, left)):
            for i in range(2):
                for j in range(2):
                    pairs, times = np.unique(a[:, i] * (2 * TERMS) + b[:, j], return_counts=True)
                    for part in (slice(k, k + 16_384) for k in range(0, len(pairs), 16_384)):
                        np.add.at(vectors, pairs[part] // (2 * TERMS), index[pairs[part] % (2 * TERMS)] * times[part, None])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors += index / np.linalg.norm(index, axis=1, keepdims=True).clip(1e-9)
    return vectors.astype(np.float32)


def pooled(counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words; zeros for a text without words."""
    return (counts @ vectors) / np.maximum(counts.sum(axis=1, keepdims=True), 1)


class Network:
    """Two layers, trained by Adam on balanced classes, then calibrated on rows it hasn't seen."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, rounds: int = 400):
        draw = np.random.default_rng(5)
        self.centre, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.weights = [draw.normal(size=(inputs.shape[1], HIDDEN)) / inputs.shape[1] ** 0.5, np.zeros(HIDDEN), draw.normal(size=HIDDEN) / HIDDEN**0.5, np.zeros(1)]
        self.temperature = 1.0
        order = draw.permutation(len(labels))
        cut = max(1, len(order) // 5)
        check, learn = (order[:cut], order[cut:]) if len(order) >= 10 else (order, order)
        x, y = (inputs[learn] - self.centre) / self.scale, labels[learn]
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        balance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, rounds + 1):
            hidden = np.tanh(x @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30))) - y) * balance
            back = np.outer(error, self.weights[2]) * (1 - hidden**2)
            slopes = [x.T @ back + 1e-4 * self.weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * self.weights[2], error.sum(keepdims=True)]
            for weight, slope, moment in zip(self.weights, slopes, moments):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                weight -= 0.01 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
        margins = self.margins(inputs[check])
        losses = {t: np.logaddexp(0, np.where(labels[check] == 1, -margins, margins) / t).mean() for t in np.geomspace(0.5, 20, 40)}
        self.temperature = min(losses, key=losses.get)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh((inputs - self.centre) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(inputs) / self.temperature, -30, 30)))


def fit_quality(labelled: DataFrame) -> tuple[np.ndarray, Network] | None:
    """Word vectors and network from rows of doc_id, text and quality (0 or 1); None without any such row.

    All rows come to the driver: the caller bounds their number.
    """
    drawn = labelled.where("quality in (0, 1) and text is not null").select("doc_id", "text", F.col("quality").cast("int").alias("quality")).toArrow()
    if not drawn.num_rows:
        return None
    drawn = drawn.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    parts = [term_counts(piece) for piece in slices(drawn.combine_chunks())]
    vectors = word_vectors([(terms, owner) for _, terms, owner in parts])
    inputs = np.concatenate([pooled(counts, vectors) for counts, _, _ in parts])
    return vectors, Network(inputs.astype(np.float64), drawn["quality"].to_numpy().astype(np.float64))


def quality_scores(docs: DataFrame, model: tuple[np.ndarray, Network] | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every text, read whole.

    Only the text counts. Null and empty texts all get the one score that the network gives
    to a text without words; without a model every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                scores = model[1].scores(pooled(term_counts(rows)[0], model[0])) if model else np.full(rows.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([column(rows, "doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, SCORES)


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, Network] | None:
    """The model that the labels of documents outside the held-out third give.

    At most `sample` labels are used, chosen by a hash of their document. They are sent to
    the texts, so no text is shuffled.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, and which of them can test the scores."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_scores(docs, quality_model(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

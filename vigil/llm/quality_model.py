"""Quality classification: random-indexing word vectors, pooled by document, under a small neural network.

Every word, hashed to a fixed vocabulary, has a sparse random index vector. A word's
vector is the sum of its neighbours' index vectors over all documents, so words used
alike get like vectors. A document is the mean of its words' vectors; a network of two
layers turns that into a probability, and a temperature makes it honest.

Word vectors come from all documents, since they need no labels. The network is fitted
in numpy on a bounded sample of labelled documents, ``SAMPLE_DOCS``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from vigil.llm.folds import held_out
from vigil.llm.words import WordMemory, text_bytes

WORDS = 1 << 14
SIZE = 64
SAMPLE_DOCS = 8000
ACCEPT = 0.3
CHUNK_WORDS = 100_000

_PARTS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff]+")


class WordCodes(WordMemory):
    """Words as vocabulary numbers: one for each run of letters, digits or marks, and one for capitals."""

    CAPITALS, DIGITS = 0, 1
    MOST_WORDS = 150_000  # a new word costs little here

    def code(self, word: bytes) -> bytes:
        codes = []
        for part in _PARTS.findall(word):
            if part.isdigit():
                codes.append(self.DIGITS)
                continue
            codes.append(2 + xxhash.xxh64_intdigest(part.lower()) % (WORDS - 2))
            if len(part) > 1 and part.decode("utf-8", "replace").isupper():
                codes.append(self.CAPITALS)
        return np.array(codes, "<i4").tobytes()


_codes = WordCodes()  # one for each Python worker


def word_codes(texts: pa.Array, most: int = CHUNK_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Codes of consecutive texts of some ``most`` words together: the first text's position, codes, and each one's number."""
    held, at, size = [], 0, 0
    for i, text in enumerate(text_bytes(texts)):
        held.append(np.frombuffer(_codes.encode(text), "<i4"))
        size += len(held[-1])
        if size >= most or i == len(texts) - 1:
            yield at, np.concatenate(held), np.array([len(h) for h in held])
            held, at, size = [], i + 1, 0


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each word's sparse index vector: two of ``SIZE`` places, and their signs."""
    random = np.random.default_rng(1)
    return random.integers(0, SIZE, (WORDS, 2)), random.choice([-1.0, 1.0], (WORDS, 2))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words, from their neighbours in the texts of ``docs``."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(WORDS * SIZE)
        for batch in batches:
            for _, codes, lengths in word_codes(batch.column("text"), WORDS * SIZE // 2):
                document = np.repeat(np.arange(len(lengths)), lengths)
                together = document[1:] == document[:-1]
                left, right = codes[:-1][together], codes[1:][together]
                for word, other in ((left, right), (right, left)):
                    for k in range(2):
                        total += np.bincount(word * SIZE + places[other, k], signs[other, k], WORDS * SIZE)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen].astype(np.int64))],
                                         names=["place", "value"])

    vectors = np.zeros(WORDS * SIZE)
    # summed by place in Spark; the driver gets one table of fixed size
    sums = docs.select("text").mapInArrow(neighbours, "place int, value long").groupBy("place").sum("value").toArrow()
    vectors[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    vectors = vectors.reshape(WORDS, SIZE)
    return (vectors / np.maximum(1.0, np.linalg.norm(vectors, axis=1, keepdims=True))).astype(np.float32)


def pooled(vectors: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    sums = np.zeros((len(lengths), vectors.shape[1]), np.float32)
    there = lengths > 0
    if there.any():
        sums[there] = np.add.reduceat(vectors[codes], (np.cumsum(lengths) - lengths)[there])
    return sums / np.maximum(lengths, 1)[:, None]


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and biases of both layers, the second divided by the temperature

    def scores(self, means: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.maximum(0, (means - self.centre) / self.spread @ first + first_bias)
        return 1 / (1 + np.exp(-np.clip(hidden @ second + second_bias, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, passes: int = 60) -> list[np.ndarray]:
    """Two layers fitted by Adam on log loss, tempered on a fifth of the rows that the fit leaves out."""
    random = np.random.default_rng(2)
    order = random.permutation(len(x))
    check, fit = order[:len(x) // 5], order[len(x) // 5:]
    layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    first_moment, second_moment, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(passes):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 64)):
            inside = x[rows] @ layers[0] + layers[1]
            active = np.maximum(0, inside)
            error = (1 / (1 + np.exp(-np.clip(active @ layers[2] + layers[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (inside > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), active.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first_moment[i] = 0.9 * first_moment[i] + 0.1 * slope
                second_moment[i] = 0.999 * second_moment[i] + 0.001 * slope**2
                layers[i] -= 0.003 * first_moment[i] / (1 - 0.9**step) / (np.sqrt(second_moment[i] / (1 - 0.999**step)) + 1e-8)
    logits = np.maximum(0, x[check] @ layers[0] + layers[1]) @ layers[2] + layers[3]
    losses = {t: np.logaddexp(0, np.where(y[check] > 0, -logits, logits) / t).sum() for t in np.geomspace(0.2, 10, 60)}
    best = min(losses, key=losses.get) if len(check) else 1.0
    return [layers[0], layers[1], layers[2] / best, layers[3] / best]


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """A model from ``labels`` (doc_id, quality), of which only ids that aren't held out are read.

    An id with several labels counts by its lowest; null labels are left out. Without any
    labelled text, every document scores a half.
    """
    vectors = word_vectors(docs)
    ids = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
           .groupBy("doc_id").agg(F.min("quality").alias("quality"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(shared.value, codes, lengths) for _, codes, lengths in word_codes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([m.tolist() for f in found for m in f])],
                                             names=["quality", "means"])

    # The sample is small by its parameter. An id that repeats gives one text.
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    rows = (sample.select(F.col("quality").cast("int"), "text")
            .mapInArrow(means, "quality int, means array<double>").collect())  # sample_docs rows
    rows.sort()
    if not rows:
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    x, y = np.array([r["means"] for r in rows]), np.array([r["quality"] for r in rows], float)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    return QualityModel(vectors, centre, spread, fit_network((x - centre) / spread, y))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with held_out, score (0 to 1) and predicted (1 from ``ACCEPT`` on).

    Only the text counts. A null text is an empty one, which has a score too. Repeated
    rows all come back, and an empty table gives no rows.
    """
    schema = StructType([StructField("row", StructType(docs.schema.fields)), StructField("held_out", BooleanType()),
                         StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = np.zeros(batch.num_rows)
            texts = pc.struct_field(batch.column("row"), "text")
            for at, codes, lengths in word_codes(texts):
                found[at:at + len(lengths)] = model.scores(pooled(model.vectors, codes, lengths))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("held_out"), pa.array(found),
                                              pa.array((found >= ACCEPT).astype(np.int32))], names=schema.names)

    return docs.select(F.struct("*").alias("row"), held_out(F.col("doc_id")).alias("held_out")).mapInArrow(predict, schema)

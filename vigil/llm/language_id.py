"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Pairs and triples of characters, hashed to a fixed number of features, are weighted
by their frequency in the text and their rarity among all training documents. The
weights are learned by follow-the-regularised-leader with elastic-net penalties, which
leaves many of them at zero, and a temperature makes the probabilities honest.

Document frequencies cover every training document. The regression itself is fitted
in numpy on a bounded sample, ``SAMPLE_DOCS``, drawn evenly from the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from vigil.llm.folds import held_out

FEATURES = 1 << 16
SAMPLE_DOCS = 2400
UNKNOWN = "und"
# Lifts term frequencies, which sum to 1, to the size that the learning rate is made for.
SCALE = 100.0
CHUNK_CHARS = 400_000


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass
class Grams:
    """The hashed n-grams of some texts, one after the other."""

    features: np.ndarray
    starts: np.ndarray  # of each text in ``features``
    has_letter: np.ndarray


def ngrams(texts: list[str]) -> Grams:
    """Pairs and triples at every character of ``texts``, in lower case; all but letters count as a space."""
    padded = [t.lower() + "  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4")
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    ahead = np.concatenate([codes, np.full(2, 32, np.uint32)])
    pairs = (codes * np.uint32(0x9E3779B1)) ^ (ahead[1:-1] * np.uint32(0x85EBCA77))
    triples = (pairs ^ (ahead[2:] * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
    # pairs and triples alternate, in halves of the feature space
    features = np.empty(2 * len(codes), np.int32)
    features[::2] = pairs >> 17
    features[1::2] = (triples >> 17) + FEATURES // 2
    return Grams(features, 2 * starts, np.add.reduceat(letter, starts) > 0)


def chunks(texts: pa.Array, most: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null: empty) of some ``most`` characters together, with the first one's position."""
    held, at, size = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= most or i == len(texts) - 1:
            yield at, held
            held, at, size = [], i + 1, 0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features by languages, with rarity and temperature worked in
    bias: np.ndarray

    def scores(self, grams: Grams) -> np.ndarray:
        """Probability of each language, by text."""
        lengths = np.diff(np.append(grams.starts, len(grams.features)))
        logits = np.add.reduceat(self.weights[grams.features], grams.starts) / lengths[:, None] + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, and last, the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, some in chunks(batch.column("text")):
                grams = ngrams(some)
                for part in np.split(grams.features, grams.starts[1:]):
                    seen = np.zeros(FEATURES, bool)
                    seen[part] = True
                    found += seen
                texts += len(some)
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, FEATURES), pa.int32()),
                                          pa.array(np.append(found[there], texts))], names=["feature", "docs"])

    total = np.zeros(FEATURES + 1, np.int64)
    # at most one row per feature reaches the driver
    for row in docs.select("text").mapInArrow(count, "feature int, docs long").groupBy("feature").sum("docs").collect():
        total[row[0]] = row[1]
    return total


def sample_features(docs: DataFrame, most: int) -> list:
    """(lang, features, counts) of at most about ``most`` documents with a language, as many from each as it has and may give."""
    counts = dict(docs.groupBy("lang").count().collect())  # a row per language, as the model has a column for each
    if not counts:
        return []
    wanted = max(20, most // len(counts))
    # Only ids whose hashes are among the lowest are ranked: about twice as many as wanted, however many there are.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * wanted / n)])
    place = F.xxhash64("doc_id")
    low = docs.select("lang", "doc_id").where(place / 2.0**64 + 0.5 <= share[F.col("lang")])
    by_chance = Window.partitionBy("lang").orderBy(place, "doc_id")
    ids = low.withColumn("_n", F.row_number().over(by_chance)).where(F.col("_n") <= wanted).select("doc_id").distinct()
    # The sample is small by its parameter. An id that repeats gives one text.
    sample = docs.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, some in chunks(batch.column("text")):
                grams = ngrams(some)
                found += [np.unique(p, return_counts=True) for p in np.split(grams.features, grams.starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([f for f, _ in found], pa.list_(pa.int32())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))], names=["lang", "features", "counts"])

    return (sample.select("lang", "text")
            .mapInArrow(count, "lang string, features array<int>, counts array<long>").collect())


class Leader:
    """Follow-the-regularised-leader for multinomial logistic regression with elastic-net penalties."""

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull, self.squares = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        held = (0.1 + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / held)

    def learn(self, at: np.ndarray, values: np.ndarray, target: int) -> None:
        weights = self.weights(at)
        logits = values @ weights
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum()
        error[target] -= 1
        slope = values[:, None] * error
        squares = self.squares[at]
        moved = np.sqrt(squares + slope**2) - np.sqrt(squares)
        self.pull[at] += slope - moved / self.rate * weights
        self.squares[at] = squares + slope**2


def temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The divisor of ``logits`` under which the true classes are likeliest."""
    def loss(t: float) -> float:
        x = logits / t
        x = x - x.max(axis=1, keepdims=True)
        return float((np.log(np.exp(x).sum(axis=1)) - x[np.arange(len(x)), target]).mean())

    return min(np.geomspace(0.1, 10, 81), key=loss) if len(logits) else 1.0


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, passes: int = 5) -> LanguageModel | None:
    """A model of the languages in ``docs`` (doc_id, text, lang); None if no row has a text and a language."""
    docs = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    rows = sorted(sample_features(docs, sample_docs), key=lambda r: (r["lang"], len(r["features"]), r["features"]))
    if not rows:
        return None
    known = document_frequencies(docs)
    rarity = np.log((1 + known[-1]) / (1 + known[:-1])) + 1
    languages = sorted({r["lang"] for r in rows})
    examples = []
    for r in rows:
        at, counts = np.array(r["features"]), np.array(r["counts"], float)
        examples.append((np.append(at, FEATURES), np.append(SCALE * counts / counts.sum() * rarity[at], 1.0),
                         languages.index(r["lang"])))
    order = np.random.default_rng(0).permutation(len(examples))
    fit, check = order[len(order) // 5:], order[:len(order) // 5]
    leader = Leader(FEATURES + 1, len(languages))
    for _ in range(passes):
        for i in fit:
            leader.learn(*examples[i])
    weights = leader.weights()
    logits = np.array([examples[i][1] @ weights[examples[i][0]] for i in check])
    weights /= temperature(logits, np.array([examples[i][2] for i in check], int))
    return LanguageModel(languages, (weights[:-1] * rarity[:, None] * SCALE).astype(np.float32), weights[-1])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, held_out, lang_pred and score, the language's probability, of every row of ``docs``.

    Only the text counts. A text that is null or has no letter is of language ``und``
    with score 0, as is every text if there was nothing to learn from. Repeated rows all
    come back, and an empty table gives no rows.
    """
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("held_out", BooleanType()),
                         StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            for at, some in chunks(batch.column("text"), 4 * CHUNK_CHARS // max(4, len(model.languages))) if model else ():
                grams = ngrams(some)
                found = model.scores(grams)
                part = slice(at, at + len(some))
                names[part] = np.where(grams.has_letter, np.array(model.languages, object)[found.argmax(axis=1)], UNKNOWN)
                scores[part] = np.where(grams.has_letter, found.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()),
                                              pa.array(scores)], names=schema.names)

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(predict, schema)

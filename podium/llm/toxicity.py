"""Toxicity by multiple-instance learning: sentence scores trained from document labels."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table

# Labelled documents of each class that the model is fitted on, at most.
TRAIN_PER_CLASS = 4000
# Words must occur in this many of them to get a weight.
MIN_DOCUMENTS = 3
STEPS = 150
# Words whose weight one Python worker remembers.
REMEMBERED = 500_000
SPACE, END = 32, 10


def _byte_classes() -> bytes:
    """Lower-cases A-Z, turns sentence ends into newlines and other ASCII punctuation into spaces."""
    table = bytearray(range(256))
    for code in range(128):
        letter = chr(code)
        table[code] = END if letter in ".!?\n" else ord(letter.lower()) if letter.isalnum() or letter in "'*@$" else SPACE
    return bytes(table)


def sentences(text: str) -> list[set[bytes]]:
    """The distinct words of every sentence that has any."""
    plain = text.encode("utf-8", "surrogatepass").translate(_BYTES)
    return [set(words) for s in plain.split(b"\n") if (words := s.split())]


_BYTES = _byte_classes()


def features(word: bytes) -> tuple[bytes, ...]:
    """A word and its first four and five bytes, which inflected forms of a stem share."""
    return word, word[:4] + b"-", word[:5] + b"-"


class Model(NamedTuple):
    bias: float
    weights: dict[bytes, float]


class Scorer(dict):
    """Weights of words, each worked out when it first comes up."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return weight

    def logits(self, found: list[set[bytes]]) -> np.ndarray:
        return np.array([self.model.bias + sum(map(self.__getitem__, words)) for words in found])


def noisy_or(logits: np.ndarray) -> float:
    """Probability that at least one sentence is toxic."""
    return float(-np.expm1(-np.logaddexp(0.0, logits).sum()))


def fit(documents: Iterable[list[set[bytes]]], toxic: list[int], steps: int = STEPS) -> Model:
    """Fits word weights so that the noisy-or over a document's sentences gives its label.

    Documents are read once. What stays in memory is a number for each word of each sentence.
    """
    seen: dict[bytes, int] = {}
    numbers: dict[bytes, int] = {}
    words, sizes, owners = array("q"), array("q"), array("q")
    for place, document in enumerate(documents):
        for found in document:
            words.extend(numbers.setdefault(w, len(numbers)) for w in found)
            sizes.append(len(found))
            owners.append(place)
        for f in {f for w in set().union(*document) for f in features(w)}:
            seen[f] = seen.get(f, 0) + 1
    known = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= MIN_DOCUMENTS))}
    # Which features each distinct word has.
    pairs = [(i, known[f]) for w, i in numbers.items() for f in features(w) if f in known]
    holder, feature = np.array(pairs, np.int64).reshape(-1, 2).T
    word, owner = np.asarray(words), np.asarray(owners)
    sentence = np.repeat(np.arange(len(sizes)), np.asarray(sizes))
    label, n, k = np.array(toxic, float), len(toxic), len(known)
    if not len(owner) or len(set(toxic)) < 2:
        return Model(-20.0, {})
    weights, bias = np.zeros(k), -6.0
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        by_word = np.bincount(holder, weights[feature], len(numbers))
        z = bias + np.bincount(sentence, by_word[word], len(sizes))
        total = np.bincount(owner, np.logaddexp(0.0, z), n)
        # Slope of the loss by a document's summed softplus: 1 if clean, else -1 / (e^total - 1).
        slope = np.where(label == 1, -1.0 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        by_sentence = slope[owner] / (1.0 + np.exp(-z)) / n
        by_word = np.bincount(word, by_sentence[sentence], len(numbers))
        gradient = np.append(np.bincount(feature, by_word[holder], k) + 5e-5 * weights, by_sentence.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(float(bias), {w: float(weights[i]) for w, i in known.items()})


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> Model:
    """Fits a model on at most ``per_class`` labelled documents of each class, picked by hash."""
    labels = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    labels = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max("toxic").alias("toxic"))
    pick = lambda kind: labels.filter(F.col("toxic") == kind).orderBy(F.xxhash64("of"), "of").limit(per_class)
    picked = pick(1).union(pick(0))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("of"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[b" ".join(sorted(s)) for s in sentences(t or "")] for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()), pa.array(found, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "sentences"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, sentences array<binary>"
    table = rows.select("doc_id", "text", "toxic").mapInArrow(read, schema).toArrow().sort_by("doc_id")
    documents = ([set(s.split()) for s in d.as_py()] for d in table.column("sentences"))
    return fit(documents, table.column("toxic").to_pylist())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id``, ``score``, ``predicted`` and the ``offending`` sentences.

    The score is the noisy-or of the sentence scores; a sentence offends when its own
    score is at least a half, and is given by its place among the text's sentences.
    Null and empty texts have no sentences and score zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Model(*shared.value))
        for batch in batches:
            scores, offending = [], []
            for text in batch.column("text"):
                logits = scorer.logits(sentences(text.as_py() or ""))
                scores.append(noisy_or(logits))
                offending.append(np.flatnonzero(logits >= 0).tolist())
            columns = [
                batch.column("doc_id"), pa.array(scores, pa.float64()),
                pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(offending, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int, offending array<int>")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all rows of ``documents``, learned from the ``labels`` outside the held-out fold."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "offending")

"""Toxicity scores from a sparse linear model over hashed word patterns.

The features of a text are its words, pairs of neighbouring words and pairs
with one word between them, hashed into a fixed table; how often one occurs
doesn't matter, so long texts aren't diluted. The model is a logistic regression
trained by FTRL-proximal: each weight has its own learning rate, and weights
that don't earn their L1 penalty stay exactly zero. What is left is small enough
to send to every task.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum.llm.batches import extend

BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
APART = bytes(32 if b < 32 or chr(b) in string.punctuation else b for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Table positions of the text's words, word pairs and pairs with a gap, with repeats."""
    words = np.fromiter(map(crc32, (text or "").lower().encode().translate(APART).split()), np.uint64)
    parts = [words * MIX]
    for gap, salt in ((1, 3), (2, 5)):
        parts.append((words[:-gap] * MIX + np.uint64(salt)) * MIX + words[gap:] * MIX)
    return (np.concatenate(parts) * MIX >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class FtrlModel:
    """FTRL-proximal logistic regression; `rate`, `l1` and `l2` are its alpha, lambda 1 and lambda 2."""

    rate: float = 3.0
    l1: float = 10.0
    l2: float = 0.0
    beta: float = 1.0

    def fit(self, rows: list[np.ndarray], labels: list[int], passes: int) -> tuple[np.ndarray, float]:
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        bias, squares = 0.0, 0.0
        order = np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                at = rows[i]
                w = self.weights(z[at], n[at])
                gradient = 1 / (1 + math.exp(-max(-35.0, min(35.0, bias + float(w.sum()))))) - labels[i]
                root = np.sqrt(n[at])
                n[at] += gradient * gradient
                z[at] += gradient - (np.sqrt(n[at]) - root) / self.rate * w
                squares += gradient * gradient
                bias -= self.rate * gradient / (self.beta + math.sqrt(squares))
        return self.weights(z, n), bias

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z) - self.l1, 0)
        return -np.sign(z) * pull / ((self.beta + np.sqrt(n)) / self.rate + self.l2)


def fit_toxicity(examples: DataFrame, passes: int = 4, model: FtrlModel = FtrlModel()) -> tuple[np.ndarray, np.ndarray, float]:
    """Positions and values of the nonzero weights, and the bias.

    `examples` has (text, label 0/1). All go through one task, so the caller
    bounds their number. Without examples, all weights and the bias are 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [np.unique(features(t.as_py())).astype(np.int32) for t in batch.column("text")]
            labels += batch.column("label").to_pylist()
        weights, bias = model.fit(rows, labels, passes)
        at = np.flatnonzero(weights)
        values = np.append(at, -1), np.append(weights[at], bias)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["at", "weight"])

    chosen = examples.select("text", F.col("label").cast("int").alias("label")).where("label is not null")
    placed = chosen.repartition(1).sortWithinPartitions("text", "label")  # the same order, and so model, each time
    fitted = placed.mapInArrow(run, "at long, weight double").toPandas().sort_values("at")
    if fitted.empty:
        return np.empty(0, np.int64), np.empty(0), 0.0
    return fitted["at"].to_numpy()[1:], fitted["weight"].to_numpy()[1:], float(fitted["weight"].iloc[0])


def score_toxicity(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray, float], text: str = "text") -> DataFrame:
    """`docs` without its texts, with a `score` from 0 to 1. A null or empty text has the score of no features."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # at most 2^20 weights, whatever the data

    def start():
        at, values, bias = shared.value
        table = np.zeros(1 << BITS, np.float32)
        table[at] = values

        def score(body: str | None) -> float:
            found = features(body)
            found = np.unique(found[table[found] != 0])
            return 1 / (1 + math.exp(-max(-35.0, min(35.0, bias + float(table[found].sum())))))

        return lambda texts: ([score(t) for t in texts],)

    return extend(docs, [text], {"score": "double"}, start, drop=(text,))


def sample_examples(docs: DataFrame, labels: DataFrame, usable: Column, most: int, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """(text, label) of at most `most` labelled documents that `usable` allows, picked by a hash of the id."""
    picked = (
        labels.where(usable & F.col(label).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(picked), "_id").select("text", "label")

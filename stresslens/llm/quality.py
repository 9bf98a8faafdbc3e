"""Text-quality classifier over learned subword embeddings.

A document is a bag of hashed features: its words, the words' byte trigrams, and a
few equal marks for each word that repeats the one before it. Each feature owns a learned
vector. A document is the mean of its features' vectors, and a softmax over that
mean gives the class. Vectors and output weights are trained
together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents; scoring reads every document in full.

Edge cases: a null text counts as empty; a text without words is scored from the
class shares alone; labels other than 0 and 1, and labels without a document, are
ignored; with no usable label at all every score is 0.5. Repeated rows are scored
one by one. Only the id and text columns are read, so further columns never clash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 17
MAX_TRAINING_DOCS = 3000
REPEAT, REPEAT_MARKS = 1, 5
SPACE = 32
POWERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(64)], np.uint64)


def document_features(text: str | None) -> np.ndarray:
    """Hashed ids of all features of a text: each word, its byte trigrams with the word's ends marked, and repeats."""
    data = np.frombuffer(b" ".join([b"", *(text or "").encode("utf-8", "replace").split(), b""]), np.uint8)
    if len(data) < 3:
        return np.empty(0, np.int64)
    wide = data.astype(np.uint64)
    inner = data[1:-1] != SPACE  # a trigram may start or end at a space, not run over one
    grams = (wide[:-2] * 961 + wide[1:-1] * 7919 + wide[2:] * 104_729)[inner]
    starts = np.flatnonzero(data[:-1] == SPACE)
    place = np.arange(len(data) - 1) - np.repeat(starts, np.diff(np.append(starts, len(data) - 1)))
    words = np.add.reduceat(wide[:-1] * POWERS[place % len(POWERS)], starts)
    words ^= words >> np.uint64(29)
    repeats = np.full(REPEAT_MARKS * int((words[1:] == words[:-1]).sum()), REPEAT, np.uint64)
    return (np.concatenate([grams, words, repeats]) % FEATURES).astype(np.int64)


def weighted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features and each one's share of the document."""
    distinct, counts = np.unique(ids, return_counts=True)
    return distinct.astype(np.int32), (counts / max(1, len(ids))).astype(np.float32)


@dataclass
class SubwordClassifier:
    """Log-odds that each feature adds to class 1 when it makes up a whole document, and the bias."""

    odds: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        dim: int = 8,
        epochs: int = 6,
        rate: float = 0.3,
        seed: int = 7,
    ) -> SubwordClassifier:
        """Stochastic gradient descent, one document a step, each row's steps scaled by its past gradients."""
        if not len(documents):
            return cls(np.zeros(FEATURES, np.float32), 0.0)
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / dim, 1 / dim, (FEATURES, dim)).astype(np.float32)
        seen = np.full(FEATURES, 1e-6, np.float32)
        output = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
        share = np.clip(np.bincount(labels, minlength=2) / len(labels), 1e-3, None)
        bias = np.log(share).astype(np.float32)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(len(documents)):
                ids, weights = documents[i]
                mean = weights @ vectors[ids]
                logits = mean @ output + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[labels[i]] -= 1
                back = output @ error
                output -= 0.1 * step * np.outer(mean, error)
                bias -= 0.1 * step * error
                seen[ids] += (weights * weights) * (back @ back)
                vectors[ids] -= (step * weights / np.sqrt(seen[ids]))[:, None] * back
        odds = vectors @ (output[:, 1] - output[:, 0])
        return cls(odds, float(bias[1] - bias[0]))

    def score(self, text: str | None) -> float:
        """The probability of class 1."""
        ids = document_features(text)
        total = self.bias + (float(self.odds[ids].mean()) if len(ids) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "label", id_col: str = "doc_id", text_col: str = "text",
    max_docs: int = MAX_TRAINING_DOCS,
) -> SubwordClassifier:
    """Fit the classifier on at most ``max_docs`` labelled documents, picked by a hash of their id.

    The sample is drawn from the label table; the documents' features are
    computed on the executors, and only those of the sample reach the driver.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = usable.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [weighted(document_features(t)) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "label": batch["label"],
                "ids": [i.tobytes() for i, _ in found], "weights": [w.tobytes() for _, w in found],
            })

    # The sample is bounded by max_docs rows of two numbers, so it is safe to broadcast.
    joined = texts.join(F.broadcast(sample), "id")
    rows = joined.mapInPandas(features, "id long, label int, ids binary, weights binary").collect()
    rows = sorted(rows, key=lambda r: (r["id"], r["label"], bytes(r["ids"])))[:max_docs]
    arrays = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["weights"], np.float32)) for r in rows]
    return SubwordClassifier.train(arrays, np.array([r["label"] for r in rows], np.int64))


def score_quality(docs: DataFrame, model: SubwordClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, score): the probability that each document is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers, whatever the corpus

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = shared.value.score
        for batch in batches:
            yield pd.DataFrame({id_col: batch[id_col], "score": [score(t) for t in batch[text_col]]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(scores, f"`{id_col}` {kind}, score double")


def fold(id_col: str, folds: int):
    """A stable fold number of each id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def with_prediction(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels; the rest are held out."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    model = train_quality(docs, labels.where(fold("doc_id", 3) != 1), "quality")
    return with_prediction(score_quality(docs, model), fold("doc_id", 3) == 1)

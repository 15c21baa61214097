"""Toxicity scores from a sparse linear model trained with FTRL-proximal.

A text becomes the set of its words, word pairs and pairs with one word between
them, hashed into a fixed number of slots. Logistic regression over the slots is
trained by FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013): every slot has its own learning rate, which falls with the
gradients it has seen, and the L1 term keeps slots without clear evidence at
exactly zero. The few weights left are small enough to send to every executor,
where each text is scored where it lies.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tradelens.llm.common import read, staged

WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled rows used for training, the least by a hash of their id."""
    slot_bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    epochs: int = 4
    max_rows: int = 20_000


class WordHashes(dict):
    """Hash of each word, kept for words seen before; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = crc32(word.encode())
        return value


def features(text: str, hashes: WordHashes, slot_bits: int) -> np.ndarray:
    """Slots of the text's words, neighbouring word pairs and pairs that skip one word; repeats included."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.concatenate((h, h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:],
                            h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:] + np.uint64(1)))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - slot_bits)).astype(np.int32)


def fit(texts, labels, settings: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """(slots, weights, bias) of the non-zero weights after training on the texts in their given order."""
    hashes, s = WordHashes(), settings
    # One buffer for all texts' slots: freed as a whole, it leaves no memory behind in a worker that lives on.
    buffer, ends = array("i"), [0]
    for text in texts:
        buffer.frombytes(np.unique(features(text or "", hashes, s.slot_bits)).tobytes())
        ends.append(len(buffer))
    slots_of = np.frombuffer(buffer, np.int32) if buffer else np.zeros(0, np.int32)
    n = np.zeros((1 << s.slot_bits) + 1)
    z = np.zeros_like(n)
    bias = np.array([1 << s.slot_bits], np.int32)
    l1 = np.full(len(n), s.l1)
    l1[bias] = 0

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1[i]) / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2)
        return np.where(np.abs(zi) <= l1[i], 0.0, w)

    for _ in range(s.epochs):
        for start, end, label in zip(ends, ends[1:], labels):
            i = np.concatenate((slots_of[start:end], bias))
            w = weights(i)
            gradient = _sigmoid(w.sum()) - label
            before = n[i]
            after = before + gradient * gradient
            z[i] += gradient - (np.sqrt(after) - np.sqrt(before)) / s.alpha * w
            n[i] = after
    final = weights(np.arange(len(n)))
    kept = np.flatnonzero(final[:-1])
    return kept, final[kept], float(final[-1])


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-min(max(x, -35.0), 35.0)))


def held_out(doc_id):
    """Whether a document takes no part in training: one in five, by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row with the model's arrays ``slots`` and ``weights`` and its ``bias``.

    Learns ``toxic`` of ``labels`` from the texts of ``documents``, without the
    held-out fifth. One task trains on at most ``settings.max_rows`` rows.
    """
    chosen = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).dropna().where(
        ~held_out(F.col("labelled"))).orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(settings.max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def learn(frame):
        frame = frame.sort_values(["order", "text"], na_position="first")
        slots, weights, bias = fit(frame["text"], frame["toxic"], settings)
        return pd.DataFrame({"slots": [slots.tolist()], "weights": [weights.tolist()], "bias": [bias]})

    return rows.select(F.lit(0).alias("model"), "text", "toxic", F.xxhash64("labelled").alias("order")).groupBy(
        "model").applyInPandas(learn, "slots array<int>, weights array<double>, bias double")


def scorer(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()):
    """Train on the labelled texts and return a function from a text column to its score column.

    Only the text enters a score. A null text counts as empty and gets the
    model's bias alone. Without any usable label every score is just under 0.5.
    """
    # At most 2 ** slot_bits weights, of which L1 leaves some thousands.
    model = staged(train(documents, labels, settings), "toxicity-model").first()
    sent = documents.sparkSession.sparkContext.broadcast(
        (np.array(model.slots, np.int32), np.array(model.weights), model.bias) if model else (np.zeros(0, np.int32), np.zeros(0), -1e-6))

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, weights, bias = sent.value
        w, hashes = np.zeros(1 << settings.slot_bits), WordHashes()
        w[slots] = weights
        for texts in batches:
            scores = []
            for text in texts:
                found = features(text or "", hashes, settings.slot_bits)
                scores.append(_sigmoid(w[np.unique(found[w[found] != 0])].sum() + bias))
            yield pd.Series(scores, dtype="float64")

    return score


def toxicity_scores(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every row of ``documents`` for toxicity.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    0.5 on). Repeated rows get equal scores; null ids stay null and count as
    trained on; other columns are ignored.
    """
    score = scorer(documents, labels, settings)
    return documents.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the ``toxic`` labels."""
    return toxicity_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))

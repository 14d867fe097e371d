"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are words, their stems, pairs of neighbouring stems and pairs with
one stem skipped, hashed into a fixed number of weights. FTRL-proximal gives
each weight its own learning rate and leaves those at zero that the L1 penalty
outweighs, so the weights that tasks receive stay few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.texts import Words, distinct, map_columns, mix, schema_of

THRESHOLD = 0.7
FEATURE_BITS = 20
STEM_BYTES = 5
MAX_TRAINING_ROWS = 20_000


def _features(text: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature indexes of each text."""
    keep = np.uint64((1 << FEATURE_BITS) - 1)
    whole, stems = Words(text, letters_only=True), Words(text, letters_only=True, stem=STEM_BYTES)
    for word, stem in zip(whole, stems):
        parts = [word, mix(stem + np.uint64(1)), mix(stem[:-1] * np.uint64(3) + stem[1:]), mix(stem[:-2] * np.uint64(5) + stem[2:])]
        yield distinct(np.concatenate(parts) & keep).astype(np.int64)


def _fit(rows: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float, l2: float, epochs: int) -> tuple[np.ndarray, float]:
    """FTRL-proximal on binary features; the last coordinate is the intercept, free of penalty."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0

    def weights(at):
        step = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * step / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - rate * w
            n[at] += g * g
    w = weights(np.arange(size + 1))
    return w[:size].astype(np.float32), float(w[size])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, alpha: float = 5.0, beta: float = 1.0,
                   l1: float = 6.0, l2: float = 0.0, epochs: int = 6) -> tuple[np.ndarray, float]:
    """Fit on about ``max_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (rows with a null in either are left
    out). The sample's feature indexes, not its texts, come to the driver.
    Without any label all weights are 0 and the intercept favours clean texts.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    picked = F.broadcast(known.withColumnRenamed("toxic", "label"))  # about max_rows pairs of numbers
    sample = docs.select("doc_id", F.col("text").alias("_text")).join(picked, "doc_id").select("doc_id", "label", "_text")
    found = sample.mapInArrow(map_columns(["_text"], lambda text: {"at": pa.array([x.astype(np.int32) for x in _features(text)], pa.list_(pa.int32()))}),
                              "doc_id long, label int, at array<int>").toArrow()
    if not len(found):
        return np.zeros(1 << FEATURE_BITS, np.float32), -3.0
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    rows = []
    for part in found["at"].chunks:  # slices of the received data, no copies
        values, ends = part.values.to_numpy(), part.offsets.to_numpy().tolist()
        rows += [values[a:b] for a, b in zip(ends, ends[1:])]
    return _fit([rows[i] for i in order], found["label"].to_numpy()[order].astype(float), alpha, beta, l1, l2, epochs)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], carry: list[Column], keep_text: bool = False) -> DataFrame:
    """``carry`` columns of every row with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 up).

    A null or empty text has no features and gets the intercept's score. With
    ``keep_text`` the text follows the carried columns as ``_text``.
    """
    weights, intercept = model
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used], intercept))
    table: list[np.ndarray] = []

    def judge(text: pa.Array) -> dict[str, np.ndarray]:
        at, values, base = shared.value
        if not table:
            table.append(np.zeros(1 << FEATURE_BITS, np.float32))
            table[0][at] = values
        total = np.array([base + table[0][x].sum(dtype=float) for x in _features(text)], float)
        score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
        return {"score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}

    rows = docs.select(*carry, F.col("text").alias("_text"))
    return rows.mapInArrow(map_columns(["_text"], judge, keep=keep_text), schema_of(rows, "score double, predicted int", keep_text))

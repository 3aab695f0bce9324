"""Document quality from a small convolutional network over bytes.

Each filter looks at six neighbouring bytes. Its activations are averaged over
chunks of 256 bytes that overlap by half and cover the whole text; the largest
chunk average of every filter enters a logistic unit, which gives one
probability per document. As a filter's input is one byte value out of 256,
its convolution is a sum of table look-ups, so scoring needs no matrix
products: three look-ups of byte pairs for each byte of text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.labelled import fold_of, training_rows

WIDTH = 6
HALF = 128
#: Pooled averages are small; this factor brings them to the scale of the logistic unit.
GAIN = 4.0


@dataclass(frozen=True)
class ByteNetwork:
    """Learned filters as byte-pair tables (3 x 65536 x filters) and the logistic unit on the pooled values."""

    pairs: np.ndarray
    weights: np.ndarray
    bias: float

    def pooled(self, text: str | None) -> np.ndarray:
        """Largest chunk average of each filter over the whole text, read in bounded blocks."""
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        return chunk_means(raw, self.pairs).max(0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(text) @ self.weights + self.bias, -30, 30))))


def pair_codes(raw: np.ndarray) -> np.ndarray:
    """Codes of all byte pairs, after padding the text with zero bytes so that every byte starts a window."""
    padded = np.concatenate([raw, np.zeros(WIDTH - 1, np.uint8)]).astype(np.int32)
    return padded[:-1] * 256 + padded[1:]


def chunk_means(raw: np.ndarray, pairs: np.ndarray, block: int = 512 * HALF) -> np.ndarray:
    """Average activation per chunk and filter; the text is read in blocks, so memory doesn't grow with it."""
    codes, n, filters = pair_codes(raw), len(raw), pairs.shape[2]
    halves = np.zeros((max(1, -(-n // HALF)), filters), np.float32)
    for at in range(0, n, block):
        end = min(n, at + block)
        act = np.take(pairs[0], codes[at:end], axis=0)
        act += np.take(pairs[1], codes[at + 2 : end + 2], axis=0)
        act += np.take(pairs[2], codes[at + 4 : end + 4], axis=0)
        np.maximum(act, 0, out=act)
        whole = (end - at) // HALF * HALF
        halves[at // HALF : at // HALF + whole // HALF] = act[:whole].reshape(-1, HALF, filters).sum(1)
        if whole < end - at:
            halves[(at + whole) // HALF] = act[whole:].sum(0)
    if len(halves) == 1:
        return halves / max(n, 1)
    sizes = np.full(len(halves), HALF, np.float32)
    sizes[-1] = n - HALF * (len(halves) - 1)
    return (halves[:-1] + halves[1:]) / (sizes[:-1] + sizes[1:])[:, None]


def as_pairs(filters: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Tables of all byte pairs from filters of shape WIDTH x 256 x n; the bias joins the first table."""
    tables = [(filters[j][:, None, :] + filters[j + 1][None, :, :]).reshape(65536, -1) for j in (0, 2, 4)]
    tables[0] = tables[0] + bias
    return np.stack(tables).astype(np.float32)


def fit(examples: list[tuple[str, int]], filters: int = 8, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train filters and logistic unit together by Adam on class-balanced log loss."""
    rng = np.random.default_rng(seed)
    texts = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t, _ in examples]
    y = np.array([label for _, label in examples], np.float64)
    if len(set(y.tolist())) < 2:  # nothing to tell apart: every text gets the one class seen, or one half
        return ByteNetwork(np.zeros((3, 65536, 1), np.float32), np.zeros(1), float(8 * (2 * y.mean() - 1)) if len(y) else 0.0)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    p = {
        "f": rng.normal(0, 0.3, (WIDTH, 256, filters)), "b": np.zeros(filters),
        "w": rng.normal(0, 0.3, filters), "c": np.zeros(1),
    }
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()}
    step, per_epoch = 0, max(20, len(y) // batch)
    for epoch in range(epochs):
        order = np.resize(rng.permutation(len(y)), per_epoch * batch)
        for rows in order.reshape(per_epoch, batch):
            step += 1
            grad = {k: np.zeros_like(v) for k, v in p.items()}
            pairs = [p["f"][j] for j in range(WIDTH)]
            for i in rows:
                backward(texts[i], y[i], weight[i] / batch, p, pairs, grad)
            lr = rate * (1 - epoch / epochs)
            for k, g in grad.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p[k] -= lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ByteNetwork(as_pairs(p["f"], p["b"]), p["w"] * GAIN, float(p["c"][0]))


def backward(raw: np.ndarray, y: float, weight: float, p: dict, taps: list[np.ndarray], grad: dict) -> None:
    """Add one text's gradient; only the winning chunk of each filter gets any."""
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(WIDTH - 1, np.uint8)])
    act = taps[0][padded[:n]] + p["b"]
    for j in range(1, WIDTH):
        act += taps[j][padded[j : n + j]]
    np.maximum(act, 0, out=act)
    starts = np.arange(0, n, HALF)
    halves = np.add.reduceat(act, starts, axis=0)
    sizes = np.diff(np.append(starts, n)).astype(float)
    if len(starts) > 1:
        halves, sizes = halves[:-1] + halves[1:], sizes[:-1] + sizes[1:]
    means = halves / sizes[:, None]
    best = means.argmax(0)
    z = means[best, np.arange(means.shape[1])] * GAIN
    error = (1 / (1 + np.exp(-np.clip(z @ p["w"] + p["c"][0], -30, 30))) - y) * weight
    grad["w"] += error * z
    grad["c"] += error
    for f, c in enumerate(best):
        lo = c * HALF
        hi = min(n, lo + 2 * HALF)
        on = np.flatnonzero(act[lo:hi, f] > 0) + lo
        g = error * p["w"][f] * GAIN / sizes[c]
        grad["b"][f] += g * len(on)
        for j in range(WIDTH):
            grad["f"][j, :, f] += g * np.bincount(padded[on + j], minlength=256)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability, 0 to 1, that a text is of good quality; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(network.score).astype(float)

    return score(text)


def train(docs: DataFrame, labels: DataFrame, rows: int = 1000, max_chars: int = 8_000) -> ByteNetwork:
    """Fit on at most ``rows`` labelled texts of each class, none over ``max_chars`` characters."""
    return fit(training_rows(docs, labels, "quality", rows, max_chars))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from the labels of two folds out of three.

    Returns one row per document row: ``doc_id``, ``held_out`` (true in the fold
    that no label was learned from), ``score`` (0 to 1) and ``predicted``
    (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    network = train(docs, labels.where(fold_of("doc_id", 3) != 1))
    scored = docs.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Toxicity from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

For every n-gram the log ratio of its smoothed document frequencies in toxic and
other texts is computed; n-grams whose ratio is not far from even are left
out. A logistic regression is then fitted on the presence of the remaining ones,
each scaled by its ratio, so strong evidence needs little weight and survives
the penalty while chance features fade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.grams import gram_hashes
from plover.llm.labelled import fold_of, training_rows

SLOTS = 1 << 20
ORDERS = (4, 6)
#: Texts are scored in overlapping windows of as many characters as the longest training texts have.
WINDOW, OVERLAP = 20_000, 2_000


def gram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Hash slots of the character n-grams of the whole text, in blocks."""
    for hashes in gram_hashes(text, ORDERS):
        yield (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass(frozen=True)
class NgramClassifier:
    """Weight of each hash slot (ratio times coefficient; zero where unused) and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The highest score of any window; all but long texts are one window."""
        text = text or ""
        margin = max(self.margin(text[at : at + WINDOW]) for at in range(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    def margin(self, text: str) -> float:
        found = [s[self.weights[s] != 0] for s in gram_slots(text)]
        present = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return float(self.weights[present].sum(dtype=np.float64)) + self.bias


def fit(examples: list[tuple[str, int]], least_ratio: float = 1.5, least_texts: int = 3, penalty: float = 1e-3, steps: int = 300) -> NgramClassifier:
    """Fit on labelled texts; n-grams in fewer than ``least_texts`` of them or with a smaller absolute log ratio get no weight."""
    y = np.array([label for _, label in examples], np.float64)
    counts = np.zeros((2, SLOTS))
    present = []
    for text, label in examples:
        slots = np.unique(np.concatenate([*gram_slots(text), np.zeros(0, np.int64)]))
        counts[label, slots] += 1
        present.append(slots)
    weights = np.zeros(SLOTS, np.float32)
    if len(set(y.tolist())) < 2:
        return NgramClassifier(weights, float(8 * (2 * y.mean() - 1)) if len(y) else -8.0)
    ratio = np.log((counts[1] + 0.5) / (y.sum() + 1)) - np.log((counts[0] + 0.5) / (len(y) - y.sum() + 1))
    used = (np.abs(ratio) >= least_ratio) & (counts.sum(0) >= least_texts)
    kept = [s[used[s]] for s in present]
    rows, cols = np.repeat(np.arange(len(kept)), [len(s) for s in kept]), np.concatenate(kept)
    features, cols = np.unique(cols, return_inverse=True)
    r = ratio[features]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    w, b, m, v = np.zeros(len(features)), 0.0, np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for t in range(1, steps + 1):
        margin = np.bincount(rows, (r * w)[cols], len(y)) + b
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * balance
        g = np.append(r * np.bincount(cols, error[rows], len(features)) + penalty * w, error.sum())
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        step = 0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    weights[features] = r * w
    return NgramClassifier(weights, float(b))


def toxicity_score(text: Column, classifier: NgramClassifier) -> Column:
    """Probability, 0 to 1, that a text is toxic; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(classifier.score).astype(float)

    return score(text)


def train(docs: DataFrame, labels: DataFrame, rows: int = 2000, max_chars: int = WINDOW) -> NgramClassifier:
    """Fit on at most ``rows`` labelled texts of each class, none over ``max_chars`` characters."""
    return fit(training_rows(docs, labels, "toxic", rows, max_chars))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from the labels of four folds out of five.

    Returns one row per document row: ``doc_id``, ``held_out`` (true in the fold
    that no label was learned from), ``score`` (0 to 1) and ``predicted``
    (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    classifier = train(docs, labels.where(fold_of("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), toxicity_score(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Language identification with Bloom filters that answer for all languages at once.

The frequent character n-grams of each language go into one Bloom filter per
language. The filters share their hash functions and are stored bit-sliced: a
slot holds one bit per language, so combining the slots of an n-gram by AND gives
the set of languages that contain it. A text's language is the one with most
n-grams found, after taking off the share expected from false positives.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.grams import gram_hashes
from plover.llm.labelled import fold_of

ORDERS = (4,)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[w, slot]`` holds the bits of languages 64 w to 64 w + 63; ``false_positive`` is each language's chance hit rate."""

    languages: list[str]
    masks: np.ndarray
    hashes: int
    false_positive: np.ndarray

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        return slots_of(grams, self.masks.shape[1], self.hashes)

    def shares(self, text: str) -> np.ndarray:
        """Corrected share of the text's n-grams that each language contains, 0 to 1."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in gram_hashes(text, ORDERS):
            total += len(grams)
            slots = self.slots(grams)
            for w, words in enumerate(self.masks):
                found = words[slots[0]]
                for s in slots[1:]:
                    found &= words[s]
                for bit in range(min(64, len(self.languages) - 64 * w)):
                    hits[64 * w + bit] += np.count_nonzero(found & np.uint64(1 << bit))
        return np.clip((hits / max(total, 1) - self.false_positive) / (1 - self.false_positive), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its part of all languages' shares; ``und`` and 0 without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def slots_of(grams: np.ndarray, size: int, hashes: int) -> list[np.ndarray]:
    """The slots of each n-gram by double hashing; ``size`` is a power of two."""
    step = (grams >> np.uint64(32)) | np.uint64(1)
    return [((grams + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64) for k in range(hashes)]


def fit(examples: list[tuple[str, str]], grams_per_language: int = 8_000, size: int = 1 << 17, hashes: int = 3) -> LanguageFilters:
    """Insert each language's n-grams that occur in most of its texts, up to ``grams_per_language``, ties by hash."""
    texts = defaultdict(list)
    for text, language in examples:
        texts[language].append(text)
    languages = sorted(texts)
    masks = np.zeros((max(1, -(-len(languages) // 64)), size), np.uint64)
    filled = np.zeros(len(languages))
    for k, language in enumerate(languages):
        seen = np.concatenate([np.unique(np.concatenate([*gram_hashes(t, ORDERS)])) for t in texts[language]])
        grams, counts = np.unique(seen, return_counts=True)
        grams = grams[np.lexsort((grams, -counts))][:grams_per_language]
        for s in slots_of(grams, size, hashes):
            masks[k // 64][s] |= np.uint64(1 << (k % 64))
        filled[k] = np.count_nonzero(masks[k // 64] & np.uint64(1 << (k % 64))) / size
    return LanguageFilters(languages, masks, hashes, filled**hashes)


def train(docs: DataFrame, rows: int = 400, max_chars: int = 20_000) -> LanguageFilters:
    """Fit on about ``rows`` texts of each language, none empty or over ``max_chars`` characters.

    Texts are chosen by a hash of key and text, at a rate set by how many there are.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars))
    rates = {r["lang"]: rows / r["count"] for r in usable.groupBy("lang").count().collect()}
    if not rates:
        return fit([])
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    return fit([(r["text"], r["lang"]) for r in usable.where(draw < rate).select("text", "lang").orderBy("lang", "text").collect()])


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``language`` and ``score`` for a text column."""

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["language", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the stated languages of three folds out of four.

    Returns one row per document row: ``doc_id``, ``held_out`` (true in the fold
    that nothing was learned from), ``lang_pred`` (``und`` where the text has no
    letter) and ``score``, 0 to 1.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    filters = train(docs.where(fold_of("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), language_of(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
